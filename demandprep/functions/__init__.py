"""Column expressions: functions that take and return columns without triggering a Spark job."""
