"""Schemas for all input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
TINYINT = ByteType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_KEY = ["item_id", "store_id"]
DAY_KEY = ["item_id", "store_id", "date"]
PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]

# The wide sales matrix has these identifier columns, followed by one column per day named with DAY_PREFIX.
SERIES_LABELS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
DAY_PREFIX = "d_"

EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]

CALENDAR = build_schema(
    date=DATE,
    wm_yr_wk=BIGINT,
    weekday=STRING,
    wday=INT,
    month=INT,
    year=INT,
    d=STRING,
    event_name_1=STRING,
    event_type_1=STRING,
    event_name_2=STRING,
    event_type_2=STRING,
    snap_ca=INT,
    snap_tx=INT,
    snap_wi=INT,
)

PRICES = build_schema(
    store_id=STRING, item_id=STRING, wm_yr_wk=BIGINT, sell_price=DOUBLE
)

FEED = build_schema(
    report_id=BIGINT,
    item_id=STRING,
    store_id=STRING,
    state_id=STRING,
    d=STRING,
    sales=DOUBLE,
    reported_at=TIMESTAMP,
    note=STRING,
)

CURRENT_REPORTS = build_schema(
    item_id=STRING,
    store_id=STRING,
    date=DATE,
    sales=DOUBLE,
    reported_at=TIMESTAMP,
    report_id=BIGINT,
)

RECEIVED_FILES = build_schema(
    file_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, body=STRING
)

DAILY_SALES = build_schema(date=DATE, item_id=STRING, store_id=STRING, sales=FLOAT)

CLEAN = build_schema(
    date=DATE,
    item_id=STRING,
    store_id=STRING,
    state_id=STRING,
    sales=FLOAT,
    sell_price=FLOAT,
    wm_yr_wk=BIGINT,
    weekday=STRING,
    month=TINYINT,
    event_name_1=STRING,
    snap_ca=TINYINT,
    snap_tx=TINYINT,
    snap_wi=TINYINT,
)

CALENDAR_FEATURES = build_schema(
    date=DATE,
    item_id=STRING,
    store_id=STRING,
    sales=FLOAT,
    sell_price=FLOAT,
    month=TINYINT,
    day_of_week=TINYINT,
    is_holiday=TINYINT,
    is_weekend=TINYINT,
    snap=TINYINT,
)

FEATURES = build_schema(
    date=DATE,
    item_id=STRING,
    store_id=STRING,
    sales=DOUBLE,
    day_of_week=TINYINT,
    month=TINYINT,
    is_holiday=TINYINT,
    is_weekend=TINYINT,
    snap=TINYINT,
    sell_price=DOUBLE,
    rolling_7=DOUBLE,
    rolling_28=DOUBLE,
    lag_7=DOUBLE,
    lag_14=DOUBLE,
    lag_28=DOUBLE,
)

PREDICTORS = [name for name in FEATURES.names if name not in (*DAY_KEY, "sales")]

PROFILE = build_schema(
    item_id=STRING,
    store_id=STRING,
    mean_sales=DOUBLE,
    std_sales=DOUBLE,
    cv=DOUBLE,
    zero_ratio=DOUBLE,
    missing_ratio=DOUBLE,
    trend_slope=DOUBLE,
    total_days=BIGINT,
    demand_type=STRING,
    profile_scope=STRING,
)

SELECTION = build_schema(item_id=STRING, store_id=STRING)

FOLDS = build_schema(
    fold=INT, train_start=DATE, train_end=DATE, test_start=DATE, test_end=DATE
)
