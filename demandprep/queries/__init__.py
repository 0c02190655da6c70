"""Predefined jobs and reports, each taking a SparkSession and a directory of input tables.

Queries that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
