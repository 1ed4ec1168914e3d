"""Readers for the warehouse's Parquet tables.

Every table is read with ``spark.read.parquet`` and then projected to its
declared columns, so later filters and projections reach the Parquet scan as
pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.session import join_path

LINE_TABLES = ("status_csv_lines", "rate_csv_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table ``<tables_dir>/<name>.parquet`` with its declared columns."""
    df = spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
    spec = schemas.ALL_INPUTS.get(name)
    if spec is None:
        return df
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
