"""Catalog tables of one warehouse, stored as Parquet under one root folder.

Tables are created with their declared schemas when missing (``CREATE TABLE
IF NOT EXISTS ... USING parquet``), appended to with ``insertInto`` so the
catalog tracks day partitions, and read back through the catalog.  The root
must be a folder every executor can reach (the cluster's shared storage).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import DATE, TableSpec
from ledgerloom.session import join_path, work_root


class Warehouse:
    """A catalog database whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None):
        self.spark = spark
        self.root = root or work_root(spark)
        self._given: dict[str, DataFrame] = {}
        self._persisted: list[str] = []
        self.database = database or f"ledgerloom_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                  f"LOCATION '{join_path(self.root, '_catalog')}'")

    # -- naming -----------------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return join_path(self.root, name)

    @staticmethod
    def stored_columns(spec: TableSpec) -> list[tuple[str, object]]:
        """Declared columns with the partition columns last, as stored."""
        if spec.day_of:
            return [*spec.columns, ("day", DATE)]
        body = [(n, t) for n, t in spec.columns if n not in spec.partition_by]
        parts = [(n, t) for n, t in spec.columns if n in spec.partition_by]
        return body + parts

    # -- tables -----------------------------------------------------------------------------
    def ensure(self, spec: TableSpec, name: str | None = None) -> str:
        """Create the table with its declared schema when it does not exist."""
        name = name or spec.name
        cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in self.stored_columns(spec))
        parts = (f" PARTITIONED BY ({', '.join(spec.partition_by)})"
                 if spec.partition_by else "")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) "
                       f"USING parquet OPTIONS (compression 'zstd'){parts} LOCATION '{self.location(name)}'")
        return self.qualified(name)

    def append(self, spec: TableSpec, df: DataFrame, name: str | None = None) -> None:
        """Append rows in the declared layout: clustered by partition, sorted by key."""
        table = self.ensure(spec, name)
        if spec.day_of:
            df = df.withColumn("day", F.to_date(spec.day_of))
        if spec.partition_by:       # files per day follow its size, not the number of tasks
            df = df.hint("rebalance", *spec.partition_by)
        ordered = df.select(*[F.col(n).cast(t) for n, t in self.stored_columns(spec)])
        sort_cols = [c for c in (*spec.partition_by, *spec.sort_by)]
        if sort_cols:
            ordered = ordered.sortWithinPartitions(*sort_cols)
        ordered.write.insertInto(table, overwrite=False)

    def table(self, spec_or_name, columns=None) -> DataFrame:
        name = spec_or_name if isinstance(spec_or_name, str) else spec_or_name.name
        df = self.spark.table(self.qualified(name))
        if name in self._given:
            given = self._given[name]
            df = given.unionByName(df.select(*given.columns))
        if columns is None and not isinstance(spec_or_name, str):
            columns = spec_or_name.names
        return df.select(*columns) if columns else df

    def attach(self, spec: TableSpec, given: DataFrame) -> None:
        """Start a table from given rows, which stay where they are; only new rows are written."""
        self.ensure(spec)
        self._given[spec.name] = given.select(*spec.names)

    def seed(self, spec: TableSpec, df: DataFrame, name: str | None = None) -> None:
        """Create a table and fill it with an initial state (for example a copy)."""
        self.ensure(spec, name)
        self.append(spec, df, name)

    def persist(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to the shared root and read it back.

        This cuts the lineage: later steps (checks, appends, reports) read the
        written files instead of recomputing, and a lost executor only costs
        re-reading them.  Inside :meth:`temporary` the files go when the block ends.
        """
        path = join_path(self.root, "_persist", f"{label}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._persisted.append(path)
        return self.spark.read.parquet(path)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Remove what :meth:`persist` writes inside the block, once the block ends."""
        before = len(self._persisted)
        try:
            yield
        finally:
            conf = self.spark._jsparkSession.sessionState().newHadoopConf()
            for name in self._persisted[before:]:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(conf).delete(path, True)
            del self._persisted[before:]
