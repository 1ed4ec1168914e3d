"""Replacing whole days of a day-partitioned table safely.

A day is never overwritten in place.  The new rows are written to a fresh
version folder (the shadow copy), checked there, and only then does each day
partition of the live table get pointed at its new folder with one catalog
update (``ALTER TABLE ... PARTITION ... SET LOCATION``).  Until that moment
readers see the old rows; if anything fails, the old rows stay readable, and
the old folders are kept for rollback.  A requested day without new rows is
pointed at an empty folder, so an empty day publishes no rows and no placeholder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.windows import as_date, days_between
from ledgerloom.operators.checks import enforce
from ledgerloom.schemas import TableSpec
from ledgerloom.session import join_path


def _spec_literal(day: dt.date) -> str:
    return f"'{as_date(day).isoformat()}'"


def _empty_day(warehouse, table: str, part: str, day: dt.date, folder: str) -> None:
    """Take a day's rows out of the table.

    The day stays in the catalog with a fresh, empty folder.  Without it, the next
    append would find the old folder and bring the old rows back.
    """
    known = warehouse.spark.sql(f"SHOW PARTITIONS {table} PARTITION ({part}={_spec_literal(day)})")
    if known.isEmpty():
        return
    jvm = warehouse.spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(warehouse.spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(path)
    warehouse.spark.sql(f"ALTER TABLE {table} PARTITION ({part}={_spec_literal(day)}) SET LOCATION '{folder}'")


def publish_days(warehouse, spec: TableSpec, rows: DataFrame, days, name: str | None = None,
                 ) -> dict[str, int]:
    """Replace each day in ``days`` of the live table with the matching ``rows``.

    Returns the number of rows published per day.  Raises before any catalog
    change when the new rows break the table's key or not-null rules.
    """
    (part,) = spec.partition_by
    table = warehouse.ensure(spec, name)
    wanted = [as_date(d) for d in days]
    version = join_path(warehouse.location(name or spec.name) + "_versions", uuid.uuid4().hex)
    in_days = rows.filter(F.col(part).isin(*[F.lit(d) for d in wanted])
                          if wanted else F.lit(False))
    stored = [n for n, _ in warehouse.stored_columns(spec)]
    (in_days.select(*stored).repartition(part).sortWithinPartitions(*spec.sort_by)
     .write.partitionBy(part).option("compression", "zstd").parquet(version))
    schema = ", ".join(f"`{n}` {t.simpleString()}" for n, t in warehouse.stored_columns(spec))
    shadow = warehouse.spark.read.schema(schema).parquet(version)
    enforce(spec.name, shadow, key=spec.key, not_null=spec.not_null)
    counts = {r[0].isoformat(): r[1] for r in
              shadow.groupBy(part).count().collect()}  # one row per requested day at most
    spark = warehouse.spark
    for day in wanted:
        literal = _spec_literal(day)
        if day.isoformat() in counts:
            folder = join_path(version, f"{part}={day.isoformat()}")
            # a new day appears with its rows in one statement; a known day moves to them in one
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({part}={literal}) LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({part}={literal}) SET LOCATION '{folder}'")
        else:
            _empty_day(warehouse, table, part, day, join_path(version, f"empty-{day.isoformat()}"))
    spark.sql(f"REFRESH TABLE {table}")
    return {d.isoformat(): int(counts.get(d.isoformat(), 0)) for d in wanted}


def drop_days(warehouse, spec: TableSpec, first, last, name: str | None = None) -> int:
    """Take the days of an inclusive range out of the table; absent days are not an error.

    Each day of the range is one metadata operation; no data files are read or deleted.
    """
    (part,) = spec.partition_by
    table = warehouse.ensure(spec, name)
    days = days_between(first, last)
    for day in days:
        _empty_day(warehouse, table, part, day, join_path(
            warehouse.location(name or spec.name) + "_versions", uuid.uuid4().hex))
    warehouse.spark.sql(f"REFRESH TABLE {table}")
    return len(days)
