"""Publishing the mart: recompute days and swap them into the live table.

The live mart is a day-partitioned catalog table.  A run computes its days
into a shadow version, checks key and not-null rules there, and then replaces
each requested day with one catalog update (see :mod:`ledgerloom.sinks.publish`).
Days outside the request are never touched, a day without completed facts
ends with no rows, and no placeholder row is ever written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.functions.windows import days_between
from ledgerloom.plans.mart import global_metrics
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import drop_days, publish_days
from ledgerloom.sources.tables import Tables

DEFAULT_DAY = dt.date(2025, 3, 5)
DEFAULT_BACKFILL_FIRST = dt.date(2025, 2, 1)
DEFAULT_BACKFILL_LAST = dt.date(2025, 3, 10)
DEFAULT_DROP_FIRST = dt.date(2025, 2, 10)
DEFAULT_DROP_LAST = dt.date(2025, 2, 12)


def refresh_mart(warehouse: Warehouse, facts: DataFrame, currencies: DataFrame,
                 rate_facts: DataFrame, first, last=None, semantics: str = "published"
                 ) -> dict[str, int]:
    """Recompute the days ``[first, last]`` in one pass and publish each of them."""
    last = first if last is None else last
    rows = global_metrics(facts, currencies, rate_facts, first, last, semantics=semantics)
    return publish_days(warehouse, schemas.METRICS, rows, days_between(first, last))


def _live_copy(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, Tables]:
    """A fresh warehouse whose live mart starts as a copy of the published one."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark)
    wh.seed(schemas.METRICS, t.metrics_live)
    return wh, t


def mart_publish_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """The whole live mart after recomputing and republishing one day."""
    wh, t = _live_copy(spark, tables_dir)
    refresh_mart(wh, t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, day)
    return wh.table(schemas.METRICS)


def mart_backfill_range(spark: SparkSession, tables_dir: str, first=DEFAULT_BACKFILL_FIRST,
                        last=DEFAULT_BACKFILL_LAST) -> DataFrame:
    """The whole live mart after republishing every day of a range."""
    wh, t = _live_copy(spark, tables_dir)
    refresh_mart(wh, t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, first, last)
    return wh.table(schemas.METRICS)


def mart_drop_days(spark: SparkSession, tables_dir: str, first=DEFAULT_DROP_FIRST,
                   last=DEFAULT_DROP_LAST) -> DataFrame:
    """The whole live mart after removing an inclusive range of days."""
    wh, _ = _live_copy(spark, tables_dir)
    drop_days(wh, schemas.METRICS, first, last)
    return wh.table(schemas.METRICS)
