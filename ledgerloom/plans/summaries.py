"""Distinct senders and operations of any period, from one stored summary per day.

Distinct counts of days do not add up, but sketches do: each day keeps, per currency, a
HyperLogLog sketch of its senders and one of its operations.  A period merges the sketches
of its days, so facts are read once, on their own day, and never again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.windows import as_date, date_lit, days_between
from ledgerloom.plans.mart import completed_facts
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.sources.tables import Tables

DEFAULT_FIRST = dt.date(2025, 2, 1)
DEFAULT_LAST = dt.date(2025, 3, 7)
PERIODS = (1, 7, 30)
SKETCH_BITS = 13        # 8,192 registers: a standard error of about 1.2%

DAY_SUMMARIES = schemas.TableSpec(
    "activity_summaries",
    (("date_update", schemas.DATE), ("currency_from", schemas.BIGINT), ("facts", schemas.BIGINT),
     ("senders", schemas.T.BinaryType()), ("operations", schemas.T.BinaryType())),
    key=("date_update", "currency_from"), not_null=("date_update", "currency_from", "facts"),
    partition_by=("date_update",), sort_by=("currency_from",))


def summarise_days(wh: Warehouse, facts: DataFrame, currencies: DataFrame, days: list[dt.date]) -> None:
    """Store the summaries of some days in place of their old ones; other days stay as they are."""
    rows = (completed_facts(facts, currencies, min(days), max(days))
            .groupBy(F.col("day").alias("date_update"), F.col("currency_code").alias("currency_from"))
            .agg(F.count(F.lit(1)).alias("facts"), F.hll_sketch_agg("account_from", SKETCH_BITS).alias("senders"),
                 F.hll_sketch_agg("transaction_id", SKETCH_BITS).alias("operations")))
    publish_days(wh, DAY_SUMMARIES, rows, days)


def active_in_periods(summaries: DataFrame, first, last, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Activity of the ``n`` days that end with each day of the range, for every ``n`` in ``periods``.

    One row per day, period and currency with a fact, and one with a NULL currency for all
    currencies together.  ``facts`` is exact, the distinct counts are estimates.
    """
    merged = [F.sum("facts").alias("facts"), *[F.hll_union_agg(c).alias(c) for c in ("senders", "operations")]]
    read = summaries.where(F.col("date_update").between(F.date_sub(date_lit(first), max(periods) - 1), date_lit(last)))
    whole_day = read.groupBy("date_update").agg(*merged).withColumn("currency_from", F.lit(None).cast("bigint"))
    # a day counts for its own period end and for those of the n - 1 days after it
    ends = F.explode(F.array(*[F.struct(F.lit(n).alias("days"), F.sequence(F.lit(0), F.lit(n - 1)).alias("later"))
                               for n in periods])).alias("period")
    estimates = [F.least(F.hll_sketch_estimate(c), "facts").alias(f"approx_{c}") for c in ("senders", "operations")]
    return (read.unionByName(whole_day).select("*", ends)
            .select("currency_from", "facts", "senders", "operations", F.col("period.days").alias("days"),
                    "date_update", F.explode("period.later").alias("after"))
            .withColumn("date_update", F.date_add("date_update", F.col("after")))
            .where(F.col("date_update").between(date_lit(first), date_lit(last)))
            .groupBy("date_update", "days", "currency_from").agg(*merged)
            .select("date_update", "days", "currency_from", "facts", *estimates))


def active_senders_periods(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Senders and operations per currency over the last 1, 7 and 30 days, for each day of a range."""
    t, wh = Tables(spark, tables_dir), Warehouse(spark)
    start = as_date(first) - dt.timedelta(days=max(PERIODS) - 1)
    summarise_days(wh, t.wh_amount_status, t.wh_currencies, days_between(start, last))
    return active_in_periods(wh.table(DAY_SUMMARIES), first, last)
