"""Reports over the staged exchange-rate history.

Rates are quoted per ordered currency pair; the daily runs only trust rates
stamped exactly at midnight.  The history does not grow with the status log,
but the reports are still plain aggregates and windows over pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.windows import date_lit, is_midnight
from ledgerloom.sources.tables import Tables

PAIR = ("currency_code", "currency_code_with")
DEFAULT_GAP_FIRST = dt.date(2025, 3, 1)
DEFAULT_GAP_LAST = dt.date(2025, 5, 1)


def midnight_rates(rates: DataFrame) -> DataFrame:
    """(pair, day, rate) of midnight stamps with a rate; several values keep the largest."""
    return (rates.filter(is_midnight("date_update") & F.col("currency_with_div").isNotNull())
            .groupBy(*PAIR, F.to_date("date_update").alias("day"))
            .agg(F.max("currency_with_div").alias("rate")))


def daily_change(rates: DataFrame) -> DataFrame:
    """Each pair's midnight rate against its previous covered day."""
    w = Window.partitionBy(*PAIR).orderBy("day")
    daily = midnight_rates(rates)
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("prev_rate", F.lag("rate").over(w))
            .select(*PAIR, "day", "rate", "prev_day", "prev_rate",
                    (F.col("rate") - F.col("prev_rate")).cast("decimal(6,3)").alias("change")))


def conflicts(rates: DataFrame) -> DataFrame:
    """Stamps holding more than one distinct non-NULL rate for one pair."""
    return (rates.groupBy(*PAIR, "date_update")
            .agg(F.count_distinct("currency_with_div").alias("n_values"),
                 F.min("currency_with_div").alias("min_rate"),
                 F.max("currency_with_div").alias("max_rate"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("n_values") >= 2))


def coverage_gaps(rates: DataFrame, first, last) -> DataFrame:
    """Days of a range on which a pair has no midnight rate, with its first covered day."""
    covered = midnight_rates(rates).select(*PAIR, "day")
    first_covered = covered.groupBy(*PAIR).agg(F.min("day").alias("first_covered"))
    pairs = rates.select(*PAIR).distinct()
    grid = pairs.withColumn("day", F.explode(F.sequence(date_lit(first), date_lit(last))))
    return (grid.join(covered, [*PAIR, "day"], "left_anti")
            .join(first_covered, list(PAIR), "left")
            .select(*PAIR, "day", "first_covered"))


def rate_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each pair's midnight rate."""
    return daily_change(Tables(spark, tables_dir).exchange_rates)


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate stamps with conflicting values."""
    return conflicts(Tables(spark, tables_dir).exchange_rates)


def rate_coverage_gaps(spark: SparkSession, tables_dir: str, first=DEFAULT_GAP_FIRST,
                       last=DEFAULT_GAP_LAST) -> DataFrame:
    """Pair-days without a midnight rate."""
    return coverage_gaps(Tables(spark, tables_dir).exchange_rates, first, last)


# -- reference SQL (DuckDB), used to test the reports ------------------------------------------

RATE_DAILY_CHANGE_SQL = """
WITH d AS (
  SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS day,
         max(currency_with_div) AS rate
  FROM exchange_rates
  WHERE date_update = date_trunc('day', date_update) AND currency_with_div IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT currency_code, currency_code_with, day, rate,
       lag(day) OVER w AS prev_day, lag(rate) OVER w AS prev_rate,
       CAST(rate - lag(rate) OVER w AS DECIMAL(6,3)) AS change
FROM d WINDOW w AS (PARTITION BY currency_code, currency_code_with ORDER BY day)
"""

RATE_CONFLICTS_SQL = """
SELECT currency_code, currency_code_with, date_update,
       count(DISTINCT currency_with_div) AS n_values, min(currency_with_div) AS min_rate,
       max(currency_with_div) AS max_rate, count(*) AS rows
FROM exchange_rates GROUP BY 1, 2, 3 HAVING count(DISTINCT currency_with_div) >= 2
"""

RATE_COVERAGE_GAPS_SQL = """
WITH c AS (
  SELECT DISTINCT currency_code, currency_code_with, CAST(date_update AS DATE) AS day
  FROM exchange_rates
  WHERE date_update = date_trunc('day', date_update) AND currency_with_div IS NOT NULL),
p AS (SELECT DISTINCT currency_code, currency_code_with FROM exchange_rates),
g AS (SELECT p.*, CAST(d AS DATE) AS day
      FROM p, generate_series(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY) s(d)),
f AS (SELECT currency_code, currency_code_with, min(day) AS first_covered FROM c GROUP BY 1, 2)
SELECT g.currency_code, g.currency_code_with, g.day, f.first_covered
FROM g LEFT JOIN f USING (currency_code, currency_code_with)
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.currency_code = g.currency_code
                  AND c.currency_code_with = g.currency_code_with AND c.day = g.day)
"""
