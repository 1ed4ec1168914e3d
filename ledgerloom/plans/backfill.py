"""Backfills as set-based passes instead of day-by-day loops.

Every status row is tagged with the runs of the range whose closed windows
cover it (its own day, plus the previous day when it is stamped exactly at
midnight).  A member's first run is then the minimum run that holds it after
the load's own filters, which is exactly when a day-by-day load in ascending
order would add it.  Rates introduce a currency only when stamped exactly at
a run's opening midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.windows import date_lit, range_closed, run_dates, ts_lit
from ledgerloom.functions.windows import as_timestamp, is_midnight
from ledgerloom.operators.relational import absent_from
from ledgerloom.sources.tables import Tables

DEFAULT_FIRST = dt.date(2025, 3, 1)
DEFAULT_LAST = dt.date(2025, 3, 31)


def tag_runs(status_log: DataFrame, first, last) -> DataFrame:
    """One row per (status row, covering run in ``[first, last]``) as column ``run``."""
    return (status_log.filter(range_closed("transaction_dt", first, last))
            .withColumn("run", F.explode(run_dates("transaction_dt", first, last))))


def run_calendar(spark: SparkSession, first, last) -> DataFrame:
    """Every run date of the range, generated from the range bounds."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias("run_date"))


def account_first_runs(status_log: DataFrame, accounts: DataFrame, first, last) -> DataFrame:
    tagged = tag_runs(status_log, first, last)
    numbers = (tagged.select("run", F.explode(F.array("account_number_from",
                                                      "account_number_to"))
                             .alias("account_number"))
               .filter(F.col("account_number") > 0))
    runs = (numbers.groupBy("account_number")       # one row per account meets the dimension
            .agg(F.min("run").alias("first_run"), F.count_distinct("run").alias("runs")))
    return absent_from(runs, accounts, ["account_number"])


def operation_first_runs(status_log: DataFrame, operations: DataFrame, types: DataFrame,
                         first, last) -> DataFrame:
    """First run that would load each new operation, and its versions in that run."""
    tagged = tag_runs(status_log, first, last).filter(
        (F.col("status") == "queued") & (F.col("account_number_from") > 0)
        & (F.col("account_number_to") > 0))
    known_types = types.select(F.col("trans_type").alias("transaction_type")).distinct()
    typed = tagged.join(known_types, "transaction_type", "left_semi")
    new = absent_from(typed.select("operation_id", "run", "transaction_type", "transaction_dt"),
                      operations, ["operation_id"])
    per_run = (new.groupBy("operation_id", "run")
               .agg(F.count_distinct(F.struct("transaction_type", "transaction_dt"))
                    .alias("versions"),
                    F.min("transaction_dt").alias("ts")))
    firsts = (per_run.groupBy("operation_id")
              .agg(F.min_by(F.struct("run", "versions", "ts"), F.col("run")).alias("f")))
    return firsts.select(
        "operation_id", F.col("f.run").alias("first_run"), F.col("f.versions").alias("versions"),
        F.when(F.col("f.versions") == 1, F.col("f.ts")).alias("trans_start_ts"))


def currency_first_runs(status_log: DataFrame, rates: DataFrame, currencies: DataFrame,
                        first, last) -> DataFrame:
    """First run that would add each new currency code, and which source holds it then."""
    from_status = (tag_runs(status_log, first, last)
                   .select("currency_code", "run", F.lit(True).alias("status"),
                           F.lit(False).alias("rate")))
    lo = as_timestamp(first)
    hi = as_timestamp(last)
    midnight = rates.filter(is_midnight("date_update")
                            & (F.col("date_update") >= ts_lit(lo))
                            & (F.col("date_update") <= ts_lit(hi)))
    from_rates = (midnight.select(F.to_date("date_update").alias("run"),
                                  F.explode(F.array("currency_code", "currency_code_with"))
                                  .alias("currency_code"))
                  .select("currency_code", "run", F.lit(False).alias("status"),
                          F.lit(True).alias("rate")))
    candidates = from_status.unionByName(from_rates).filter(F.col("currency_code").isNotNull())
    codes = absent_from(candidates, currencies, ["currency_code"])
    per_run = (codes.groupBy("currency_code", "run")
               .agg(F.bool_or("status").alias("status"), F.bool_or("rate").alias("rate")))
    firsts = per_run.groupBy("currency_code").agg(
        F.min_by(F.struct("run", "status", "rate"), F.col("run")).alias("f"))
    via = (F.when(F.col("f.status") & F.col("f.rate"), F.lit("both"))
           .when(F.col("f.status"), F.lit("status")).otherwise(F.lit("rate")))
    return firsts.select("currency_code", F.col("f.run").alias("first_run"), via.alias("via"))


def window_counts(spark: SparkSession, status_log: DataFrame, first, last) -> DataFrame:
    """Rows each run's closed window reads, with the midnight rows it shares."""
    tagged = tag_runs(status_log, first, last)
    opening = F.col("transaction_dt") == F.col("run").cast("timestamp_ntz")
    closing = F.col("transaction_dt") == F.date_add("run", 1).cast("timestamp_ntz")
    counts = (tagged.groupBy(F.col("run").alias("run_date"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(opening).alias("shared_with_previous"),
                   F.count_if(closing).alias("shared_with_next"),
                   F.count_distinct("operation_id").alias("operations")))
    zero = F.lit(0).cast("bigint")
    return (run_calendar(spark, first, last).join(counts, "run_date", "left")
            .select("run_date", *[F.coalesce(c, zero).alias(c) for c in
                                  ("rows", "shared_with_previous", "shared_with_next",
                                   "operations")]))


# -- query entry points -----------------------------------------------------------------------

def account_first_run(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                      last=DEFAULT_LAST) -> DataFrame:
    """First daily run of a range that adds each new account."""
    t = Tables(spark, tables_dir)
    return account_first_runs(t.payment_status_log, t.wh_accounts, first, last)


def operation_first_run(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                        last=DEFAULT_LAST) -> DataFrame:
    """First daily run of a range that loads each new operation, and whether it fails."""
    t = Tables(spark, tables_dir)
    return operation_first_runs(t.payment_status_log, t.wh_operations, t.wh_trans_types,
                                first, last)


def currency_first_run(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                       last=DEFAULT_LAST) -> DataFrame:
    """First daily run of a range that adds each new currency code."""
    t = Tables(spark, tables_dir)
    return currency_first_runs(t.payment_status_log, t.exchange_rates, t.wh_currencies,
                               first, last)


def run_window_counts(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                      last=DEFAULT_LAST) -> DataFrame:
    """Rows per daily run of a range, including rows two runs share."""
    t = Tables(spark, tables_dir)
    return window_counts(spark, t.payment_status_log, first, last)


# -- reference SQL (DuckDB) for 2025-03-01 .. 2025-03-31, used to test the passes --------------

_RUNS_SQL = """
runs AS (
  SELECT *, CAST(transaction_dt AS DATE) AS run FROM payment_status_log
  WHERE transaction_dt >= TIMESTAMP '2025-03-01 00:00:00'
    AND transaction_dt < TIMESTAMP '2025-04-01 00:00:00'
  UNION ALL
  SELECT *, CAST(transaction_dt AS DATE) - 1 FROM payment_status_log
  WHERE transaction_dt = date_trunc('day', transaction_dt)
    AND transaction_dt > TIMESTAMP '2025-03-01 00:00:00'
    AND transaction_dt <= TIMESTAMP '2025-04-01 00:00:00')"""

ACCOUNT_FIRST_RUN_SQL = f"""
WITH {_RUNS_SQL},
n AS (SELECT account_number_from AS account_number, run FROM runs WHERE account_number_from > 0
      UNION ALL SELECT account_number_to, run FROM runs WHERE account_number_to > 0)
SELECT account_number, min(run) AS first_run, count(DISTINCT run) AS runs FROM n
WHERE NOT EXISTS (SELECT 1 FROM wh_accounts a WHERE a.account_number = n.account_number)
GROUP BY account_number
"""

OPERATION_FIRST_RUN_SQL = f"""
WITH {_RUNS_SQL},
v AS (SELECT DISTINCT operation_id, transaction_type, transaction_dt, run FROM runs
      WHERE status = 'queued' AND account_number_from > 0 AND account_number_to > 0
        AND transaction_type IN (SELECT trans_type FROM wh_trans_types)
        AND operation_id NOT IN (SELECT operation_id FROM wh_operations)),
f AS (SELECT operation_id, min(run) AS first_run FROM v GROUP BY operation_id)
SELECT f.operation_id, f.first_run, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN min(v.transaction_dt) END AS trans_start_ts
FROM f JOIN v ON v.operation_id = f.operation_id AND v.run = f.first_run
GROUP BY f.operation_id, f.first_run
"""

CURRENCY_FIRST_RUN_SQL = f"""
WITH {_RUNS_SQL},
c AS (
  SELECT currency_code, run, true AS s, false AS r FROM runs
  UNION ALL
  SELECT currency_code, CAST(date_update AS DATE), false, true FROM exchange_rates
  WHERE date_update = date_trunc('day', date_update)
    AND date_update BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
  UNION ALL
  SELECT currency_code_with, CAST(date_update AS DATE), false, true FROM exchange_rates
  WHERE date_update = date_trunc('day', date_update)
    AND date_update BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'),
n AS (SELECT * FROM c WHERE currency_code NOT IN (SELECT currency_code FROM wh_currencies)),
f AS (SELECT currency_code, min(run) AS first_run FROM n GROUP BY currency_code)
SELECT f.currency_code, f.first_run,
       CASE WHEN bool_or(n.s) AND bool_or(n.r) THEN 'both' WHEN bool_or(n.s) THEN 'status'
            ELSE 'rate' END AS via
FROM f JOIN n ON n.currency_code = f.currency_code AND n.run = f.first_run
GROUP BY f.currency_code, f.first_run
"""

RUN_WINDOW_COUNTS_SQL = f"""
WITH {_RUNS_SQL},
cal AS (SELECT CAST(d AS DATE) AS run_date
        FROM generate_series(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY) s(d)),
c AS (SELECT run, count(*) AS rows,
             count(*) FILTER (WHERE transaction_dt = CAST(run AS TIMESTAMP)) AS shared_with_previous,
             count(*) FILTER (WHERE transaction_dt = CAST(run + 1 AS TIMESTAMP)) AS shared_with_next,
             count(DISTINCT operation_id) AS operations
      FROM runs GROUP BY run)
SELECT cal.run_date, coalesce(c.rows, 0) AS rows,
       coalesce(c.shared_with_previous, 0) AS shared_with_previous,
       coalesce(c.shared_with_next, 0) AS shared_with_next, coalesce(c.operations, 0) AS operations
FROM cal LEFT JOIN c ON c.run = cal.run_date
"""
