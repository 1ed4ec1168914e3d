"""How payment operations move through their statuses.

An operation spans several status rows.  Per-operation summaries are built
with two hash aggregates: first per (operation, timestamp), which combines
map-side and shrinks even a very hot operation to its distinct timestamps,
then per operation, picking the row at the latest time with ``max_by``.  No
step gathers an operation's rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.windows import as_timestamp, ts_lit
from ledgerloom.sources.tables import Tables

CLOSING_STATUSES = ("done", "blocked", "chargeback")
REJECTED_STATUSES = ("blocked", "chargeback")
# Tie order when several rows of an operation share its latest time: the
# first present of these wins, then any other value in byte order, NULL last.
STATUS_PRECEDENCE = ("chargeback", "blocked", "done", "in_progress", "queued")

DEFAULT_AS_OF = dt.datetime(2025, 5, 1)
DEFAULT_AGE_DAYS = 2


def status_precedence(col: str = "status") -> Column:
    """Struct that orders statuses for tie-breaking (smaller wins)."""
    c = F.col(col)
    rank = F.lit(len(STATUS_PRECEDENCE))
    for i, name in reversed(list(enumerate(STATUS_PRECEDENCE))):
        rank = F.when(c == name, F.lit(i)).otherwise(rank)
    rank = F.when(c.isNull(), F.lit(len(STATUS_PRECEDENCE) + 1)).otherwise(rank)
    return F.struct(rank.alias("rank"), c.alias("status"))


def is_status(*names: str) -> Column:
    """Exact status match, false (not NULL) for a missing status."""
    return F.coalesce(F.col("status").isin(*names), F.lit(False))


def timed(status_log: DataFrame) -> DataFrame:
    return status_log.filter(F.col("transaction_dt").isNotNull())


def per_operation(rows: DataFrame) -> DataFrame:
    """Summary per operation: counts, first/last time, latest status, queue and done times."""
    by_time = (rows.groupBy("operation_id", "transaction_dt")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(status_precedence()).alias("best"),
                    F.bool_or(is_status("queued")).alias("queued"),
                    F.bool_or(is_status("done")).alias("done"),
                    F.bool_or(is_status(*CLOSING_STATUSES)).alias("closing")))
    return (by_time.groupBy("operation_id")
            .agg(F.sum("n").alias("rows"),
                 F.min("transaction_dt").alias("first_ts"),
                 F.max("transaction_dt").alias("last_ts"),
                 F.max_by(F.col("best.status"), F.col("transaction_dt")).alias("final_status"),
                 F.bool_or("queued").alias("was_queued"),
                 F.min(F.when(F.col("done"), F.col("transaction_dt"))).alias("done_ts"),
                 F.bool_or("closing").alias("closed")))


def lifecycle(status_log: DataFrame) -> DataFrame:
    ops = per_operation(timed(status_log))
    return ops.select("operation_id", "rows", "first_ts", "last_ts", "was_queued", "done_ts",
                      "final_status",
                      F.timestamp_diff("MINUTE", F.col("first_ts"), F.col("done_ts"))
                      .alias("minutes_to_done"))


def stale_open(status_log: DataFrame, as_of=DEFAULT_AS_OF, age_days: int = DEFAULT_AGE_DAYS
               ) -> DataFrame:
    """Operations with no closing status whose first row is older than ``age_days``."""
    cutoff = as_timestamp(as_of)
    rows = timed(status_log).filter(F.col("transaction_dt") <= ts_lit(cutoff))
    ops = per_operation(rows)
    return (ops.filter(~F.col("closed")
                       & (F.col("first_ts") < ts_lit(cutoff - dt.timedelta(days=age_days))))
            .select("operation_id", "first_ts", "last_ts",
                    F.col("final_status").alias("last_status"), "rows"))


def transitions(status_log: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs, with ``<start>`` before each first status.

    Distinct (time, status) pairs are ordered within each operation; ties in
    time order by status in byte order, NULL last.  Pairs are found within each day
    of an operation and then between its days, so a long-lived operation is not
    sorted in one piece.
    """
    steps = (timed(status_log).select("operation_id", "transaction_dt", "status").distinct()
             .withColumn("day", F.to_date("transaction_dt")))
    in_day = Window.partitionBy("operation_id", "day").orderBy(
        F.col("transaction_dt").asc(), F.col("status").asc_nulls_last())
    within = (steps.select("operation_id", F.lag("status").over(in_day).alias("from_status"),
                           F.col("status").alias("to_status"), F.row_number().over(in_day).alias("pos"))
              .where("pos > 1").drop("pos"))
    step = F.struct("transaction_dt", F.col("status").isNull().alias("null_last"), "status")
    days = steps.groupBy("operation_id", "day").agg(F.min(step).alias("first"), F.max(step).alias("last"))
    by_day = Window.partitionBy("operation_id").orderBy("day")
    # a day's last status may be NULL, so the missing struct, not the status, marks the start
    before = F.lag("last").over(by_day)
    between = days.select("operation_id", F.when(before.isNull(), F.lit("<start>")).otherwise(before["status"])
                          .alias("from_status"), F.col("first.status").alias("to_status"))
    paired = within.unionByName(between)
    return (paired.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("operation_id").alias("operations")))


def processing_quantiles(status_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 minutes from queued to done per day and currency.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups
    never collect their values; ``accuracy`` 10000 bounds the rank error at
    1/10000 of the group size.
    """
    rows = timed(status_log)
    queued = F.col("status") == "queued"
    done = F.col("status") == "done"
    ops = (rows.groupBy("operation_id")
           .agg(F.min(F.when(queued, F.struct(F.col("transaction_dt").alias("ts"),
                                              F.col("currency_code").alias("code"))))
                .alias("q"),
                F.min(F.when(done, F.col("transaction_dt"))).alias("d_ts")))
    timed_ops = (ops.filter(F.col("q").isNotNull() & F.col("d_ts").isNotNull()
                            & (F.col("d_ts") >= F.col("q.ts")))
                 .select(F.to_date(F.col("q.ts")).alias("day"),
                         F.col("q.code").alias("currency_code"),
                         (F.timestamp_diff("MICROSECOND", F.col("q.ts"), F.col("d_ts"))
                          / F.lit(60_000_000.0)).alias("minutes")))
    return (timed_ops.groupBy("day", "currency_code")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy).alias("q"))
            .select("day", "currency_code", "operations",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def blocked_share(status_log: DataFrame) -> DataFrame:
    """Share of closed operations that ended blocked or charged back, per start day and country."""
    rows = timed(status_log)
    by_time = (rows.groupBy("operation_id", "transaction_dt")
               .agg(F.min(F.struct(F.col("country").isNull().alias("null_last"),
                                   F.col("country").alias("country"))).alias("first_country"),
                    F.bool_or(is_status(*CLOSING_STATUSES)).alias("closing"),
                    F.bool_or(is_status(*REJECTED_STATUSES)).alias("rejecting")))
    ops = (by_time.groupBy("operation_id")
           .agg(F.min_by("first_country", F.col("transaction_dt")).alias("c"),
                F.min("transaction_dt").alias("first_ts"),
                F.bool_or("closing").alias("closed"),
                F.bool_or("rejecting").alias("rejected")))
    per_group = (ops.groupBy(F.to_date("first_ts").alias("start_day"),
                             F.col("c.country").alias("country"))
                 .agg(F.count(F.lit(1)).alias("operations"),
                      F.count_if("closed").alias("closed"),
                      F.count_if("rejected").alias("rejected")))
    return per_group.withColumn(
        "rejected_share",
        F.when(F.col("closed") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("rejected").cast("double") / F.col("closed").cast("double")))


def late_rows(status_log: DataFrame) -> DataFrame:
    """Rows dated after their operation's first day, by arrival day and lag.

    Rows are first reduced to (operation, day) counts, so the per-operation
    window that finds the first day sees at most one row per day.
    """
    per_day = (timed(status_log)
               .groupBy("operation_id", F.to_date("transaction_dt").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("operation_id")
    tagged = per_day.withColumn("first_day", F.min("day").over(w))
    late = tagged.filter(F.col("day") > F.col("first_day"))
    return (late.groupBy("day", F.datediff("day", "first_day").alias("lag_days"))
            .agg(F.sum("n").alias("late_rows"),
                 F.count_distinct("operation_id").alias("operations")))


MISMATCH_COLUMNS = ("amount", "account_number_from", "account_number_to", "currency_code",
                    "country", "transaction_type")


def amount_mismatches(status_log: DataFrame) -> DataFrame:
    """Operations whose rows disagree on a value that should be shared by all of them.

    One aggregate finds the operations and columns; only their values are then counted.
    """
    agg = status_log.groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.min(c) != F.max(c)).alias(c) for c in MISMATCH_COLUMNS])
    differing = agg.select(F.col("operation_id").alias("operation"), "rows", F.filter(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in MISMATCH_COLUMNS]), lambda c: c.isNotNull())
        .alias("columns")).where(F.size("columns") > 0)
    values = F.create_map(*[x for c in MISMATCH_COLUMNS for x in (F.lit(c), F.col(c).cast("string"))])
    return (status_log.withColumn("all_values", values)
            .join(differing, F.col("operation_id").eqNullSafe(F.col("operation")))
            .select("operation_id", "rows", "all_values", F.explode("columns").alias("column_name"))
            .groupBy("operation_id", "column_name", "rows")
            .agg(F.count_distinct(F.col("all_values")[F.col("column_name")]).alias("values"))
            .select("operation_id", "column_name", "values", "rows"))


# -- query entry points -----------------------------------------------------------------------

def operation_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every operation's status history in one row."""
    return lifecycle(Tables(spark, tables_dir).payment_status_log)


def stale_open_operations(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          age_days: int = DEFAULT_AGE_DAYS) -> DataFrame:
    """Operations still open ``age_days`` after their first row, as of ``as_of``."""
    return stale_open(Tables(spark, tables_dir).payment_status_log, as_of, age_days)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status-to-status moves over all operations."""
    return transitions(Tables(spark, tables_dir).payment_status_log)


def processing_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue-to-done minutes quantiles per day and currency."""
    return processing_quantiles(Tables(spark, tables_dir).payment_status_log)


def blocked_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share of closed operations per country and start day."""
    return blocked_share(Tables(spark, tables_dir).payment_status_log)


def late_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arriving after their operation's first day, by day and lag."""
    return late_rows(Tables(spark, tables_dir).payment_status_log)


def amount_mismatch_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations whose status rows disagree on shared values."""
    return amount_mismatches(Tables(spark, tables_dir).payment_status_log)


# -- reference SQL (DuckDB), used to test the reports ------------------------------------------

_PRECEDENCE_SQL = ("CASE WHEN status IS NULL THEN 6 WHEN status = 'chargeback' THEN 0 "
                   "WHEN status = 'blocked' THEN 1 WHEN status = 'done' THEN 2 "
                   "WHEN status = 'in_progress' THEN 3 WHEN status = 'queued' THEN 4 ELSE 5 END")

# One row per operation with its status history summarised; ties at the last
# time resolved by the status precedence, then byte order.
OPERATION_LIFECYCLE_SQL = f"""
WITH r AS (SELECT * FROM payment_status_log WHERE transaction_dt IS NOT NULL),
o AS (
  SELECT operation_id, count(*) AS rows, min(transaction_dt) AS first_ts,
         max(transaction_dt) AS last_ts, bool_or(coalesce(status = 'queued', false)) AS was_queued,
         min(CASE WHEN status = 'done' THEN transaction_dt END) AS done_ts
  FROM r GROUP BY operation_id),
f AS (
  SELECT r.operation_id, r.status, row_number() OVER (
           PARTITION BY r.operation_id ORDER BY {_PRECEDENCE_SQL}, r.status) AS k
  FROM r JOIN o ON o.operation_id = r.operation_id AND r.transaction_dt = o.last_ts)
SELECT o.operation_id, o.rows, o.first_ts, o.last_ts, o.was_queued, o.done_ts,
       f.status AS final_status,
       (epoch_us(o.done_ts) - epoch_us(o.first_ts)) // 60000000 AS minutes_to_done
FROM o JOIN f ON f.operation_id = o.operation_id AND f.k = 1
"""

# Open operations (no done, blocked or chargeback row up to 2025-05-01) older than two days.
STALE_OPEN_OPERATIONS_SQL = f"""
WITH r AS (SELECT * FROM payment_status_log
           WHERE transaction_dt IS NOT NULL AND transaction_dt <= TIMESTAMP '2025-05-01 00:00:00'),
o AS (
  SELECT operation_id, count(*) AS rows, min(transaction_dt) AS first_ts,
         max(transaction_dt) AS last_ts,
         bool_or(coalesce(status IN ('done', 'blocked', 'chargeback'), false)) AS closed
  FROM r GROUP BY operation_id),
f AS (
  SELECT r.operation_id, r.status, row_number() OVER (
           PARTITION BY r.operation_id ORDER BY {_PRECEDENCE_SQL}, r.status) AS k
  FROM r JOIN o ON o.operation_id = r.operation_id AND r.transaction_dt = o.last_ts)
SELECT o.operation_id, o.first_ts, o.last_ts, f.status AS last_status, o.rows
FROM o JOIN f ON f.operation_id = o.operation_id AND f.k = 1
WHERE NOT o.closed AND o.first_ts < TIMESTAMP '2025-04-29 00:00:00'
"""

STATUS_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT operation_id, transaction_dt, status FROM payment_status_log
           WHERE transaction_dt IS NOT NULL),
p AS (
  SELECT operation_id, status AS to_status,
         CASE WHEN row_number() OVER w = 1 THEN '<start>' ELSE lag(status) OVER w END AS from_status
  FROM s WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt, status NULLS LAST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT operation_id) AS operations
FROM p GROUP BY from_status, to_status
"""

BLOCKED_SHARE_BY_COUNTRY_SQL = """
WITH r AS (SELECT * FROM payment_status_log WHERE transaction_dt IS NOT NULL),
o AS (
  SELECT operation_id, min(transaction_dt) AS first_ts,
         bool_or(coalesce(status IN ('done', 'blocked', 'chargeback'), false)) AS closed,
         bool_or(coalesce(status IN ('blocked', 'chargeback'), false)) AS rejected
  FROM r GROUP BY operation_id),
c AS (
  SELECT r.operation_id, r.country, row_number() OVER (
           PARTITION BY r.operation_id ORDER BY r.country NULLS LAST) AS k
  FROM r JOIN o ON o.operation_id = r.operation_id AND r.transaction_dt = o.first_ts)
SELECT CAST(o.first_ts AS DATE) AS start_day, c.country, count(*) AS operations,
       count(*) FILTER (WHERE o.closed) AS closed, count(*) FILTER (WHERE o.rejected) AS rejected,
       CASE WHEN count(*) FILTER (WHERE o.closed) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE o.rejected))::DOUBLE
                 / (count(*) FILTER (WHERE o.closed)) END AS rejected_share
FROM o JOIN c ON c.operation_id = o.operation_id AND c.k = 1
GROUP BY 1, 2
"""

LATE_STATUS_ROWS_SQL = """
WITH r AS (SELECT operation_id, CAST(transaction_dt AS DATE) AS day FROM payment_status_log
           WHERE transaction_dt IS NOT NULL),
f AS (SELECT operation_id, min(day) AS first_day FROM r GROUP BY operation_id)
SELECT r.day, CAST(r.day - f.first_day AS INTEGER) AS lag_days, count(*) AS late_rows,
       count(DISTINCT r.operation_id) AS operations
FROM r JOIN f USING (operation_id) WHERE r.day > f.first_day
GROUP BY 1, 2
"""

AMOUNT_MISMATCH_OPERATIONS_SQL = """
WITH a AS (
  SELECT operation_id, count(*) AS rows,
         count(DISTINCT amount) AS amount, count(DISTINCT account_number_from) AS account_number_from,
         count(DISTINCT account_number_to) AS account_number_to,
         count(DISTINCT currency_code) AS currency_code, count(DISTINCT country) AS country,
         count(DISTINCT transaction_type) AS transaction_type
  FROM payment_status_log GROUP BY operation_id)
SELECT operation_id, column_name, "values", rows FROM (
  UNPIVOT a ON amount, account_number_from, account_number_to, currency_code, country,
               transaction_type INTO NAME column_name VALUE "values")
WHERE "values" > 1
"""
