"""Per-day, per-currency completed activity maintained from the status stream.

Streaming aggregation cannot count distinct values, so each micro-batch is
merged with ``foreachBatch``:

1. the batch's completed rows are deduplicated and anti-joined (NULL-safe, on
   the whole row) against the store of rows already counted, restricted to
   the days the batch touches;
2. the new rows are appended to that store (partitioned by day);
3. the touched days are recomputed from the store and swapped into the output
   table one day partition at a time.

Replaying a batch after a failure finds its rows already stored and simply
republishes the same days, so the result never double counts; rows arriving
days late only touch their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators.relational import null_safe_on
from ledgerloom.schemas import BIGINT, DATE, TableSpec
from ledgerloom.session import join_path
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.streaming.source import status_stream

COUNTED_ROWS = TableSpec("completed_rows", schemas.STATUS_COLUMNS + (("day", DATE),),
                         partition_by=("day",), sort_by=("currency_code",))
COMPLETED_DAILY = TableSpec(
    "completed_daily",
    (("day", DATE), ("currency_code", BIGINT), ("operations", BIGINT), ("senders", BIGINT),
     ("rows", BIGINT), ("amount_native", BIGINT)),
    key=("day", "currency_code"), partition_by=("day",), sort_by=("currency_code",))


def completed_rows(stream: DataFrame) -> DataFrame:
    return (stream.filter((F.col("status") == "done") & (F.col("account_number_from") > 0)
                          & (F.col("account_number_to") > 0)
                          & F.col("transaction_dt").isNotNull() & F.col("amount").isNotNull())
            .withColumn("day", F.to_date("transaction_dt")))


def daily_counts(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("day", "currency_code")
            .agg(F.count_distinct("operation_id").alias("operations"),
                 F.count_distinct("account_number_from").alias("senders"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").alias("amount_native")))


def merge_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Fold one micro-batch into the counted-rows store and the daily table."""
    rows = batch.dropDuplicates()
    days = sorted(r[0] for r in rows.select("day").distinct().collect())  # days of one batch
    if not days:
        return
    wh.ensure(COUNTED_ROWS)
    stored = wh.table(COUNTED_ROWS).filter(F.col("day").isin(*[F.lit(d) for d in days]))
    new = rows.join(stored, null_safe_on(rows, stored, COUNTED_ROWS.names), "left_anti")
    wh.append(COUNTED_ROWS, wh.persist(new, "completed_batch"))
    touched = wh.table(COUNTED_ROWS).filter(F.col("day").isin(*[F.lit(d) for d in days]))
    publish_days(wh, COMPLETED_DAILY, daily_counts(touched), days)


def run_completed_stream(spark: SparkSession, source_folder: str, wh: Warehouse,
                         available_now: bool = True):
    stream = completed_rows(status_stream(spark, source_folder))
    query = (stream.writeStream.foreachBatch(lambda df, _batch_id: merge_batch(wh, df))
             .option("checkpointLocation", join_path(wh.root, "_checkpoints", "completed")))
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def stream_completed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily completed counts after streaming the whole status table, with one restart."""
    wh = Warehouse(spark)
    run_completed_stream(spark, tables_dir, wh)
    run_completed_stream(spark, tables_dir, wh)
    return wh.table(COMPLETED_DAILY)


# Reference SQL (DuckDB): the daily counts once the whole table has streamed through.
STREAM_COMPLETED_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment_status_log
           WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
             AND transaction_dt IS NOT NULL AND amount IS NOT NULL)
SELECT CAST(transaction_dt AS DATE) AS day, currency_code,
       count(DISTINCT operation_id) AS operations, count(DISTINCT account_number_from) AS senders,
       count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount_native
FROM d GROUP BY 1, 2
"""
