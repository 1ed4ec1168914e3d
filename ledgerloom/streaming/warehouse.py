"""Warehouse loads and mart publishing driven by the status stream.

The days of a micro-batch are loaded in one pass, with the result of loading them one by
one.  A day whose loads do not all succeed is not published, and its rows are held in a
table: every later batch tries them again, for example once a missing rate has arrived.
Loads append only new keys, so a replayed batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans.jobs import SPECS, seed_warehouse
from ledgerloom.plans.mart import global_metrics
from ledgerloom.plans.quality import any_null
from ledgerloom.plans.range_load import load_warehouse_range
from ledgerloom.session import join_path
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming.source import status_stream

HELD_ROWS = schemas.TableSpec("held_status_rows", schemas.STAGED_STATUS.columns, partition_by=("day",), sort_by=("operation_id",))


def process_batch(wh: Warehouse, rates: DataFrame, batch: DataFrame) -> dict[str, str]:
    """Load and publish a micro-batch with the rows held so far; returns each day's outcome.

    Rows with missing fields are left out.  An empty batch only tries the held rows again.
    """
    with wh.temporary():
        wh.ensure(HELD_ROWS)
        complete = batch.where(~any_null(schemas.STATUS_FIELDS)).withColumn("day", F.to_date("transaction_dt"))
        staged = wh.persist(complete.unionByName(wh.table(HELD_ROWS)).distinct(), "stream_batch")
        days = sorted(r.day for r in staged.select("day").distinct().collect())     # days, never rows
        if not days:
            return {}
        loads = load_warehouse_range(wh, staged.drop("day"), rates, days[0], days[-1]).where("outcome != 'loaded'")
        failed = {r.run_date: r.tables for r in loads.groupBy("run_date").agg(
            F.array_join(F.sort_array(F.collect_list(F.when(F.col("outcome") == "failed", F.col("table_name")))), ", ")
            .alias("tables")).collect()}
        good = [d for d in days if d not in failed]
        facts, currencies, rate_facts = (wh.table(SPECS[n]) for n in ("wh_amount_status", "wh_currencies", "wh_rate_facts"))
        if good:
            publish_days(wh, schemas.METRICS, global_metrics(facts, currencies, rate_facts, good[0], good[-1]), good)
        # days that were held and have now been loaded end with no rows here
        publish_days(wh, HELD_ROWS, staged.where(F.col("day").isin([d for d in days if d in failed])), days)
        return {d.isoformat(): f"held back: {failed[d]}" if d in failed else "published" for d in days}


def run_warehouse_stream(spark: SparkSession, source_folder: str, wh: Warehouse,
                         rates: DataFrame, available_now: bool = True,
                         report: Callable[[dict[str, str]], None] = lambda outcome: None):
    """Run the stream; ``report`` receives the outcome of every day of each micro-batch."""
    query = (status_stream(spark, source_folder).writeStream
             .foreachBatch(lambda df, _batch_id: report(process_batch(wh, rates, df)))
             .option("checkpointLocation", join_path(wh.root, "_checkpoints", "warehouse")))
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def stream_warehouse_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live mart after the status stream has been loaded batch by batch."""
    t = Tables(spark, tables_dir)
    wh = seed_warehouse(spark, t)
    wh.seed(schemas.METRICS, t.metrics_live)
    run_warehouse_stream(spark, tables_dir, wh, t.exchange_rates)
    return wh.table(schemas.METRICS)
