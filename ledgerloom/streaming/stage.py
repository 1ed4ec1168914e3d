"""Continuous staging: land every status row in its day's partition, exactly once.

Two streaming queries read the same source: one appends complete rows to the
day-partitioned staging folder, the other appends rows with missing fields to
a quarantine folder together with the names of those fields.  Both use
Spark's file sink, whose commit log records every finished micro-batch, so a
restarted query neither loses nor repeats rows, and readers see only
committed files.  Late rows land in their own day's partition whenever they
arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans.quality import any_null, missing_fields
from ledgerloom.session import join_path, work_root
from ledgerloom.streaming.source import status_stream


@dataclass(frozen=True)
class StagePaths:
    staging: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "StagePaths":
        return cls(join_path(root, "staged_status"), join_path(root, "quarantined_status"),
                   join_path(root, "_checkpoints"))


def staged_rows(stream: DataFrame) -> DataFrame:
    complete = stream.filter(~any_null(schemas.STATUS_FIELDS))
    return complete.withColumn("day", F.to_date("transaction_dt"))


def quarantined_rows(stream: DataFrame) -> DataFrame:
    return (stream.filter(any_null(schemas.STATUS_FIELDS))
            .withColumn("null_fields", missing_fields()))


def run_stage_stream(spark: SparkSession, source_folder: str, paths: StagePaths,
                     available_now: bool = True):
    """Start (or resume) the two staging queries; with ``available_now`` run to the end."""
    stream = status_stream(spark, source_folder)
    queries = []
    for name, frame, path, parts in (
            ("staging", staged_rows(stream), paths.staging, ["day"]),
            ("quarantine", quarantined_rows(stream), paths.quarantine, [])):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", join_path(paths.checkpoints, name)))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def stream_stage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows after streaming the whole status table, including one restart.

    The second run resumes from the checkpoints and finds nothing new, so the
    result shows that a restart adds no row twice.
    """
    paths = StagePaths.under(work_root(spark))
    run_stage_stream(spark, tables_dir, paths)
    run_stage_stream(spark, tables_dir, paths)
    return (spark.read.schema(schemas.STAGED_STATUS.schema).parquet(paths.staging)
            .select(*schemas.STAGED_STATUS.names))


# Reference SQL (DuckDB): the staged rows once the whole table has streamed through.
STREAM_STAGE_STATUS_SQL = """
SELECT *, CAST(transaction_dt AS DATE) AS day FROM payment_status_log
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL
  AND account_number_to IS NOT NULL AND currency_code IS NOT NULL AND country IS NOT NULL
  AND status IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
  AND transaction_dt IS NOT NULL
"""
