"""Shuffle a corpus into evenly filled shards by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets that fit in memory.  Pass
two shuffles every bucket (Fisher-Yates) and writes it.  Dealing the shuffled
records out in turn gives shards whose record counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

BUCKET_BYTES = 2 << 20


def shuffle_into_shards(scratch: Scratch, rows: DataFrame, shards: int, size: str = "1",
                        seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return (row: struct of all columns, shard: int, slot: long), one per record.

    ``size`` is an SQL expression for a record's bytes.  Records are scattered by
    their place in the input, not by a column, so repeated rows, NULLs and hot
    keys spread evenly.  ``slot`` counts from 0 without gaps in every shard.  An
    empty table gives no rows; column names cannot clash, as they stay in ``row``.
    """
    total = rows.agg(F.sum(F.expr(size))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    placed = rows.select(F.struct("*").alias("row"),
                         F.monotonically_increasing_id().alias("place"))
    scattered = (placed.withColumn("key", F.xxhash64("place", F.lit(seed)))
                 .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
                 .repartition(F.col("bucket")))
    shuffled = scratch.write(
        scattered.groupBy("bucket")
        .agg(F.shuffle(F.array_sort(F.collect_list(F.struct("key", "place", "row"))),
                       seed).alias("members"))
        .select("bucket", F.posexplode("members").alias("turn", "member"))
        .select("bucket", "turn", "member.row"))
    # running totals in two levels, so that no task sees all buckets of a large corpus
    counts = (shuffled.groupBy("bucket").agg(F.count("*").alias("n"))
              .withColumn("span", F.floor(F.col("bucket") / 4096)))
    spans = counts.groupBy("span").agg(F.sum("n").alias("n")).select(
        "span", (F.sum("n").over(Window.orderBy("span")) - F.col("n")).alias("span_start"))
    starts = counts.join(spans, "span").select(
        "bucket", (F.col("span_start") - F.col("n") + F.sum("n").over(
            Window.partitionBy("span").orderBy("bucket"))).alias("start"))
    at = F.col("start") + F.col("turn")
    return shuffled.join(starts, "bucket").select(
        "row", (at % shards).cast("int").alias("shard"),
        F.floor(at / shards).cast("long").alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write every shard as its own folder, in slot order."""
    (shuffled.repartition("shard").sortWithinPartitions("shard", "slot")
     .select("row.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where every document goes in a shuffle of the corpus into 24 equal shards.

    ``size`` is the text's UTF-8 bytes plus 8; a NULL text has no bytes.
    """
    docs = read_table(spark, tables_dir, "documents")
    bytes_of = "coalesce(octet_length(text), 0) + 8"
    moved = shuffle_into_shards(Scratch(spark), docs, shards, size=bytes_of)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return moved.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
