"""Turn a raw corpus into packed training sequences, stage by stage.

Every stage takes the documents that the one before has kept.  ``run`` writes what a
stage returns to the shared checkpoint folder and reads it again for the next one, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    network = toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, network).where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one line of each group of similar lines in the corpus.

    A document goes if other documents hold all that it says; one that was blank
    before stays as it is.
    """
    scratch = Scratch(spark)
    # written once, or the optimizer repeats the work on lines for every use of kept_text
    lines = scratch.write(line_dedup.dedup_lines(scratch, docs))
    says_nothing = F.coalesce(F.trim(F.regexp_replace("kept_text", r"\s", " ")) == "", F.lit(True))
    doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return (lines.where((F.col("n_removed") == 0) | ~says_nothing)
            .select(F.when(F.col("n_removed") == 0, F.col("doc")).otherwise(doc).alias("doc")).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.mark_near_duplicates(Scratch(spark), docs).where("kept").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_benchmark_items(Scratch(spark), docs, read_table(spark, sf_dir, "benchmark"))
    return (docs.select(F.struct("*").alias("doc"), decontamination.document_key().alias("key"))
            .join(leaks.select("key").distinct(), "key", "left_anti").select("doc.*"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence that every piece of every document goes to."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    scratch, docs = Scratch(spark), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
