"""What each of five quality filters removes, for every order in which they can run.

A document only matters through the set of filters it fails, its mask.  Documents are
therefore counted once per mask, and everything else works on these few counts.

The 120 orders are ranked lexicographically, so all orders that begin alike are
neighbours.  Whether a document of some mask is removed at a step depends only on how
the order begins, up to that step: it holds for whole intervals of ranks.  The counts
are added where an interval starts and subtracted where it ends, and running sums over
the ranks give the totals of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST_ID = (1 << 63) - 1


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: fewer than 100 words.  B: under 80% of the words are distinct.  C: over 10% of
    the characters are ASCII capitals.  D: one of ``#$%&*|`` occurs.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failed = (F.size(words) < 100, F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
              capitals * 10 > F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Return (part, mask, docs, good, toxic): documents per part and set of failed filters.

    ``docs`` has doc_id, text and the column ``part``; ``labels`` has doc_id, quality and
    toxic.  Filter E fails for every text that a smaller doc_id also has, in any part.  Of
    rows that repeat a doc_id and text, one counts as the original; a row without doc_id
    comes after all others.  A NULL text is empty, a NULL part the empty string, and a
    document without a label is neither good nor toxic.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       failed_filters(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    # copies of a text are added up first: what remains of a text is one row per part and label
    texts = (rows.join(marks, "doc_id", "left").groupBy("digest", *kind)
             .agg(F.count("*").alias("docs"), F.min(F.coalesce("doc_id", F.lit(LAST_ID))).alias("first_id")))
    is_first = F.row_number().over(Window.partitionBy("digest").orderBy("first_id", *kind)) == 1
    counts = (texts.withColumn("first", is_first.cast("int")).groupBy(*kind)
              .agg(F.sum("first").alias("first"), F.sum("docs").alias("docs")))
    copy_bit = 1 << FILTERS.index("E")
    split = F.explode(F.array(
        F.struct("mask", F.col("first").alias("docs")),
        F.struct(F.col("mask").bitwiseOR(copy_bit).alias("mask"), (F.col("docs") - F.col("first")).alias("docs")))).alias("c")
    docs_if = {name: F.sum(F.when(F.col(name) == 1, F.col("c.docs")).otherwise(0)).alias(name) for name in ("good", "toxic")}
    return (counts.select("part", "good", "toxic", split).groupBy("part", F.col("c.mask").alias("mask"))
            .agg(F.sum("c.docs").alias("docs"), *docs_if.values()))


def rank_intervals() -> list[tuple[int, int, int, int, str]]:
    """(mask, step, first rank, rank after the last, what happens) for every mask.

    Orders that begin with the same filters, up to the step, form one interval.
    """
    found = []
    for step in range(1, len(FILTERS) + 1):
        width = factorial(len(FILTERS) - step)
        for turn, start in enumerate(permutations(range(len(FILTERS)), step)):
            before, here = sum(1 << f for f in start[:-1]), 1 << start[-1]
            for mask in range(1 << len(FILTERS)):
                happens = (("redundant" if mask & before else "removed") if mask & here
                           else "gone" if mask & before else "kept")
                found.append((mask, step, turn * width, (turn + 1) * width, happens))
    return found


def audit_orders(scratch: Scratch, failures: DataFrame) -> DataFrame:
    """Return the totals of every part, order and step, zeros included.

    ``failures`` is what :func:`count_failures` returns.  An empty table gives no rows.
    """
    spark = failures.sparkSession
    failures = scratch.write(failures)
    intervals = spark.createDataFrame(rank_intervals(), "mask int, step int, lo int, hi int, happens string")
    removed, here = F.col("happens") == "removed", F.col("happens")
    one_filter = F.bit_count("mask") == 1
    values = {"kept": F.when(here == "kept", F.col("docs")), "removed": F.when(removed, F.col("docs")),
              "redundant": F.when(here == "redundant", F.col("docs")),
              "unique_fails": F.when(removed & one_filter, F.col("docs")),     # alone in its mask, so never redundant
              "good_lost": F.when(removed, F.col("good")), "toxic_lost": F.when(removed, F.col("toxic"))}
    covered = failures.join(intervals, "mask").select(
        "part", "step", "lo", "hi", *[F.coalesce(v, F.lit(0)).alias(c) for c, v in values.items()])
    ends = covered.select("part", "step", F.explode(F.array(
        F.struct(F.col("lo").alias("rank"), *COUNTS),
        F.struct(F.col("hi").alias("rank"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("end")).select("part", "step", "end.*")
    grid = (failures.select("part").distinct()
            .select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
            .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank"),
                    *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
    steps = ends.where(F.col("rank") < len(ORDERS)).unionByName(grid).groupBy("part", "step", "rank").agg(
        *[F.sum(c).alias(c) for c in COUNTS])
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    order = F.element_at(F.array(*map(F.lit, ORDERS)), F.col("rank") + 1)
    totals = steps.select("part", order.alias("filter_order"), "step", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return totals.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def filter_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the five filters per language, filter order and step."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return audit_orders(Scratch(spark), count_failures(docs, labels, "lang"))
