"""Text files of any size as numbered lines.

Spark reads a large file in many byte ranges at once, and a range does not know how many
lines come before it.  So every line is first numbered within its range.  The lines and
bytes of each range, added up over the ranges before it, then give its place in the file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sinks.catalog import Warehouse

RANGE = ["source_file", "path", "range_start"]
NUMBERED = "source_file string, path string, range_start long, line long, offset long, size long, raw_line string"


def _number_in_range(batches):
    """Adds each line's place and first byte within its range; a range arrives in order."""
    last, lines, length = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch["raw_line"]).to_numpy().astype(np.int64) + 1
        fresh = np.zeros(len(size), bool)
        for name in RANGE:
            column = batch[name]
            fresh[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = tuple(batch[name][0].as_py() for name in RANGE)
        if first != last:
            lines, length = 0, 0
        starts = np.append(0, np.flatnonzero(fresh))
        run = np.cumsum(fresh)
        before = np.cumsum(size) - size
        line = np.arange(len(size)) - starts[run] + np.where(run == 0, lines, 0)
        offset = before - before[starts[run]] + np.where(run == 0, length, 0)
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in RANGE), pa.array(line), pa.array(offset), pa.array(size), batch["raw_line"]],
            [*RANGE, "line", "offset", "size", "raw_line"])
        last = tuple(batch[name][-1].as_py() for name in RANGE)
        lines, length = line[-1] + 1, offset[-1] + size[-1]


def read_lines(warehouse: Warehouse, folder: str, named_by: str | None = None) -> DataFrame:
    """Return (source_file, line_no, byte_offset, raw_line) of all text files under ``folder``.

    Only a line feed ends a line; carriage returns stay in the text.  ``line_no`` counts from
    1, ``byte_offset`` from 0.  ``source_file`` is the file's URI.  With ``named_by`` it is what
    stands in the name of the file's folder, as in ``named_by=<source_file>/part-0.txt``;
    several files in such a folder count as one, in the order of their names.

    The lines are written once to the warehouse's work folder, so that a lost executor
    cannot change their numbers; inside ``warehouse.temporary()`` they go when the block ends.
    """
    reader = warehouse.spark.read.option("lineSep", "\n")
    if named_by:
        reader = reader.schema(f"value string, `{named_by}` string")
    files = reader.text(folder).select(
        F.col(named_by or "_metadata.file_path").alias("source_file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range_start"), F.col("value").alias("raw_line"))
    numbered = warehouse.persist(files.mapInArrow(_number_in_range, NUMBERED), "numbered_lines")
    earlier = Window.partitionBy("source_file").orderBy("path", "range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = numbered.groupBy(*RANGE).agg(F.count(F.lit(1)).alias("lines"), F.sum("size").alias("length"))
    before = ranges.select(*RANGE, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("lines", "length")])
    return numbered.join(before, RANGE).select(
        "source_file", (F.col("lines") + F.col("line") + 1).alias("line_no"),
        (F.col("length") + F.col("offset")).alias("byte_offset"), "raw_line")
