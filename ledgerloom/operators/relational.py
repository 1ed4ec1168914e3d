"""Relational building blocks shared by the loads and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str] | tuple[str, ...]) -> Column:
    """Join condition equating ``cols`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def absent_from(df: DataFrame, target: DataFrame, cols: list[str] | tuple[str, ...],
                null_safe: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``cols`` do not occur in ``target`` (NOT EXISTS).

    With plain equality a NULL key never matches, so it survives, as in SQL's
    ``NOT EXISTS (... WHERE t.k = v.k)``.  In the ``null_safe`` columns NULL equals NULL.
    The target is read once, and shuffled once at most, whatever it repeats.
    """
    probe = target.select(*cols)
    matches = [df[c].eqNullSafe(probe[c]) if c in null_safe else df[c] == probe[c] for c in cols]
    return df.join(probe, reduce(lambda a, b: a & b, matches), "left_anti")


def with_audit(df: DataFrame, load_ts, load_src: str) -> DataFrame:
    """Stamp lineage columns: load time (a parameter, not the clock) and source."""
    from ledgerloom.functions.windows import ts_lit
    return df.withColumn("load_dt", ts_lit(load_ts)).withColumn("load_src", F.lit(load_src))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
