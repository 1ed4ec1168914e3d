"""Constraint checks that the warehouse enforces before writing.

Parquet tables accept repeated keys, NULLs and over-long text, so the loads
check each batch of new rows themselves: one aggregate job counts every kind
of violation, and the load raises :class:`LoadRejected` before any write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadRejected(RuntimeError):
    """A batch breaks a declared rule; nothing was written."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{k}={v}" for k, v in violations.items() if v)
        super().__init__(f"load of {table} rejected: {detail}")


def violation_counts(df: DataFrame, *, key: tuple[str, ...] = (), not_null: tuple[str, ...] = (),
                     widths: dict[str, int] | None = None,
                     conflict_key: tuple[str, ...] = ()) -> dict[str, int]:
    """Count rule breaches of a batch in one pass (plus one aggregate per key).

    - ``repeated:<key>``: rows whose key value occurs more than once;
    - ``null:<col>``: NULLs in a required column;
    - ``width:<col>``: text longer than its byte width;
    - ``conflict``: same as repeated, for a second (natural) key.
    """
    return _counts(df, key=key, not_null=not_null, widths=widths, conflict_key=conflict_key)[1]


def _counts(df: DataFrame, *, key=(), not_null=(), widths=None, conflict_key=()
            ) -> tuple[int, dict[str, int]]:
    """Row count and violation counts; the row count rides on the same aggregate."""
    widths = widths or {}
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in not_null]
    exprs += [F.count_if(F.octet_length(F.col(c)) > w).alias(f"width:{c}")
              for c, w in widths.items()]
    row = df.agg(*exprs).first().asDict()
    rows = int(row.pop("rows") or 0)
    out = {k: int(v or 0) for k, v in row.items()}
    for label, cols in (("repeated", key), ("conflict", conflict_key)):
        if cols:
            out[f"{label}:{','.join(cols)}"] = repeated_rows(df, cols) if rows > 1 else 0
    return rows, out


def repeated_rows(df: DataFrame, cols: tuple[str, ...] | list[str]) -> int:
    """Rows whose value of ``cols`` (NULL equal to NULL) is held by another row."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    row = counted.filter(F.col("n") > 1).agg(F.sum("n").alias("rows")).first()
    return int(row["rows"] or 0)


def enforce(table: str, df: DataFrame, **rules) -> DataFrame:
    """Raise :class:`LoadRejected` when ``df`` breaks any rule; else return it."""
    enforce_counted(table, df, **rules)
    return df


def enforce_counted(table: str, df: DataFrame, **rules) -> int:
    """Like :func:`enforce`, returning the number of rows that passed."""
    rows, counts = _counts(df, **rules)
    if any(counts.values()):
        raise LoadRejected(table, counts)
    return rows
