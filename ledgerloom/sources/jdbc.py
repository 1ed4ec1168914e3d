"""Extracting one run window from a relational source table over JDBC.

The window is split into disjoint time slices, one JDBC query (and one Spark
task) per slice, so the extract reads in parallel and every row lands in
exactly one slice.  Bounds are passed as zone-less timestamp literals; the
rows keep ``timestamp_ntz`` when ``preferTimestampNTZ`` is set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.windows import RunWindow


def slice_predicates(ts_col: str, window: RunWindow, slices: int, closed: bool = True
                     ) -> list[str]:
    """Disjoint ``WHERE`` predicates covering the window; the last slice keeps the end."""
    span = (window.before - window.since) / slices
    bounds = [window.since + span * i for i in range(slices)] + [window.before]
    preds = []
    for i in range(slices):
        lo, hi = bounds[i], bounds[i + 1]
        last = i == slices - 1
        upper = "<=" if (last and closed) else "<"
        preds.append(f"{ts_col} >= TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S.%f}' AND "
                     f"{ts_col} {upper} TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S.%f}'")
    return preds


def read_jdbc_window(spark: SparkSession, url: str, table: str, ts_col: str, day,
                     slices: int = 24, properties: dict | None = None,
                     closed: bool = True) -> DataFrame:
    """Rows of ``table`` whose ``ts_col`` lies in the run window of ``day``."""
    window = RunWindow.of(day if not isinstance(day, dt.datetime) else day.date())
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=slice_predicates(ts_col, window, slices, closed),
                           properties=props)
