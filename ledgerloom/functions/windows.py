"""Run windows: the time span one daily run reads.

A daily run for day ``D`` reads ``[D 00:00:00, D+1 00:00:00]``, closed at both
ends, so a row stamped exactly at midnight belongs to two runs.  The
``half_open`` variant ``[D, D+1)`` gives each row one day.  Bounds are
zone-less timestamp literals, so the predicates push into Parquet scans as
plain range filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def days_between(first, last) -> list[dt.date]:
    """Inclusive list of days; a range of run dates is small by nature."""
    start, end = as_date(first), as_date(last)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


@dataclass(frozen=True)
class RunWindow:
    """The time span of the daily run for ``day``.

    A run may also span several days (``last``), as when a micro-batch of a
    stream is loaded as one run: ``[day 00:00, last+1 00:00]``.
    """

    day: dt.date
    last: dt.date | None = None

    @classmethod
    def of(cls, day, last=None) -> "RunWindow":
        return cls(as_date(day), None if last is None else as_date(last))

    @property
    def since(self) -> dt.datetime:
        return as_timestamp(self.day)

    @property
    def before(self) -> dt.datetime:
        return as_timestamp(self.last or self.day) + dt.timedelta(days=1)

    def closed(self, ts: str | Column) -> Column:
        """``since <= ts <= before``: both midnights included."""
        c = F.col(ts) if isinstance(ts, str) else ts
        return (c >= ts_lit(self.since)) & (c <= ts_lit(self.before))

    def half_open(self, ts: str | Column) -> Column:
        """``since <= ts < before``: each row in exactly one day."""
        c = F.col(ts) if isinstance(ts, str) else ts
        return (c >= ts_lit(self.since)) & (c < ts_lit(self.before))

    def at_since(self, ts: str | Column) -> Column:
        """Stamped exactly at the opening midnight of the run (of any day it spans)."""
        c = F.col(ts) if isinstance(ts, str) else ts
        if self.last is None or self.last == self.day:
            return c == ts_lit(self.since)
        return is_midnight(c) & (c >= ts_lit(self.since)) & (c < ts_lit(self.before))


def range_closed(ts: str | Column, first, last) -> Column:
    """Rows covered by any run from ``first`` to ``last`` (closed windows)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = as_timestamp(as_date(first))
    hi = as_timestamp(as_date(last)) + dt.timedelta(days=1)
    return (c >= ts_lit(lo)) & (c <= ts_lit(hi))


def is_midnight(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c == F.date_trunc("day", c).cast("timestamp_ntz")


def run_dates(ts: str | Column, first, last) -> Column:
    """Array of the run dates in ``[first, last]`` whose closed window covers ``ts``.

    A row's own day always covers it; a row stamped exactly at midnight is also
    covered by the run of the day before.  Exploding this array tags each row
    with every run that reads it, without looping over days.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    own = F.to_date(c)
    prev = F.date_sub(own, 1)
    lo, hi = date_lit(first), date_lit(last)
    candidates = F.when(is_midnight(c), F.array(prev, own)).otherwise(F.array(own))
    return F.filter(candidates, lambda d: (d >= lo) & (d <= hi))
