"""Two daily runs of a tiny hand-made warehouse, checked against hand-computed results.

The rows are made up for this test: operations A..I cover a repeated row,
rate fan-out, a negative amount, half-up rounding, a currency without a rate,
an invalid account, an operation that was never queued, a row at midnight and
an operation that never completes.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans.mart import global_metrics
from ledgerloom.sources import csv_lines as C

STATUS_LINES = """A,1,2,420,usa,queued,card,1000,2022-10-01T09:00:00
A,1,2,420,usa,done,card,1000,2022-10-01T09:05:00
A,1,2,420,usa,done,card,1000,2022-10-01T09:05:00
B,1,3,430,italy,queued,card,200,2022-10-01T10:00:00
B,1,3,430,italy,done,card,200,2022-10-01T10:05:00
C,1,2,430,italy,queued,wire,-50,2022-10-01T11:00:00
C,1,2,430,italy,done,wire,-50,2022-10-01T11:05:00
D,2,3,430,italy,queued,wire,101,2022-10-01T12:00:00
D,2,3,430,italy,done,wire,101,2022-10-01T12:05:00
E,3,1,450,canada,queued,card,700,2022-10-01T13:00:00
E,3,1,450,canada,done,card,700,2022-10-01T13:05:00
F,-1,4,420,usa,queued,card,999,2022-10-01T14:00:00
F,-1,4,420,usa,done,card,999,2022-10-01T14:05:00
G,2,1,420,usa,done,card,500,2022-10-01T15:00:00
H,2,1,420,usa,queued,wire,300,2022-10-01T23:50:00
H,2,1,420,usa,done,wire,300,2022-10-02T00:00:00
I,3,2,420,usa,queued,card,80,2022-10-01T16:00:00
I,3,2,420,usa,blocked,card,80,2022-10-01T16:05:00"""

RATE_LINES = """430,420,2022-10-01 00:00:00,1.105
430,420,2022-10-02 00:00:00,1.200
420,430,2022-10-01 00:00:00,0.905
460,420,2022-10-02 00:00:00,2.000"""

DAY1, DAY2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)


def lines_frame(spark, text: str, name: str):
    rows = [(name, i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, raw_line string")


@pytest.fixture(scope="module")
def inputs(spark):
    status = C.parse_status_lines(lines_frame(spark, STATUS_LINES, "tx.csv"))
    rates = C.parse_rate_lines(lines_frame(spark, RATE_LINES, "rates.csv"))
    assert status.filter(F.col("reason").isNotNull()).count() == 0
    staging = status.select(*schemas.STATUS_FIELDS)
    exchange = rates.select(*schemas.EXCHANGE_RATES.names)
    return staging, exchange


def test_ratio_rounds_half_up(spark):
    from ledgerloom.functions.numeric import ratio_half_up
    row = spark.range(1).select(ratio_half_up(F.lit(201), F.lit(200)).alias("r"),
                                ratio_half_up(F.lit(1), F.lit(8)).alias("s")).first()
    assert row.r == Decimal("1.01") and row.s == Decimal("0.13")
