"""Round trips and laws: CSV export and reload, streams against batch, backfill against days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerloom.plans import ingest
from ledgerloom.sources import csv_lines as C
from ledgerloom.streaming import completed, stage


def tables(scale: str) -> str:
    from conftest import data_root
    return str(data_root() / scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_and_rejected_lines_partition_all_lines(spark, scale):
    d = tables(scale)
    for kind, parsed in (("status", ingest.status_lines(spark, d)),
                         ("rate", ingest.rate_lines(spark, d))):
        report = ingest.file_report(parsed, kind)
        bad = report.filter(F.col("lines_accepted") + F.col("lines_rejected")
                            != F.col("lines_read"))
        assert bad.count() == 0
        total = parsed.count()
        assert (C.accepted(parsed, ["line_no"]).count() + C.rejected(parsed).count()) == total


def test_rate_lines_reasons(spark):
    # made-up rate lines: one per rejection reason, plus accepted variants
    raw = ["", "430,420,2022-10-01 00:00:00.000", "a,420,2022-10-01 00:00:00,1.1",
           "430,420,2022-10-01,1.1", "430,420,2022-10-01 00:00:00,abc",
           "430,420,2022-10-01 00:00:00,100.000", '"430", 420 ,2022-10-01T00:00:00, 1.10500 \r',
           "currency_code,currency_code_with,date_update,currency_with_div"]
    lines = spark.createDataFrame([("r", i + 1, x) for i, x in enumerate(raw)],
                                  "source_file string, line_no bigint, raw_line string")
    got = {r.line_no: r.reason for r in C.parse_rate_lines(lines).collect()}
    assert got == {1: "empty", 2: "field_count", 3: "bad_integer", 4: "bad_timestamp",
                   5: "bad_rate", 6: "rate_range", 7: None, 8: "bad_integer"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_staging_equals_the_table(spark, scale):
    d = tables(scale)
    assert_same(stage.stream_stage_status(spark, d), d, stage.STREAM_STAGE_STATUS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_daily_counts_equal_batch(spark, scale):
    d = tables(scale)
    assert_same(completed.stream_completed_daily(spark, d), d,
                completed.STREAM_COMPLETED_DAILY_SQL)
