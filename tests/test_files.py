"""Reading, archiving and loading real files.  All rows and lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from ledgerloom import schemas
from ledgerloom.plans.mart import global_metrics
from ledgerloom.plans.rebuild import rebuild_warehouse
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources import csv_lines as C
from ledgerloom.sources.text_files import read_lines

LINES = "source_file string, line_no bigint, raw_line string"


def fields_of(spark, line: str, trimmed: bool = False) -> list[str]:
    return C.tokenize(spark.createDataFrame([("f", 1, line)], LINES), trimmed).first().fields


def test_quotes_are_removed_once_and_stray_ones_stay(spark):
    assert fields_of(spark, '"a,b","say ""hi""",,"",c"d,e') == ["a,b", 'say "hi"', "", "", 'c"d', "e"]
    assert fields_of(spark, '"""430""", "1,5" ', trimmed=True) == ['"430"', "1,5"]
    assert fields_of(spark, '"never closed,b') == ['"never closed', "b"]


@pytest.mark.parametrize("line", ['"' * 1_000_000, '"' * 1_000_001 + ",b", ',"' * 500_000, '"",' * 500_000])
def test_a_line_with_a_million_quotes_gets_a_reason(spark, line):
    parsed = C.parse_status_lines(spark.createDataFrame([("f", 1, line)], LINES))
    assert parsed.first().reason == "field_count"


@pytest.mark.parametrize("range_bytes", ["1m", "700"])
def test_lines_are_numbered_alike_in_any_number_of_ranges(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    texts = {"a b.csv": [rng.choice(["", "x\r", "é,1", "y" * rng.randint(1, 90)]) for _ in range(400)], "007": ["one", "", "no end"]}
    for name, lines in texts.items():
        (tmp_path / f"file={name}").mkdir()
        (tmp_path / f"file={name}" / "part.txt").write_bytes("\n".join(lines).encode() + (b"\n" if name != "007" else b""))
    want, settings = [], {"spark.sql.files.maxPartitionBytes": range_bytes, "spark.sql.files.openCostInBytes": "0"}
    for name, lines in texts.items():
        offset = 0
        for number, line in enumerate(lines, 1):
            want.append((name, number, offset, line))
            offset += len(line.encode()) + 1
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        wh = Warehouse(spark)
        with wh.temporary():
            assert sorted(tuple(r) for r in read_lines(wh, str(tmp_path), named_by="file").collect()) == sorted(want)
            one = read_lines(wh, str(tmp_path / "file=007")).collect()
            assert {r.source_file.rsplit("/", 1)[1] for r in one} == {"part.txt"} and len(one) == 3
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def odd_log(spark, count: int, with_nulls: bool):
    rng = random.Random(count)
    pieces = ["", " ", ",", '"', '""', "\\", "\n", "\r", "\r\n", "\t", "é", " ", "🙂", "x", "NULL", "\\N", "#", "'"]

    def text() -> str:
        return "".join(rng.choices(pieces, k=rng.randint(0, 4)))

    def maybe(value):
        return None if with_nulls and rng.random() < 0.15 else value

    start = dt.datetime(2025, 3, 10)
    rows = [(text(), *(maybe(rng.choice([0, -1, 2**63 - 1])) for _ in range(3)), *(maybe(text()) for _ in range(3)), maybe(-5),
             maybe(start + dt.timedelta(hours=rng.randint(0, 23), microseconds=rng.choice([0, 1, 120_000])))) for _ in range(count)]
    return spark.createDataFrame(rows + rows[:3], schemas.STATUS_LOG.schema)


STATUS = ["op1,1,2,420,north,queued,card,500,2025-03-01T10:00:00", "op1,1,2,420,north,done,card,500,2025-03-01T11:00:00",
          "op2,1,3,430,south,queued,card,700,2025-03-02 09:00:00", "op2,1,3,430,south,done,card,700,2025-03-02 10:00:00",
          "op3,3,1,430,south,queued,cash,900,2025-03-04T00:00:00", "op3,3,1,430,south,done,cash,900,2025-03-04T12:00:00.5",
          "operation_id,account_number_from", "", "op1,1,2,420,north,done,card,500,2025-03-01T11:00:00"]
RATES = ["430,420,2025-03-01 00:00:00.000,1.500", "430,420,2025-03-02 00:00:00.000,2.000", "430,420,2025-03-04 00:00:00.000,1.100",
         "430,420,2025-03-04 00:00:00.000,1.200", "430,420,2025-03-05,1"]


def lines_frame(spark, lines: list[str], seed: int):
    rows = [(f"file-{i % 2}", i, line) for i, line in enumerate(lines)]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, LINES)


def test_rebuild_from_no_lines(spark):
    wh = Warehouse(spark)
    empty = spark.createDataFrame([], LINES)
    assert rebuild_warehouse(wh, empty, empty).count() == 0 and wh.table(schemas.METRICS).count() == 0
