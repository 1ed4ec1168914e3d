"""Publishing laws of the live mart and the CSV load write path."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from ledgerloom import schemas
from ledgerloom.operators.checks import LoadRejected
from ledgerloom.plans import ingest, publish
from ledgerloom.plans.mart import global_metrics
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.sources.tables import Tables

DAY = dt.date(2025, 3, 5)


def tables(scale: str = "sf0.01") -> str:
    from conftest import data_root
    return str(data_root() / scale)


@pytest.fixture()
def live(spark):
    t = Tables(spark, tables())
    wh = Warehouse(spark)
    wh.seed(schemas.METRICS, t.metrics_live)
    return wh, t


def test_publishing_a_day_twice_gives_the_same_mart(spark, live):
    wh, t = live
    publish.refresh_mart(wh, t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, DAY)
    once = rows_of(wh.table(schemas.METRICS).collect())
    publish.refresh_mart(wh, t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, DAY)
    assert rows_of(wh.table(schemas.METRICS).collect()) == once


def test_publishing_leaves_other_days_untouched(spark, live):
    wh, t = live
    before = t.metrics_live.filter(F.col("date_update") != F.lit(DAY))
    publish.refresh_mart(wh, t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, DAY)
    after = wh.table(schemas.METRICS)
    assert rows_of(after.filter(F.col("date_update") != F.lit(DAY)).collect()) == rows_of(
        before.collect())
    computed = global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, DAY)
    assert rows_of(after.filter(F.col("date_update") == F.lit(DAY)).collect()) == rows_of(
        computed.collect())


def test_failed_publish_keeps_the_old_rows(spark, live):
    wh, t = live
    old = rows_of(wh.table(schemas.METRICS).collect())
    broken = global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, DAY)
    doubled = broken.unionByName(broken)          # repeats every key of the day
    with pytest.raises(LoadRejected):
        publish_days(wh, schemas.METRICS, doubled, [DAY])
    assert rows_of(wh.table(schemas.METRICS).collect()) == old


def test_a_day_without_facts_publishes_no_rows(spark, live):
    wh, t = live
    empty_day = dt.date(2025, 2, 3)
    no_facts = t.wh_amount_status.filter(F.lit(False))
    publish.refresh_mart(wh, no_facts, t.wh_currencies, t.wh_rate_facts, empty_day)
    assert wh.table(schemas.METRICS).filter(F.col("date_update") == F.lit(empty_day)).count() == 0


def test_status_files_write_staging_rejects_and_a_reconciling_report(spark):
    wh = Warehouse(spark)
    parsed = ingest.status_lines(spark, tables())
    report = ingest.write_status_files(wh, parsed).collect()
    accepted = sum(r.lines_accepted for r in report)
    rejected = sum(r.lines_rejected for r in report)
    assert wh.table(schemas.STATUS_LINE_TABLE).count() == accepted
    assert wh.spark.table(wh.qualified("rejected_status_lines")).count() == rejected
    assert accepted + rejected == parsed.count()
