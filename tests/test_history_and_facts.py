"""Fact shapes and mart publications against reference SQL, and the refresh of stale days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from ledgerloom import schemas
from ledgerloom.functions.windows import RunWindow
from ledgerloom.plans import facts, history, mart
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources.tables import Tables


@pytest.mark.parametrize("job, sql", [
    (facts.fact_status_wide, facts.FACT_STATUS_WIDE_SQL),
    (facts.facts_day_layout, facts.FACTS_DAY_LAYOUT_SQL),
    (facts.window_extract_sliced, facts.WINDOW_EXTRACT_SLICED_SQL),
    (history.mart_day_history, history.MART_DAY_HISTORY_SQL),
    (history.mart_restore_as_of, history.MART_RESTORE_AS_OF_SQL)])
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("slices", [1, 7, 24])
def test_slices_cover_a_window_once(spark, sf001, slices):
    log = Tables(spark, sf001).payment_status_log
    window = RunWindow.of("2025-03-05")
    got = facts.extract_slices(log, "transaction_dt", window, slices).drop("slice")
    assert rows_of(got.collect()) == rows_of(log.where(window.closed("transaction_dt")).collect())


def test_refresh_recomputes_stale_days_once(spark, sf0001):
    t, wh = Tables(spark, sf0001), Warehouse(spark)
    wh.seed(schemas.METRICS, t.metrics_live)
    wh.attach(schemas.PUBLICATIONS, t.mart_publications)
    inputs = t.wh_amount_status, t.wh_rate_facts, t.wh_currencies
    days = history.refresh_stale_days(wh, *inputs, dt.datetime(2030, 1, 1))
    assert days and history.refresh_stale_days(wh, *inputs, dt.datetime(2030, 1, 2)) == []
    stale = F.col("date_update").isin(days)
    computed = mart.global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, days[0], days[-1])
    want = computed.where(stale).unionByName(t.metrics_live.where(~stale))
    assert rows_of(wh.table(schemas.METRICS).collect()) == rows_of(want.collect())
