"""Colliding keys, restored versions, and stream batches that must wait.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from ledgerloom import schemas
from ledgerloom.plans import history
from ledgerloom.plans import warehouse as W
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming.warehouse import HELD_ROWS, process_batch

DAY = dt.datetime(2025, 3, 1)
AUDIT = (DAY, "test")


def status(spark, *rows):
    """(operation, sender, day, status, type) rows in currency 430."""
    return spark.createDataFrame(
        [(op, sender, 2, 430, "north", state, kind, 100, DAY + dt.timedelta(days=day - 1, hours=len(state)))
         for op, sender, day, state, kind in rows], schemas.STATUS_LOG.schema)


def rates(spark, *rows):
    return spark.createDataFrame([(DAY + dt.timedelta(days=day - 1), 430, 420, rate) for day, rate in rows],
                                 "date_update timestamp_ntz, currency_code bigint, currency_code_with bigint, "
                                 "currency_with_div string").withColumn("currency_with_div", F.expr("cast(currency_with_div AS decimal(5,3))"))


def empty_warehouse(spark) -> Warehouse:
    wh = Warehouse(spark)
    for spec in (*schemas.WAREHOUSE_TABLES, schemas.METRICS):
        wh.ensure(spec)
    return wh


def test_a_load_source_has_a_width():
    with pytest.raises(ValueError):
        W.Audit(load_src="é" * 11)


def test_a_refreshed_day_can_be_restored(spark, sf0001):
    t, wh = Tables(spark, sf0001), Warehouse(spark)
    wh.seed(schemas.METRICS, t.metrics_live)
    wh.attach(schemas.PUBLICATIONS, t.mart_publications)
    wh.attach(schemas.MART_VERSIONS, t.mart_version_rows)
    days = history.refresh_stale_days(wh, t.wh_amount_status, t.wh_rate_facts, t.wh_currencies, dt.datetime(2030, 1, 1))
    refreshed = rows_of(wh.table(schemas.METRICS).collect())
    assert days
    history.restore_as_of(wh, days[0], days[-1], dt.datetime(2029, 1, 1), dt.datetime(2030, 1, 2))
    assert rows_of(wh.table(schemas.METRICS).collect()) != refreshed
    history.restore_as_of(wh, days[0], days[-1], dt.datetime(2030, 1, 1, 12), dt.datetime(2030, 1, 3))
    on_days = F.col("date_update").isin(days)
    assert rows_of(wh.table(schemas.METRICS).where(on_days).collect()) == (
        rows_of(r for r in refreshed.elements() if r[0] in days))


def test_stream_holds_only_what_must_wait_and_loads_it_later(spark):
    wh = empty_warehouse(spark)
    good = rates(spark, (1, "1.5"), (2, "1.5"), (4, "1.5"))
    log = status(spark, ("a", 5, 1, "queued", "card"), ("a", 5, 1, "done", "card"),
                 ("b", 6, 2, "queued", "t" * 40), ("b", 6, 2, "done", "t" * 40),       # a type that is too wide
                 ("c", 7, 4, "queued", "card"), ("c", 7, 4, "done", "card"))
    missing = good.unionByName(rates(spark, (4, None)))
    assert process_batch(wh, missing, log) == {
        "2025-03-01": "published", "2025-03-02": "held back: wh_trans_types", "2025-03-04": "held back: wh_rate_facts"}
    assert {r.date_update.day for r in wh.table(schemas.METRICS).collect()} == {1}
    assert {r.operation_id for r in wh.table(HELD_ROWS).collect()} == {"b", "c"}
    # the rate arrives; a second version of a loaded start is no conflict
    again = status(spark, ("a", 5, 3, "queued", "card"))
    assert process_batch(wh, good, again) == {
        "2025-03-02": "held back: wh_trans_types", "2025-03-03": "published", "2025-03-04": "published"}
    assert {r.date_update.day: r.amount_total for r in wh.table(schemas.METRICS).collect()} == {1: 300, 4: 150}
    assert {r.operation_id for r in wh.table(HELD_ROWS).collect()} == {"b"}
    assert process_batch(wh, good, log.limit(0)) == {"2025-03-02": "held back: wh_trans_types"}


def test_working_tables_are_stored_compactly(spark):
    wh = Warehouse(spark)
    with wh.temporary():
        files = wh.persist(spark.range(3), "rows").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)
