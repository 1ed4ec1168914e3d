"""Rebuild the warehouse and the mart from nothing but extract and rate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans.ingest import write_rate_files, write_status_files
from ledgerloom.plans.mart import global_metrics
from ledgerloom.plans.range_load import load_warehouse_range
from ledgerloom.plans.warehouse import Audit
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.sources import csv_lines as C

OUTCOMES = schemas.TableSpec("load_outcomes", (
    ("run_date", schemas.DATE), ("table_name", schemas.TEXT), ("outcome", schemas.TEXT), ("rows_added", schemas.BIGINT)))


def rebuild_warehouse(warehouse: Warehouse, status_lines: DataFrame, rate_lines: DataFrame,
                      audit: Audit = Audit()) -> DataFrame:
    """Stage the lines of all files, load every staged day in order, and publish the mart.

    ``warehouse`` must be empty.  The lines have source_file, line_no and raw_line; their
    order does not matter.  The days run from the first to the last staged transaction, in
    one pass with the result of loading them one by one.  Days with a failed or skipped load
    are not published.  Returns the outcome of each load of each day, kept as a table too.
    """
    write_status_files(warehouse, C.parse_status_lines(status_lines))
    write_rate_files(warehouse, C.parse_rate_lines(rate_lines))
    staged = warehouse.table(schemas.STATUS_LINE_TABLE).select(*schemas.STATUS_FIELDS)
    rates = warehouse.table(schemas.RATE_LINE_TABLE).select(*schemas.EXCHANGE_RATES.names)
    first, last = staged.agg(F.to_date(F.min("transaction_dt")), F.to_date(F.max("transaction_dt"))).first()
    for spec in (*schemas.WAREHOUSE_TABLES, schemas.METRICS, OUTCOMES):
        warehouse.ensure(spec)
    if first is not None:
        warehouse.append(OUTCOMES, load_warehouse_range(warehouse, staged, rates, first, last, audit))
        sound = (warehouse.table(OUTCOMES).groupBy("run_date")
                 .agg(F.bool_and(F.col("outcome") == "loaded").alias("loaded")).where("loaded"))
        days = sorted(r.run_date for r in sound.collect())      # calendar days, never rows
        if days:
            facts, currencies, rate_facts = (warehouse.table(s) for s in (
                schemas.AMOUNT_STATUS, schemas.CURRENCIES, schemas.RATE_FACTS))
            publish_days(warehouse, schemas.METRICS, global_metrics(facts, currencies, rate_facts, first, last), days)
    return warehouse.table(OUTCOMES)
