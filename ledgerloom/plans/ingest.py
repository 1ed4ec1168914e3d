"""Loading CSV extract and rate files into typed staging, with quarantine.

Both file kinds are parsed once; accepted rows and rejected lines are two
filters of the same parsed frame.  The write path appends accepted rows to
staging, rejected lines (with their first failing reason) to a reject table, and
lines read, accepted and rejected per file to a report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources import csv_lines as C


def status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_status_lines(C.lines_table(spark, tables_dir, "status_csv_lines"))


def rate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_rate_lines(C.lines_table(spark, tables_dir, "rate_csv_lines"))


def file_report(parsed: DataFrame, kind: str) -> DataFrame:
    """Per file: lines read, accepted, rejected and the first rejected line."""
    bad = F.col("reason").isNotNull()
    return (parsed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines_read"),
                 F.count_if(~bad).alias("lines_accepted"),
                 F.count_if(bad).alias("lines_rejected"),
                 F.min(F.when(bad, F.col("line_no"))).alias("first_reject_line"))
            .select("source_file", F.lit(kind).alias("kind"), "lines_read", "lines_accepted",
                    "lines_rejected", "first_reject_line"))


def reason_counts(parsed: DataFrame, kind: str) -> DataFrame:
    return (C.rejected(parsed).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("source_file").alias("files"))
            .select(F.lit(kind).alias("kind"), "reason", "lines", "files"))


def _load(warehouse: Warehouse, parsed: DataFrame, kind: str, spec: schemas.TableSpec, columns) -> DataFrame:
    """The parsed lines are written first, so that all three tables come from one parse."""
    with warehouse.temporary():
        parsed = warehouse.persist(parsed, f"parsed_{kind}_lines")
        warehouse.append(spec, C.accepted(parsed, columns))
        warehouse.append(schemas.REJECTS, C.rejected(parsed), name=f"rejected_{kind}_lines")
        warehouse.append(schemas.FILE_REPORTS, file_report(parsed, kind))
    return warehouse.table(schemas.FILE_REPORTS).where(F.col("kind") == kind)


def write_status_files(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Append accepted extract rows to staging, rejects to the reject table, and a report per file.

    Returns the reports of all extract files loaded so far.
    """
    return _load(warehouse, parsed, "status", schemas.STATUS_LINE_TABLE, C.STATUS_TYPED)


def write_rate_files(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Like :func:`write_status_files`, for rate files."""
    return _load(warehouse, parsed, "rate", schemas.RATE_LINE_TABLE, C.RATE_TYPED)


# -- query entry points -----------------------------------------------------------------------

def load_status_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extract lines into staging and the reject table; returns what staging holds."""
    wh = Warehouse(spark)
    write_status_files(wh, status_lines(spark, tables_dir))
    return wh.table(schemas.STATUS_LINE_TABLE)


def status_extract_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines that cannot be loaded, with their first failing reason."""
    return C.rejected(status_lines(spark, tables_dir))


def stage_rates_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rate lines into staging and the reject table; returns what staging holds."""
    wh = Warehouse(spark)
    write_rate_files(wh, rate_lines(spark, tables_dir))
    return wh.table(schemas.RATE_LINE_TABLE)


def rate_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate lines that cannot be loaded, with their first failing reason."""
    return C.rejected(rate_lines(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per file kind and reason."""
    return reason_counts(status_lines(spark, tables_dir), "status").unionByName(
        reason_counts(rate_lines(spark, tables_dir), "rate"))


def extract_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected per extract and rate file."""
    return file_report(status_lines(spark, tables_dir), "status").unionByName(
        file_report(rate_lines(spark, tables_dir), "rate"))
