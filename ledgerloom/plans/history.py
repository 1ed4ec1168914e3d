"""The mart's publications: their history, rollback to a moment, and refresh of stale days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.windows import as_timestamp, date_lit, is_midnight, ts_lit
from ledgerloom.plans.mart import global_metrics
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sinks.publish import publish_days
from ledgerloom.sources.tables import Tables

DEFAULT_RESTORE_FIRST = dt.date(2025, 2, 1)
DEFAULT_RESTORE_LAST = dt.date(2025, 2, 28)
DEFAULT_RESTORE_AT = dt.datetime(2025, 3, 1)
BASE_CURRENCY = 420
MEASURES = schemas.METRICS.names[1:]


def _mart_rows(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The mart rows of each ``key`` as one sorted array: one element per currency."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*MEASURES))).alias(name))


def day_history(publications: DataFrame, version_rows: DataFrame, live: DataFrame) -> DataFrame:
    """Every publication of every mart day with its version number and what its folder holds."""
    by_time = Window.partitionBy("date_update").orderBy("published_at", "publication_id")
    versions = (publications.withColumn("version", F.row_number().over(by_time).cast("bigint"))
                .withColumn("replaced_at", F.lead("published_at").over(by_time))
                .withColumn("is_last", F.lead("publication_id").over(by_time).isNull())
                .withColumn("before", F.lag("folder").over(by_time))
                .withColumn("first_use", F.min("version").over(Window.partitionBy("date_update", "folder"))))
    totals = version_rows.groupBy("folder").agg(F.count(F.lit(1)).alias("currencies"),
                                                F.sum("amount_total").alias("amount_total"))
    none = F.array().cast(_mart_rows(live, "date_update", "rows").schema["rows"].dataType)
    matches = F.coalesce("kept_rows", none).eqNullSafe(F.coalesce("live_rows", none))
    return (versions.join(totals, "folder", "left")
            .join(_mart_rows(version_rows, "folder", "kept_rows"), "folder", "left")
            .join(_mart_rows(live, "date_update", "live_rows"), "date_update", "left")
            .select("publication_id", "date_update", "version", "folder", "published_at", "replaced_at",
                    ((F.col("first_use") < F.col("version")) & ~F.col("before").eqNullSafe(F.col("folder")))
                    .alias("is_rollback"),
                    F.coalesce("currencies", F.lit(0).cast("bigint")).alias("currencies"),
                    F.coalesce("amount_total", F.lit(0)).cast("decimal(26,2)").alias("amount_total"),
                    F.when(F.col("is_last"), matches).alias("matches_live")))


def _log(wh: Warehouse, days: DataFrame, at: dt.datetime) -> None:
    """Append one publication per row of ``days`` (date_update, folder) to the log."""
    last = wh.table(schemas.PUBLICATIONS).agg(F.coalesce(F.max("publication_id"), F.lit(0))).first()[0]
    order = Window.orderBy("date_update")       # one row per day
    wh.append(schemas.PUBLICATIONS, wh.persist(days.select(
        (F.row_number().over(order) + F.lit(last)).alias("publication_id"), "date_update", "folder",
        ts_lit(at).alias("published_at")), "publications"))


def restore_as_of(wh: Warehouse, first, last, moment, at: dt.datetime) -> list[dt.date]:
    """Put each day of the range back to the version that was live at ``moment``; returns these days.

    The replaced versions stay in their folders, and each restored day is logged as
    published at ``at``.
    """
    log = wh.table(schemas.PUBLICATIONS)
    chosen = wh.persist(
        log.where(F.col("date_update").between(date_lit(first), date_lit(last)) & (F.col("published_at") <= ts_lit(moment)))
        .groupBy("date_update").agg(F.max_by("folder", F.struct("published_at", "publication_id")).alias("folder")),
        "restored_versions")
    days = [r.date_update for r in chosen.select("date_update").collect()]      # days of the range at most
    publish_days(wh, schemas.METRICS, chosen.join(wh.table(schemas.MART_VERSIONS), "folder").select(*schemas.METRICS.names), days)
    _log(wh, chosen, at)
    return days


def stale_days(publications: DataFrame, facts: DataFrame, rate_facts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Days with completed facts or rates that were loaded after their last publication."""
    base = currencies.where(F.col("currency_code") == BASE_CURRENCY).select(F.col("currency_id").alias("currency_id_with"))
    stamped = F.to_date("update_dt")
    covered = F.when(is_midnight("update_dt"), F.array(F.date_sub(stamped, 1), stamped)).otherwise(F.array(stamped))
    loads = (facts.where("transaction_status = 'done'").select(F.to_date("transaction_dt").alias("date_update"), "load_dt")
             .unionByName(rate_facts.join(base, "currency_id_with", "left_semi")
                          .select(F.explode(covered).alias("date_update"), "load_dt")))
    return (loads.groupBy("date_update").agg(F.max("load_dt").alias("loaded"))
            .join(publications.groupBy("date_update").agg(F.max("published_at").alias("published")), "date_update", "left")
            .where("date_update IS NOT NULL AND (published IS NULL OR loaded > published)").select("date_update"))


def refresh_stale_days(wh: Warehouse, facts: DataFrame, rate_facts: DataFrame, currencies: DataFrame,
                       at: dt.datetime) -> list[dt.date]:
    """Recompute the stale days in one pass and publish each; returns these days.

    What was published is kept as a version of its own, so that it can be restored later.
    """
    stale = wh.persist(stale_days(wh.table(schemas.PUBLICATIONS), facts, rate_facts, currencies), "stale_days")
    days = sorted(r.date_update for r in stale.collect())       # calendar days, never rows
    if days:
        rows = global_metrics(facts, currencies, rate_facts, days[0], days[-1])
        publish_days(wh, schemas.METRICS, rows, days)
        versions = stale.withColumn("folder", F.concat_ws("/", "date_update", F.lit(f"refresh-{at.isoformat()}")))
        wh.append(schemas.MART_VERSIONS, wh.table(schemas.METRICS).join(versions, "date_update"))
        _log(wh, versions, at)
    return days


def _published(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, Tables]:
    t, wh = Tables(spark, tables_dir), Warehouse(spark)
    wh.seed(schemas.METRICS, t.metrics_live)
    wh.attach(schemas.PUBLICATIONS, t.mart_publications)
    wh.attach(schemas.MART_VERSIONS, t.mart_version_rows)
    return wh, t


def mart_day_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each mart day, with rollbacks marked."""
    t = Tables(spark, tables_dir)
    return day_history(t.mart_publications, t.mart_version_rows, t.metrics_live)


def mart_restore_as_of(spark: SparkSession, tables_dir: str, first=DEFAULT_RESTORE_FIRST, last=DEFAULT_RESTORE_LAST,
                       moment=DEFAULT_RESTORE_AT) -> DataFrame:
    """The whole live mart after rolling a range of days back to a moment."""
    wh, _ = _published(spark, tables_dir)
    restore_as_of(wh, first, last, as_timestamp(moment), dt.datetime.now(dt.UTC).replace(tzinfo=None))
    return wh.table(schemas.METRICS)


def mart_refresh_stale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live mart after republishing the days whose facts or rates are newer."""
    wh, t = _published(spark, tables_dir)
    refresh_stale_days(wh, t.wh_amount_status, t.wh_rate_facts, t.wh_currencies, dt.datetime.now(dt.UTC).replace(tzinfo=None))
    return wh.table(schemas.METRICS)


# -- reference SQL (DuckDB) for the default parameters, used to test the jobs ------------------

MART_DAY_HISTORY_SQL = """
WITH v AS (
  SELECT *, row_number() OVER d AS version, lead(published_at) OVER d AS replaced_at,
         lag(folder) OVER d AS before
  FROM mart_publications WINDOW d AS (PARTITION BY date_update ORDER BY published_at, publication_id))
SELECT publication_id, date_update, version, folder, published_at, replaced_at,
       coalesce(before <> folder, false) AND EXISTS (
         SELECT 1 FROM v e WHERE e.date_update = v.date_update AND e.folder = v.folder
         AND e.version < v.version - 1) AS is_rollback,
       (SELECT count(*) FROM mart_version_rows r WHERE r.folder = v.folder) AS currencies,
       coalesce((SELECT sum(amount_total) FROM mart_version_rows r WHERE r.folder = v.folder), 0) AS amount_total,
       CASE WHEN version = (SELECT max(version) FROM v m WHERE m.date_update = v.date_update) THEN
         (SELECT count(*) FROM mart_version_rows r WHERE r.folder = v.folder) =
         (SELECT count(*) FROM metrics_live l WHERE l.date_update = v.date_update)
         AND NOT EXISTS (
           SELECT 1 FROM mart_version_rows r WHERE r.folder = v.folder AND NOT EXISTS (
             SELECT 1 FROM metrics_live l WHERE l.date_update = v.date_update
             AND l.currency_from = r.currency_from AND l.amount_total = r.amount_total
             AND l.cnt_transactions = r.cnt_transactions
             AND l.avg_transactions_per_account = r.avg_transactions_per_account
             AND l.cnt_accounts_make_transactions = r.cnt_accounts_make_transactions)) END AS matches_live
FROM v
"""

MART_RESTORE_AS_OF_SQL = """
WITH chosen AS (
  SELECT date_update, arg_max(folder, (published_at, publication_id)) AS folder FROM mart_publications
  WHERE date_update BETWEEN DATE '2025-02-01' AND DATE '2025-02-28' AND published_at <= TIMESTAMP '2025-03-01'
  GROUP BY date_update)
SELECT date_update, r.* EXCLUDE (folder) FROM chosen JOIN mart_version_rows r USING (folder)
UNION ALL
SELECT * FROM metrics_live WHERE date_update NOT IN (SELECT date_update FROM chosen)
"""
