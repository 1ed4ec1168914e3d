"""Data-quality audits of the status log, staging keys, warehouse and mart.

Each audit returns its findings as rows, so it can be scheduled, stored and
compared like any other report.  Every audit is a filter plus a grouped
aggregate; violators are filtered before they are grouped wherever the rule
allows, so the aggregates only see the few offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.text import fold_variant
from ledgerloom.functions.windows import RunWindow, is_midnight
from ledgerloom.operators.relational import union_all
from ledgerloom.plans.warehouse import DEFAULT_DAY
from ledgerloom.sources.tables import Tables

# Widths (UTF-8 bytes) of the warehouse columns the status text ends up in.
WAREHOUSE_WIDTHS = {"operation_id": 60, "country": 30, "transaction_type": 30, "status": 30}
NULL_CHECKED_TEXT = ("country", "transaction_type", "status")
VARIANT_COLUMNS = ("country", "status", "transaction_type")


def any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def missing_fields(cols=schemas.STATUS_FIELDS) -> F.Column:
    """Names of the NULL columns, in column order, joined by commas."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def width_violations(status_log: DataFrame) -> DataFrame:
    """Distinct text values wider than their warehouse column, and NULL counts."""
    cells = status_log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in WAREHOUSE_WIDTHS])).alias("cell")).select("cell.*")
    limit = F.lit(None).cast("int")
    for c, w in WAREHOUSE_WIDTHS.items():
        limit = F.when(F.col("column_name") == c, F.lit(w)).otherwise(limit)
    bad = cells.filter((F.octet_length("value") > limit)
                       | (F.col("value").isNull()
                          & F.col("column_name").isin(*NULL_CHECKED_TEXT)))
    return (bad.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("column_name", "value", F.octet_length("value").cast("int").alias("bytes"),
                    "row_count"))


def value_variants(status_log: DataFrame) -> DataFrame:
    """Raw values that share a normal form (case, outer spaces, accents) with another."""
    cells = status_log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in VARIANT_COLUMNS])).alias("cell")).select("cell.*")
    counted = (cells.filter(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    # the Python normaliser runs on distinct values only
    normal = counted.withColumn("normal_form", fold_variant(F.col("value")))
    w = Window.partitionBy("column_name", "normal_form")
    return (normal.withColumn("variants", F.count(F.lit(1)).over(w))
            .filter(F.col("variants") >= 2)
            .select("column_name", "normal_form", "value", "rows"))


def day_profile(status_log: DataFrame) -> DataFrame:
    """Per calendar day: volumes, repeats, invalid accounts, midnight rows, refunds, NULLs."""
    cols = schemas.STATUS_FIELDS
    bad_account = (F.col("account_number_from").isNull() | F.col("account_number_to").isNull()
                   | (F.col("account_number_from") <= 0) | (F.col("account_number_to") <= 0))
    return (status_log.groupBy(F.to_date("transaction_dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*cols)).alias("distinct_rows"),
                 F.count_distinct("operation_id").alias("operations"),
                 F.count_if(bad_account).alias("bad_account_rows"),
                 F.count_if(is_midnight("transaction_dt")).alias("midnight_rows"),
                 F.count_if(F.col("amount") < 0).alias("negative_rows"),
                 F.count_if(any_null(cols)).alias("null_rows"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_sum")))


def single_row(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row aggregates with distinct columns into one row, without a join."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def key_audit(df: DataFrame, table_name: str, key) -> DataFrame:
    """Rows, repeated key values, surplus rows and exact repeats of one table.

    Three stacked aggregates: per distinct whole row, per key, then overall.
    Each combines map-side, and NULL key parts group together.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    by_key = whole.groupBy(*key).agg(F.sum("n").alias("n"),
                                     F.count(F.lit(1)).alias("whole_rows"))
    stats = by_key.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"),
                       F.count_if(F.col("n") >= 2).alias("repeated_keys"),
                       F.sum("whole_rows").alias("distinct_rows"))
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        F.coalesce(F.col("rows") - F.col("keys"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint")
        .alias("exact_repeats"))


def staging_keys(status_log: DataFrame, rates: DataFrame) -> DataFrame:
    return key_audit(status_log, "payment_status_log", schemas.STATUS_LOG.key).unionByName(
        key_audit(rates, "exchange_rates", schemas.EXCHANGE_RATES.key))


# child table, child column, parent table, parent column
FOREIGN_KEYS = (
    ("wh_operations", "trans_type_id", "wh_trans_types", "trans_type_id"),
    ("wh_rate_facts", "currency_id", "wh_currencies", "currency_id"),
    ("wh_rate_facts", "currency_id_with", "wh_currencies", "currency_id"),
    ("wh_amount_status", "transaction_id", "wh_operations", "transaction_id"),
    ("wh_amount_status", "account_from", "wh_accounts", "account_id"),
    ("wh_amount_status", "account_to", "wh_accounts", "account_id"),
    ("wh_amount_status", "currency_id", "wh_currencies", "currency_id"),
    ("wh_amount_status", "country_id", "wh_countries", "country_id"),
)


def foreign_keys(tables: Tables) -> DataFrame:
    """Orphans of the eight declared, unenforced references (one row each)."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = (tables.get(child).filter(F.col(ccol).isNotNull())     # counted per value before the join
                  .groupBy(F.col(ccol).alias("v")).agg(F.count(F.lit(1)).alias("n")))
        parents = tables.get(parent).select(F.col(pcol).alias("v")).distinct()
        marked = values.join(parents.withColumn("found", F.lit(True)), "v", "left")
        parts.append(marked.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(F.col("found").isNull()).alias("orphan_values"))
            .select(F.lit(f"{child}.{ccol}").alias("child"),
                    F.lit(f"{parent}.{pcol}").alias("parent"),
                    "child_rows", "orphan_rows", "orphan_values"))
    return union_all(parts)


# table, surrogate key, natural key
DIMENSION_KEYS = (
    ("wh_accounts", "account_id", "account_number"),
    ("wh_countries", "country_id", "country_name"),
    ("wh_currencies", "currency_id", "currency_code"),
    ("wh_trans_types", "trans_type_id", "trans_type"),
    ("wh_operations", "transaction_id", "operation_id"),
)


def dimension_keys(tables: Tables) -> DataFrame:
    """Whether each dimension maps natural and surrogate keys one to one."""
    parts = []
    for table, sk, nk in DIMENSION_KEYS:
        df = tables.get(table).select(F.col(sk).alias("sk"), F.col(nk).alias("nk"))
        pairs = df.distinct()
        per_id = pairs.groupBy("sk").agg(F.count(F.lit(1)).alias("n")).agg(
            F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("n") >= 2).alias("shared_ids"))
        per_nat = pairs.groupBy("nk").agg(F.count(F.lit(1)).alias("n")).agg(
            F.count(F.lit(1)).alias("distinct_naturals"),
            F.count_if(F.col("n") >= 2).alias("shared_naturals"))
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(single_row([rows, per_id, per_nat]).select(
            F.lit(table).alias("table_name"), "rows", "distinct_ids", "distinct_naturals",
            "shared_ids", "shared_naturals"))
    return union_all(parts)


MART_MEASURES = ("amount_total", "cnt_transactions", "avg_transactions_per_account",
                 "cnt_accounts_make_transactions")


def mart_constraints(live: DataFrame) -> DataFrame:
    """Violations of the mart's key, not-null and sanity rules, one row per check."""
    key = list(schemas.METRICS.key)
    repeated = (live.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .alias("repeated_key")))
    placeholder = (F.col("currency_from") == 0) & reduce(
        lambda a, b: a & b, [F.col(m) == 0 for m in MART_MEASURES])
    row_checks = live.agg(
        F.count_if(any_null(schemas.METRICS.names)).alias("null_field"),
        F.count_if(placeholder).alias("placeholder"),
        F.count_if((F.col("cnt_transactions") < 0)
                   | (F.col("cnt_accounts_make_transactions") < 0)).alias("negative_count"),
        F.count_if(F.col("cnt_accounts_make_transactions") > F.col("cnt_transactions"))
        .alias("accounts_exceed_ops"))
    names = ["repeated_key", "null_field", "placeholder", "negative_count",
             "accounts_exceed_ops"]
    both = single_row([repeated, row_checks])
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations"))
        for n in names])).alias("c")).select("c.*")


def load_lineage(tables: Tables) -> DataFrame:
    """Rows per warehouse table, load day and load source."""
    parts = [tables.get(spec.name).select(F.lit(spec.name).alias("table_name"), "load_dt",
                                          "load_src")
             for spec in schemas.WAREHOUSE_TABLES]
    return (union_all(parts)
            .groupBy("table_name", F.to_date("load_dt").alias("load_day"), "load_src")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("load_dt").alias("first_load"),
                 F.max("load_dt").alias("last_load")))


def key_conflicts(status_log: DataFrame, window: RunWindow) -> DataFrame:
    """Groups that would make the day's operation or fact load fail on a repeated key."""
    rows = status_log.filter(window.closed("transaction_dt")
                             & (F.col("account_number_from") > 0)
                             & (F.col("account_number_to") > 0))
    ops = (rows.filter(F.col("status") == "queued")
           .groupBy("operation_id")
           .agg(F.count_distinct(F.struct("transaction_type", "transaction_dt")).alias("variants"))
           .filter(F.col("variants") > 1)
           .select(F.lit("operation").alias("check"), "operation_id",
                   F.lit(None).cast("string").alias("status"), "variants"))
    facts = (rows.groupBy("operation_id", "account_number_from", "account_number_to",
                          "currency_code", "status")
             .agg(F.count_distinct(F.struct("transaction_dt", "country", "amount"))
                  .alias("variants"))
             .filter(F.col("variants") > 1)
             .select(F.lit("fact").alias("check"), "operation_id", "status", "variants"))
    return ops.unionByName(facts)


def contract_breaches(status_log: DataFrame, window: RunWindow) -> DataFrame:
    """Rows of a day's window with a NULL in any of the nine fields."""
    cols = schemas.STATUS_FIELDS
    return (status_log.filter(window.closed("transaction_dt") & any_null(cols))
            .select(*cols, missing_fields(cols).alias("missing_fields")))


# -- query entry points -----------------------------------------------------------------------

def dimension_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status text the warehouse's widths or not-null rules would refuse."""
    return width_violations(Tables(spark, tables_dir).payment_status_log)


def text_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirty spellings of the same dimension member."""
    return value_variants(Tables(spark, tables_dir).payment_status_log)


def status_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day profile of the status log."""
    return day_profile(Tables(spark, tables_dir).payment_status_log)


def staging_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats of the staging tables' declared keys."""
    t = Tables(spark, tables_dir)
    return staging_keys(t.payment_status_log, t.exchange_rates)


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphans per declared warehouse reference."""
    return foreign_keys(Tables(spark, tables_dir))


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one check of natural and surrogate keys per dimension."""
    return dimension_keys(Tables(spark, tables_dir))


def mart_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the published mart."""
    return mart_constraints(Tables(spark, tables_dir).metrics_live)


def warehouse_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse lineage per table, load day and source."""
    return load_lineage(Tables(spark, tables_dir))


def fact_key_conflicts(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Repeated-key conflicts that would fail the day's operation or fact load."""
    return key_conflicts(Tables(spark, tables_dir).payment_status_log, RunWindow.of(day))


# -- reference SQL (DuckDB), used to test the audits -------------------------------------------

DIMENSION_WIDTH_VIOLATIONS_SQL = """
WITH cells AS (
  SELECT 'operation_id' AS column_name, operation_id AS value, 60 AS width FROM payment_status_log
  UNION ALL SELECT 'country', country, 30 FROM payment_status_log
  UNION ALL SELECT 'transaction_type', transaction_type, 30 FROM payment_status_log
  UNION ALL SELECT 'status', status, 30 FROM payment_status_log)
SELECT column_name, value, CAST(octet_length(encode(value)) AS INTEGER) AS bytes,
       count(*) AS row_count
FROM cells
WHERE octet_length(encode(value)) > width OR (value IS NULL AND column_name <> 'operation_id')
GROUP BY 1, 2
"""

STATUS_DAY_PROFILE_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS rows,
       count(DISTINCT (operation_id, account_number_from, account_number_to, currency_code,
                       country, status, transaction_type, amount, transaction_dt))
         AS distinct_rows,
       count(DISTINCT operation_id) AS operations,
       count(*) FILTER (WHERE account_number_from IS NULL OR account_number_to IS NULL
                        OR account_number_from <= 0 OR account_number_to <= 0)
         AS bad_account_rows,
       count(*) FILTER (WHERE transaction_dt = date_trunc('day', transaction_dt)) AS midnight_rows,
       count(*) FILTER (WHERE amount < 0) AS negative_rows,
       count(*) FILTER (WHERE operation_id IS NULL OR account_number_from IS NULL
                        OR account_number_to IS NULL OR currency_code IS NULL OR country IS NULL
                        OR status IS NULL OR transaction_type IS NULL OR amount IS NULL
                        OR transaction_dt IS NULL) AS null_rows,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_sum
FROM payment_status_log GROUP BY 1
"""

STAGING_KEY_AUDIT_SQL = """
WITH s AS (SELECT count(*) AS n FROM payment_status_log
           GROUP BY transaction_dt, operation_id, account_number_from, account_number_to),
sd AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM payment_status_log)),
r AS (SELECT count(*) AS n FROM exchange_rates
      GROUP BY date_update, currency_code, currency_with_div),
rd AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM exchange_rates))
SELECT 'payment_status_log' AS table_name, CAST(sum(n) AS BIGINT) AS rows,
       count(*) FILTER (WHERE n >= 2) AS repeated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows,
       CAST(sum(n) - (SELECT n FROM sd) AS BIGINT) AS exact_repeats FROM s
UNION ALL
SELECT 'exchange_rates', CAST(sum(n) AS BIGINT), count(*) FILTER (WHERE n >= 2),
       CAST(sum(n) - count(*) AS BIGINT), CAST(sum(n) - (SELECT n FROM rd) AS BIGINT) FROM r
"""


def _fk_sql(child: str, ccol: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, "
            f"count(*) AS child_rows, "
            f"count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.{ccol}) FILTER (WHERE p.v IS NULL) AS orphan_values "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {parent}) p "
            f"ON p.v = c.{ccol} WHERE c.{ccol} IS NOT NULL")


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)


def _dim_sql(table: str, sk: str, nk: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(DISTINCT {sk}) FROM {table}) AS distinct_ids, "
            f"(SELECT count(DISTINCT {nk}) FROM {table}) AS distinct_naturals, "
            f"(SELECT count(*) FROM (SELECT {sk} FROM {table} GROUP BY {sk} "
            f"HAVING count(DISTINCT {nk}) >= 2)) AS shared_ids, "
            f"(SELECT count(*) FROM (SELECT {nk} FROM {table} GROUP BY {nk} "
            f"HAVING count(DISTINCT {sk}) >= 2)) AS shared_naturals")


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_dim_sql(*d) for d in DIMENSION_KEYS)

MART_CONSTRAINT_CHECK_SQL = """
WITH k AS (SELECT count(*) AS n FROM metrics_live GROUP BY date_update, currency_from)
SELECT 'repeated_key' AS "check", CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
       AS violations FROM k
UNION ALL SELECT 'null_field', count(*) FROM metrics_live
  WHERE date_update IS NULL OR currency_from IS NULL OR amount_total IS NULL
     OR cnt_transactions IS NULL OR avg_transactions_per_account IS NULL
     OR cnt_accounts_make_transactions IS NULL
UNION ALL SELECT 'placeholder', count(*) FROM metrics_live
  WHERE currency_from = 0 AND amount_total = 0 AND cnt_transactions = 0
    AND avg_transactions_per_account = 0 AND cnt_accounts_make_transactions = 0
UNION ALL SELECT 'negative_count', count(*) FROM metrics_live
  WHERE cnt_transactions < 0 OR cnt_accounts_make_transactions < 0
UNION ALL SELECT 'accounts_exceed_ops', count(*) FROM metrics_live
  WHERE cnt_accounts_make_transactions > cnt_transactions
"""

WAREHOUSE_LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, CAST(load_dt AS DATE) AS load_day, load_src, "
    f"count(*) AS rows, min(load_dt) AS first_load, max(load_dt) AS last_load "
    f"FROM {spec.name} GROUP BY 1, 2, 3" for spec in schemas.WAREHOUSE_TABLES)

FACT_KEY_CONFLICTS_SQL = """
WITH r AS (
  SELECT * FROM payment_status_log
  WHERE transaction_dt BETWEEN TIMESTAMP '2025-03-05 00:00:00' AND TIMESTAMP '2025-03-06 00:00:00'
    AND account_number_from > 0 AND account_number_to > 0)
SELECT 'operation' AS "check", operation_id, CAST(NULL AS VARCHAR) AS status,
       count(DISTINCT (transaction_type, transaction_dt)) AS variants
FROM r WHERE status = 'queued' GROUP BY operation_id
HAVING count(DISTINCT (transaction_type, transaction_dt)) > 1
UNION ALL
SELECT 'fact', operation_id, status, count(DISTINCT (transaction_dt, country, amount))
FROM r GROUP BY operation_id, account_number_from, account_number_to, currency_code, status
HAVING count(DISTINCT (transaction_dt, country, amount)) > 1
"""
