"""The warehouse's facts in other shapes: with natural values, by day, and as sliced extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.windows import RunWindow, as_date
from ledgerloom.operators.relational import union_all
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources.jdbc import slice_predicates
from ledgerloom.sources.tables import Tables

DEFAULT_EXTRACT_DAY = dt.date(2025, 3, 1)


def _lookup(members: DataFrame, key: str, fact_key: str, **columns: str) -> DataFrame:
    """One row per member, renamed for the join; a repeated member cannot double a fact."""
    values = F.struct(*[F.col(c).alias(name) for name, c in columns.items()])
    return members.groupBy(F.col(key).alias(fact_key)).agg(F.min(values).alias("v")).select(fact_key, "v.*")


def widen_facts(facts: DataFrame, operations: DataFrame, types: DataFrame, accounts: DataFrame,
                currencies: DataFrame, countries: DataFrame) -> DataFrame:
    """Status facts with the values their ids stand for; a missing member gives NULL."""
    return (facts
            .join(_lookup(operations, "transaction_id", "transaction_id", operation_id="operation_id",
                          trans_start_ts="trans_start_ts", trans_type_id="trans_type_id"), "transaction_id", "left")
            .join(_lookup(types, "trans_type_id", "trans_type_id", trans_type="trans_type"), "trans_type_id", "left")
            .join(_lookup(accounts, "account_id", "account_from", account_number_from="account_number"),
                  "account_from", "left")
            .join(_lookup(accounts, "account_id", "account_to", account_number_to="account_number"),
                  "account_to", "left")
            .join(_lookup(currencies, "currency_id", "currency_id", currency_code="currency_code"),
                  "currency_id", "left")
            .join(_lookup(countries, "country_id", "country_id", country_name="country_name"), "country_id", "left")
            .select("id", "operation_id", "trans_start_ts", "trans_type", "account_number_from",
                    "account_number_to", "currency_code", "country_name", "transaction_dt", "amount",
                    "transaction_status"))


def day_summary(written: DataFrame, name: str, ts: str, value: str) -> DataFrame:
    """Rows, time span, exact sum and last load of every day of a fact table."""
    return (written.groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 F.sum(F.col(value).cast("decimal(28,3)")).alias("value_sum"), F.max("load_dt").alias("last_load"))
            .select(F.lit(name).alias("table_name"), "day", "rows", "first_ts", "last_ts", "value_sum", "last_load"))


def extract_slices(source: DataFrame, ts: str, window: RunWindow, slices: int,
                   extracted: Observation | None = None) -> DataFrame:
    """Rows of the closed window, read slice by slice, with the number of their slice.

    The predicates are those of the JDBC extract.  ``extracted`` receives the row count
    (``rows``) once the result has been computed.
    """
    parts = [source.where(predicate).withColumn("slice", F.lit(i))
             for i, predicate in enumerate(slice_predicates(ts, window, slices))]
    return union_all(parts).observe(extracted or Observation("extract"), F.count(F.lit(1)).alias("rows"))


def fact_status_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status fact with its operation, type, accounts, currency and country spelled out."""
    t = Tables(spark, tables_dir)
    return widen_facts(t.wh_amount_status, t.wh_operations, t.wh_trans_types, t.wh_accounts, t.wh_currencies,
                       t.wh_countries)


def facts_day_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both fact tables anew, partitioned by day, and summarise what the new tables hold."""
    t, wh = Tables(spark, tables_dir), Warehouse(spark)
    written = []
    for spec, value in ((schemas.AMOUNT_STATUS, "amount"), (schemas.RATE_FACTS, "currency_with_div")):
        wh.seed(spec, t.get(spec.name))
        written.append(day_summary(wh.table(spec, [*spec.names, "day"]), spec.name, spec.day_of, value))
    return union_all(written)


def window_extract_sliced(spark: SparkSession, tables_dir: str, day=DEFAULT_EXTRACT_DAY, days: int = 75,
                          slices: int = 25) -> DataFrame:
    """A window of many days of the status log, extracted in separate time slices."""
    first = as_date(day)
    window = RunWindow.of(first, first + dt.timedelta(days=days - 1))
    return extract_slices(Tables(spark, tables_dir).payment_status_log, "transaction_dt", window, slices)


# -- reference SQL (DuckDB), used to test the shapes -------------------------------------------

FACT_STATUS_WIDE_SQL = """
SELECT f.id, o.operation_id, o.trans_start_ts, k.trans_type, s.account_number AS account_number_from,
       r.account_number AS account_number_to, c.currency_code, l.country_name, f.transaction_dt, f.amount,
       f.transaction_status
FROM wh_amount_status f
LEFT JOIN wh_operations o USING (transaction_id)
LEFT JOIN wh_trans_types k USING (trans_type_id)
LEFT JOIN wh_accounts s ON s.account_id = f.account_from
LEFT JOIN wh_accounts r ON r.account_id = f.account_to
LEFT JOIN wh_currencies c ON c.currency_id = f.currency_id
LEFT JOIN wh_countries l ON l.country_id = f.country_id
"""

FACTS_DAY_LAYOUT_SQL = """
SELECT 'wh_amount_status' AS table_name, CAST(transaction_dt AS DATE) AS day, count(*) AS rows,
       min(transaction_dt) AS first_ts, max(transaction_dt) AS last_ts,
       CAST(sum(amount) AS DECIMAL(38,3)) AS value_sum, max(load_dt) AS last_load
FROM wh_amount_status GROUP BY ALL
UNION ALL
SELECT 'wh_rate_facts', CAST(update_dt AS DATE), count(*), min(update_dt), max(update_dt),
       CAST(sum(currency_with_div) AS DECIMAL(38,3)), max(load_dt)
FROM wh_rate_facts GROUP BY ALL
"""

WINDOW_EXTRACT_SLICED_SQL = """
SELECT *, CAST(least(24, date_diff('day', TIMESTAMP '2025-03-01', transaction_dt) // 3) AS INTEGER) AS slice
FROM payment_status_log
WHERE transaction_dt BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-05-15'
"""
