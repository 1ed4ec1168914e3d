"""Daily activity reports over the status log: senders, flows, countries, types.

All of them are grouped aggregates.  The aggregator account that sends about a
tenth of all rows is an ordinary key here: sums and counts combine map-side,
and distinct counts are rewritten by Spark into an aggregate keyed by the
distinct value as well, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact_amount
from ledgerloom.functions.windows import is_midnight
from ledgerloom.sources.tables import Tables

BASE_CURRENCY = 420
TOP_SENDERS = 10


def completed(status_log: DataFrame) -> DataFrame:
    return status_log.filter((F.col("status") == "done") & F.col("transaction_dt").isNotNull())


def valid_accounts() -> F.Column:
    return (F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)


def top_senders(status_log: DataFrame, k: int = TOP_SENDERS) -> DataFrame:
    """The ``k`` senders with the most completed operations per day (a top-k report)."""
    per_sender = (completed(status_log).filter(valid_accounts())
                  .groupBy(F.to_date("transaction_dt").alias("day"), "account_number_from")
                  .agg(F.count_distinct("operation_id").alias("operations")))
    w = Window.partitionBy("day").orderBy(F.col("operations").desc(),
                                          F.col("account_number_from").asc())
    return (per_sender.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "account_number_from",
                    "operations"))


def midnight_rates_to_base(rates: DataFrame, base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Per (day, code): the single midnight rate to the base currency, or unpriced.

    A stamp with no non-NULL value or with several distinct values prices nothing.
    """
    at_midnight = rates.filter((F.col("currency_code_with") == base_currency)
                               & is_midnight("date_update"))
    return (at_midnight.groupBy(F.to_date("date_update").alias("day"), "currency_code")
            .agg(F.count_distinct("currency_with_div").alias("n_values"),
                 F.max("currency_with_div").alias("rate"))
            .select("day", "currency_code",
                    F.when(F.col("n_values") == 1, F.col("rate")).alias("rate")))


def country_turnover(status_log: DataFrame, rates: DataFrame,
                     base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Completed turnover per day and country in the base currency at the day's midnight rate."""
    rows = (completed(status_log).filter(valid_accounts() & F.col("amount").isNotNull())
            .distinct()
            .withColumn("day", F.to_date("transaction_dt")))
    priced = (midnight_rates_to_base(rates, base_currency))
    joined = rows.join(priced, ["day", "currency_code"], "left")
    rate = F.when(F.col("currency_code") == base_currency, F.lit(1).cast("decimal(5,3)")
                  ).otherwise(F.col("rate"))
    value = exact_amount("amount") * rate
    return (joined.groupBy("day", "country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(rate.isNull()).alias("unpriced_rows"),
                 F.sum(value).alias("amount"))
            .select("day", "country", "rows", "unpriced_rows",
                    F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)")
                    .alias("amount_420")))


def type_currency_mix(status_log: DataFrame) -> DataFrame:
    """Completed rows per day, type and currency with signed and refund totals."""
    amount = F.col("amount")
    return (completed(status_log)
            .groupBy(F.to_date("transaction_dt").alias("day"), "transaction_type",
                     "currency_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("operation_id").alias("operations"),
                 F.coalesce(F.sum(amount), F.lit(0)).alias("amount_sum"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).alias("negative_sum")))


def account_flows(status_log: DataFrame) -> DataFrame:
    """Sent and received completed amounts per account, day and currency.

    Each distinct row is emitted once per valid side (``explode``), so both
    directions are aggregated in one pass and an account paying itself counts
    on both sides.
    """
    rows = (completed(status_log).filter(F.col("amount").isNotNull()).distinct()
            .withColumn("day", F.to_date("transaction_dt")))
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"),
                 F.lit(True).alias("sent")),
        F.struct(F.col("account_number_to").alias("account_number"),
                 F.lit(False).alias("sent")))
    legs = (rows.select("operation_id", "day", "currency_code", "amount",
                        F.explode(sides).alias("leg"))
            .filter(F.col("leg.account_number") > 0)
            .select(F.col("leg.account_number").alias("account_number"), "day",
                    "currency_code", "operation_id", "amount", F.col("leg.sent").alias("sent")))
    sent, received = F.col("sent"), ~F.col("sent")
    agg = legs.groupBy("account_number", "day", "currency_code").agg(
        F.count_distinct(F.when(sent, F.col("operation_id"))).alias("sent_ops"),
        F.count_distinct(F.when(received, F.col("operation_id"))).alias("received_ops"),
        F.coalesce(F.sum(F.when(sent, F.col("amount"))), F.lit(0)).alias("sent_amount"),
        F.coalesce(F.sum(F.when(received, F.col("amount"))), F.lit(0)).alias("received_amount"))
    return agg.withColumn("net_amount", F.col("received_amount") - F.col("sent_amount"))


def pair_edges(status_log: DataFrame) -> DataFrame:
    """Sender-to-receiver graph of completed payments."""
    return (completed(status_log).filter(valid_accounts())
            .groupBy("account_number_from", "account_number_to")
            .agg(F.count_distinct("operation_id").alias("operations"),
                 F.count_distinct("currency_code").alias("currencies"),
                 F.to_date(F.min("transaction_dt")).alias("first_day"),
                 F.to_date(F.max("transaction_dt")).alias("last_day")))


def dormant(accounts: DataFrame, status_log: DataFrame) -> DataFrame:
    """Loaded accounts that appear on neither side of any status row."""
    seen = status_log.select(F.explode(F.array("account_number_from", "account_number_to"))
                             .alias("account_number")).filter(F.col("account_number").isNotNull()).distinct()
    return (accounts.join(seen, "account_number", "left_anti")
            .select("account_id", "account_number", "load_dt"))


def country_senders(status_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct senders per day and country estimated with a mergeable HLL++ sketch."""
    rows = status_log.filter((F.col("account_number_from") > 0)
                             & F.col("transaction_dt").isNotNull())
    agg = rows.groupBy(F.to_date("transaction_dt").alias("day"), "country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("account_number_from", rsd).alias("est"))
    return agg.select("day", "country", "rows", F.least("est", "rows").alias("approx_senders"))


# -- query entry points -----------------------------------------------------------------------

def top_senders_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten senders of completed operations per day."""
    return top_senders(Tables(spark, tables_dir).payment_status_log)


def country_turnover_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed turnover per day and country in the reporting currency."""
    t = Tables(spark, tables_dir)
    return country_turnover(t.payment_status_log, t.exchange_rates)


def type_currency_mix_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed rows by day, type and currency in native units."""
    return type_currency_mix(Tables(spark, tables_dir).payment_status_log)


def account_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, day and currency: sent, received and net completed amounts."""
    return account_flows(Tables(spark, tables_dir).payment_status_log)


def account_pair_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the completed-payment graph."""
    return pair_edges(Tables(spark, tables_dir).payment_status_log)


def dormant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded accounts never seen in the status log."""
    t = Tables(spark, tables_dir)
    return dormant(t.wh_accounts, t.payment_status_log)


def approx_country_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per day and country."""
    return country_senders(Tables(spark, tables_dir).payment_status_log)


# -- reference SQL (DuckDB), used to test the reports ------------------------------------------

TOP_SENDERS_DAY_SQL = """
WITH s AS (
  SELECT CAST(transaction_dt AS DATE) AS day, account_number_from,
         count(DISTINCT operation_id) AS operations
  FROM payment_status_log
  WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_dt IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY operations DESC,
                                   account_number_from) AS rank FROM s)
SELECT day, CAST(rank AS INTEGER) AS rank, account_number_from, operations FROM r WHERE rank <= 10
"""

# Day's midnight rate to 420 per code; ambiguous or missing stamps price nothing.
COUNTRY_TURNOVER_DAY_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM payment_status_log
  WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND amount IS NOT NULL AND transaction_dt IS NOT NULL),
m AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code,
         CASE WHEN count(DISTINCT currency_with_div) = 1 THEN max(currency_with_div) END AS rate
  FROM exchange_rates
  WHERE currency_code_with = 420 AND date_update = date_trunc('day', date_update)
  GROUP BY 1, 2),
p AS (
  SELECT CAST(t.transaction_dt AS DATE) AS day, t.country,
         CASE WHEN t.currency_code = 420 THEN 1.000 ELSE m.rate END AS rate, t.amount
  FROM t LEFT JOIN m ON m.day = CAST(t.transaction_dt AS DATE) AND m.currency_code = t.currency_code)
SELECT day, country, count(*) AS rows, count(*) FILTER (WHERE rate IS NULL) AS unpriced_rows,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,3)) * rate), 0) AS DECIMAL(38,2)) AS amount_420
FROM p GROUP BY 1, 2
"""

TYPE_CURRENCY_MIX_DAY_SQL = """
SELECT CAST(transaction_dt AS DATE) AS day, transaction_type, currency_code, count(*) AS rows,
       count(DISTINCT operation_id) AS operations,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_sum,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS negative_sum
FROM payment_status_log WHERE status = 'done' AND transaction_dt IS NOT NULL
GROUP BY 1, 2, 3
"""

ACCOUNT_DAILY_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM payment_status_log
           WHERE status = 'done' AND amount IS NOT NULL AND transaction_dt IS NOT NULL),
legs AS (
  SELECT account_number_from AS account_number, CAST(transaction_dt AS DATE) AS day,
         currency_code, operation_id, amount, true AS sent FROM t WHERE account_number_from > 0
  UNION ALL
  SELECT account_number_to, CAST(transaction_dt AS DATE), currency_code, operation_id, amount,
         false FROM t WHERE account_number_to > 0)
SELECT account_number, day, currency_code,
       count(DISTINCT operation_id) FILTER (WHERE sent) AS sent_ops,
       count(DISTINCT operation_id) FILTER (WHERE NOT sent) AS received_ops,
       CAST(coalesce(sum(amount) FILTER (WHERE sent), 0) AS BIGINT) AS sent_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS BIGINT) AS received_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0)
            - coalesce(sum(amount) FILTER (WHERE sent), 0) AS BIGINT) AS net_amount
FROM legs GROUP BY 1, 2, 3
"""

ACCOUNT_PAIR_EDGES_SQL = """
SELECT account_number_from, account_number_to, count(DISTINCT operation_id) AS operations,
       count(DISTINCT currency_code) AS currencies,
       CAST(min(transaction_dt) AS DATE) AS first_day, CAST(max(transaction_dt) AS DATE) AS last_day
FROM payment_status_log
WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
  AND transaction_dt IS NOT NULL
GROUP BY 1, 2
"""

DORMANT_ACCOUNTS_SQL = """
SELECT account_id, account_number, load_dt FROM wh_accounts a
WHERE NOT EXISTS (SELECT 1 FROM payment_status_log s
                  WHERE s.account_number_from = a.account_number
                     OR s.account_number_to = a.account_number)
"""
