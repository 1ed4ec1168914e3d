"""Account statements: every completed payment of an account with the running balance.

One account may take part in a third of all payments, so no task ever holds a whole
statement.  Entries are first counted and summed per hour; running totals over these few
sums tell where each hour starts, and the entries of an hour are then numbered on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import Tables

STATEMENT = ["account_id", "currency_id"]
HOUR = [*STATEMENT, "day", "hour"]


def statement_entries(facts: DataFrame) -> DataFrame:
    """Two entries for each completed payment: 'out' for its sender and 'in' for its receiver."""
    def side(direction: str, account: str, other: str):
        return F.struct(F.lit(direction).alias("direction"), F.col(account).alias("account_id"),
                        F.col(other).alias("counterparty_id"))

    return (facts.where("transaction_status = 'done'")
            .select("currency_id", F.col("id").alias("payment_id"), "transaction_dt", "amount", F.explode(F.array(
                side("out", "account_from", "account_to"), side("in", "account_to", "account_from"))).alias("side"))
            .select("side.*", "currency_id", "payment_id", "transaction_dt", "amount"))


def statements(facts: DataFrame) -> DataFrame:
    """Number the entries of each account and currency by time and add the balance after each.

    Payments at one moment follow their id, and a payment to oneself leaves before it
    arrives.  Balances start at 0.
    """
    change = F.col("amount").cast("decimal(19,0)")
    entries = (statement_entries(facts)
               .withColumn("change", F.when(F.col("direction") == "in", change).otherwise(-change))
               .withColumn("day", F.to_date("transaction_dt")).withColumn("hour", F.hour("transaction_dt")))
    before = Window.partitionBy(*STATEMENT).orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (entries.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("entries"), F.sum("change").alias("change"))
             .select(*HOUR, F.coalesce(F.sum("entries").over(before), F.lit(0)).alias("entries_before"),
                     F.coalesce(F.sum("change").over(before), F.lit(0)).alias("balance_before")))
    within = Window.partitionBy(*HOUR).orderBy("transaction_dt", "payment_id", F.desc("direction"))
    so_far = F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (entries.join(hours, HOUR)
            .select(*STATEMENT, (F.col("entries_before") + F.row_number().over(within)).alias("entry_no"), "direction",
                    "payment_id", "counterparty_id", "transaction_dt", "amount",
                    (F.col("balance_before") + so_far).cast("decimal(38,0)").alias("balance")))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statements of all accounts, one row per entry."""
    return statements(Tables(spark, tables_dir).wh_amount_status)


# Reference SQL (DuckDB)
ACCOUNT_STATEMENTS_SQL = """
WITH e AS (
  SELECT account_from AS account_id, currency_id, 'out' AS direction, id AS payment_id,
         account_to AS counterparty_id, transaction_dt, amount, -amount AS change
  FROM wh_amount_status WHERE transaction_status = 'done'
  UNION ALL
  SELECT account_to, currency_id, 'in', id, account_from, transaction_dt, amount, amount
  FROM wh_amount_status WHERE transaction_status = 'done')
SELECT account_id, currency_id, row_number() OVER w AS entry_no, direction, payment_id, counterparty_id,
       transaction_dt, amount, CAST(sum(change) OVER w AS DECIMAL(38,0)) AS balance
FROM e
WINDOW w AS (PARTITION BY account_id, currency_id ORDER BY transaction_dt, payment_id, direction DESC
             ROWS UNBOUNDED PRECEDING)
"""
