"""The daily per-currency mart and the reports around its valuation.

``global_metrics`` computes the mart for every day of a range in one
set-based pass.  Each completed fact belongs to the day of its timestamp; the
rates to the reporting currency are tagged with every run whose window covers
them and pre-aggregated per (day, currency), which is at most days x codes
rows, then attached to the facts before the final aggregate.

Two semantics are offered:

- ``"published"`` (default) reproduces the published mart.  A run's window is
  closed at both midnights, so with daily midnight rates a foreign amount is
  multiplied by the *sum* of the rates of ``D`` and ``D+1`` and the row count
  behind the average is multiplied by the number of those rates.  Distinct
  counts are unaffected.  A currency without a rate is valued at 0 but still
  counted.
- ``"corrected"`` uses the half-open day and the single latest rate of the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import exact_amount, ratio_half_up
from ledgerloom.functions.windows import (as_date, as_timestamp, date_lit, run_dates, ts_lit)
from ledgerloom.sources.tables import Tables

BASE_CURRENCY = 420
DEFAULT_DAY = dt.date(2025, 3, 5)
DEFAULT_FIRST = dt.date(2025, 2, 1)
DEFAULT_LAST = dt.date(2025, 3, 7)

MART_COLUMNS = ("date_update", "currency_from", "amount_total", "cnt_transactions",
                "avg_transactions_per_account", "cnt_accounts_make_transactions")


def _day_range(first, last):
    lo = as_timestamp(as_date(first))
    hi = as_timestamp(as_date(last)) + dt.timedelta(days=1)
    return lo, hi


def completed_facts(amount_status: DataFrame, currencies: DataFrame, first, last) -> DataFrame:
    """``done`` facts dated in ``[first, last]`` with a known currency, tagged by day.

    Facts stamped at the midnight after ``last`` are covered by that run's
    window but form a group of the next day, which is never published for the
    run, so the half-open range is exact for both semantics.
    """
    lo, hi = _day_range(first, last)
    facts = amount_status.filter((F.col("transaction_status") == "done")
                                 & (F.col("transaction_dt") >= ts_lit(lo))
                                 & (F.col("transaction_dt") < ts_lit(hi)))
    codes = (currencies.select("currency_id", "currency_code"))
    return (facts.join(codes, "currency_id", "inner")
            .select(F.to_date("transaction_dt").alias("day"), "transaction_dt", "id",
                    "transaction_id", "account_from", "amount", "currency_id", "currency_code"))


def rates_to_base(rate_facts: DataFrame, currencies: DataFrame,
                  base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Rate facts whose target currency is the reporting currency (semi-join)."""
    base = (currencies.filter(F.col("currency_code") == base_currency)
                      .select(F.col("currency_id").alias("currency_id_with")))
    return rate_facts.join(base, "currency_id_with", "left_semi")


def window_rates(rate_facts: DataFrame, currencies: DataFrame, first, last,
                 base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Per (run day, currency_id): number and sum of rates in the run's closed window.

    A rate stamped at midnight lies in two windows; ``run_dates`` tags it with
    both, so no loop over days is needed.
    """
    lo, hi = _day_range(first, last)
    rates = rates_to_base(rate_facts, currencies, base_currency).filter(
        (F.col("update_dt") >= ts_lit(lo)) & (F.col("update_dt") <= ts_lit(hi)))
    return (rates.select(F.explode(run_dates("update_dt", first, last)).alias("day"),
                         "currency_id", "currency_with_div")
            .groupBy("day", "currency_id")
            .agg(F.count(F.lit(1)).alias("n_rates"),
                 F.sum(F.coalesce("currency_with_div", F.lit(0).cast("decimal(5,3)")))
                 .alias("rate_sum")))


def latest_day_rates(rate_facts: DataFrame, currencies: DataFrame, first, last,
                     base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Per (day, currency_id): the rate with the latest stamp in the half-open day."""
    lo, hi = _day_range(first, last)
    rates = rates_to_base(rate_facts, currencies, base_currency).filter(
        (F.col("update_dt") >= ts_lit(lo)) & (F.col("update_dt") < ts_lit(hi)))
    return (rates.groupBy(F.to_date("update_dt").alias("day"), "currency_id")
            .agg(F.max_by("currency_with_div", F.struct("update_dt", "currency_with_div"))
                 .alias("latest_rate")))


def global_metrics(amount_status: DataFrame, currencies: DataFrame, rate_facts: DataFrame,
                   first, last=None, base_currency: int = BASE_CURRENCY,
                   semantics: str = "published") -> DataFrame:
    """The mart rows of every day in ``[first, last]`` (one day when ``last`` is None)."""
    last = first if last is None else last
    facts = completed_facts(amount_status, currencies, first, last)
    foreign = F.col("currency_code") != base_currency
    amount = exact_amount("amount")
    if semantics == "published":
        rates = (window_rates(rate_facts, currencies, first, last, base_currency))
        joined = facts.join(rates, ["day", "currency_id"], "left")
        value = F.when(foreign, amount * F.coalesce("rate_sum", F.lit(0).cast("decimal(15,3)"))
                       ).otherwise(amount)
        weight = F.when(foreign, F.greatest(F.lit(1).cast("bigint"),
                                            F.coalesce("n_rates", F.lit(0).cast("bigint")))
                        ).otherwise(F.lit(1).cast("bigint"))
    elif semantics == "corrected":
        rates = (latest_day_rates(rate_facts, currencies, first, last, base_currency))
        joined = facts.join(rates, ["day", "currency_id"], "left")
        value = F.when(foreign, amount * F.coalesce("latest_rate", F.lit(0).cast("decimal(5,3)"))
                       ).otherwise(amount)
        weight = F.lit(1).cast("bigint")
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    grouped = (joined.groupBy(F.col("day").alias("date_update"),
                              F.col("currency_code").alias("currency_from"))
               .agg(F.sum(value).alias("amount_sum"),
                    F.sum(weight).alias("weighted_rows"),
                    F.count_distinct("transaction_id").alias("cnt_transactions"),
                    F.count_distinct("account_from").alias("cnt_accounts_make_transactions")))
    return grouped.select(
        "date_update", "currency_from",
        F.col("amount_sum").cast("decimal(16,2)").alias("amount_total"),
        "cnt_transactions",
        ratio_half_up(F.col("weighted_rows"), F.col("cnt_accounts_make_transactions"))
        .alias("avg_transactions_per_account"),
        "cnt_accounts_make_transactions")


def approx_metrics(amount_status: DataFrame, currencies: DataFrame, rate_facts: DataFrame,
                   first, last, base_currency: int = BASE_CURRENCY,
                   rsd: float = 0.01) -> DataFrame:
    """Mart turnover exactly, with distinct operations and senders estimated by HLL++.

    The sketches merge map-side, so the per-day groups never gather their
    distinct values in one task; estimates are capped by the exact row count.
    """
    facts = completed_facts(amount_status, currencies, first, last)
    rates = (window_rates(rate_facts, currencies, first, last, base_currency))
    foreign = F.col("currency_code") != base_currency
    amount = exact_amount("amount")
    value = F.when(foreign, amount * F.coalesce("rate_sum", F.lit(0).cast("decimal(15,3)"))
                   ).otherwise(amount)
    grouped = (facts.join(rates, ["day", "currency_id"], "left")
               .groupBy(F.col("day").alias("date_update"),
                        F.col("currency_code").alias("currency_from"))
               .agg(F.count(F.lit(1)).alias("facts"),
                    F.sum(value).alias("amount_sum"),
                    F.approx_count_distinct("transaction_id", rsd).alias("ops"),
                    F.approx_count_distinct("account_from", rsd).alias("senders")))
    return grouped.select(
        "date_update", "currency_from", "facts",
        F.col("amount_sum").cast("decimal(16,2)").alias("amount_total"),
        F.least("ops", "facts").alias("approx_operations"),
        F.least("senders", "facts").alias("approx_senders"))


def converted_rows(amount_status: DataFrame, currencies: DataFrame, rate_facts: DataFrame,
                   first, last, base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Each completed fact of the range valued with the latest rate of its own day."""
    lo, hi = _day_range(first, last)
    facts = (amount_status
             .filter((F.col("transaction_status") == "done")
                     & (F.col("transaction_dt") >= ts_lit(lo))
                     & (F.col("transaction_dt") < ts_lit(hi)))
             .select("id", F.to_date("transaction_dt").alias("day"), "currency_id", "amount"))
    codes = (currencies.select("currency_id", "currency_code"))
    rates = (latest_day_rates(rate_facts, currencies, first, last, base_currency))
    rate = F.when(F.col("currency_code") == base_currency, F.lit(1).cast("decimal(5,3)")
                  ).otherwise(F.col("latest_rate"))
    return (facts.join(codes, "currency_id", "left")
            .join(rates, ["day", "currency_id"], "left")
            .select("id", "day", "currency_code", "amount", rate.alias("rate"))
            .withColumn("amount_420",
                        (exact_amount("amount") * F.col("rate")).cast("decimal(25,3)")))


def day_grid(codes: DataFrame, first, last) -> DataFrame:
    """Every (day, code) of a range, generated by exploding a date sequence per code."""
    return codes.withColumn("day", F.explode(F.sequence(date_lit(first), date_lit(last))))


def rate_fanout(currencies: DataFrame, rate_facts: DataFrame, first, last,
                base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Per day and foreign code: rates the closed window picks up, their sum, the latest."""
    foreign = currencies.filter(F.col("currency_code") != base_currency).select(
        "currency_id", "currency_code")
    grid = day_grid(foreign, first, last)
    window = window_rates(rate_facts, currencies, first, last, base_currency)
    latest = latest_day_rates(rate_facts, currencies, first, last, base_currency)
    return (grid.join(window, ["day", "currency_id"], "left")
            .join(latest, ["day", "currency_id"], "left")
            .select("day", "currency_code",
                    F.coalesce("n_rates", F.lit(0).cast("bigint")).alias("n_rates"),
                    F.coalesce("rate_sum", F.lit(0).cast("decimal(15,3)")).alias("rate_sum"),
                    "latest_rate"))


def missing_rates(amount_status: DataFrame, currencies: DataFrame, rate_facts: DataFrame,
                  first, last, base_currency: int = BASE_CURRENCY) -> DataFrame:
    """Days and foreign codes whose completed facts have no rate in the run's window."""
    facts = completed_facts(amount_status, currencies, first, last).filter(
        F.col("currency_code") != base_currency)
    rates = (window_rates(rate_facts, currencies, first, last, base_currency)
                       .select("day", "currency_id"))
    return (facts.join(rates, ["day", "currency_id"], "left_anti")
            .groupBy("day", "currency_code")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count_distinct("transaction_id").alias("operations"),
                 F.sum("amount").alias("amount_native")))


def reconcile(computed: DataFrame, live: DataFrame, first, last) -> DataFrame:
    """Classify each (day, currency) of a range as match, differs, only_live or only_computed."""
    in_range = (F.col("date_update") >= date_lit(first)) & (F.col("date_update") <= date_lit(last))
    measures = MART_COLUMNS[2:]
    left = computed.select("date_update", "currency_from",
                           *[F.col(m).alias(f"c_{m}") for m in measures],
                           F.lit(True).alias("c_present"))
    right = live.filter(in_range).select("date_update", "currency_from",
                                         *[F.col(m).alias(f"l_{m}") for m in measures],
                                         F.lit(True).alias("l_present"))
    both = left.join(right, ["date_update", "currency_from"], "full_outer")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"c_{m}").eqNullSafe(F.col(f"l_{m}"))
    outcome = (F.when(F.col("c_present").isNull(), F.lit("only_live"))
               .when(F.col("l_present").isNull(), F.lit("only_computed"))
               .when(same, F.lit("match")).otherwise(F.lit("differs")))
    return both.select("date_update", "currency_from", outcome.alias("outcome"))


def monthly_rollup(live: DataFrame) -> DataFrame:
    """Months per currency, month totals and a grand total of the published mart."""
    rows = live.filter(F.col("currency_from") != 0).withColumn(
        "month", F.trunc("date_update", "month"))
    rolled = rows.rollup("month", "currency_from").agg(
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
        F.count_distinct("date_update").alias("days"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("currency"))
             .when(F.col("gid") == 1, F.lit("month")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "month", "currency_from",
                         F.col("amount_total").cast("decimal(26,2)").alias("amount_total"),
                         "cnt_transactions", "days")


# -- query entry points -----------------------------------------------------------------------

def global_metrics_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One day of the mart as published: closed window, rates of ``D`` and ``D+1`` summed."""
    t = Tables(spark, tables_dir)
    return global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, day)


def global_metrics_corrected(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """One day of the mart with a half-open day and the latest rate of the day."""
    t = Tables(spark, tables_dir)
    return global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, day,
                          semantics="corrected")


def approx_global_metrics(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                          last=DEFAULT_LAST) -> DataFrame:
    """Mart counts of a range estimated with sketches, turnover exact."""
    t = Tables(spark, tables_dir)
    return approx_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, first, last)


def converted_fact_rows(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                        last=DEFAULT_LAST) -> DataFrame:
    """Completed facts of a range valued in the reporting currency."""
    t = Tables(spark, tables_dir)
    return converted_rows(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, first, last)


def rate_fanout_report(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                       last=DEFAULT_LAST) -> DataFrame:
    """How many rates each day's window picks up per foreign currency."""
    t = Tables(spark, tables_dir)
    return rate_fanout(t.wh_currencies, t.wh_rate_facts, first, last)


def missing_rate_days(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                      last=DEFAULT_LAST) -> DataFrame:
    """Days and currencies valued at zero for lack of a rate."""
    t = Tables(spark, tables_dir)
    return missing_rates(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, first, last)


def mart_reconcile(spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST,
                   last=DEFAULT_LAST) -> DataFrame:
    """Published mart against a fresh computation, per day and currency."""
    t = Tables(spark, tables_dir)
    computed = global_metrics(t.wh_amount_status, t.wh_currencies, t.wh_rate_facts, first, last)
    return reconcile(computed, t.metrics_live, first, last)


def mart_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-up of the published mart with month and grand totals."""
    return monthly_rollup(Tables(spark, tables_dir).metrics_live)


# -- reference SQL (DuckDB) for the default day -----------------------------------------------

# The published mart for 2025-03-05: turnover per currency, valued with the sum of all
# rates from that midnight to the next; each rate also counts the currency's lines again.
GLOBAL_METRICS_DAY_SQL = """
SELECT DATE '2025-03-05' AS date_update, turnover.currency_code AS currency_from,
       CAST(total * CASE currency_code WHEN 420 THEN 1.000 ELSE COALESCE(price, 0) END
            AS DECIMAL(16,2)) AS amount_total,
       operations AS cnt_transactions,
       CAST((100 * lines * CASE currency_code WHEN 420 THEN 1 ELSE COALESCE(quotes, 1) END + senders // 2) // senders * 0.01 AS DECIMAL(10,2))
         AS avg_transactions_per_account,
       senders AS cnt_accounts_make_transactions
FROM (SELECT currency_id, currency_code, CAST(SUM(amount) AS DECIMAL(30,0)) AS total,
             COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS operations,
             COUNT(DISTINCT account_from) AS senders
      FROM wh_currencies JOIN wh_amount_status USING (currency_id)
      WHERE transaction_status = 'done' AND CAST(transaction_dt AS DATE) = DATE '2025-03-05'
      GROUP BY ALL) turnover
LEFT JOIN (SELECT currency_id, SUM(currency_with_div) AS price, COUNT(*) AS quotes
           FROM wh_rate_facts
           WHERE currency_id_with IN (SELECT currency_id FROM wh_currencies WHERE currency_code = 420)
             AND update_dt BETWEEN DATE '2025-03-05' AND DATE '2025-03-06'
           GROUP BY currency_id) quoted USING (currency_id)
"""

# The corrected mart for 2025-03-05: the day's latest rate only, and every line once.
GLOBAL_METRICS_CORRECTED_SQL = """
SELECT DATE '2025-03-05' AS date_update, turnover.currency_code AS currency_from,
       CAST(total * CASE currency_code WHEN 420 THEN 1.000 ELSE COALESCE(price, 0) END
            AS DECIMAL(16,2)) AS amount_total,
       operations AS cnt_transactions,
       CAST((100 * lines * 1 + senders // 2) // senders * 0.01 AS DECIMAL(10,2))
         AS avg_transactions_per_account,
       senders AS cnt_accounts_make_transactions
FROM (SELECT currency_id, currency_code, CAST(SUM(amount) AS DECIMAL(30,0)) AS total,
             COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS operations,
             COUNT(DISTINCT account_from) AS senders
      FROM wh_currencies JOIN wh_amount_status USING (currency_id)
      WHERE transaction_status = 'done' AND CAST(transaction_dt AS DATE) = DATE '2025-03-05'
      GROUP BY ALL) turnover
LEFT JOIN (SELECT currency_id, MAX_BY(currency_with_div, update_dt) AS price, COUNT(*) AS quotes
           FROM wh_rate_facts
           WHERE currency_id_with IN (SELECT currency_id FROM wh_currencies WHERE currency_code = 420)
             AND CAST(update_dt AS DATE) = DATE '2025-03-05'
           GROUP BY currency_id) quoted USING (currency_id)
"""

_FACTS_RANGE_SQL = """
f AS (
  SELECT x.*, CAST(x.transaction_dt AS DATE) AS day, c.currency_code
  FROM wh_amount_status x JOIN wh_currencies c ON c.currency_id = x.currency_id
  WHERE x.transaction_status = 'done' AND x.transaction_dt >= TIMESTAMP '2025-02-01 00:00:00'
    AND x.transaction_dt < TIMESTAMP '2025-03-08 00:00:00'),
b AS (SELECT currency_id AS base_id FROM wh_currencies WHERE currency_code = 420),
r AS (SELECT * FROM wh_rate_facts WHERE currency_id_with IN (SELECT base_id FROM b))"""

CONVERTED_FACT_ROWS_SQL = """
WITH b AS (SELECT currency_id AS base_id FROM wh_currencies WHERE currency_code = 420),
x AS (SELECT id, CAST(transaction_dt AS DATE) AS day, currency_id, amount FROM wh_amount_status
      WHERE transaction_status = 'done' AND transaction_dt >= TIMESTAMP '2025-02-01 00:00:00'
        AND transaction_dt < TIMESTAMP '2025-03-08 00:00:00'),
l AS (SELECT currency_id, CAST(update_dt AS DATE) AS day,
             arg_max(currency_with_div, update_dt) AS rate
      FROM wh_rate_facts WHERE currency_id_with IN (SELECT base_id FROM b) GROUP BY 1, 2)
SELECT x.id, x.day, c.currency_code, x.amount,
       CASE WHEN c.currency_code = 420 THEN 1.000 ELSE l.rate END AS rate,
       CAST(x.amount * CASE WHEN c.currency_code = 420 THEN 1.000 ELSE l.rate END
            AS DECIMAL(25,3)) AS amount_420
FROM x LEFT JOIN wh_currencies c ON c.currency_id = x.currency_id
       LEFT JOIN l ON l.currency_id = x.currency_id AND l.day = x.day
"""

RATE_FANOUT_REPORT_SQL = """
WITH b AS (SELECT currency_id AS base_id FROM wh_currencies WHERE currency_code = 420),
r AS (SELECT * FROM wh_rate_facts WHERE currency_id_with IN (SELECT base_id FROM b)),
g AS (SELECT c.currency_id, c.currency_code, CAST(d AS DATE) AS day FROM wh_currencies c,
      generate_series(DATE '2025-02-01', DATE '2025-03-07', INTERVAL 1 DAY) s(d)
      WHERE c.currency_code <> 420)
SELECT g.day, g.currency_code,
       (SELECT count(*) FROM r WHERE r.currency_id = g.currency_id
          AND r.update_dt BETWEEN CAST(g.day AS TIMESTAMP) AND CAST(g.day + 1 AS TIMESTAMP))
         AS n_rates,
       CAST(coalesce((SELECT sum(currency_with_div) FROM r WHERE r.currency_id = g.currency_id
          AND r.update_dt BETWEEN CAST(g.day AS TIMESTAMP) AND CAST(g.day + 1 AS TIMESTAMP)), 0)
         AS DECIMAL(15,3)) AS rate_sum,
       (SELECT arg_max(currency_with_div, update_dt) FROM r WHERE r.currency_id = g.currency_id
          AND r.update_dt >= CAST(g.day AS TIMESTAMP)
          AND r.update_dt < CAST(g.day + 1 AS TIMESTAMP)) AS latest_rate
FROM g
"""

MISSING_RATE_DAYS_SQL = f"""
WITH {_FACTS_RANGE_SQL.strip()}
SELECT f.day, f.currency_code, count(*) AS facts, count(DISTINCT f.transaction_id) AS operations,
       CAST(sum(f.amount) AS BIGINT) AS amount_native
FROM f WHERE f.currency_code <> 420 AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.currency_id = f.currency_id
  AND r.update_dt BETWEEN CAST(f.day AS TIMESTAMP) AND CAST(f.day + 1 AS TIMESTAMP))
GROUP BY 1, 2
"""

MART_MONTHLY_ROLLUP_SQL = """
WITH m AS (SELECT *, date_trunc('month', date_update) AS month FROM metrics_live
           WHERE currency_from <> 0)
SELECT 'currency' AS level, CAST(month AS DATE) AS month, currency_from,
       CAST(sum(amount_total) AS DECIMAL(26,2)) AS amount_total,
       CAST(sum(cnt_transactions) AS BIGINT) AS cnt_transactions,
       count(DISTINCT date_update) AS days
FROM m GROUP BY 2, 3
UNION ALL
SELECT 'month', CAST(month AS DATE), NULL, CAST(sum(amount_total) AS DECIMAL(26,2)),
       CAST(sum(cnt_transactions) AS BIGINT), count(DISTINCT date_update) FROM m GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(amount_total) AS DECIMAL(26,2)),
       CAST(sum(cnt_transactions) AS BIGINT), count(DISTINCT date_update) FROM m
"""

MART_DROP_DAYS_SQL = """
SELECT * FROM metrics_live WHERE date_update NOT BETWEEN DATE '2025-02-10' AND DATE '2025-02-12'
"""
