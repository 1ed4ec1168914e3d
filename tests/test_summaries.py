"""Periods answered from stored day summaries, against exact counts of the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import duck_rows
from ledgerloom.plans import summaries
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources.tables import Tables

EXACT_SQL = """
WITH f AS (SELECT CAST(transaction_dt AS DATE) AS day, currency_code, account_from, transaction_id
           FROM wh_amount_status JOIN wh_currencies USING (currency_id) WHERE transaction_status = 'done'),
e AS (SELECT CAST(d AS DATE) AS date_update, n AS days
      FROM generate_series(DATE '2025-02-01', DATE '2025-03-07', INTERVAL 1 DAY) s(d), (VALUES (1), (7), (30)) p(n))
SELECT date_update, days, currency_code, count(*), count(DISTINCT account_from), count(DISTINCT transaction_id)
FROM e JOIN f ON day BETWEEN date_update - CAST(days - 1 AS INTEGER) AND date_update
GROUP BY GROUPING SETS ((date_update, days, currency_code), (date_update, days))
"""


def test_periods_match_exact_counts(spark, sf001):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.active_senders_periods(spark, sf001).collect()}
    want = {row[:3]: row[3:] for row in duck_rows(sf001, EXACT_SQL)[1]}
    assert got.keys() == want.keys() and all(got[k][0] == want[k][0] for k in want)
    close = [abs(g - w) <= 0.05 * w and g <= got[k][0] for k in want for g, w in zip(got[k][1:], want[k][1:], strict=True)]
    assert sum(close) >= 0.95 * len(close)


def test_a_rerun_replaces_only_its_own_day(spark, sf0001):
    t, wh = Tables(spark, sf0001), Warehouse(spark)
    days = [dt.date(2025, 3, d) for d in (3, 4, 5)]
    summaries.summarise_days(wh, t.wh_amount_status, t.wh_currencies, days)

    def facts() -> dict:
        return {r.date_update: r.n for r in wh.table(summaries.DAY_SUMMARIES).groupBy("date_update").agg(F.sum("facts").alias("n")).collect()}

    before = facts()
    summaries.summarise_days(wh, t.wh_amount_status.where(F.to_date("transaction_dt") != days[2]), t.wh_currencies, days[1:])
    assert before.pop(days[2]) > 0 and facts() == before
