"""Approximate queries against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

from compare import duck
from ledgerloom.plans import activity, lifecycle, mart


def tables() -> str:
    from conftest import data_root
    return str(data_root() / "sf0.01")


def _within(estimate: int, exact: int, tolerance: float = 0.05) -> bool:
    return abs(estimate - exact) <= tolerance * exact


def test_country_senders_estimates(spark):
    d = tables()
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(d).sql("""
        SELECT CAST(transaction_dt AS DATE), country, count(*), count(DISTINCT account_number_from)
        FROM payment_status_log WHERE account_number_from > 0 AND transaction_dt IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    got = {(r.day, r.country): (r.rows, r.approx_senders)
           for r in activity.approx_country_senders(spark, d).collect()}
    assert got.keys() == exact.keys()
    good = sum(_within(got[k][1], exact[k][1]) for k in exact)
    assert all(got[k][0] == exact[k][0] and got[k][1] <= got[k][0] for k in exact)
    assert good >= 0.95 * len(exact)


def test_global_metrics_estimates(spark):
    d = tables()
    got = {(r.date_update, r.currency_from): r for r in mart.approx_global_metrics(spark, d).collect()}
    exact = {(r.date_update, r.currency_from): r
             for r in mart.global_metrics(*[spark.read.parquet(f"{d}/{n}.parquet") for n in
                                            ("wh_amount_status", "wh_currencies",
                                             "wh_rate_facts")],
                                          mart.DEFAULT_FIRST, mart.DEFAULT_LAST).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k].amount_total == exact[k].amount_total for k in exact)
    ops = sum(_within(got[k].approx_operations, exact[k].cnt_transactions) for k in exact)
    senders = sum(_within(got[k].approx_senders, exact[k].cnt_accounts_make_transactions)
                  for k in exact)
    assert ops >= 0.95 * len(exact) and senders >= 0.95 * len(exact)
    assert all(got[k].approx_operations <= got[k].facts for k in got)


def test_processing_quantiles_ranks(spark):
    d = tables()
    values = {}
    for day, code, minutes in duck(d).sql("""
        WITH q AS (SELECT operation_id, min(transaction_dt) AS q_ts FROM payment_status_log
                   WHERE status = 'queued' AND transaction_dt IS NOT NULL GROUP BY 1),
        qc AS (SELECT q.operation_id, q.q_ts, min(p.currency_code) AS code FROM q
               JOIN payment_status_log p ON p.operation_id = q.operation_id
                AND p.transaction_dt = q.q_ts AND p.status = 'queued' GROUP BY 1, 2),
        dn AS (SELECT operation_id, min(transaction_dt) AS d_ts FROM payment_status_log
               WHERE status = 'done' AND transaction_dt IS NOT NULL GROUP BY 1)
        SELECT CAST(q_ts AS DATE), code, (epoch_us(d_ts) - epoch_us(q_ts)) / 60000000.0
        FROM qc JOIN dn USING (operation_id) WHERE d_ts >= q_ts""").fetchall():
        values.setdefault((day, code), []).append(minutes)
    rows = lifecycle.processing_time_quantiles(spark, d).collect()
    assert {(r.day, r.currency_code) for r in rows} == set(values)
    for r in rows:
        group = sorted(values[(r.day, r.currency_code)])
        n = len(group)
        assert r.operations == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(group) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n) + 1
