"""Analytic and audit reports against reference SQL at two scales."""

from __future__ import annotations

import pytest

from compare import assert_same
from ledgerloom.plans import lifecycle

CASES = [
    (lifecycle.operation_lifecycle, lifecycle.OPERATION_LIFECYCLE_SQL),
    (lifecycle.stale_open_operations, lifecycle.STALE_OPEN_OPERATIONS_SQL),
    (lifecycle.status_transitions, lifecycle.STATUS_TRANSITIONS_SQL),
    (lifecycle.blocked_share_by_country, lifecycle.BLOCKED_SHARE_BY_COUNTRY_SQL),
    (lifecycle.late_status_rows, lifecycle.LATE_STATUS_ROWS_SQL),
    (lifecycle.amount_mismatch_operations, lifecycle.AMOUNT_MISMATCH_OPERATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, query, sql, scale):
    from conftest import data_root
    tables = str(data_root() / scale)
    assert_same(query(spark, tables), tables, sql)


from ledgerloom.plans import activity, quality, rates

MORE = [
    (activity.top_senders_day, activity.TOP_SENDERS_DAY_SQL),
    (activity.country_turnover_day, activity.COUNTRY_TURNOVER_DAY_SQL),
    (activity.type_currency_mix_day, activity.TYPE_CURRENCY_MIX_DAY_SQL),
    (activity.account_daily_flows, activity.ACCOUNT_DAILY_FLOWS_SQL),
    (activity.account_pair_edges, activity.ACCOUNT_PAIR_EDGES_SQL),
    (activity.dormant_accounts, activity.DORMANT_ACCOUNTS_SQL),
    (rates.rate_daily_change, rates.RATE_DAILY_CHANGE_SQL),
    (rates.rate_conflicts, rates.RATE_CONFLICTS_SQL),
    (rates.rate_coverage_gaps, rates.RATE_COVERAGE_GAPS_SQL),
    (quality.dimension_width_violations, quality.DIMENSION_WIDTH_VIOLATIONS_SQL),
    (quality.status_day_profile, quality.STATUS_DAY_PROFILE_SQL),
    (quality.staging_key_audit, quality.STAGING_KEY_AUDIT_SQL),
    (quality.foreign_key_audit, quality.FOREIGN_KEY_AUDIT_SQL),
    (quality.dimension_key_audit, quality.DIMENSION_KEY_AUDIT_SQL),
    (quality.mart_constraint_check, quality.MART_CONSTRAINT_CHECK_SQL),
    (quality.warehouse_load_audit, quality.WAREHOUSE_LOAD_AUDIT_SQL),
    (quality.fact_key_conflicts, quality.FACT_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_reports_match_reference_sql(spark, query, sql, scale):
    from conftest import data_root
    tables = str(data_root() / scale)
    assert_same(query(spark, tables), tables, sql)
