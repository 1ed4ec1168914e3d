"""The warehouse loads and the daily mart against reference SQL at two scales."""

from __future__ import annotations

import pytest

from compare import assert_same
from ledgerloom.plans import mart, warehouse

CASES = [
    (mart.global_metrics_day, mart.GLOBAL_METRICS_DAY_SQL),
    (mart.global_metrics_corrected, mart.GLOBAL_METRICS_CORRECTED_SQL),
    (warehouse.dim_accounts_load, warehouse.NEW_ACCOUNTS_SQL),
    (warehouse.dim_countries_load, warehouse.NEW_COUNTRIES_SQL),
    (warehouse.dim_currencies_load, warehouse.NEW_CURRENCIES_SQL),
    (warehouse.dim_trans_types_load, warehouse.NEW_TRANS_TYPES_SQL),
    (warehouse.dim_operations_load, warehouse.NEW_OPERATIONS_SQL),
    (warehouse.fact_rates_load, warehouse.NEW_RATE_FACTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, query, sql, scale):
    from conftest import data_root
    tables = str(data_root() / scale)
    assert_same(query(spark, tables), tables, sql)
