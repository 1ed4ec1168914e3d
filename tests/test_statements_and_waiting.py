"""Account statements, and status rows that wait for their operation.

All rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerloom import schemas
from ledgerloom.plans import statements

NOON = dt.datetime(2025, 3, 1, 12)


def test_balances_run_on_over_hours_and_payments_to_oneself(spark):
    facts = spark.createDataFrame(
        [(i, 1, a, b, 9, 1, NOON + dt.timedelta(hours=h), amount, status, NOON, "test") for i, a, b, h, amount, status in (
            (1, 5, 6, 0, 100, "done"), (2, 5, 5, 0, 30, "done"), (3, 6, 5, 30, -40, "done"), (4, 6, 5, 1, 7, "queued"))],
        schemas.AMOUNT_STATUS.schema)
    rows = statements.statements(facts).where("account_id = 5").orderBy("entry_no").collect()
    assert [(r.entry_no, r.direction, r.payment_id, int(r.balance)) for r in rows] == [
        (1, "out", 1, -100), (2, "out", 2, -130), (3, "in", 2, -100), (4, "in", 3, -140)]
