"""A range loaded in one pass equals the same days loaded one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerloom.plans.range_load import failing_runs


def test_a_faulty_key_fails_a_run_only_while_it_is_new():
    one, two, three = (dt.date(2025, 3, d) for d in (1, 2, 3))
    added_before = [[(one, False), (two, True)]]
    assert failing_runs(added_before, set()) == set()
    assert failing_runs(added_before, {one}) == {two}
    assert failing_runs([*added_before, [(one, True), (three, True)]], set()) == {one, two, three}
