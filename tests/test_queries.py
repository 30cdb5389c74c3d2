"""Tests that catalog queries match their reference SQL and handle empty tables."""

from __future__ import annotations

import pytest

from tests.support import assert_results_equal, run_sql, get_reference_sql
from tickermood.plans.catalog import QUERIES


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert rows == ([([], [], [], [], [])] if name == "dashboard_payload" else [])
