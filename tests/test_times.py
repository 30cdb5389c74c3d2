from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import struct, unix_seconds

from tests.support import (
    assert_results_equal,
    evaluate_column_function,
    run_sql,
    get_reference_sql,
)
from tickermood.functions.times import parse_created_at, local_date, extract_time_parts
from tickermood.plans.catalog import QUERIES


def test_extracts_time_parts_without_normalisation(spark):
    cases = {
        "Thu Aug 12 08:50:55 +0000 2021": (2021, 8, 4, 8, 50, 55, date(2021, 8, 12)),
        "Thu Aug 19 08:50:55 +0000 2021": (2021, 8, 4, 8, 50, 55, date(2021, 8, 19)),
        "Sun Dec 31 23:59:59 -0500 2023": (2023, 12, 7, 23, 59, 59, date(2023, 12, 31)),
        "Mon Feb 30 24:-1:+7 +0000 2024": (2024, 2, 1, 24, -1, 7, None),
        "mon JAN 15 08:50 +0000 2024": (2024, None, None, 8, 50, None, None),
        "junk": (None,) * 7,
        None: (None,) * 7,
    }
    parts = evaluate_column_function(
        spark,
        lambda created_at: struct(*extract_time_parts(created_at).values()),
        cases,
    )
    assert list(map(tuple, parts)) == list(cases.values())


def test_parses_only_well_formed_timestamps(spark):
    noon = datetime(2024, 1, 15, 12, tzinfo=UTC).timestamp()
    cases = {
        "Mon Jan 15 07:00:00 -0500 2024": noon,
        "Xyz Jan 16 06:00:00 +1800 2024": noon,
        "Mon Jan 15 12:00:00 +1801 2024": None,
        "Mon Jan 15 24:00:00 +0000 2024": None,
        "Fri Feb 30 12:00:00 +0000 2024": None,
        "Mon Jan 15 12:00:00 +0000 2024\n": None,
    }
    assert evaluate_column_function(
        spark, lambda value: unix_seconds(parse_created_at(value)), cases
    ) == list(cases.values())


def test_local_dates_follow_daylight_saving_time(spark):
    timestamps = ["Mon Jan 15 04:30:00 +0000 2024", "Mon Jul 15 04:30:00 +0000 2024"]
    dates = evaluate_column_function(
        spark,
        lambda value: local_date(parse_created_at(value), "America/New_York"),
        timestamps,
    )
    assert dates == [date(2024, 1, 14), date(2024, 7, 15)]


@pytest.mark.parametrize(
    "name",
    [
        "feed_health",
        "topic_lag",
        "leaderboard_local_day",
        "tracked_posts_as_of",
        "stream_sliding_sentiment",
    ],
)
def test_results_do_not_depend_on_session_time_zone(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_results_equal(
        QUERIES[name](spark, awkward_dir), run_sql(get_reference_sql(name), awkward_dir)
    )
