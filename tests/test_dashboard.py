from datetime import date, timedelta

import pytest

from earshot.operators import activity, dashboard
from earshot.schemas import TOPIC_RECORDS, WAREHOUSE
from tests.support import at, create_df, collect_rows, collect_values


def warehouse(spark, *rows):
    defaults = {
        "company_id": "acme",
        "product_id": "phone",
        "source": "bluesky",
        dashboard.LOAD_TIME_COLUMN: at("2025-03-10"),
    }
    return create_df(
        spark,
        WAREHOUSE,
        [{**defaults, "uri": str(index), **row} for index, row in enumerate(rows)],
    )


def test_kpis_skip_nulls_break_ties_alphabetically_and_have_defaults(spark):
    assert collect_rows(dashboard.engagement_kpis(warehouse(spark))) == [
        (0, 0.0, 0.0, "N/A")
    ]
    df = warehouse(
        spark,
        {"source": "youtube", "likes": 4},
        {},
        {"source": None, "likes": 1},
        {"source": None},
    )
    assert collect_rows(dashboard.engagement_kpis(df)) == [(4, 2.5, None, "bluesky")]


def test_momentum_averages_last_seven_loads_regardless_of_gaps(spark):
    loads = [
        {"likes": n, "transaction_timestamp": at("2025-01-01") + timedelta(days=n * n)}
        for n in range(8)
    ]
    momentum_df = dashboard.engagement_momentum(
        warehouse(spark, *loads, {"product_id": "lamp", "likes": 99})
    )
    assert collect_rows(momentum_df, "likes", "replies", "likes_7d_avg") == [
        *((likes, 0, None) for likes in range(6)),
        (6, 0, 3.0),
        (7, 0, 4.0),
        (99, 0, None),
    ]


def test_charts_support_created_at_as_time_column(spark):
    labels = {
        "2025-03-01T01:00:00": "positive",
        "2025-03-01T23:00:00": "neutral",
        "2025-03-02": "unknown",
    }
    df = warehouse(
        spark,
        *(
            {"created_at": at(timestamp), "sentiment": label}
            for timestamp, label in labels.items()
        ),
    )
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    assert collect_rows(dashboard.sentiment_trend(df, "created_at", by=())) == [
        (day1, 0.5),
        (day2, None),
    ]
    assert collect_rows(dashboard.daily_volume(df, "created_at", by=())) == [
        (day1, "bluesky", 2),
        (day2, "bluesky", 1),
    ]
    assert collect_rows(dashboard.date_bounds(df, "created_at", by=())) == [
        (day1, day2)
    ]


@pytest.mark.parametrize(
    ("start", "kept"), [(date(2025, 3, 10), ["1", "2"]), (None, ["0", "1", "2", "3"])]
)
def test_date_range_filter_is_inclusive_and_applies_only_with_both_bounds(
    spark, start, kept
):
    timestamps = (
        "2025-03-09T23:59:59",
        "2025-03-10",
        "2025-03-11T23:59:59.999999",
        "2025-03-12",
    )
    df = warehouse(
        spark, *({"transaction_timestamp": at(timestamp)} for timestamp in timestamps)
    )
    assert (
        collect_values(dashboard.filter_date_range(df, start, date(2025, 3, 11)), "uri")
        == kept
    )


def test_platform_and_time_filters(spark):
    df = warehouse(spark, {}, {"source": None})
    assert collect_values(dashboard.filter_platforms(df, ["bluesky"]), "uri") == ["0"]
    assert dashboard.filter_platforms(df, []).isEmpty()
    raw_timestamps_df = create_df(
        spark, {"loaded": "string"}, [("2025-03-10T00:00:00",), ("soon",), (None,)]
    )
    assert collect_values(
        dashboard.filter_valid_time(raw_timestamps_df, "loaded"), "loaded"
    ) == [at("2025-03-10")]


def test_filter_options_are_sorted_and_distinct(spark):
    other_tenants = [{"product_id": "lamp", "source": None}, {"company_id": "abc"}]
    df = warehouse(spark, {"source": "youtube"}, {}, {}, *other_tenants)
    assert [row[0] for row in dashboard.list_tenants(df).collect()] == ["abc", "acme"]
    assert [row[0] for row in dashboard.list_tenants(df, "acme").collect()] == [
        "lamp",
        "phone",
    ]
    assert [row[0] for row in dashboard.distinct_platforms(df, by=()).collect()] == [
        "bluesky",
        "youtube",
    ]


def test_ranks_top_liked_and_recent_posts(spark):
    df = warehouse(
        spark,
        {},
        {"likes": 0},
        {"likes": 7, "transaction_timestamp": at("2025-03-11")},
        {},
    )
    assert collect_rows(dashboard.top_liked_posts(df, limit=3), "place", "uri") == [
        (1, "2"),
        (2, "1"),
        (3, "0"),
    ]
    assert collect_rows(dashboard.recent_posts(df, limit=2), "place", "uri") == [
        (1, "2"),
        (2, "0"),
    ]


def test_cumulative_count_includes_events_before_displayed_points(spark):
    times = ("00:00:01.2", "00:00:01.9", "00:00:02", "00:00:09", "00:00:09")
    messages_df = create_df(
        spark, TOPIC_RECORDS, [{"msg_time": at(f"2025-03-10T{time}")} for time in times]
    )
    assert collect_rows(
        activity.cumulative_events(messages_df, points=2), "events", "cumulative_events"
    ) == [(1, 3), (2, 5)]
