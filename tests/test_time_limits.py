"""Boundary tests for both sides of each time limit, at millisecond precision."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import NEW_YEAR, collect_sorted_tuples
from weirlake.functions.payloads import to_ddl
from weirlake.plans.broker.completeness import find_idle_periods
from weirlake.plans.broker.delivery import find_out_of_order_events
from weirlake.plans.live.clients import ACTIVITY_FIELDS, conversions
from weirlake.plans.live.sales import quick_cancellations
from weirlake.plans.models.cancellations import label_sales
from weirlake.plans.sales.events import EVENT_FIELDS
from weirlake.sources.logs import POSITION_FIELDS

MILLISECOND = timedelta(milliseconds=1)

# Daylight saving time starts later this night in the test session's time zone.
BEFORE_MIDNIGHT = datetime(2024, 3, 9, 23, 59, 59, 999000)


def boundary_delays(limit):
    """Enumerate four boundary delays; only the middle two fall within [0, limit]."""
    return enumerate([-MILLISECOND, timedelta(0), limit, limit + MILLISECOND])


@pytest.fixture
def cancelled_after(spark):
    def build_events(limit):
        records = [
            {"sale_id": sale_id, "event_type": event_type, "timestamp": timestamp}
            for sale_id, delay in boundary_delays(limit)
            for event_type, timestamp in (
                ("CREATE", BEFORE_MIDNIGHT),
                ("DELETE", BEFORE_MIDNIGHT + delay),
            )
        ]
        return spark.createDataFrame(records, to_ddl(EVENT_FIELDS))

    return build_events


def test_quick_cancellation_window_is_24_hours_inclusive(cancelled_after):
    events_df = cancelled_after(timedelta(hours=24))
    assert collect_sorted_tuples(
        quick_cancellations(events_df, events_df), "sale_id"
    ) == [(1,), (2,)]


def test_cancellation_label_window_is_one_week_inclusive(cancelled_after):
    labeled_df = label_sales(cancelled_after(timedelta(hours=168)))
    assert collect_sorted_tuples(labeled_df, "sale_id", "label") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_early_sale_window_is_72_hours_inclusive(spark):
    signup_time = BEFORE_MIDNIGHT.replace(tzinfo=UTC)
    sales = [
        (client_id, False, signup_time + delay, 1)
        for client_id, delay in boundary_delays(timedelta(hours=72))
    ]
    signups = [(client_id, True, signup_time, None) for client_id in range(4)]
    conversions_df = conversions(
        spark.createDataFrame(sales + signups, to_ddl(ACTIVITY_FIELDS))
    )
    assert collect_sorted_tuples(conversions_df, "client_id", "early_sales") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_event_is_out_of_order_only_when_over_one_hour_late(spark):
    records = [
        ("t", 0, offset, None, BEFORE_MIDNIGHT - delay)
        for offset, delay in boundary_delays(timedelta(hours=1))
        if offset
    ]
    events_df = spark.createDataFrame(
        records,
        to_ddl({**POSITION_FIELDS, "event_id": "string", "timestamp": "timestamp_ntz"}),
    )
    assert collect_sorted_tuples(
        find_out_of_order_events(events_df), "log_offset", "behind_ms"
    ) == [(3, 3_600_001)]


def compute_topic_gaps(spark, records, topics):
    timestamped_records = [(topic, NEW_YEAR + delay) for topic, delay in records]
    return find_idle_periods(
        spark.createDataFrame(timestamped_records, "topic string, timestamp timestamp"),
        topics,
    )


def test_topic_is_idle_only_when_gap_exceeds_30_minutes(spark):
    limit = timedelta(minutes=30)
    records = [
        ("a", delay)
        for delay in (timedelta(0), timedelta(0), limit, 2 * limit + MILLISECOND)
    ]
    assert collect_sorted_tuples(
        compute_topic_gaps(spark, records, ["a"]), "silent_since"
    ) == [(NEW_YEAR + limit,)]


def test_idle_periods_include_leading_and_trailing_gaps(spark):
    hours = [timedelta(hours=n) for n in range(6)]
    records = [
        ("unread", hours[0]),
        ("stops", hours[0]),
        ("once", hours[2]),
        ("unread", hours[5]),
    ]
    gaps_df = compute_topic_gaps(spark, records, ["stops", "once", "never"])
    assert collect_sorted_tuples(gaps_df) == [
        ("never", NEW_YEAR, None, 5.0),
        ("once", NEW_YEAR + hours[2], None, 3.0),
        ("stops", NEW_YEAR, None, 5.0),
        ("once", NEW_YEAR, NEW_YEAR + hours[2], 2.0),
    ]
