"""Tests that models beat their baselines on held-out data, avoid data leakage, and handle near-empty input."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    read_table,
    rows,
    collect_sorted_tuples,
    write_table,
)
from weirlake.functions.payloads import to_ddl
from weirlake.plans.models.cancellations import (
    label_sales,
    sale_cancellation_model,
    with_buyer_history,
)
from weirlake.plans.models.forecast import forecast_bookings, hourly_sales_forecast
from weirlake.plans.models.returns import client_return_model
from weirlake.plans.models.segments import (
    assign_segments,
    compute_rfm_metrics,
    client_segments,
    train_segments,
)
from weirlake.plans.sales.events import EVENT_FIELDS
from weirlake.sources.exports import exported_table
from weirlake.storage.snapshots import Snapshot

DECEMBER = datetime(2023, 12, 1)
FORECAST_START = datetime(2023, 12, 18)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, probability):
    return -np.mean(
        labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
    )


def bookings(data_dir):
    distinct_rows = map(
        dict, {tuple(row.items()) for row in read_table(data_dir, "sale_history")}
    )
    return [
        row
        for row in distinct_rows
        if row["event_type"] == "CREATE" and row["timestamp"]
    ]


def write_data_before_cutoff(data_dir, cutoff, output_dir):
    events = [
        row
        for row in read_table(data_dir, "sale_history")
        if row["timestamp"] and row["timestamp"] < cutoff
    ]
    write_table(f"{output_dir}/sale_history.parquet", EVENT_FIELDS, events)
    return str(output_dir)


def test_cancellation_labels(spark, data_dir):
    event_times = defaultdict(lambda: defaultdict(list))
    for event in read_table(data_dir, "sale_history"):
        if event["sale_id"] is not None and event["timestamp"]:
            event_times[event["sale_id"]][event["event_type"]].append(
                event["timestamp"]
            )
    creation_times = {
        sale_id: min(sale["CREATE"])
        for sale_id, sale in event_times.items()
        if sale["CREATE"]
    }
    expected = [
        (
            sale_id,
            start,
            any(
                start <= time <= start + timedelta(hours=168)
                for time in event_times[sale_id]["DELETE"]
            ),
        )
        for sale_id, start in sorted(creation_times.items())
    ]
    sales_df = label_sales(exported_table(spark, data_dir, "sale_history"))
    assert collect_sorted_tuples(sales_df, "sale_id", "created_at", "label") == expected


def test_buyer_history_counts_only_previously_settled_sales(spark, data_dir):
    labelled_df = label_sales(exported_table(spark, data_dir, "sale_history"))
    sales, expected = rows(labelled_df), []
    for sale in sales:
        client_sales = (
            row
            for row in sales
            if sale["client_id"] is not None and row["client_id"] == sale["client_id"]
        )
        prior_labels = [
            row["label"]
            for row in client_sales
            if row["settled_at"] < sale["created_at"]
        ]
        expected.append(
            sale | {"kept": prior_labels.count(0), "cancelled": prior_labels.count(1)}
        )
    assert_rows_equal(with_buyer_history(labelled_df), expected)


def test_cancellation_model_beats_price_and_base_rate_baselines(spark, large_dir):
    sales = label_sales(exported_table(spark, large_dir, "sale_history")).toPandas()
    scored = (
        sale_cancellation_model(spark, large_dir)
        .toPandas()
        .merge(sales[["sale_id", "price"]])
    )
    assert (
        len(scored)
        == sales.created_at.between(DECEMBER, datetime(2023, 12, 25), "left").sum()
    )
    assert (
        auc(scored.label, scored.probability)
        > auc(scored.label, scored.price.fillna(-np.inf)) + 0.02
    )
    base_rate = sales.label[sales.created_at < datetime(2023, 11, 24)].mean()
    assert log_loss(scored.label, scored.probability) < log_loss(
        scored.label, base_rate
    )


def test_cancellation_scores_do_not_depend_on_later_events(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    cutoff = datetime(2023, 12, 2)
    point_in_time_df = sale_cancellation_model(
        spark, write_data_before_cutoff(data_dir, cutoff, tmp_path)
    )
    assert_rows_equal(
        point_in_time_df.drop("label"),
        sale_cancellation_model(spark, data_dir, end=cutoff).drop("label"),
    )


def test_return_labels(spark, data_dir):
    sales = [
        (row["client_id"], row["timestamp"])
        for row in bookings(data_dir)
        if row["client_id"] is not None
    ]
    past_bookings = Counter(client for client, time in sales if time < DECEMBER)
    returning_clients = {
        client for client, time in sales if DECEMBER <= time < datetime(2023, 12, 31)
    }
    scored_df = client_return_model(spark, data_dir).where(
        "probability > 0 AND probability < 1"
    )
    expected = [
        (client, count, client in returning_clients)
        for client, count in sorted(past_bookings.items())
    ]
    assert collect_sorted_tuples(scored_df.drop("probability")) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_model_meets_past_bookings_baseline_without_leakage(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    result_df = client_return_model(spark, data_dir)
    scored = result_df.toPandas()
    assert (
        auc(scored.label, scored.probability)
        >= auc(scored.label, scored.past_bookings) - 0.01
    )
    assert log_loss(scored.label, scored.probability) < np.log(2)
    point_in_time_df = client_return_model(
        spark, write_data_before_cutoff(data_dir, DECEMBER, tmp_path)
    )
    assert_rows_equal(point_in_time_df.drop("label"), result_df.drop("label"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_hourly_mean_baseline_without_leakage(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    counts = Counter(
        (row["timestamp"] - FORECAST_START) // timedelta(hours=1)
        for row in bookings(data_dir)
    )
    result_df = hourly_sales_forecast(spark, data_dir)
    hourly_rows = collect_sorted_tuples(result_df)
    assert [row[:2] for row in hourly_rows] == [
        (FORECAST_START + timedelta(hours=n), counts[n]) for n in range(336)
    ]
    baseline = [
        np.mean([counts[n % 24 - 24 * lag_days] for lag_days in range(1, 29)])
        for n in range(336)
    ]
    absolute_error = sum(abs(actual - forecast) for _, actual, forecast in hourly_rows)
    assert absolute_error < sum(abs(counts[n] - baseline[n]) for n in range(336))
    point_in_time_df = hourly_sales_forecast(
        spark, write_data_before_cutoff(data_dir, FORECAST_START, tmp_path)
    )
    assert_rows_equal(point_in_time_df.drop("actual"), result_df.drop("actual"))


def test_forecast_uses_old_bookings_but_ignores_timestamp_outliers(spark):
    def compute_total_forecast(bookings_by_age):
        times = [
            FORECAST_START - timedelta(age)
            for age, count in bookings_by_age.items()
            for _ in range(count)
        ]
        records = [
            {"sale_id": n, "event_type": "CREATE", "timestamp": time}
            for n, time in enumerate(times)
        ]
        forecast_df = forecast_bookings(
            spark.createDataFrame(records, to_ddl(EVENT_FIELDS)), FORECAST_START
        )
        return sum(value for (value,) in collect_sorted_tuples(forecast_df, "forecast"))

    constant_bookings = dict.fromkeys(range(1, 99), 20)
    assert compute_total_forecast(
        constant_bookings | {19_700: 1, 19_701: 20}
    ) == pytest.approx(14 * 20)
    assert (
        compute_total_forecast(constant_bookings | dict.fromkeys(range(99, 197), 14))
        > 14 * 21
    )


def test_rfm_metrics(spark, data_dir):
    sales_by_client = defaultdict(list)
    for row in bookings(data_dir):
        if row["client_id"] is not None and (row["price"] or 0) > 0:
            sales_by_client[row["client_id"]].append(
                (row["timestamp"].date(), row["price"])
            )
    latest_date = max(map(max, sales_by_client.values()))[0]
    expected = [
        {
            "client_id": client,
            "bookings": len(sales),
            "revenue": sum(price for _, price in sales),
        }
        | {"recency_days": (latest_date - max(sales)[0]).days}
        for client, sales in sales_by_client.items()
    ]
    assert_rows_equal(client_segments(spark, data_dir).drop("segment"), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_lower_inertia_than_revenue_quintiles(spark, data_root, scale):
    clients = client_segments(spark, str(data_root / scale)).toPandas()
    features = np.log1p(clients[["bookings", "revenue", "recency_days"]])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clients.segment).mean()
    nearest = np.argmin(
        [
            ((features - centroid) ** 2).sum(axis=1)
            for _, centroid in centroids.iterrows()
        ],
        axis=0,
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and np.mean(nearest == clients.segment) >= 0.97
    )
    assert compute_inertia(clients.segment) < compute_inertia(
        pd.qcut(clients.revenue.rank(method="first"), 5, labels=False)
    )


def test_saved_model_assigns_same_segments_to_client_subset(spark, data_root, tmp_path):
    rfm_df = compute_rfm_metrics(
        exported_table(spark, str(data_root / "sf0.001"), "sale_history")
    )
    train_segments(rfm_df, Snapshot(spark, str(tmp_path)))
    snapshot = Snapshot(spark, str(tmp_path))
    predicate = F.col("bookings") > 3
    assert_rows_equal(
        assign_segments(rfm_df.where(predicate), snapshot),
        assign_segments(rfm_df, snapshot).where(predicate),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_models_handle_near_empty_history(spark, tmp_path, count):
    days = [datetime(2023, 11, 30), datetime(2023, 12, 2), datetime(2023, 10, 1)][
        :count
    ]
    base_sale = {"event_type": "CREATE", "price": 5.0}
    sales = [
        base_sale | {"sale_id": n, "client_id": n, "timestamp": day}
        for n, day in enumerate(days)
    ]
    write_table(f"{tmp_path}/sale_history.parquet", EVENT_FIELDS, sales)
    assert (
        client_segments(spark, str(tmp_path)).where("segment BETWEEN 0 AND 4").count()
        == count
    )
    assert (
        hourly_sales_forecast(spark, str(tmp_path))
        .where("forecast BETWEEN 0 AND 10")
        .count()
        == 336
    )
    scored_dfs = (
        job(spark, str(tmp_path))
        for job in (client_return_model, sale_cancellation_model)
    )
    assert (
        sum(
            df.where("probability > 0 AND probability < 1").count() for df in scored_dfs
        )
        == count
    )
