"""Test that approximate results stay within their error bounds, even when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import read_table, rows
from weirlake.plans.estimates.audiences import (
    approx_active_buyers,
    approx_domain_overlap,
)
from weirlake.plans.estimates.distributions import (
    approx_hot_keys,
    approx_price_quantiles,
)


@pytest.fixture(scope="module", params=["typical", "odd", "crowded"])
def folder(request, spark, data_root, odd_dir, tmp_path_factory):
    if request.param != "crowded":
        return odd_dir if request.param == "odd" else str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp("crowded")

    def hash_bucket(seed, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(seed)), num_buckets)

    spark.range(200_000, numPartitions=70).select(
        F.lit("CREATE").alias("event_type"),
        F.when(F.col("id") % 3 == 0, 1)
        .otherwise(hash_bucket(1, 300_000))
        .alias("client_id"),
        F.when(F.col("id") % 2 == 0, F.floor(F.sqrt(hash_bucket(2, 100_000))))
        .otherwise(F.col("id"))
        .alias("sale_id"),
        (hash_bucket(3, 10**6) / 100).alias("price"),
        hash_bucket(4, 2).cast("int").alias("items"),
        F.timestamp_add(
            "DAY", hash_bucket(5, 4) * 5, F.lit("2023-09-20").cast("timestamp_ntz")
        ).alias("timestamp"),
    ).write.parquet(f"{output_dir}/sale_history.parquet")
    processed_at = F.lit("2023-09-15").cast("timestamp").alias("processed_at")
    spark.range(100_000).toDF("client_id").select("*", processed_at).write.parquet(
        f"{output_dir}/client_history.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def events(folder):
    return read_table(folder, "sale_history")


def creates(events, *required_columns):
    complete = (
        event
        for event in events
        if all(event[name] is not None for name in ("timestamp", *required_columns))
    )
    return [event for event in complete if event["event_type"] == "CREATE"]


def test_active_buyers(spark, folder, events):
    buyers_by_day = defaultdict(list)
    for event in creates(events, "client_id"):
        buyers_by_day[event["timestamp"].date()].append(event["client_id"])
    estimates = rows(approx_active_buyers(spark, folder))
    assert {row["event_day"]: row["create_rows"] for row in estimates} == {
        day: len(ids) for day, ids in buyers_by_day.items()
    }
    for row in estimates:
        for window_days in (1, 7, 30):
            exact = len(
                set().union(
                    *(
                        ids
                        for day, ids in buyers_by_day.items()
                        if 0 <= (row["event_day"] - day).days < window_days
                    )
                )
            )
            assert row[f"buyers_{window_days}d"] == pytest.approx(
                exact, rel=0.05, abs=2
            )


def test_domain_overlap(spark, folder, events):
    clients_by_month = defaultdict(lambda: (set(), set()))
    for row in read_table(folder, "client_history"):
        clients_by_month[row["processed_at"].date().replace(day=1)][0].add(
            row["client_id"]
        )
    for event in creates(events, "client_id"):
        clients_by_month[event["timestamp"].date().replace(day=1)][1].add(
            event["client_id"]
        )
    estimates = rows(approx_domain_overlap(spark, folder))
    assert sorted(row["activity_month"] for row in estimates) == sorted(
        clients_by_month
    )
    for row in estimates:
        saved_ids, buyer_ids = clients_by_month[row["activity_month"]]
        for name, client_ids in {
            "saved": saved_ids,
            "buying": buyer_ids,
            "either": saved_ids | buyer_ids,
        }.items():
            assert row[f"{name}_clients"] == pytest.approx(len(client_ids), rel=0.03)
        tolerance = 0.03 * len(saved_ids | buyer_ids) if saved_ids and buyer_ids else 0
        assert abs(row["both_clients"] - len(saved_ids & buyer_ids)) <= tolerance


def test_price_quantiles(spark, folder, events):
    groups = defaultdict(list)
    for event in creates(events, "price", "items"):
        groups[event["timestamp"].date().replace(day=1), event["items"]].append(
            event["price"]
        )
    estimates = rows(approx_price_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = sorted(groups[row["sale_month"], row["items"]])
        count = len(prices)
        tolerance = 0.002 * len(prices) + 1
        assert (row["row_count"], row["min_price"], row["max_price"]) == (
            count,
            prices[0],
            prices[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_hot_keys(spark, folder, events):
    estimates = rows(approx_hot_keys(spark, folder))
    for column in ("client_id", "sale_id"):
        exact_counts = Counter(
            event[column] for event in events if event[column] is not None
        )
        total = exact_counts.total()
        hot_keys = {
            row["key_value"]: row for row in estimates if row["key_column"] == column
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.002 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert exact_counts[key] >= 0.001 * total and row["total_rows"] == total
            assert abs(row["estimated_rows"] - exact_counts[key]) <= 0.001 * total
