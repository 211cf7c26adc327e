"""Tests comparing the generic operators with brute-force results on their small-input and large-input code paths."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_table, collect_sorted_tuples
from weirlake.operators.components import connected_components
from weirlake.operators.medians import exact_median
from weirlake.operators.outliers import find_outliers
from weirlake.operators.running import (
    count_before,
    following,
    max_before,
    previous,
    with_running_measures,
    sum_before,
)
from weirlake.operators.sessions import Sessionizer
from weirlake.operators.similarity import find_similar_pairs
from weirlake.operators.skew import (
    HOT_KEY_SETTING,
    LISTED_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    lookup_join,
)
from weirlake.plans.clients.identity import client_near_duplicates
from weirlake.plans.models.prices import sales_price_outliers


def test_detects_hot_keys_from_sample(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    assert set(
        find_hot_keys(spark.range(300_000).select(key.alias("k")), "k").values
    ) == {7, None}


def test_splits_all_hot_keys_when_count_exceeds_list_limit(spark, settings):
    settings({HOT_KEY_SETTING: 2})
    facts_df = spark.range(9500).select(
        "id", F.expr("nullif(if(id < 9000, id % 3000, id), 5)").alias("k")
    )
    hot_keys = find_hot_keys(facts_df, "k")
    lookup_df = spark.range(0, 9500, 2).selectExpr("id AS k", "-id AS detail")
    assert [df.count() for df in hot_keys.split(facts_df)] == [
        500,
        9000,
    ] and 3000 > LISTED_HOT_KEYS
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, hot_keys),
        facts_df.join(lookup_df, "k", "left"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [(1,), (None,), (1, None, 9)])
def test_lookup_join_matches_standard_join(spark, how, hot):
    facts_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (9, "d"), (4, "e")],
        "k int, fact string",
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (2, "y"), (None, "z"), (5, "w")], "k int, detail string"
    )
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, HotKeys("k", hot), how),
        facts_df.join(lookup_df, "k", how),
    )


def test_running_measures_propagate_across_slices(spark, any_scale):
    rng = random.Random(1)
    keys = (rng.choice([0, rng.randrange(40)]) for _ in range(400))
    records = [
        (key, n or None, rng.choice([None] * 9 + [n % 17]))
        for n, key in enumerate(keys)
    ]
    value = F.col("v")
    measures = {
        "count": count_before(),
        "sum": sum_before(value),
        "max": max_before(value),
        "previous": previous(value),
        "following": following(value),
        "rest": sum_before(value).reversed(),
    }
    expected = []
    for index, record in enumerate(records):
        before, after = (
            [v for k, _, v in part if k == record[0]]
            for part in (records[:index], records[index + 1 :])
        )
        non_null_before, non_null_after = (
            [v for v in part if v is not None] for part in (before, after)
        )
        nearest = [None, *non_null_before][-1], [*non_null_after, None][0]
        values = (
            len(before),
            sum(non_null_before),
            max(non_null_before, default=None),
            *nearest,
            sum(non_null_after),
        )
        expected.append(dict(zip(["k", "n", "v", *measures], [*record, *values])))
    df = spark.createDataFrame(records * 2, "k int, n int, v int")
    assert_rows_equal(
        with_running_measures(
            df, find_hot_keys(df, "k"), ["n"], measures, distinct=True
        ),
        expected,
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-20, 20) for _ in range(size)] for size in range(1, 40)
    }
    df = spark.createDataFrame(
        [(g, v) for g, values in groups.items() for v in [*values, None]],
        "g int, v long",
    )
    medians_df = exact_median(
        df.groupBy("g", "v").count(), ["g"], "v", "count", slice_width=7
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_sessions_merge_across_week_boundaries(spark):
    gap = timedelta(minutes=30)
    start = datetime(1969, 12, 20, 0, 10)
    event_times = [start + i * gap for i in range(1200)]
    next_start = event_times[-1] + gap + timedelta(milliseconds=1)
    events_df = spark.createDataFrame(
        [(1, time) for time in [*event_times, next_start]], "k int, time timestamp_ntz"
    )
    sessionizer = Sessionizer("k", gap, ["events"])
    partial_sessions_df = sessionizer.within_weeks(
        sessionizer.spans(events_df, "time", {"events": F.lit(1)})
    )
    assert collect_sorted_tuples(sessionizer.across_weeks(partial_sessions_df)) == [
        (1, start, event_times[-1], 1200),
        (1, next_start, next_start, 1),
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark, any_scale):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    self_loop = (5000, 5000)
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, self_loop], "a long, b long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2, -3},
        set(range(301)),
        set(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert connected_components(edges_df.limit(0)).isEmpty()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(("max_distance", "block_rows"), [(1, 2), (2, 2), (2, 1000)])
def test_finds_all_similar_pairs_regardless_of_block_size(
    spark, any_scale, max_distance, block_rows
):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab🌿", k=rng.randrange(7))) for _ in range(120)]
    templates = ["{}", "user{}@x.example", "{}.user"]
    records = sorted(
        {(rng.choice("gh"), rng.choice(templates).format(word)) for word in words}
    )
    expected = [
        (
            group,
            *sorted([a, b], key=lambda text: (len(text), text)),
            edit_distance(a, b),
        )
        for (group, a), (other_group, b) in combinations(records, 2)
        if group == other_group and edit_distance(a, b) <= max_distance
    ]
    df = spark.createDataFrame([*records, *records, ("g", None)], "g string, t string")
    assert collect_sorted_tuples(
        find_similar_pairs(df, "g", "t", max_distance, block_rows)
    ) == sorted(expected)


def test_long_common_prefix_and_suffix_do_not_cause_excessive_block_splits(spark):
    rng = random.Random(7)
    prefix, suffix = ("".join(rng.choices("ab🌿", k=300)) for _ in range(2))
    infixes = sorted(
        {"".join(rng.choices("0123", k=rng.randrange(6))) for _ in range(100)}
    )
    df = spark.createDataFrame(
        [("g", prefix + infix + suffix) for infix in infixes], "g string, t string"
    )
    pairs_df = find_similar_pairs(df, "g", "t", 2, block_rows=8)
    assert pairs_df.count() == sum(
        edit_distance(a, b) <= 2 for a, b in combinations(infixes, 2)
    )
    assert spark.read.parquet(*pairs_df.inputFiles()).count() < 100 * len(infixes)


def test_near_duplicate_clients(spark, data_dir):
    clients = sorted(
        (row["client_id"], row["name"], row["email"])
        for row in read_table(data_dir, "client_snapshot")
        if row["email"] is not None and not row["email"].endswith(".invalid")
    )
    expected = [
        (a, b, name, edit_distance(email, other_email))
        for (a, name, email), (b, other_name, other_email) in combinations(clients, 2)
        if name == other_name and edit_distance(email, other_email) <= 2
    ]
    assert (
        expected
        and collect_sorted_tuples(client_near_duplicates(spark, data_dir)) == expected
    )


def clip(values, num_stddevs):
    """Apply iterative sigma clipping and return the pass number that flagged each outlier, plus the inlier mean."""
    outlier_passes, pass_no = {}, 0
    while len(set(values)) > 1:
        mean, threshold, pass_no = (
            statistics.fmean(values),
            num_stddevs * statistics.pstdev(values),
            pass_no + 1,
        )
        new_outliers = {
            value: pass_no for value in values if abs(value - mean) > threshold
        }
        if not new_outliers:
            break
        outlier_passes, values = outlier_passes | new_outliers, [
            value for value in values if value not in new_outliers
        ]
    return outlier_passes, statistics.fmean(values)


def test_large_outliers_do_not_mask_small_ones(spark, any_scale):
    rng = random.Random(4)
    groups = {
        "nested": [rng.gauss(0, 1) for _ in range(200)]
        + [9.0, -90.0, 900.0, 900.0, 90000.0],
        "constant": [0.1] * 50,
        "nearly constant": [1e6] * 50 + [1e6 + 1e-3],
        "narrow": [1e6 + rng.gauss(0, 1e-4) for _ in range(300)],
        "single": [1.0],
    }
    expected = []
    for name, values in groups.items():
        outliers, mean = clip(values, 4)
        expected += [
            {"g": name, "v": v, "pass_no": outliers[v], "inlier_mean": mean}
            for v in values
            if v in outliers
        ]
    df = spark.createDataFrame(
        [(name, v) for name, values in groups.items() for v in values],
        "g string, v double",
    )
    assert max(row["pass_no"] for row in expected) == 4
    assert_rows_equal(find_outliers(df, "g", "v", 4), expected)


def test_price_outliers_on_typical_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sales_by_item_count = defaultdict(list)
    expected = []
    for row in map(
        dict, {tuple(row.items()) for row in read_table(data_dir, "sale_history")}
    ):
        if (
            row["event_type"] == "CREATE"
            and (row["price"] or 0) > 0
            and row["items"] is not None
        ):
            sales_by_item_count[row["items"]].append(
                {name: row[name] for name in ("event_id", "sale_id", "items", "price")}
            )
    for sales in sales_by_item_count.values():
        outliers, mean = clip([math.log(sale["price"]) for sale in sales], 4)
        sales_with_pass = (
            (sale, outliers.get(math.log(sale["price"]))) for sale in sales
        )
        expected += [
            sale | {"round_no": pass_no, "typical_price": math.exp(mean)}
            for sale, pass_no in sales_with_pass
            if pass_no
        ]
    assert expected
    assert_rows_equal(sales_price_outliers(spark, data_dir), expected)
