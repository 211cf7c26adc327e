"""Per-group outlier detection using iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.operators.skew import sized_lookup
from weirlake.storage.scratch import materialize_as_parquet


def find_outliers(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Return the rows more than `num_stddevs` standard deviations from their group's mean.

    Large outliers inflate the standard deviation and mask smaller ones, so the test repeats on the remaining
    rows until none are flagged. Adds `pass_no` (1-based) and `inlier_mean`, the mean of the rows never flagged.
    Inliers always form a contiguous value range, so each pass only needs a scan and a few statistics per group.
    """
    value = F.col(value_col)
    df = inliers = materialize_as_parquet(df)
    pass_stats, group_count = [], 0
    while True:
        stats = materialize_as_parquet(
            _compute_group_stats(inliers, group_col, value_col, num_stddevs)
        )
        pass_stats.append(stats.withColumn("pass_no", F.lit(len(pass_stats) + 1)))
        tested_count, flagged_count = stats.agg(
            F.count("*"), F.count_if("_flags")
        ).first()
        group_count = max(group_count, tested_count)
        if not flagged_count:
            break
        is_inlier = value.between(F.col("_least"), F.col("_greatest")) & (
            F.abs(value - F.col("_mean")) <= F.col("_reach")
        )
        inliers = sized_lookup(
            df, stats.filter("_flags"), group_col, flagged_count, "inner"
        ).filter(is_inlier)

    tests = F.sort_array(
        F.collect_list(F.when(F.col("_flags"), F.struct("pass_no", "_mean", "_reach")))
    )
    inlier_mean = F.max_by("_mean", "pass_no")
    summaries = (
        union_all(pass_stats)
        .groupBy(group_col)
        .agg(tests.alias("_tests"), inlier_mean.alias("inlier_mean"))
    )
    failed_tests = F.filter(
        "_tests", lambda test: F.abs(value - test["_mean"]) > test["_reach"]
    )
    joined = sized_lookup(df, summaries, group_col, group_count, "inner")
    return (
        joined.withColumn("pass_no", F.get(failed_tests, 0)["pass_no"])
        .dropna(subset="pass_no")
        .drop("_tests")
    )


def _compute_group_stats(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Compute each group's min, max, mean and deviation threshold, and flag groups that contain outliers."""
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    mean = F.avg(value_col)
    threshold = num_stddevs * F.stddev_pop(value_col)
    return df.groupBy(group_col).agg(
        min_value.alias("_least"),
        max_value.alias("_greatest"),
        mean.alias("_mean"),
        threshold.alias("_reach"),
        (
            (min_value < max_value)
            & (F.greatest(mean - min_value, max_value - mean) > threshold)
        ).alias("_flags"),
    )
