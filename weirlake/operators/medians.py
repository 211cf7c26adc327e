"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.operators.running import with_running_measures_by_slice, sum_before


def exact_median(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    slice_width: int,
) -> DataFrame:
    """Compute the `median` per group from a frequency table with one row per group and value.

    Spark's `median` collects all of a group's values in one task. This function instead ranks them in
    range slices of width `slice_width`. Null values are ignored; keys must not be null.
    """
    frequency = F.col(count_col)
    ranked = with_running_measures_by_slice(
        frequencies.filter(F.col(value_col).isNotNull()),
        keys,
        F.floor(F.col(value_col) / slice_width),
        [value_col],
        {"_below": sum_before(frequency), "_above": sum_before(frequency).reversed()},
    )
    # Keep the one or two middle values, which have at most half of the group on either side.
    middle_values = ranked.filter(F.abs(F.col("_below") - F.col("_above")) <= frequency)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
