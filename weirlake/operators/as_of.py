"""As-of join that matches each fact to the version of its key in effect at the fact's timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.operators.running import previous, with_running_measures
from weirlake.operators.skew import HotKeys


def join_as_of(
    facts: DataFrame,
    fact_time: Column,
    versions: DataFrame,
    version_cols: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a `version` struct with the key's latest version at or before `fact_time`, or null if none exists.

    `version_cols` lists the columns to attach and order versions by; the first must be the version timestamp.
    Both sides are unioned into one timeline per key, so each fact matches at most one version.
    """
    key = F.col(hot_keys.column)
    version_time = F.col(version_cols[0])
    is_joinable = key.isNotNull() & fact_time.isNotNull()
    version_events = (
        versions.filter(key.isNotNull() & version_time.isNotNull())
        .groupBy(key, version_time.alias("_time"))
        .agg(F.max(F.struct(*version_cols)).alias("_version"))
    )
    fact_events = facts.filter(is_joinable).select(
        key, fact_time.alias("_time"), F.struct(*facts.columns).alias("_fact")
    )
    # Version rows have a null `_fact`, so they sort before facts with the same timestamp.
    timeline = fact_events.unionByName(version_events, allowMissingColumns=True)
    filled = with_running_measures(
        timeline, hot_keys, ["_time", "_fact"], {"version": previous(F.col("_version"))}
    )
    joined = filled.filter(F.col("_fact").isNotNull()).select("_fact.*", "version")
    return joined.unionByName(facts.filter(~is_joinable), allowMissingColumns=True)
