"""Key-based deduplication and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_with_schema_evolution
from weirlake.operators.skew import fits_broadcast


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    columns = df.columns
    sort_cols = [
        name
        for name in dict.fromkeys([*order_by, *columns])
        if name in columns and name not in keys
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*sort_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the `order_by` columns present in `df`; nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _extreme_per_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key; see `latest_per_key`."""
    return _extreme_per_key(df, keys, order_by, F.min)


def upsert_latest(
    existing: DataFrame | None,
    incoming: DataFrame,
    key: str,
    order_by: Sequence[str],
    keep_new_columns: bool = False,
    new_rows: int | None = None,
) -> DataFrame:
    """Upsert incoming rows into a snapshot, keeping the latest row per key from either side.

    The merge is idempotent. If the incoming row count `new_rows` is small enough to broadcast the
    incoming keys, existing rows with other keys are not shuffled.
    """
    if existing is None:
        return latest_per_key(incoming, [key], order_by)
    to_merge, unchanged = existing, existing.limit(0)
    if new_rows is not None and fits_broadcast(incoming.sparkSession, new_rows):
        incoming_keys = F.broadcast(incoming.select(key))
        to_merge = existing.join(incoming_keys, key, "semi")
        unchanged = existing.join(incoming_keys, key, "anti")
    # Deduplicate before applying the output schema, which may drop an ordering column.
    latest = latest_per_key(
        union_with_schema_evolution(to_merge, incoming, keep_new_columns=True),
        [key],
        order_by,
    )
    output_cols = union_with_schema_evolution(
        existing, incoming, keep_new_columns
    ).columns
    return union_with_schema_evolution(unchanged, latest, keep_new_columns=True).select(
        *output_cols
    )


def find_new_rows(
    df: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no match in `existing`, using a null-safe anti join on `columns`."""
    known_keys = existing.select(
        *(F.col(name).alias(f"_known_{name}") for name in columns)
    )
    return df.join(
        known_keys,
        [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in columns],
        "left_anti",
    )


def replace_keys(
    existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not in `incoming`."""
    return (
        incoming
        if existing is None
        else find_new_rows(existing, incoming, keys).unionByName(incoming)
    )
