"""Hot key detection and skew-aware joins."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.storage.scratch import materialize_as_parquet

HOT_KEY_SETTING = "spark.weirlake.hotKeyRows"
BROADCAST_SETTING = "spark.weirlake.broadcastRows"
LISTED_HOT_KEYS = 1000

_DEFAULT_HOT_KEY_ROWS = 25_000
_DEFAULT_BROADCAST_ROWS = 500_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key column. They affect the execution plan, never a job's result."""

    column: str
    values: tuple | DataFrame = ()
    """A tuple of values, or a materialized single-column DataFrame if there are many."""

    def __bool__(self) -> bool:
        return isinstance(self.values, DataFrame) or bool(self.values)

    def without_null(self) -> "HotKeys":
        if isinstance(self.values, DataFrame):
            return HotKeys(self.column, self.values.dropna())
        return HotKeys(
            self.column, tuple(value for value in self.values if value is not None)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (regular-key rows, hot-key rows). Null can be a hot key."""
        key = F.col(self.column)
        if isinstance(self.values, DataFrame):
            hot_values = self.sized(self.values.toDF("_hot"))
            return tuple(
                rows.join(hot_values, key.eqNullSafe(F.col("_hot")), how)
                for how in ("anti", "semi")
            )
        is_hot = key.isNotNull() & key.isin(list(self.without_null().values))
        is_hot = is_hot | key.isNull() if None in self.values else is_hot
        return rows.filter(~is_hot) if self else rows, rows.filter(is_hot)

    def sized(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with one row per hot key.

        The hint is skipped if there are so many hot keys that a shuffle distributes them anyway.
        """
        can_broadcast = isinstance(self.values, tuple) or fits_broadcast(
            df.sparkSession, self.values.count()
        )
        return F.broadcast(df) if can_broadcast else df


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys:
    """Sample `column` to estimate which values occur in more than `hotKeyRows` rows.

    Pass the source table if a derived DataFrame would be expensive to sample.
    """
    threshold = _hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        rows.select(column)
        .sample(fraction, seed=0)
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    hot_values = counts.filter(F.col("_rows") > threshold * fraction).select(column)
    collected = tuple(
        value for (value,) in hot_values.limit(LISTED_HOT_KEYS + 1).collect()
    )
    return HotKeys(
        column,
        (
            collected
            if len(collected) <= LISTED_HOT_KEYS
            else materialize_as_parquet(hot_values)
        ),
    )


def _hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def split_by_hot_keys(
    rows: DataFrame, hot_keys: HotKeys, distinct: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (regular-key rows, hot-key rows), deduplicating both if `distinct` is set.

    Regular rows are repartitioned by key for deduplication, so a later join or window on the key reuses the shuffle.
    """
    regular_rows, hot_rows = hot_keys.split(rows)
    return (
        (regular_rows.repartition(hot_keys.column).distinct(), hot_rows.distinct())
        if distinct
        else (regular_rows, hot_rows)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    distinct: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per key; `how` is inner, left, semi or anti.

    Hot-key rows avoid the join shuffle: their matching lookup rows, at most one per hot key, are broadcast.
    """
    regular_rows, hot_rows = split_by_hot_keys(rows, hot_keys, distinct)
    joined = regular_rows.join(table, hot_keys.column, how)
    if not hot_keys:
        return joined
    _, hot_lookup = hot_keys.without_null().split(table)
    return joined.unionByName(
        hot_rows.join(hot_keys.sized(hot_lookup), hot_keys.column, how)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys so that no single task produces all of a key's pairs.

    Each side of a hot key is split into salt buckets, and each pair of buckets is joined separately. Both inputs are
    read twice, so they should be cheap to compute. The join keys must have the same types on both sides.
    """
    spark = left.sparkSession
    num_partitions = shuffle_partitions(spark)
    # Serialize the join keys into one string. Spark may rewrite a multi-column join, causing another shuffle.
    join_key = F.to_json(F.struct(*keys)).alias("_key")
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    side_counts = {
        "_left_parts": F.count_if("_left"),
        "_right_parts": F.count_if(~F.col("_left")),
    }
    bucket_size = math.isqrt(_hot_key_rows(spark))
    bucket_counts = (
        F.least(F.ceil(count / bucket_size), F.lit(num_partitions)).alias(name)
        for name, count in side_counts.items()
    )
    hot_key_buckets = (
        tagged_keys.groupBy(*keys)
        .agg(*bucket_counts)
        .filter(F.col("_left_parts") * F.col("_right_parts") > 1)
    )
    salt_factors = materialize_as_parquet(
        hot_key_buckets.select(join_key, *side_counts)
    )
    if not (hot_key_count := salt_factors.count()):
        return left.join(right, keys)

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        joined = sized_lookup(
            rows.dropna(subset=keys).select("*", join_key),
            salt_factors,
            "_key",
            hot_key_count,
        )
        salted = joined.withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), F.coalesce(salt_col, F.lit(1)))
        )
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.coalesce(other_salt_col, F.lit(1)) - 1)),
        )
        return (
            replicated.withColumn("_key", F.concat_ws("/", "_key", *side_counts))
            .drop(*side_counts)
            .repartition(num_partitions, "_key")
        )

    return (
        add_salt(left, *side_counts)
        .join(add_salt(right, *reversed(side_counts)).drop(*keys), "_key")
        .drop("_key")
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is within the broadcast threshold. Assumes narrow rows, e.g. keys or a few numbers."""
    return row_count <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def sized_lookup(
    rows: DataFrame, table: DataFrame, column: str, table_rows: int, how: str = "left"
) -> DataFrame:
    """Join to a narrow lookup table of known size, broadcasting it if small enough or else using `lookup_join`."""
    if fits_broadcast(rows.sparkSession, table_rows):
        return rows.join(F.broadcast(table), column, how)
    return lookup_join(rows, table, find_hot_keys(rows, column), how)


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter a large table to the keys in `batch` to reduce the shuffle in a subsequent join.

    The batch should be cheap to count. If it is too large to broadcast its keys, the table is returned unchanged.
    """
    if not fits_broadcast(table.sparkSession, batch.count()):
        return table
    return table.join(F.broadcast(batch.select(column)), column, "semi")


def lookup_join_for_batch(batch: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Run a left `lookup_join` for a batch that is cheap to count.

    A small batch matches few lookup rows, so they are broadcast to avoid a shuffle.
    """
    if not fits_broadcast(batch.sparkSession, batch.count()):
        return lookup_join(batch, table, find_hot_keys(batch, column))
    matching_rows = table.join(F.broadcast(batch.select(column)), column, "semi")
    return batch.join(F.broadcast(matching_rows), column, "left")
