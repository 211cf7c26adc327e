"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.operators.skew import fits_broadcast, sized_lookup
from weirlake.storage.scratch import materialize_as_parquet

ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents with null or reused ids. Duplicate rows share a key."""
    return F.struct(doc_id(), F.xxhash64("text").alias("digest")).alias("key")


def held_out() -> Column:
    """Flag the 20% of documents held out from training. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    ).alias("held_out")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside array functions, Spark would recompute it at every use."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def materialize_for_join(narrow_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small enough.

    Larger inputs fall back to a shuffle join and rely on Spark to split skewed partitions.
    """
    materialized = materialize_as_parquet(narrow_df)
    return (
        F.broadcast(materialized)
        if fits_broadcast(materialized.sparkSession, materialized.count())
        else materialized
    )


def join_group_results(
    df: DataFrame, group_results: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join each row to its group's single, narrow result row.

    The join is skew-safe: a large group is never sent to a single task, regardless of the number of groups.
    """
    materialized = materialize_as_parquet(group_results)
    return sized_lookup(df, materialized, join_key, materialized.count(), how)


def pack_rows_with_key(documents: DataFrame) -> DataFrame:
    """Return (key, row), nesting all columns in `row` to avoid name collisions. Unpack with `select("row.*")`."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def sample_per_class(
    df: DataFrame, label_col: str, id_col: str, limit: int
) -> DataFrame:
    """Draw a deterministic stratified training sample of about `limit` rows per class, keeping small classes whole.

    `label_col` must be a non-null boolean column. Rows are deduplicated on `label_col` and `id_col`.
    """
    hash_fraction = F.pmod(F.xxhash64(id_col), F.lit(1 << 53)) / (1 << 53)
    class_counts = dict(
        df.select(label_col, hash_fraction)
        .distinct()
        .groupBy(label_col)
        .count()
        .collect()
    )
    class_size = F.when(F.col(label_col), class_counts.get(True, 0)).otherwise(
        class_counts.get(False, 0)
    )
    return df.filter(hash_fraction * class_size < limit).dropDuplicates(
        [label_col, id_col]
    )
