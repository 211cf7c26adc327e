"""Exact edit-distance self-join that uses blocking to avoid all-pairs comparison in large groups.

Based on the Pass-Join partition filter (Li, Deng, Wang and Feng, VLDB 2012): if a string is split into
k + 1 segments, any string within k edits contains one of them at nearly the same position. Addresses
often share a segment, such as their domain, so the filter is reapplied to the unmatched remainder of the
strings in oversized blocks until every block is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.operators.skew import sized_lookup
from weirlake.storage.scratch import materialize_as_parquet


def find_similar_pairs(
    df: DataFrame,
    group_col: str,
    text_col: str,
    max_distance: int,
    block_rows: int = 64,
) -> DataFrame:
    """Find pairs of distinct strings in the same group that are within `max_distance` edits.

    Returns one (group, text_a, text_b, distance) row per pair. Each block makes at most `block_rows`
    comparisons per entry; larger blocks are split, never truncated.
    """
    texts = (
        df.select(F.col(group_col).alias("group"), F.col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    entries = _block_by_length(texts, max_distance)
    matches = []
    while True:
        entries = materialize_as_parquet(entries)
        oversized_blocks = materialize_as_parquet(
            _find_oversized_blocks(entries, max_distance, block_rows)
        )
        oversized_count = oversized_blocks.count()
        if not oversized_count:
            matches.append(_compare_candidates(entries, max_distance))
            return union_all(matches).distinct().withColumnRenamed("group", group_col)
        matches.append(
            _compare_candidates(
                sized_lookup(
                    entries, oversized_blocks, "block", oversized_count, "anti"
                ),
                max_distance,
            )
        )
        entries_to_split = sized_lookup(
            entries, oversized_blocks, "block", oversized_count, "semi"
        )
        entries = _split_blocks(
            _strip_common_affixes(entries_to_split, oversized_count), max_distance
        )


def _block_by_length(texts: DataFrame, max_distance: int) -> DataFrame:
    """Block strings by length. Each also probes its own block and those up to `max_distance` characters shorter.

    `rest` is the unmatched remainder of the string; `size` is the remainder length of the block's members.
    """
    roles = [
        (False, 0),
        *((True, length_diff) for length_diff in range(max_distance + 1)),
    ]
    role_structs = F.array(
        *(
            F.struct(F.lit(is_probe), F.lit(length_diff))
            for is_probe, length_diff in roles
        )
    )
    entries = texts.select("*", F.inline(role_structs).alias("probe", "excess"))
    with_size = entries.withColumn("size", F.length("text") - F.col("excess"))
    return with_size.filter(F.col("size") >= 0).select(
        "group",
        "text",
        "probe",
        F.xxhash64("group", "size").alias("block"),
        "size",
        F.col("text").alias("rest"),
    )


def _find_oversized_blocks(
    entries: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return the blocks whose member and probe counts both exceed `block_rows`.

    Blocks with at most `max_distance` unmatched characters are skipped, as they contain only near matches.
    """
    by_block = entries.filter(F.col("size") > max_distance).groupBy("block")
    smaller_side_count = F.least(
        F.count_if(F.col("probe")), F.count_if(~F.col("probe"))
    )
    return (
        by_block.agg(smaller_side_count.alias("rows"))
        .filter(F.col("rows") > block_rows)
        .select("block")
    )


def _strip_common_affixes(entries: DataFrame, block_count: int) -> DataFrame:
    """Strip each block's common prefix and suffix, since splitting on them would only duplicate the block."""

    def common_prefix_length(texts: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(texts), ""),
            F.split(F.max(texts), ""),
            lambda a, b: a.eqNullSafe(b),
        )
        return (
            F.array_position(F.array_append(char_matches, False), False).cast("int") - 1
        )

    rest, size = F.col("rest"), F.col("size")
    affix_lengths = entries.groupBy("block").agg(
        common_prefix_length(rest).alias("head"),
        common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    trim_length = F.least(F.col("head") + F.col("tail"), size)
    trimmed_cols = {
        "rest": rest.substr(F.col("head") + 1, F.length(rest) - trim_length),
        "size": size - trim_length,
    }
    return sized_lookup(
        entries, affix_lengths, "block", block_count, "inner"
    ).withColumns(trimmed_cols)


def _split_blocks(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split blocks by segment. Members emit their own segments; probes emit a substring for every feasible shift."""
    num_segments = max_distance + 1
    segment_shifts = [
        F.struct(F.lit(segment_index).alias("number"), F.lit(shift).alias("shift"))
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
    ]
    rest, size, segment_index, shift = map(F.col, ("rest", "size", "number", "shift"))

    def boundary(index: Column) -> Column:
        return F.floor(size * index / num_segments).cast("int")

    start = boundary(segment_index) + shift
    length = boundary(segment_index + 1) - boundary(segment_index)
    is_feasible = F.abs(F.length(rest) - size - shift) <= max_distance - segment_index
    in_bounds = (start >= 0) & (start + length <= F.length(rest))
    segments = entries.select("*", F.inline(F.array(*segment_shifts))).filter(
        is_feasible & in_bounds & (F.col("probe") | (shift == 0))
    )
    return segments.select(
        "group",
        "text",
        "probe",
        F.xxhash64("block", segment_index, rest.substr(start + 1, length)).alias(
            "block"
        ),
        (size - length).alias("size"),
        F.overlay(rest, F.lit(""), start + 1, length).alias("rest"),
    )


def _compare_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    members = entries.filter(~F.col("probe")).select(
        "block", "group", F.col("text").alias("text_a")
    )
    probes = entries.filter(F.col("probe")).select(
        "block", "group", F.col("text").alias("text_b")
    )
    in_canonical_order = (F.length("text_a") < F.length("text_b")) | (
        F.col("text_a") < F.col("text_b")
    )
    pairs = (
        members.join(probes, ["block", "group"])
        .filter(in_canonical_order)
        .drop("block")
    )
    return pairs.withColumn(
        "distance", F.levenshtein("text_a", "text_b", max_distance)
    ).filter(F.col("distance") > 0)
