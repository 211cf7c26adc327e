"""Detect benchmark contamination in a corpus, including items with substituted numbers, names or units.

Texts are normalized to templates, and sliding token windows are joined on their hash. Matching windows that place an
item at the same document offset form an alignment. An alignment counts only if its slot substitutions are consistent:
a value repeated in the item always has the same replacement, and distinct names stay distinct. Windows are also joined
verbatim, which catches copies that are entirely numeric or whose casing no longer identifies names.

A document's excerpt is the set of its windows that also occur in the benchmark, with positions relative to the first
match. The result depends only on the excerpt, so excerpts are deduplicated before alignment. A prompt shared by many
documents and items therefore costs O(documents + items) rather than O(documents * items).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.batches import Batches, split_batches_by_bytes, map_text_batches
from weirlake.llm.corpus import (
    ROW_KEY_TYPE,
    materialize_for_join,
    pack_rows_with_key,
    join_group_results,
    row_key,
    sanitized_text,
)
from weirlake.llm.ragged import RaggedArray, concat_ranges
from weirlake.llm.templates import NAME, PRONOUN, TemplateBatch
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet

_WINDOW_SCHEMA = "hash long, position long, values array<long>"
_BLOOM_BITS_PER_WINDOW = 1024
_MAX_BLOOM_BITS = 1 << 29


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark item in a document.

    Matching windows must cover at least a `min_share` fraction of the item's tokens, or at least `min_tokens` tokens.
    Items shorter than `window` must match in full. Items shorter than `shortest_item` are skipped because they would
    produce false positives.
    """

    window: int = 8
    min_share: float = 0.5
    min_tokens: int = 13
    shortest_item: int = 5


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns doc_id, contaminated and n_items for each row, plus item_id, coverage and reparameterised for the item
    with the highest coverage. Ties go to the smallest item_id.

    `benchmark` must have `item_id` and `text` columns. Items are deduplicated by text, keeping the smallest id. Null
    or empty documents and items never match, and long ones are not truncated. Each row is evaluated on its own text,
    even if its id is null or duplicated. If the benchmark is empty, no rows are flagged.
    """
    matches = _match_benchmark_items(documents, benchmark, rule)
    return (
        documents.select(row_key())
        .join(materialize_for_join(matches), "key", "left")
        .select(
            "key.doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `detect_contamination` flags and return the rest unchanged."""
    contaminated_keys = _match_benchmark_items(documents, benchmark, rule).select("key")
    return (
        pack_rows_with_key(documents)
        .join(materialize_for_join(contaminated_keys), "key", "anti")
        .select("row.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run contamination detection on the exported documents and benchmark tables."""
    return detect_contamination(
        exported_table(spark, data_dir, "documents"),
        exported_table(spark, data_dir, "benchmark"),
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return (key, n, best) per contaminated document, with its matched item count and highest-coverage item."""
    items = benchmark.groupBy(sanitized_text()).agg(
        F.min(F.col("item_id").cast("long")).alias("doc_id")
    )
    item_windows = materialize_for_join(
        items.select(row_key(), "text").mapInArrow(
            partial(_item_windows, rule=rule),
            f"key {ROW_KEY_TYPE}, {_WINDOW_SCHEMA}, kinds array<byte>, tokens long, canonical boolean",
        )
    ).withColumnsRenamed(
        {"key": "item", "position": "item_position", "values": "originals"}
    )
    widths = [
        value
        for (value,) in item_windows.select(_window_width(rule)).distinct().collect()
    ]
    extract_windows = partial(
        _document_windows, widths=widths, sieve=_build_bloom_filter(item_windows)
    )
    windows = map_text_batches(
        documents.select(row_key(), sanitized_text()),
        extract_windows,
        f"key {ROW_KEY_TYPE}, {_WINDOW_SCHEMA}",
    )
    matched_windows = join_group_results(
        materialize_as_parquet(windows),
        item_windows.select("hash").distinct(),
        "hash",
        "semi",
    )
    excerpts = materialize_as_parquet(_aggregate_matched_windows(matched_windows))
    unique_excerpt_windows = (
        excerpts.drop("key")
        .dropDuplicates(["excerpt"])
        .select("excerpt", F.inline("windows"))
    )
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    matched_items = _items_held(unique_excerpt_windows, item_windows, rule)
    excerpt_results = matched_items.groupBy("excerpt").agg(
        F.count("*").alias("n"), F.min(ranked_match).alias("best")
    )
    return join_group_results(
        excerpts.select("key", "excerpt"), excerpt_results, "excerpt", "inner"
    ).drop("excerpt")


def _aggregate_matched_windows(matched_windows: DataFrame) -> DataFrame:
    """Return (key, windows, excerpt) per document, where `excerpt` is a digest of its matched windows.

    Each collected array is bounded by the size of its document.
    """
    window = F.struct("position", "hash", "values")
    grouped = matched_windows.groupBy("key").agg(
        F.collect_set(window).alias("windows"), F.min("position").alias("first")
    )
    relative_windows = F.transform(
        "windows", lambda w: w.withField("position", w["position"] - F.col("first"))
    )
    normalized = grouped.select("key", F.sort_array(relative_windows).alias("windows"))
    return normalized.withColumn("excerpt", F.sha2(F.to_json("windows"), 256))


def _items_held(
    windows: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return (excerpt, item_id, coverage, reparameterised) for each item matched in each excerpt.

    Each aggregation group is bounded by the size of its item.
    """
    width = _window_width(rule)
    alignments = (
        windows.join(item_windows, "hash")
        .groupBy(
            "excerpt",
            "item",
            "tokens",
            "canonical",
            F.col("position") - F.col("item_position"),
        )
        .agg(
            F.collect_set("item_position").alias("starts"),
            _collect_array_union(F.arrays_zip("kinds", "originals", "values")).alias(
                "slots"
            ),
        )
    )
    has_substitution = F.exists(
        "slots", lambda slot: slot["originals"] != slot["values"]
    )
    matches = (
        alignments.filter(_has_consistent_substitutions(F.col("slots")))
        .groupBy("excerpt", "item", "tokens")
        .agg(
            _collect_array_union(F.array_sort("starts")).alias("starts"),
            F.bool_or(has_substitution).alias("reparameterised"),
        )
    )
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform("starts", lambda start: F.sequence(start, start + width - 1))
        )
    )
    return (
        matches.withColumn("covered", F.size(covered_positions))
        .withColumn("coverage", F.col("covered") / F.col("tokens"))
        .filter(
            (F.col("coverage") >= rule.min_share)
            | (F.col("covered") >= rule.min_tokens)
        )
        .select(
            "excerpt",
            F.col("item.doc_id").alias("item_id"),
            "coverage",
            "reparameterised",
        )
    )


def _window_width(rule: ContaminationRule) -> Column:
    return F.least("tokens", F.lit(rule.window))


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that each original value other than a pronoun has one replacement and that no two names share one."""

    def is_unique(substitutions: Column, field: str) -> Column:
        return F.size(F.array_distinct(substitutions[field])) == F.size(substitutions)

    non_pronoun_slots = F.filter(slots, lambda slot: slot["kinds"] != PRONOUN)
    name_slots = F.filter(slots, lambda slot: slot["kinds"] == NAME)
    return is_unique(non_pronoun_slots, "originals") & is_unique(name_slots, "values")


def _build_bloom_filter(item_windows: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter that prunes non-matching windows before the join.

    The filter is at most 64 MB and is indexed by the leading bits of the window hash.
    """
    target_bits = min(
        max(item_windows.count(), 1) * _BLOOM_BITS_PER_WINDOW, _MAX_BLOOM_BITS
    )
    address_bits = (target_bits - 1).bit_length()
    addresses = item_windows.select(
        F.shiftrightunsigned("hash", 64 - address_bits).alias("address")
    )
    nonzero_words = (
        addresses.groupBy(F.shiftright("address", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(address & 63)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << address_bits - 6, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(words)


def _probe_bloom_filter(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    addresses = (hashes >> 64 - (64 * len(sieve) - 1).bit_length()).view(np.int64)
    return np.flatnonzero(sieve.take(addresses >> 6) >> (addresses & 63) & 1)


def _item_windows(
    batches: Batches, rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    """Yield every item window verbatim, and also as a template if it has slots that make up at most half of it."""
    for batch in split_batches_by_bytes(batches):
        templates = TemplateBatch(batch["text"].to_pylist())
        token_counts = np.diff(templates.offsets)
        widths = np.minimum(token_counts, rule.window)
        for width, canonical in product(
            np.unique(widths[token_counts >= rule.shortest_item]), (False, True)
        ):
            window_counts = np.where(
                (widths == width) & (token_counts >= rule.shortest_item),
                token_counts - width + 1,
                0,
            )
            starts = concat_ranges(templates.offsets[:-1], window_counts)
            row_indices = np.repeat(np.arange(len(batch)), window_counts)
            slots = templates.slots(starts, width if canonical else 0)
            columns = _window_columns(
                batch,
                templates,
                row_indices,
                starts,
                templates.windows(width, canonical),
                slots,
            )
            columns |= {
                "kinds": RaggedArray(
                    templates.kinds[slots.values], slots.offsets
                ).to_lists(),
                "tokens": token_counts[row_indices],
                "canonical": np.full(len(starts), canonical),
            }
            yield pa.record_batch(columns).filter(
                ((slots.lengths > 0) == canonical) & (2 * slots.lengths <= width)
            )


def _document_windows(
    batches: Batches, widths: list[int], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        templates = TemplateBatch(batch["text"].to_pylist())
        for width, canonical in product(widths, (False, True)):
            hashes = templates.windows(width, canonical)
            starts = _probe_bloom_filter(hashes, sieve.value)
            row_indices = np.searchsorted(templates.offsets, starts, "right") - 1
            slots = templates.slots(starts, width if canonical else 0)
            is_valid = (starts + width <= templates.offsets[row_indices + 1]) & (
                (slots.lengths > 0) == canonical
            )
            yield pa.record_batch(
                _window_columns(batch, templates, row_indices, starts, hashes, slots)
            ).filter(is_valid)


def _window_columns(
    batch: pa.RecordBatch,
    templates: TemplateBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    slots: RaggedArray,
) -> dict:
    return {
        "key": batch["key"].take(row_indices),
        "hash": hashes[starts].view(np.int64),
        "position": starts - templates.offsets[row_indices],
        "values": RaggedArray(
            templates.values[slots.values].view(np.int64), slots.offsets
        ).to_lists(),
    }
