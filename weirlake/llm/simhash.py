"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a byte-position index and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d bytes. An inverted index from (position, byte) to
fingerprints counts the matching bytes of each pair, and candidate pairs that meet this threshold are verified.

A single corpus-wide index would have only 2,048 posting lists and enumerate 1/32 of all pairs, so it is sharded.
Each shard holds the fingerprints that match at four given byte positions, chosen so that every near-duplicate pair
shares at least one shard. Oversized shards are split recursively in the same way. No match is missed at any scale.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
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
from weirlake.llm.graphs import smallest_reachable, to_star_edges
from weirlake.llm.ragged import RaggedArray, concat_ranges, run_offsets, slice_by_budget
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet

_FINGERPRINT_BYTES = 8
_SHARD_BYTES = 4
_SAMPLED_PER_FULL_SHARD = 32
_PAIR_BATCH_SIZE = 200_000


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 512,
) -> DataFrame:
    """Return doc_id, fingerprint (a long) and component_id (the connected component's smallest doc_id) for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint zero and are clustered normally. Long texts are hashed in full, and duplicate rows are preserved.
    component_id is null only if every id in the cluster is null. `shard_rows` controls how the work is distributed
    and does not affect the result.
    """
    clustered = _assign_representatives(
        documents, shingle_words, max_distance, shard_rows
    )
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, choosing the smallest id and breaking ties by text hash."""
    clustered = _assign_representatives(
        documents, shingle_words, max_distance, shard_rows
    )
    key_counts = clustered.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_for_join(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    rows = pack_rows_with_key(documents)
    deduplicated = rows.join(duplicate_keys, "key", "anti")
    duplicate_representatives = duplicate_keys.filter("leads")
    if not duplicate_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(duplicate_representatives, "key", "semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, its near-duplicate cluster, and whether it is the representative."""
    return cluster_by_simhash(exported_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_rows: int = 512
) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 1}"
        )
    shards = _build_postings(fingerprints, max_distance, shard_rows).groupBy(
        "mask", "bits"
    )
    candidate_shards = shards.agg(
        F.collect_list("fingerprint").alias("members")
    ).filter(F.size("members") > 1)
    return candidate_shards.select("members").mapInArrow(
        partial(_find_shard_edges, max_distance=max_distance), "a long, b long"
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return (key, fingerprint, leader) for each row, where `leader` is the key of the cluster's representative."""
    texts = documents.select(row_key(), sanitized_text().cast("binary").alias("text"))
    compute_fingerprints = partial(_fingerprint_batches, shingle_words=shingle_words)
    rows = materialize_as_parquet(
        map_text_batches(
            texts, compute_fingerprints, f"key {ROW_KEY_TYPE}, fingerprint long"
        )
    )
    nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    fingerprints = materialize_as_parquet(
        rows.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("n")
        )
    )
    nodes = fingerprints.withColumnRenamed("fingerprint", "node")
    components = smallest_reachable(
        nodes, find_fingerprint_edges(fingerprints, max_distance, shard_rows)
    )
    representatives = (
        nodes.join(components, "node", "left")
        .filter(F.col("smallest").isNotNull() | (F.col("n") > 1))
        .select(
            F.col("node").alias("fingerprint"),
            F.coalesce("smallest.key", "first.key").alias("leader"),
        )
    )
    return join_group_results(rows, representatives, "fingerprint").withColumn(
        "leader", F.coalesce("leader", "key")
    )


def _fingerprint_batches(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise strict majority of the shingle hashes. `bytes.lower` and `bytes.split` are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_postings(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return a (fingerprint, mask, bits) posting per fingerprint and shard. Shard members share the same masked bits.

    Shard sizes are estimated from a sample, which affects shard assignment but never causes a pair to be missed.
    """
    spark = fingerprints.sparkSession
    masks = _covering_masks(max_distance)
    postings = _explode_by_masks(
        fingerprints, F.array(*(F.lit(mask).cast("long") for mask in masks))
    )
    stride = max(1, shard_rows // _SAMPLED_PER_FULL_SHARD)
    while refinements := {
        mask: refined_masks
        for mask in masks
        if (refined_masks := _refine_mask(mask, max_distance, shard_rows))
    }:
        splittable_masks = spark.createDataFrame(
            pa.table({"mask": list(refinements), "finer": list(refinements.values())})
        )
        sample = postings.filter(F.xxhash64("fingerprint") % stride == 0)
        oversized_shards = (
            sample.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") * stride > shard_rows)
        )
        shards_to_split = materialize_for_join(
            oversized_shards.join(splittable_masks, "mask")
        )
        masks = [
            mask
            for (mask,) in shards_to_split.select(F.explode("finer"))
            .distinct()
            .collect()
        ]
        if masks:
            postings = _explode_by_masks(
                postings.join(shards_to_split, ["mask", "bits"], "left"),
                F.coalesce("finer", F.array("mask")),
            )
    return postings


def _explode_by_masks(rows: DataFrame, masks: Column) -> DataFrame:
    postings = rows.select("fingerprint", F.explode(masks).alias("mask"))
    return postings.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _covering_masks(max_distance: int) -> list[int]:
    """Greedily pick byte masks so that one still matches if any `max_distance` bytes differ (14 masks for distance 3)."""
    candidates = list(
        combinations(
            range(_FINGERPRINT_BYTES),
            min(_SHARD_BYTES, _FINGERPRINT_BYTES - max_distance),
        )
    )
    uncovered = [
        set(differing)
        for differing in combinations(range(_FINGERPRINT_BYTES), max_distance)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                differing.isdisjoint(candidate) for differing in uncovered
            ),
        )
        uncovered = [
            differing for differing in uncovered if not differing.isdisjoint(best)
        ]
        masks.append(_to_signed_int64(sum(0xFF << 8 * position for position in best)))
    return masks


def _refine_mask(mask: int, max_distance: int, shard_rows: int) -> list[int]:
    """Split the unmasked bits into `max_distance + 1` parts and return the mask extended with each part.

    Any pair within `max_distance` matches on at least one part. Returns an empty list if there are too few unmasked
    bits to split or to distinguish more than `shard_rows` fingerprints.
    """
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    if 2 ** len(unmasked_bits) <= shard_rows or len(unmasked_bits) <= max_distance:
        return []
    return [
        mask | _to_signed_int64(sum(1 << int(bit) for bit in part))
        for part in np.array_split(unmasked_bits, max_distance + 1)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _find_shard_edges(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Apply the count filter, verify candidates by Hamming distance, and emit one edge per connected fingerprint."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slice_by_budget(sizes * sizes // 2, _PAIR_BATCH_SIZE):
            shards = RaggedArray.of_lists(batch["members"][row_slice])
            left, right = _find_candidate_pairs(
                shards, _FINGERPRINT_BYTES - max_distance
            )
            bits = shards.values.view(np.uint64)
            is_near_duplicate = (
                np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            )
            yield to_star_edges(
                shards.values[left[is_near_duplicate]],
                shards.values[right[is_near_duplicate]],
            )


def _find_candidate_pairs(
    shards: RaggedArray, min_matching_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that share at least `min_matching_bytes` of their shard's (position, byte) posting lists."""
    count = len(shards.values)
    shard_ids = shards.owners
    encoded_pairs = []
    for byte_values in shards.values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T:
        order = np.lexsort((byte_values, shard_ids))
        posting_offsets = run_offsets(shard_ids[order], byte_values[order])
        next_positions = np.arange(1, count + 1)
        pair_counts = (
            np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - next_positions
        )
        encoded_pairs.append(
            np.repeat(order, pair_counts) * count
            + order[concat_ranges(next_positions, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    return np.divmod(pairs[match_counts >= min_matching_bytes], count)
