import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_test_df,
    generate_text,
    brute_force_components,
)
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import simhash


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_clusters_match_brute_force(spark, data_root, tmp_path):
    base_words = generate_text(0, 400).split()
    near_duplicates = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 400, 10)
    ]
    sample_texts = [
        row["text"] for row in read_table(data_root / "sf0.001", "documents")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "TWO\twords",
        *near_duplicates,
        *sample_texts,
        generate_text(1, 70_000),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(plain_fingerprint, texts))
    components = brute_force_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    rows_by_id = collect_by_id(
        simhash.document_fingerprint_groups(spark, str(tmp_path))
    )
    assert {
        doc_id: (row["fingerprint"], row["component_id"])
        for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    }
    assert len(set(components.values())) < len(set(fingerprints))


def test_splitting_oversized_shards_preserves_connected_components(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(63)
    fingerprints = sorted(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 5)))
            for _ in range(900)
        }
    )
    fingerprints_df = create_test_df(spark, fingerprint=(fingerprints, pa.int64()))
    shard_sizes_df = (
        simhash._build_postings(fingerprints_df, 3, 48).groupBy("mask", "bits").count()
    )
    assert (
        max(size for (size,) in collect_sorted_tuples(shard_sizes_df, "count"))
        <= 48
        < shard_sizes_df.select("mask").distinct().count()
    )
    edges = set(
        collect_sorted_tuples(simhash.find_fingerprint_edges(fingerprints_df, 3, 48))
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    assert (
        brute_force_components(
            fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_mask_excludes_all_differing_bytes(distance):
    masks = simhash._covering_masks(distance)
    for differing_bytes in combinations(range(8), distance):
        assert any(
            mask & sum(0xFF << 8 * byte_index for byte_index in differing_bytes) == 0
            for mask in masks
        )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark, at_scale):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    ids, texts = zip(*rows, (9, None), (8, ""))
    input_df = documents(spark, list(texts), ids)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (8, ""),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).count() == 0
