import math

import numpy as np
import pyarrow as pa

from tests.llm.support import create_test_df, brute_force_components
from tests.support import collect_sorted_tuples
from weirlake.llm.embeddings import (
    LshSearchConfig,
    collision_counts,
    cluster_embeddings,
)


def create_embeddings_df(spark, embeddings, labels, ids=None):
    return create_test_df(
        spark,
        vec_id=(range(len(labels)) if ids is None else ids, pa.int64()),
        embedding=(list(embeddings), pa.list_(pa.float64())),
        label=(labels, pa.int32()),
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Generate vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_match_brute_force_on_skewed_data(spark, at_scale):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((200, 32)))
    chain = [base_vectors[0]]
    for _ in range(19):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.983))
    cluster = generate_vectors_at_cosine(rng, np.tile(base_vectors[1], (180, 1)), 0.99)
    above_threshold = generate_vectors_at_cosine(rng, base_vectors[2:62], 0.9801)
    below_threshold = generate_vectors_at_cosine(rng, base_vectors[62:122], 0.9799)
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            above_threshold,
            below_threshold,
            cluster[:20] * 4,
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 10 == 3, 1, 0)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    result_df = cluster_embeddings(
        create_embeddings_df(spark, vectors, labels), LshSearchConfig(block_rows=40)
    )
    assert collect_sorted_tuples(result_df) == [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_recall_at_threshold_meets_target(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(rng, base_vectors, 0.980001)]
    )
    result_df = cluster_embeddings(
        create_embeddings_df(spark, vectors, [0] * len(vectors)),
        LshSearchConfig(recall=0.9, block_rows=200),
    )
    assert 0.9 <= result_df.filter("n_links = 1").count() / len(vectors) < 1


def test_collisions_are_counted_in_windows_around_each_query():
    queries, candidates = np.random.default_rng(2).standard_normal((2, 12, 50))
    expected = (np.abs(queries[:, :, None] - candidates[:, None, :]) <= 0.4).sum(axis=0)
    assert np.array_equal(collision_counts(queries, candidates, 0.4), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 2.0],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 0)]
    )
    duplicates = [
        (50, [1.0, 2.0]),
        (50, [1.0, 2.0]),
        (None, [1.0, 2.0]),
        (51, [1e300, 2e300]),
        (52, [1e-300, 2e-300]),
    ]
    ids = [*range(len(singletons)), *(vec_id for vec_id, _ in duplicates)]
    embeddings, labels = zip(*singletons, *((vector, 0) for _, vector in duplicates))
    assert collect_sorted_tuples(
        cluster_embeddings(create_embeddings_df(spark, embeddings, labels, ids))
    ) == [
        (None, 4, 50, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        *((vec_id, 4, 50, vec_id == 50) for vec_id in (50, 50, 51, 52)),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [], [])).count() == 0
