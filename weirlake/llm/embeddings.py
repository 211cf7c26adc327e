"""Near-duplicate embedding detection using collision-counting LSH (Huang et al., VLDB 2015).

Each random projection is sorted, and a vector collides with those inside a window centred on its own value. Pairs with
enough collisions are verified by cosine similarity. The minimum collision count is calibrated to the target recall at
the similarity threshold, so recall is higher for more similar pairs.

Over a whole table, each window would contain a fixed fraction of all rows. Collisions are therefore counted within
cells defined by random hyperplanes, using as many hash tables as the target recall requires. Exact duplicates are
collapsed first. Oversized cells are split into blocks, and block pairs are distributed across tasks. Tasks return
counts and one edge per vector rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.batches import Batches
from weirlake.llm.corpus import materialize_for_join, join_group_results
from weirlake.llm.graphs import find_component_roots, smallest_reachable
from weirlake.llm.ragged import RaggedArray
from weirlake.operators.skew import shuffle_partitions
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet

_WINDOW_DEVIATIONS = 2.0
_VERIFY_BATCH_VALUES = 1 << 17
_TILE_KEY_COLUMNS = ["group", "table", "cell", "low", "high"]


@dataclass(frozen=True)
class LshSearchConfig:
    """LSH search parameters.

    A pair with cosine similarity exactly at `threshold` is found with probability `recall`, regardless of input size.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 32
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def half_window(self) -> float:
        """Half-width of the collision window.

        The difference between two unit vectors' projections is normal, with standard deviation equal to their distance.
        """
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision threshold that uses at most half of the false-negative budget."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in binomial_cdf)

    def tables(self, n_hyperplanes: int) -> int:
        """Return the number of hash tables needed to keep bucketing within half of the false-negative budget."""
        miss_probability = (
            1 - (1 - math.acos(self.threshold) / math.pi) ** n_hyperplanes
        )
        return (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if n_hyperplanes
            else 1
        )


def cluster_embeddings(
    vectors: DataFrame, search: LshSearchConfig = LshSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    For each (vec_id, embedding, label) row, returns vec_id, n_links, component_id (the smallest id in the component)
    and kept. Other columns are ignored, and empty input gives an empty result.

    Two vectors are linked if they have the same label and dimension and their double-precision cosine similarity meets
    the threshold. A vector is never linked if it has a null label, is null, empty or all zeros, or contains a
    non-finite value. Duplicate rows count as separate copies and each get an output row. component_id is null only if
    every id in the component is null.
    """
    input_df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    nodes = materialize_as_parquet(
        input_df.filter(_is_comparable())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns(
            {
                "digest": _embedding_digest(),
                "group": F.struct("label", F.size("embedding").alias("length")),
            }
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    tiles = (
        _assign_tiles(nodes, search)
        .repartition(shuffle_partitions(vectors.sparkSession), *_TILE_KEY_COLUMNS)
        .groupBy(*_TILE_KEY_COLUMNS)
    )
    edges = materialize_as_parquet(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, search), "a long, b long, links long"
        )
    )
    node_results = (
        nodes.join(
            edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(smallest_reachable(nodes, edges), "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "first").alias("smallest"),
        )
        .filter(F.col("n_links") > 0)
    )
    component_id = F.coalesce("smallest", "vec_id")
    return join_group_results(
        input_df.select("vec_id", _embedding_digest().alias("digest")),
        node_results,
        "digest",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported embedding's near-duplicate count within its label and its cluster representative."""
    return cluster_embeddings(exported_table(spark, data_dir, "embeddings"))


def collision_counts(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections in which each target falls inside each query's window.

    Both inputs have one row per projection and one column per vector.
    """
    counts = np.zeros((queries.shape[1], targets.shape[1]), np.uint16)
    rank = np.empty(targets.shape[1], np.uint32)
    for centres, values in zip(queries, targets):
        order = np.argsort(values)
        rank[order] = np.arange(len(order))
        starts = np.searchsorted(values[order], centres - half_window).astype(np.uint32)
        ends = np.searchsorted(values[order], centres + half_window, "right").astype(
            np.uint32
        )
        counts += rank - starts[:, None] < (ends - starts)[:, None]
    return counts


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _embedding_digest() -> Column:
    """Hash the label and embedding into a 128-bit join key, or null if the vector is not comparable."""
    hashes = [F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in range(2)]
    return F.when(_is_comparable(), F.concat_ws(":", *hashes))


def _assign_tiles(nodes: DataFrame, search: LshSearchConfig) -> DataFrame:
    """Replicate each vector once per hash table and per block pair (low, high) of its cell that includes it."""
    n_hyperplanes = F.greatest(
        F.ceil(F.log2(F.col("count") / search.block_rows)), F.lit(0)
    ).alias("hyperplanes")
    with_hyperplanes = nodes.join(
        materialize_for_join(
            nodes.groupBy("group").count().select("group", n_hyperplanes)
        ),
        "group",
    )
    members = with_hyperplanes.select(
        "group", "node", "copies", "embedding", "hyperplanes"
    )
    output_schema = members.withColumn("cells", F.lit(None).cast("array<long>")).schema
    with_cells = materialize_as_parquet(
        members.mapInArrow(partial(_assign_cells, search=search), output_schema)
    )
    cell_assignments = with_cells.select(
        "*", F.posexplode("cells").alias("table", "cell")
    )
    oversized_cells = (
        cell_assignments.groupBy(*_TILE_KEY_COLUMNS[:3])
        .count()
        .filter(F.col("count") > 2 * search.block_rows)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / search.block_rows), F.lit(1))
    return (
        cell_assignments.join(
            materialize_for_join(oversized_cells), _TILE_KEY_COLUMNS[:3], "left"
        )
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            *_TILE_KEY_COLUMNS,
            "block",
            "node",
            "copies",
            "embedding",
            F.slice("cells", 1, F.col("table")).alias("earlier")
        )
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    values = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _assign_cells(
    batches: Batches, search: LshSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.column_stack(
            [batch["embedding"].value_lengths(), batch["hyperplanes"]]
        )
        for dim, n_hyperplanes in np.unique(shapes, axis=0):
            rows = batch.filter((shapes == (dim, n_hyperplanes)).all(axis=1))
            n_tables = search.tables(n_hyperplanes)
            normals = np.random.default_rng([search.seed, 0]).standard_normal(
                (dim, n_tables * n_hyperplanes)
            )
            sign_bits = (_rescale_embeddings(rows["embedding"]) @ normals > 0).reshape(
                len(rows), n_tables, n_hyperplanes
            )
            cells = RaggedArray(
                (sign_bits @ (1 << np.arange(n_hyperplanes))).ravel(),
                np.arange(len(rows) + 1) * n_tables,
            )
            yield rows.append_column("cells", cells.to_lists())


def _search_tile(tile: pa.Table, search: LshSearchConfig) -> pa.Table:
    """Return (a, b, links) per linked vector in the tile: its node, its local component root and its linked row count.

    To avoid double counting, a pair is only considered in the first hash table in which it shares a cell.
    """
    batch = tile.combine_chunks().to_batches()[0]
    vectors = _rescale_embeddings(batch["embedding"])
    block_ids = batch["block"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    low = batch["low"][0].as_py()
    high = batch["high"][0].as_py()
    queries = np.flatnonzero(block_ids == low)
    targets = np.flatnonzero(block_ids == high)
    candidates = (queries[:, None] < targets) | (low != high)
    for cells in _to_matrix(batch["earlier"]).T:
        candidates &= cells[queries, None] != cells[targets]
    if candidates.any():
        directions = np.random.default_rng([search.seed, 1]).standard_normal(
            (search.projections, vectors.shape[1])
        )
        projected = directions @ vectors.T / norms
        counts = collision_counts(
            projected[:, queries], projected[:, targets], search.half_window
        )
        candidates &= counts >= search.min_collisions
    left, right = np.nonzero(candidates)
    left, right = queries[left], targets[right]
    is_similar = (
        _dot_products(vectors, left, right) / (norms[left] * norms[right])
        >= search.threshold
    )
    left, right = left[is_similar], right[is_similar]
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[find_component_roots(len(nodes), left, right)]
    return pa.table(
        {"a": nodes, "b": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = 1 + _VERIFY_BATCH_VALUES // vectors.shape[1]
    for start in range(0, len(left), batch_size):
        pairs = slice(start, start + batch_size)
        products[pairs] = np.einsum(
            "ij,ij->i", vectors[left[pairs]], vectors[right[pairs]]
        )
    return products
