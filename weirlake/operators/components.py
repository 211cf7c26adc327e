"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.operators.skew import sized_lookup
from weirlake.storage.scratch import materialize_as_parquet

_STEPS_BY_VALUE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another by an edge (a, b).

    Each component is labelled with one of its nodes. Each iteration relabels every node with its
    lowest-ranked neighbour (including itself) under a new random ranking. The graph shrinks by a constant
    factor, so even a long chain converges in a logarithmic number of progressively cheaper iterations.
    The first iterations rank nodes by value, which immediately resolves the common case of a star
    centred on its smallest node.
    """
    steps = []
    edges = _simplify_edges(edges)
    while edge_count := edges.count():
        step_labels = materialize_as_parquet(
            _find_min_neighbours(edges, seed=len(steps))
        )
        steps.append((step_labels, 2 * edge_count))
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", *steps[-1]), "b", *steps[-1])
        )
    if not steps:
        return edges.toDF("node", "component")
    labels, label_count = steps.pop()
    for step_labels, step_label_count in reversed(steps):
        labels = _relabel_nodes(step_labels, "component", labels, label_count)
        label_count = step_label_count
    return labels.select("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize_as_parquet(ordered.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return (
            F.col(node_col)
            if seed < _STEPS_BY_VALUE
            else F.xxhash64(F.lit(seed), node_col)
        )

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, label_count: int
) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = sized_lookup(df, label_lookup, column, label_count)
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")
