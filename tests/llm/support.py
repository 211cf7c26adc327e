"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "n",
    "score",
    "spans",
    "fingerprint",
    "ids",
    "hash",
    "word",
    "features",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two Words",
    "12 345.6 !!!",
    "it's they're  'll I'M \n\n  spaced\u00a0 out \u2003 \u3000\nx \x85 y \x1c z  ",
    "ÉCOLE école Straße İstanbul ǅ e\u0301 ﬁn ½",
    "日本語のテキスト 한국어 Привет мир مرحبا 👩‍👩‍👧 𝒳",
    "nul\x00byte <|endoftext|> \ufffd \U0010ffff",
]


def create_test_df(spark, **columns):
    """Build a two-partition DataFrame from (values, Arrow type) pairs, plus extra columns with conflicting names."""
    arrays = {
        name: pa.array(values, arrow_type)
        for name, (values, arrow_type) in columns.items()
    }
    num_rows = len(next(iter(arrays.values())))
    extra_columns = {
        name: pa.array([name] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
        if name not in arrays
    }
    return spark.createDataFrame(pa.table(arrays | extra_columns)).coalesce(2)


def documents(spark, texts, ids=None, **extra_columns):
    ids = range(len(texts)) if ids is None else ids
    return create_test_df(
        spark,
        doc_id=(list(ids), pa.int64()),
        text=(texts, pa.string()),
        **extra_columns
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}


def generate_text(
    seed, num_words, syllables="th er on an re he in ed nd ha at en es or ti"
):
    """Generate reproducible text of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return component_ids


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
