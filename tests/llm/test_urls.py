"""URL classification tests. All URLs are synthetic."""

import random
import re
from importlib.resources import files

import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.llm.support import create_test_df, physical_plan, generate_text
from tests.support import assert_rows_equal, query_duckdb, collect_sorted_tuples
from weirlake.llm import urls

# Maps each URL to its expected (host, path, matching rule).
URL_RULE_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/1": ("", "", None),
    "https://Example.ORG/es/1?x=/#y": ("example.org", "/es/1", "example.org/es/"),
    "http://a.example.org/en/15": ("a.example.org", "/en/15", "example.org/en/1"),
    "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "://com/de/\n": ("com", "/de/\n", "com/de/"),
    "x://ÉA.com/fr/" + "é" * 50_000: ("Éa.com", "/fr/" + "é" * 50_000, "com/fr/"),
}


def pages(spark, page_urls, ids=None, **extra_columns):
    ids = range(len(page_urls)) if ids is None else ids
    return create_test_df(
        spark,
        page_id=(ids, pa.int64()),
        url=(list(page_urls), pa.string()),
        **extra_columns,
    )


def generate_labelled_urls(spark, seeds):
    """Generate labelled URLs. Spam has a random host, a long query string, or both a .test TLD and a deep path."""

    def generate_url(seed):
        rng = random.Random(seed)
        variant = seed % 6
        host = f"{rng.getrandbits(64):x}" if variant == 0 else generate_text(seed, 1)
        tld = "test" if variant in (2, 3) else "example"
        path = generate_text(
            seed, rng.randint(5, 7) if variant in (2, 4) else rng.randint(1, 3)
        ).replace(" ", "/")
        query = "&".join(
            f"p{n}={rng.randint(0, 999)}"
            for n in range(rng.randint(4, 7) if variant == 1 else 1)
        )
        return f"https://{host}.{tld}/{path}?{query}"

    return pages(
        spark,
        list(map(generate_url, seeds)),
        list(seeds),
        blocked=([seed % 6 < 3 for seed in seeds], pa.bool_()),
    )


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(
        generate_labelled_urls(spark, range(900)), trees=8, max_per_class=300
    )


def test_model_generalizes_to_unseen_urls(spark, model):
    verdicts = collect_sorted_tuples(
        urls.classify_urls(generate_labelled_urls(spark, range(1000, 1600)), [], model),
        "page_id",
        "verdict",
    )
    assert sum(
        (verdict == "block") == (seed % 6 < 3) for seed, verdict in verdicts
    ) >= 0.97 * len(verdicts)


def test_edge_case_urls_match_longest_rule(spark, model):
    results = sorted(
        collect_sorted_tuples(
            urls.classify_urls(pages(spark, URL_RULE_CASES), urls.PAGE_RULES, model)
        )
    )
    assert [row[1:4] for row in results] == list(URL_RULE_CASES.values())
    verdict_by_rule = {rule.name: rule.verdict for rule in urls.PAGE_RULES}
    for *_, rule, verdict, score in results:
        assert 0 <= score <= 1 and verdict == verdict_by_rule.get(
            rule, "block" if score >= 0.5 else "allow"
        )


def test_rule_matching_prefers_block_on_tie_and_preserves_duplicates(spark):
    rules = [urls.UrlRule("allow", "a.com", "/"), urls.UrlRule("block", "com", "/xy")]
    matched_df = urls.match_url_rules(
        pages(spark, ["http://a.com/xyz"] * 3, [1, 1, None]), rules
    )
    assert collect_sorted_tuples(matched_df, "page_id", "verdict") == [
        (None, "block"),
        (1, "block"),
        (1, "block"),
    ]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([True, None], "block")]
)
def test_insufficient_labels_produce_constant_model(spark, labels, verdict):
    constant_model = urls.train_url_model(
        pages(spark, ["http://a.com/"] * len(labels), blocked=(labels, pa.bool_()))
    )
    assert collect_sorted_tuples(
        urls.classify_urls(pages(spark, ["http://b.net/"]), [], constant_model),
        "verdict",
    ) == [(verdict,)]
    assert urls.classify_urls(pages(spark, []), [], constant_model).count() == 0


def test_compiled_sql_matches_gbt_probabilities(spark):
    training_df = spark.range(300).selectExpr(
        "id % 17 AS x", "id % 7 / -3 AS y", "double(id % 17 > id % 7 * 2) AS label"
    )
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        training_df
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=2).fit(features_df)
    scored_df = gbt_model.transform(features_df).withColumn(
        "features", F.struct("x", "y")
    )
    error = (
        F.expr(urls._model_to_sql(spark, gbt_model, ["x", "y"]))
        - vector_to_array("probability")[1]
    )
    assert scored_df.agg(F.max(F.abs(error))).first()[0] < 1e-12


def test_page_verdicts_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = urls.page_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|UDF", physical_plan(verdicts_df))
    unmatched_rows = collect_sorted_tuples(
        verdicts_df.where("rule IS NULL"), "host", "verdict"
    )
    assert {
        verdict
        for host, verdict in unmatched_rows
        if "casino" in host or "spam" in host
    } == {"block"}
    assert sum(verdict == "allow" for _, verdict in unmatched_rows) > 0.9 * len(
        unmatched_rows
    )
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    ).drop("score")
    assert_rows_equal(
        rule_verdicts_df,
        query_duckdb(
            data_dir, (files("weirlake.llm") / "page_rule_matches.sql").read_text()
        ),
    )
