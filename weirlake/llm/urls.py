"""Classify URLs using only Spark SQL functions: apply rules first, then fall back to gradient-boosted trees.

Features come from the URL string alone: lengths, depth, digits, entropy, query parameters, and suffix statistics from
labelled URLs. The trees are trained with Spark ML and compiled into a single SQL expression built from CASE clauses.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.corpus import materialize_for_join, sample_per_class
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path, materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate adult content, gambling, drugs or advertising.
BLOCKLIST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SUFFIX_KINDS = ("domain", "extension")
_PRIOR_URL_COUNT = 20
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


PAGE_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class UrlModel:
    """Trained URL classifier: a statistics table per suffix kind and a SQL expression for the block probability."""

    suffix_statistics: dict[str, DataFrame]
    blocked_share: float
    score_sql: str


def match_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, url, host, path, and the longest matching `rule` with its `verdict` (null if none matches).

    The host follows the first `://` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    `://`. Block rules take precedence over allow rules of the same length.
    """
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        match_expr = match_expr.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return _with_url_parts(pages.select("page_id", "url")).select(
        "*", F.inline(F.array(match_expr))
    )


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak (url, blocked) labels for unlabelled data: blocked if a keyword is a whole word in the host."""
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    return _with_url_parts(pages.select("url")).select(
        "url", has_keyword.alias("blocked")
    )


def train_url_model(
    labelled_df: DataFrame,
    trees: int = 20,
    max_depth: int = 4,
    max_per_class: int = 50_000,
) -> UrlModel:
    """Train on `url` and the boolean `blocked` label, dropping rows with a null label.

    Suffix statistics use all labelled rows. The trees are fitted on about `max_per_class` distinct URLs per class. With
    only one class, the model always predicts it; with no labelled rows, it blocks nothing.
    """
    parsed_df = _with_url_parts(
        labelled_df.select("url", "blocked").filter(F.col("blocked").isNotNull())
    )
    total_count, blocked_count = parsed_df.agg(
        F.count("*"), F.count_if("blocked")
    ).first()
    blocked_share = blocked_count / max(total_count, 1)
    statistics = {
        suffix: materialize_for_join(
            parsed_df.groupBy(_suffix(suffix)).agg(
                (F.count("*") / max(total_count, 1)).alias(f"{suffix}_frequency"),
                (
                    (F.count_if("blocked") + _PRIOR_URL_COUNT * blocked_share)
                    / (F.count("*") + _PRIOR_URL_COUNT)
                ).alias(f"{suffix}_risk"),
            )
        )
        for suffix in _SUFFIX_KINDS
    }
    if blocked_count in (0, total_count):
        return UrlModel(statistics, blocked_share, f"{blocked_share}D")
    sample = _with_features(
        sample_per_class(parsed_df, "blocked", "url", max_per_class),
        statistics,
        blocked_share,
    )
    train_df = materialize_as_parquet(
        sample.select(F.col("blocked").cast("double").alias("label"), "features.*")
    )
    assembled_df = VectorAssembler(
        inputCols=train_df.columns[1:], outputCol="features"
    ).transform(train_df)
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(assembled_df)
    return UrlModel(
        statistics,
        blocked_share,
        _model_to_sql(labelled_df.sparkSession, gbt_model, train_df.columns[1:]),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and score. If no rule matches, block when score >= `threshold`.

    Null URLs are treated as empty and long URLs are not truncated. Rows are classified independently, including
    duplicates and rows with a null id. Other columns are ignored, and an empty input gives an empty result.
    """
    features_df = _with_features(
        match_url_rules(pages, rules), model.suffix_statistics, model.blocked_share
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    scored_df = features_df.withColumn("score", F.expr(model.score_sql))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the default rules and a model trained on `label_by_keywords` labels."""
    pages = exported_table(spark, data_dir, "pages")
    return classify_urls(pages, PAGE_RULES, train_url_model(label_by_keywords(pages)))


def _with_url_parts(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    filled_df = df.withColumn("url", F.coalesce(F.col("url").cast("string"), F.lit("")))
    return filled_df.withColumns(
        {
            "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
            "path": path,
        }
    )


def _suffix(kind: str) -> Column:
    """Extract the top-level domain or the file extension, depending on `kind`."""
    if kind == "domain":
        return F.substring_index("host", ".", -1).alias(kind)
    return F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)).alias(kind)


def _count_matches(column: Column | str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern))


def _entropy(column: str) -> Column:
    """Compute the Shannon entropy of a string column in bits per character."""
    characters = F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda char: 1 - F.length(F.replace(column, char)) / F.length(column),
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )


def _with_features(
    df: DataFrame, statistics: dict[str, DataFrame], blocked_share: float
) -> DataFrame:
    query = F.regexp_extract("url", r"^[^?#]*+\?([^#]*)", 1)
    features = {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length(query),
        "host_depth": _count_matches("host", "[^.]+"),
        "path_depth": _count_matches("path", "[^/]+"),
        "host_hyphens": _count_matches("host", "-"),
        "digit_ratio": _count_matches("url", r"\d")
        / F.greatest(F.length("url"), F.lit(1)),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "path_entropy": _entropy("path"),
        "parameters": _count_matches(query, "[^&]+"),
        "numeric_parameters": _count_matches(query, r"=\d++(?![^&])"),
    }
    for suffix, stats_df in statistics.items():
        df = df.select("*", _suffix(suffix)).join(stats_df, suffix, "left")
        features[f"{suffix}_length"] = F.length(suffix)
        features[f"{suffix}_frequency"] = F.coalesce(f"{suffix}_frequency", F.lit(0.0))
        features[f"{suffix}_risk"] = F.coalesce(f"{suffix}_risk", F.lit(blocked_share))
    feature_cols = (
        value.cast("double").alias(name) for name, value in features.items()
    )
    return df.withColumn("features", F.struct(*feature_cols))


def _model_to_sql(
    spark: SparkSession, gbt_model: GBTClassificationModel, feature_names: list[str]
) -> str:
    """Compile the saved model into a SQL probability expression. Collects at most 2 ** (depth + 1) nodes per tree."""
    model_path = new_scratch_path(spark)
    gbt_model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        condition = f"features.{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"CASE WHEN {condition} THEN {node_to_sql(tree_id, node.leftChild)} ELSE {node_to_sql(tree_id, node.rightChild)} END"

    margin = " + ".join(
        f"{weight!r}D * ({node_to_sql(tree_id, 0)})"
        for tree_id, weight in enumerate(gbt_model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"
