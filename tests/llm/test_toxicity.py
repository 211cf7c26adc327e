"""Toxicity model tests. All sentences and obfuscated insults are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import toxicity
from weirlake.llm.corpus import held_out
from weirlake.llm.ragged import RaggedArray
from weirlake.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks

INSULTS = ["idiot", "stupid", "worthless", "moron"]
INSULTS_WITH_SEPARATORS = ["IDIOT!", "i.d.i.o.t", "id*iot", "i d i o t", "mo\u200bron"]
OBFUSCATED_INSULTS = [
    *INSULTS_WITH_SEPARATORS,
    "stuupid",
    "stxupid",
    "worthxless",
    "wortthlesss",
]


def create_labelled_sentences(spark, texts, labels):
    return documents(spark, texts, toxic=(labels, pa.int32()))


def embed_in_sentence(seed, word):
    return f"{generate_text(seed, 5)} {word} {generate_text(-seed, 4)}."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        embed_in_sentence(seed, INSULTS[seed // 4 % 4] if seed % 4 == 0 else "")
        for seed in range(1, 401)
    ]
    labels = [int(seed % 4 == 0) for seed in range(1, 401)]
    return toxicity.train_toxicity_model(
        create_labelled_sentences(
            spark, [*texts, None, "", "idiot"], [*labels, 1, 0, None]
        ),
        fits=3,
    )


def plain_features(word):
    padded, features = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            features["".join(padded[index] for index in indices)] += DECAY**skipped
    norm = math.hypot(*features.values())
    return Counter(
        {subsequence: weight / norm for subsequence, weight in features.items()}
    )


def test_kernel_matches_reference_implementation():
    words = [
        "a",
        "ab",
        "idiot",
        "idxiot",
        "aaaaaaa",
        "banana",
        "bandana",
        "größe",
        "日本語",
    ]
    features = list(map(plain_features, words))
    expected = [
        [sum(weight * right[key] for key, weight in left.items()) for right in features]
        for left in features
    ]
    assert np.allclose(
        Landmarks(RaggedArray.of_strings(words)).kernel(RaggedArray.of_strings(words)),
        expected,
        atol=1e-5,
    )


def test_flags_obfuscated_insults_without_false_positives(spark, model):
    texts = [
        embed_in_sentence(1000 + seed, word)
        for seed, word in enumerate([*OBFUSCATED_INSULTS, *[""] * 200])
    ]
    flagged = collect_sorted_tuples(
        toxicity.score_toxicity(documents(spark, texts), model).filter("score >= 0.5"),
        "doc_id",
    )
    assert [OBFUSCATED_INSULTS[doc_id] for (doc_id,) in flagged] == OBFUSCATED_INSULTS


def test_scores_edge_case_and_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x" * 100_000, f"{generate_text(0, 700_000)} stupid"]
    results = collect_by_id(toxicity.score_toxicity(documents(spark, texts), model))
    assert all(0 <= results[doc_id]["score"] < 0.5 for doc_id in range(len(texts) - 1))
    assert [
        (results[doc_id]["score"], results[doc_id]["word"]) for doc_id in range(3)
    ] == [(0, None)] * 3
    assert (
        results[len(texts) - 1]["score"] > 0.5
        and results[len(texts) - 1]["word"] == "stupid"
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    scored_df = toxicity.score_toxicity(
        documents(spark, ["moron moron"] * 2 + ["theron"], [1, 1, None]), model
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "word") == [
        (None, "theron"),
        (1, "moron"),
        (1, "moron"),
    ]
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [0, 0]])
def test_model_without_positive_examples_predicts_non_toxic(spark, labels):
    negative_only_model = toxicity.train_toxicity_model(
        create_labelled_sentences(spark, ["fine words"] * len(labels), labels)
    )
    assert (
        toxicity.score_toxicity(documents(spark, ["idiot"]), negative_only_model)
        .first()
        .score
        < 0.5
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    results = collect_by_id(toxicity.document_toxicity(spark, str(tmp_path)))
    held_out_rows = [
        row
        for row in read_table(data_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], results[row["doc_id"]]["predicted"]) for row in held_out_rows
    )
    assert (
        confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )
