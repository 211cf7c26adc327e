from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import language
from weirlake.llm.corpus import held_out
from weirlake.llm.ragged import lengths_to_offsets

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed",
    "bb": "qu ux oi ié ç ll za",
    "cc": "пр ив ет ми ро да",
}


def generate_language_text(lang, num_words, seed=1):
    return generate_text(seed, num_words, SYLLABLES[lang])


def create_labelled_documents(spark, texts, labels):
    return documents(spark, texts, lang=(labels, pa.string()))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_language_text(lang, 2000, seed=0) for lang in SYLLABLES),
        "unlabelled",
        None,
    ]
    return language.train_language_model(
        create_labelled_documents(spark, texts, [*SYLLABLES, None, "aa"])
    )


def test_viterbi_matches_brute_force_search():
    offsets = lengths_to_offsets([3, 0, 7, 1, 6, 7])
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    path = language.viterbi(scores, offsets, 0.8)
    for start, end in zip(offsets, offsets[1:]):
        word_indices = np.arange(start, end)
        all_paths = product(range(3), repeat=end - start)
        best_path = max(
            all_paths,
            key=lambda states: scores[states, word_indices].sum()
            - 0.8 * np.count_nonzero(np.diff(states)),
        )
        assert tuple(path[word_indices]) == best_path


def test_labels_spans_in_mixed_language_text(spark, model):
    segments = [
        ("aa", generate_language_text("aa", 30)),
        ("bb", generate_language_text("bb", 8)),
        ("cc", "мида"),
        ("aa", generate_language_text("aa", 9)),
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in segments)
    foreign_word_text = f"{generate_language_text('aa', 10)} {generate_language_text('bb', 1)} {generate_language_text('aa', 10)}"
    late_switch_text = (
        f"{generate_language_text('aa', 20_000)} {generate_language_text('bb', 40_000)}"
    )
    predictions = collect_by_id(
        language.identify_languages(
            documents(
                spark, [mixed_text, foreign_word_text, late_switch_text, "ther мида"]
            ),
            model,
        )
    )
    assert [
        (span["language"], mixed_text[span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ] == segments
    assert [predictions[doc_id]["language"] for doc_id in range(4)] == [
        "aa",
        "aa",
        "bb",
        "aa",
    ]
    assert len(predictions[1]["spans"]) == 1 and predictions[3][
        "score"
    ] == pytest.approx(0.5, abs=0.01)


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301\u0301", "ελληνικά"]
    predictions = collect_by_id(
        language.identify_languages(documents(spark, texts), model)
    )
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id]["language"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= predictions[doc_id]["score"] <= 1
    greek_row = predictions[len(texts) - 1]
    assert (greek_row["score"], greek_row["spans"]) == (
        0,
        [{"start": 0, "end": 8, "language": "und"}],
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(
    spark, model, at_scale
):
    bilingual_text = (
        f"{generate_language_text('aa', 20)} {generate_language_text('bb', 20)}"
    )
    input_df = documents(
        spark,
        [bilingual_text, bilingual_text, "ελληνικά", None, "123", "theron"],
        [1, 1, 1, 2, None, None],
    )
    filtered_df = language.filter_by_language_score(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == [(None, "theron"), (1, bilingual_text), (1, bilingual_text)]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.train_language_model(
        create_labelled_documents(spark, [], [])
    )
    input_df = documents(spark, ["words", "1"])
    assert (
        collect_sorted_tuples(
            language.identify_languages(input_df, empty_model), "language", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        language.filter_by_language_score(input_df, empty_model), "text"
    ) == [("words",)]
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    sf_dir = data_root / "sf0.01"
    masked_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    masked_df = masked_df.withColumn(
        "lang", F.when(held_out(), "leaked").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_by_id(language.document_languages(spark, str(tmp_path)))
    held_out_rows = [
        row
        for row in read_table(sf_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )
