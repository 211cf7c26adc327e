"""Score text toxicity with a string-kernel SVM that is robust to obfuscated spellings.

Labels apply to sentences rather than words, so a sentence takes the score of its most toxic word. Training
alternates between fitting the SVM and using it to select each sentence's most toxic word (multiple-instance
learning; Andrews, Tsochantaridis and Hofmann, NIPS 2002). Longer texts take the score of their most toxic sentence
and can also be used as training examples.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    CodePointBuffer,
    split_batches_by_bytes,
)
from weirlake.llm.corpus import (
    doc_id,
    held_out,
    materialize_for_join,
    sample_per_class,
    sanitized_text,
)
from weirlake.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from weirlake.llm.string_kernel import (
    StringKernelSvm,
    fit_kernel_svm,
    subsequence_totals,
)
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize_as_parquet

MAX_PER_CLASS = 4_000

_MAX_WORD_LENGTH = 24
_MIN_SPACED_LETTERS = 3
_SIGMOID_SLOPE = 3.0
_PRIOR_COUNT = 2
_MARK, _LETTER, _SPACE = range(3)


def train_toxicity_model(
    sentences: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    num_landmarks: int = 768,
    cost: float = 4.0,
    fits: int = 4,
) -> StringKernelSvm:
    """Train on `text` and `toxic` (0 or 1), sampling about `max_per_class` distinct texts per class.

    Unlabelled rows are dropped and duplicates count once. Each iteration collects one word per sampled text.
    If either class has no words, the model classifies everything as non-toxic.
    """
    labelled_df = sentences.select(
        F.col("toxic").cast("boolean"), sanitized_text()
    ).filter(F.col("toxic").isNotNull())
    parallelism = sentences.sparkSession.sparkContext.defaultParallelism
    sample = materialize_as_parquet(
        sample_per_class(labelled_df, "toxic", "text", max_per_class).repartition(
            parallelism
        )
    )
    model = StringKernelSvm(np.zeros(0, np.uint32), np.zeros(0, np.float32), -1.0)
    toxic_words, clean_words = _select_seed_words(sample, max_per_class)
    for iteration in range(fits if toxic_words and clean_words else 0):
        if iteration:
            toxic_words, hard_negatives = _collect_counts_by_label(
                _find_most_toxic_words(sample, "toxic", model)
                .groupBy("toxic", "word")
                .count()
            )
            clean_words |= {
                word: max(count, clean_words.get(word, 0))
                for word, count in hard_negatives.items()
            }
        model = _refit(model, toxic_words, clean_words, num_landmarks, cost)
    return model


def score_toxicity(documents: DataFrame, model: StringKernelSvm) -> DataFrame:
    """Return doc_id, score (0 to 1, with the decision boundary at 0.5) and the most toxic `word` for each row.

    Ties go to the first word. Text that is null, empty or has no letters gets a score of 0 and a null word.
    Long texts are not truncated, and rows are scored independently regardless of doc_id.
    """
    top_words = _find_most_toxic_words(
        documents.select(doc_id(), sanitized_text()), "doc_id", model
    )
    return top_words.select(
        "doc_id",
        (1 / (1 + F.exp(-_SIGMOID_SLOPE * F.col("margin")))).alias("score"),
        "word",
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, max_per_class: int = MAX_PER_CLASS
) -> DataFrame:
    """Score every document with a toxicity model trained on labelled documents outside the holdout set."""
    documents = exported_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = exported_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").cast("boolean")
    )
    train_labels = sample_per_class(
        labels.filter(~held_out() & F.col("toxic").isNotNull()),
        "toxic",
        "doc_id",
        max_per_class,
    )
    model = train_toxicity_model(
        materialize_as_parquet(
            documents.join(materialize_for_join(train_labels), "doc_id")
        ),
        max_per_class,
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "word",
    )


def _select_seed_words(
    sample: DataFrame, max_clean_words: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return counts for the top candidate word of each toxic text and for the most common words in clean texts.

    Candidates are ranked by both word-level and subsequence-level toxic association; the latter helps with rare words.
    """
    word_lists = materialize_as_parquet(
        sample.mapInArrow(_explode_distinct_words, "toxic boolean, words array<string>")
    )
    exploded_df = word_lists.withColumn("text", F.xxhash64("words")).withColumn(
        "word", F.explode("words")
    )
    counts = materialize_as_parquet(
        exploded_df.groupBy("word").agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("clean")
        )
    )
    association_scores = counts.mapInArrow(
        partial(_score_toxic_association, odds=_fit_subsequence_odds(counts)),
        "word string, leaning double",
    )
    top_word = F.max(F.struct("leaning", "word"))["word"].alias("word")
    toxic_seeds = (
        exploded_df.filter("toxic")
        .join(association_scores, "word")
        .groupBy("toxic", "text")
        .agg(top_word)
    )
    clean_seeds = (
        counts.filter(F.col("clean") > 0)
        .orderBy(F.desc("clean"), "word")
        .limit(max_clean_words)
    )
    return _collect_counts_by_label(
        toxic_seeds.groupBy("toxic", "word")
        .count()
        .union(clean_seeds.select(F.lit(False), "word", "clean"))
    )


def _fit_subsequence_odds(counts: DataFrame) -> StringKernelSvm:
    """Weight subsequences by their squared positive toxic-to-clean log odds. Collects at most one row per bucket."""
    partial_totals = counts.mapInArrow(
        _count_subsequences, "bucket long, bad long, clean long"
    )
    totals = partial_totals.groupBy("bucket").sum("bad", "clean").toArrow()
    buckets, toxic_counts, clean_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_odds = np.log(
        (toxic_counts + _PRIOR_COUNT)
        / (
            clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1)
            + _PRIOR_COUNT
        )
    )
    return StringKernelSvm(buckets[log_odds > 0], log_odds[log_odds > 0] ** 2, 0.0)


def _count_subsequences(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = RaggedArray.of_strings(batch["word"].to_pylist())
        buckets, (toxic_counts, clean_counts) = subsequence_totals(
            words, [batch["bad"].to_numpy(), batch["clean"].to_numpy()]
        )
        yield pa.record_batch(
            {"bucket": buckets, "bad": toxic_counts, "clean": clean_counts}
        )


def _score_toxic_association(
    batches: Batches, odds: StringKernelSvm
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_scores = np.log1p(
            batch["bad"].to_numpy() / (batch["clean"].to_numpy() + 0.5)
        )
        subsequence_scores = odds.margins(
            RaggedArray.of_strings(batch["word"].to_pylist())
        )
        yield pa.record_batch(
            {"word": batch["word"], "leaning": word_scores * subsequence_scores}
        )


def _collect_counts_by_label(
    word_counts: DataFrame,
) -> tuple[dict[str, int], dict[str, int]]:
    rows = word_counts.filter(F.col("word").isNotNull()).collect()
    return tuple(
        {word: count for toxic, word, count in rows if toxic == label}
        for label in (True, False)
    )


def _refit(
    machine: StringKernelSvm,
    toxic_words: dict[str, int],
    clean_words: dict[str, int],
    num_landmarks: int,
    cost: float,
) -> StringKernelSvm:
    """Refit the SVM, using the most frequent toxic words and the previous model's hardest negatives as landmarks."""
    ranked = [
        sorted(words.items(), key=lambda entry: (-entry[1], entry[0]))
        for words in (toxic_words, clean_words)
    ]
    word_strings, counts = zip(*ranked[0], *ranked[1])
    words = RaggedArray.of_strings(word_strings)
    hard_negative_rows = len(toxic_words) + np.argsort(
        -machine.margins(words)[len(toxic_words) :], kind="stable"
    )
    landmark_rows = np.concatenate(
        [np.arange(min(len(toxic_words), num_landmarks // 2)), hard_negative_rows]
    )[:num_landmarks]
    return fit_kernel_svm(
        words,
        np.arange(len(words)) < len(toxic_words),
        cost * np.sqrt(counts),
        landmark_rows,
    )


def _find_most_toxic_words(
    texts: DataFrame, carried: str, machine: StringKernelSvm
) -> DataFrame:
    schema = f"{texts.select(carried).schema.toDDL()}, margin double, word string"
    return texts.mapInArrow(
        partial(_score_batches, carried=carried, machine=machine), schema
    )


def _score_batches(
    batches: Batches, carried: str, machine: StringKernelSvm
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, size=2 * BATCH_BYTES):
        vocabulary, texts = _tokenize_words(batch["text"])
        margins = machine.margins(vocabulary)[texts.values]
        has_words = texts.lengths > 0
        max_margins = np.full(len(batch), -np.inf)
        top_words = np.full(len(batch), None)
        max_margins[has_words] = np.maximum.reduceat(
            margins, texts.offsets[:-1][has_words]
        )
        max_indices = np.flatnonzero(margins == np.repeat(max_margins, texts.lengths))
        first_max_indices = max_indices[
            np.searchsorted(max_indices, texts.offsets[:-1][has_words])
        ]
        top_words[has_words] = vocabulary.take(
            texts.values[first_max_indices]
        ).to_strings()
        yield pa.record_batch(
            {
                carried: batch[carried],
                "margin": max_margins,
                "word": pa.array(top_words, pa.string()),
            }
        )


def _explode_distinct_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each text's label and an array of its distinct words."""
    for batch in split_batches_by_bytes(batches):
        vocabulary, texts = _tokenize_words(batch["text"])
        text_indices, word_ids = np.divmod(
            np.unique(texts.owners << 32 | texts.values), 1 << 32
        )
        offsets = pa.array(
            np.searchsorted(text_indices, np.arange(len(batch) + 1)), pa.int32()
        )
        words = pa.ListArray.from_arrays(
            offsets, pa.array(vocabulary.to_strings(), pa.string()).take(word_ids)
        )
        yield pa.record_batch({"toxic": batch["toxic"], "words": words})


def _tokenize_words(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the vocabulary and each text as a list of vocabulary indices.

    Words are split on separators, case-folded and stripped of non-letters: "I.d*iot" becomes "idiot". Runs of
    spaced-out letters are merged into one word. Words over the length limit are split into overlapping windows.
    """
    characters = CodePointBuffer(texts.to_pylist())
    classes = characters.mapped(_character_class, np.uint8)
    non_mark_indices = np.flatnonzero(classes)
    class_runs = run_offsets(classes[non_mark_indices])
    letter_run_indices = np.flatnonzero(
        classes[non_mark_indices[class_runs[:-1]]] == _LETTER
    )
    lengths = np.diff(class_runs)[letter_run_indices]
    text_indices = (
        np.searchsorted(
            characters.offsets,
            non_mark_indices[class_runs[letter_run_indices]],
            "right",
        )
        - 1
    )

    group_offsets = run_offsets(lengths == 1, text_indices)
    is_word_start = (lengths > 1) | np.repeat(
        np.diff(group_offsets) < _MIN_SPACED_LETTERS, np.diff(group_offsets)
    )
    is_word_start[group_offsets[:-1]] = True
    word_offsets = lengths_to_offsets(lengths)[np.append(is_word_start, True)]
    text_indices = text_indices[is_word_start]

    stride = _MAX_WORD_LENGTH // 2
    window_counts = np.maximum((np.diff(word_offsets) - 1) // stride, 1)
    starts = np.repeat(word_offsets[:-1], window_counts) + stride * concat_ranges(
        0, window_counts
    )
    lengths = np.minimum(
        np.repeat(word_offsets[1:], window_counts) - starts, _MAX_WORD_LENGTH
    )
    letters = characters.folded()[classes == _LETTER]
    vocabulary, word_ids = RaggedArray(
        letters.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    ).distinct()
    return vocabulary, RaggedArray(
        word_ids,
        np.searchsorted(
            np.repeat(text_indices, window_counts), np.arange(len(texts) + 1)
        ),
    )


def _character_class(character: str) -> int:
    if (
        character.isspace()
        or character in ",;:/"
        or unicodedata.category(character) == "Pd"
    ):
        return _SPACE
    return _LETTER if character.isalpha() else _MARK
