"""Language identification with support for mixed-language texts.

A word's candidate languages are those that use its script. Each candidate is scored with character n-grams, and
Viterbi decoding then labels all words of a text jointly, with a penalty for each language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    CodePointBuffer,
    split_batches_by_bytes,
    map_text_batches,
)
from weirlake.llm.corpus import (
    ROW_KEY_TYPE,
    held_out,
    materialize_for_join,
    pack_rows_with_key,
    row_key,
    sanitized_text,
)
from weirlake.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from weirlake.sources.exports import exported_table

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Main Unicode blocks of each script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
_FOREIGN_WORD_PROBABILITY = 0.01
_RESULT_SCHEMA = (
    f"key {ROW_KEY_TYPE}, language string, score double, "
    "spans array<struct<start: long, end: long, language: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and the scripts used by each language. Takes about 0.5 MB per language."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from the full `text` of all rows with a non-null `lang`, including duplicates.

    To bound the model size, raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = documents.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    languages = sorted(
        name
        for (name,) in labelled.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    partial_counts = map_text_batches(
        labelled, partial(_count_features, languages=languages), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_BUCKETS])
    )
    return LanguageModel(
        languages,
        np.log(ngram_freqs + _SMOOTHING / _NUM_BUCKETS),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Return doc_id, language, score and spans (start, end, language) for each row.

    Span offsets are in code points, end-exclusive. The predicted language is the one whose spans contain the most
    letters, with ties broken alphabetically. The score is its share of all letters, with each word weighted by its
    probability of being in that language.

    Null texts and texts without letters are `und`, with score 0 and no spans. Words in a script that no trained
    language uses form `und` spans and only lower the score. An empty model labels everything `und`. Texts are never
    truncated, and each row is labelled independently, regardless of its id.
    """
    return _predict_languages(documents, model, switch_penalty).select(
        "key.doc_id", "language", "score", "spans"
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Return the rows that contain letters and score at least `min_score`, unchanged.

    The default threshold keeps texts that mix two known languages. An empty model only rejects texts without letters.
    """
    is_low_score = F.col("score") < (min_score if model.languages else 0.0)
    rejected = _predict_languages(documents, model, switch_penalty).filter(
        is_low_score | (F.size("spans") == 0)
    )
    return (
        pack_rows_with_key(documents)
        .join(materialize_for_join(rejected.select("key").distinct()), "key", "anti")
        .select("row.*")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the held-out set."""
    documents = exported_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out(),
        F.col("language").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's state on the best path, given `scores` of shape (states, words) and the texts' `offsets`.

    Decoding is vectorized across texts, one word per step. Sorting longest first keeps the active texts in a prefix.
    """
    lengths = np.diff(offsets)
    num_states = len(scores)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    word_order = offsets[np.argsort(-lengths)][
        concat_ranges(0, active_counts)
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    steps = list(
        zip(lengths_to_offsets(active_counts).tolist(), active_counts.tolist())
    )
    trellis = scores.take(word_order, axis=1)
    previous = np.zeros((num_states, len(lengths)), scores.dtype)
    for start, count in steps:
        current = trellis[:, start : start + count]
        current += np.maximum(previous[:, :count], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    path = trellis.argmax(axis=0)
    keep_state = trellis >= -penalty
    indices = np.arange(len(word_order))
    for (start, _), (next_start, count) in zip(steps[-2::-1], steps[:0:-1]):
        next_states = path[next_start : next_start + count]
        np.copyto(
            path[start : start + count],
            next_states,
            where=keep_state[next_states, indices[start : start + count]],
        )
    indices[word_order] = path
    return indices


def _predict_languages(
    documents: DataFrame, model: LanguageModel, penalty: float
) -> DataFrame:
    return map_text_batches(
        documents.select(row_key(), sanitized_text()),
        partial(_predict_batches, model=model, penalty=penalty),
        _RESULT_SCHEMA,
    )


class _WordBatch:
    """A batch of texts tokenized into words, where a word is a run of letters in the same script."""

    def __init__(self, texts: pa.Array):
        characters = CodePointBuffer(
            [text if any(map(str.isalpha, text)) else "" for text in texts.to_pylist()]
        )
        scripts = characters.mapped(_get_script_id, np.uint8)
        run_bounds = run_offsets(scripts)
        word_runs = np.flatnonzero(scripts[run_bounds[:-1]])
        starts = run_bounds[word_runs]
        self.lengths = run_bounds[word_runs + 1] - starts
        self.offsets = np.searchsorted(starts, characters.offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.starts = starts - characters.offsets[self.text]
        self.vocabulary, self.entry = RaggedArray(
            characters.folded()[scripts > 0], lengths_to_offsets(self.lengths)
        ).distinct()
        self.entry_scripts = np.zeros(len(self.vocabulary), np.intp)
        self.entry_scripts[self.entry] = scripts[starts]


def _get_script_id(character: str) -> int:
    """Return the character's script id, or 0 for non-word characters."""
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return 0
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= ord(character) <= last for first, last in blocks):
            return script_id
    return _NUM_SCRIPTS - 1 if category == "L" else 0


def _ngram_buckets(words: RaggedArray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash buckets of the n-grams ending at each letter and end-of-word marker."""
    code_points = np.insert(words.values, words.offsets[1:], ord(" "))
    word_starts = words.offsets[:-1] + np.arange(len(words))
    hashes = np.zeros(len(code_points), np.uint32)
    for order in range(_MAX_NGRAM_ORDER):
        hashes = np.roll(hashes ^ hashes >> 15, 1)
        hashes[word_starts] = order << 24
        hashes = (hashes + code_points) * np.uint32(0x9E3779B1)
        yield (hashes >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_features(batches: Batches, languages: list[str]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-gram buckets and scripts per language, and yield the count matrix's nonzero cells."""
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPTS))
    for batch in split_batches_by_bytes(batches, size=2 * BATCH_BYTES):
        for language in batch["lang"].unique():
            words = _WordBatch(batch["text"].filter(pc.equal(batch["lang"], language)))
            feature_counts = counts[languages.index(language.as_py())]
            word_counts = np.bincount(words.entry)
            lengths = words.vocabulary.lengths
            feature_counts[_NUM_BUCKETS:] += np.bincount(
                words.entry_scripts, word_counts * lengths, _NUM_SCRIPTS
            )
            ngram_counts = np.repeat(word_counts.astype(float), lengths + 1)
            for buckets in _ngram_buckets(words.vocabulary):
                feature_counts[:_NUM_BUCKETS] += np.bincount(
                    buckets, ngram_counts, _NUM_BUCKETS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells].astype(np.int64)})


def _word_scores(
    words: _WordBatch, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return probabilities and Viterbi emission scores per state and distinct word. The last state is `und`."""
    word_starts = words.vocabulary.offsets[:-1] + np.arange(len(words.vocabulary))
    buckets_by_order = list(_ngram_buckets(words.vocabulary))
    log_likelihoods = np.zeros((len(model.languages) + 1, len(word_starts)), np.float32)
    for row, weights in zip(log_likelihoods, model.weights):
        row[:] = (
            np.add.reduceat(
                sum(weights.take(buckets) for buckets in buckets_by_order), word_starts
            )
            / _MAX_NGRAM_ORDER
        )
    uses_script = model.scripts[:, words.entry_scripts]
    is_candidate = np.vstack([uses_script, ~uses_script.any(axis=0)])
    log_likelihoods[~is_candidate] = -np.inf
    probs = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs, np.where(
        is_candidate, np.log(probs + _FOREIGN_WORD_PROBABILITY), -np.inf
    )


def _predict_batches(
    batches: Batches, model: LanguageModel, penalty: float
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    for batch in split_batches_by_bytes(
        batches, size=BATCH_BYTES // (1 + num_languages // 16)
    ):
        words = _WordBatch(batch["text"])
        probs, emission_scores = _word_scores(words, model)
        path = viterbi(
            emission_scores.take(words.entry, axis=1), words.offsets, penalty
        )
        letter_counts, weighted_counts = (
            np.bincount(
                words.text * len(labels) + path, weights, len(batch) * len(labels)
            ).reshape(len(batch), -1)
            for weights in (
                words.lengths,
                words.lengths * probs[path, words.entry] * (path < num_languages),
            )
        )
        total_letters = letter_counts.sum(axis=1)
        predicted = np.where(
            total_letters > 0,
            letter_counts[:, : max(num_languages, 1)].argmax(axis=1),
            num_languages,
        )
        score = weighted_counts[np.arange(len(batch)), predicted] / np.maximum(
            total_letters, 1
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "language": labels.take(predicted),
                "score": score,
                "spans": _build_language_spans(words, path, labels),
            }
        )


def _build_language_spans(
    words: _WordBatch, path: np.ndarray, labels: pa.Array
) -> pa.Array:
    bounds = run_offsets(words.text, path)
    first, last = bounds[:-1], bounds[1:] - 1
    fields = [
        words.starts[first],
        words.starts[last] + words.lengths[last],
        labels.take(path[first]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "language"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(bounds, words.offsets), pa.int32()), spans
    )
