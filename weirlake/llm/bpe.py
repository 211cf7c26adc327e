"""Byte-level BPE with transducer-based encoding and streaming decoding."""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    split_batches_by_bytes,
    map_text_batches,
)
from weirlake.llm.chunks import SPLIT_PATTERN, ChunkTokenizer, resolve_tokenizer_path
from weirlake.llm.corpus import doc_id, sanitized_text
from weirlake.llm.ragged import RaggedArray, lengths_to_offsets
from weirlake.llm.transducer import MergeTransducer
from weirlake.sources.exports import exported_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
DECODE_CHUNK_SIZE = 1 << 18

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"

# Well-formed UTF-8 (RFC 3629): lead byte range, continuation byte count, and range of the first continuation byte.
_UTF8_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
_UTF8_STATE_BY_LEAD_BYTE = {
    lead: tuple(state)
    for first, last, *state in _UTF8_LEAD_BYTE_RANGES
    for lead in range(first, last + 1)
}
_UTF8_INITIAL_STATE = (0, 0, 0)


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder that buffers an incomplete trailing character between calls."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode all complete characters and buffer the rest.

        UTF-8 resynchronizes at every lead byte, so the last three bytes determine the decoder state.
        """
        data = self._held + data
        (remaining, low, high), lead_index = _UTF8_INITIAL_STATE, len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if remaining and low <= data[i] <= high:
                remaining, low, high = remaining - 1, 0x80, 0xBF
            else:
                (remaining, low, high), lead_index = (
                    _UTF8_STATE_BY_LEAD_BYTE.get(data[i], _UTF8_INITIAL_STATE),
                    i,
                )
        complete_end = lead_index if remaining else len(data)
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if it holds an incomplete character."""
        pending, self._held = self._held, b""
        return "�" if pending else ""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and its rank per line. Executors do not need access to the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_documents(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize the full text of each row and return (doc_id, ids).

    BPE merges apply separately to each match of the split pattern, with ties going to the leftmost merge. There are
    no special tokens. Null or empty text yields no ids. Rows with a null or duplicate doc_id are encoded as usual.
    """
    texts = documents.select(doc_id(), sanitized_text())
    return map_text_batches(
        texts, partial(_encode_batches, ranks=ranks), "doc_id long, ids array<int>"
    )


def decode_documents(
    tokens: DataFrame, ranks: Mapping[bytes, int], ids_at_once: int = DECODE_CHUNK_SIZE
) -> DataFrame:
    """Decode the token ids of each row and return (doc_id, ids, text).

    Ids are streamed in chunks of `ids_at_once`, and a character may span chunks. A null array decodes to an empty
    string. Invalid UTF-8 and individual null or unknown ids decode to U+FFFD.
    """
    ids = F.coalesce(
        F.col("ids").cast("array<int>"), F.array().cast("array<int>")
    ).alias("ids")
    decode_fn = partial(_decode_batches, ranks=ranks, ids_at_once=ids_at_once)
    return tokens.select(doc_id(), ids).mapInArrow(decode_fn, _DECODED_SCHEMA)


def round_trip_documents(documents: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    texts = documents.select(doc_id(), sanitized_text())
    return map_text_batches(
        texts,
        lambda batches: _decode_batches(
            _encode_batches(batches, ranks), ranks, DECODE_CHUNK_SIZE
        ),
        _DECODED_SCHEMA,
    )


def document_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return round_trip_documents(
        exported_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _encode_batches(
    batches: Batches, ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    transducer = MergeTransducer(ranks)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def tokenize(chunk: str) -> list[int]:
        return [
            token
            for piece in pretokenize(chunk)
            for token in transducer.encode(piece.encode())
        ]

    tokenizer = ChunkTokenizer(partial(map, tokenize), capacity=200_000)
    for batch in split_batches_by_bytes(batches, size=BATCH_BYTES // 2):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": tokenizer.encode(batch["text"]).to_lists(),
            }
        )


def _decode_batches(
    batches: Batches, ranks: Mapping[bytes, int], ids_at_once: int
) -> Iterator[pa.RecordBatch]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    vocab_bytes = RaggedArray.of_bytes(
        [token_by_rank.get(rank, "�".encode()) for rank in range(unknown_id + 1)]
    )
    for batch in batches:
        ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        row_ends = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())[1:]
        decoder = IncrementalUtf8Decoder()
        parts = []
        rows_emitted = 0
        for start in range(0, len(ids) + 1, ids_at_once):
            token_bytes = vocab_bytes.take(
                np.minimum(ids[start : start + ids_at_once], unknown_id)
            )
            chunk_row_ends = row_ends[
                rows_emitted : np.searchsorted(row_ends, start + ids_at_once)
            ]
            data = token_bytes.values.tobytes()
            bounds = [0, *token_bytes.offsets[chunk_row_ends - start]]
            texts = []
            for begin, end in pairwise(bounds):
                texts.append(
                    "".join([*parts, decoder.feed(data[begin:end]), decoder.finish()])
                )
                parts = []
            parts.append(decoder.feed(data[bounds[-1] :]))
            yield batch.slice(rows_emitted, len(texts)).append_column(
                "text", pa.array(texts, pa.string())
            )
            rows_emitted += len(texts)
