"""Store a corpus as a single Huffman-coded stream of token ids, in document order.

The output consists of three Parquet directories, so Spark can commit it on any storage backend:

- `code`: the canonical Huffman codebook (token_id, length), built from corpus-wide token counts.
- `documents`: shards in ascending order. Each row has doc_id, n_tokens, the encoded `payload`, `checkpoints`
  with the bit offset of every 256th token, its `shard`, and its token `offset` within that shard.
- `shards`: the number of tokens preceding each shard. It is written last and serves as the completion marker.

Intermediate DataFrames store each document's `ids` as a binary column of little-endian uint32 values.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from weirlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    split_batches_by_bytes,
    map_text_batches,
)
from weirlake.llm.chunks import ChunkTokenizer, resolve_tokenizer_path
from weirlake.llm.corpus import doc_id, sanitized_text
from weirlake.llm.huffman import CanonicalHuffmanCode, limited_code_lengths
from weirlake.llm.ragged import RaggedArray, lengths_to_offsets
from weirlake.operators.skew import fits_broadcast
from weirlake.sources.exports import exported_table
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import new_scratch_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENIZER_BATCH_SIZE = 64
_WORDS_PER_RUN = 64
_TOKENS_SCHEMA = "doc_id long, ids binary"
_CODEBOOK_SCHEMA = "token_id long, length long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_DOCUMENTS_SCHEMA = f"{_ENCODED_SCHEMA}, shard long, offset long"
_SHARDS_SCHEMA = "shard long, ids_before long"


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text with a `tokenizers` JSON file and return (doc_id, ids), with `eos_id` appended.

    No other special tokens are added. Null or empty text yields only `eos_id`. The file is read only on the driver.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = documents.select(doc_id(), sanitized_text())
    return map_text_batches(
        texts,
        lambda batches: _tokenize(
            batches, Tokenizer.from_str(tokenizer_json.value), eos_id
        ),
        _TOKENS_SCHEMA,
    )


def write_token_files(
    tokens: DataFrame, path: str, max_bits: int = 20, shard_ids: int = 1 << 24
) -> None:
    """Write (doc_id, ids) to a new directory in shards of about `shard_ids` tokens. Ids must be below `2**max_bits`.

    Null doc_ids sort first. Rows with duplicate doc_ids are all kept and written consecutively. Null `ids` are treated
    as empty, other columns are ignored, and an empty input reads back as an empty DataFrame.
    """
    spark = tokens.sparkSession
    staging_path = new_scratch_path(spark)
    tokens.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids")).write.parquet(
        staging_path, compression="zstd"
    )
    staged_df = spark.read.schema(_TOKENS_SCHEMA).parquet(staging_path)
    partial_counts = staged_df.mapInArrow(
        partial(_count_ids, id_limit=1 << max_bits), "token_id long, n long"
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("token_id")
    )
    counts = totals["n"].to_numpy()
    code = CanonicalHuffmanCode(
        totals["token_id"].to_numpy(), limited_code_lengths(counts, max_bits)
    )
    spark.createDataFrame(
        pa.table([code.ids, code.lengths], ["token_id", "length"])
    ).write.parquet(f"{path}/code")

    # The serial column is a tiebreaker, so range partitioning can spread identical rows across shards.
    sort_keys = ["doc_id", F.xxhash64("payload"), "serial"]
    encoded_df = staged_df.mapInArrow(
        partial(_encode_batches, code=code), _ENCODED_SCHEMA
    ).withColumn("serial", F.monotonically_increasing_id())
    sharded_df = encoded_df.repartitionByRange(
        max(1, math.ceil(counts.sum() / shard_ids)), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded_df.drop("serial").mapInArrow(_number, _DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents", compression="none"
    )
    StoragePath(spark, staging_path).discard_staging()

    written_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    ids_before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    shard_sizes.select("shard", ids_before.alias("ids_before")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: doc_id, start (global token offset), n_tokens and ids."""
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    code = CanonicalHuffmanCode(
        codebook["token_id"].to_numpy(), codebook["length"].to_numpy()
    )
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    joined_df = documents.join(
        F.broadcast(shards) if fits_broadcast(spark, shards.count()) else shards,
        "shard",
    )
    return joined_df.withColumn(
        "start", F.col("ids_before") + F.col("offset")
    ).mapInArrow(
        partial(_decode_batches, code=code),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def stored_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, token count and checksum."""
    documents = exported_table(spark, data_dir, "documents")
    path = new_scratch_path(spark)
    write_token_files(
        tokenize_documents(
            documents, resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir)
        ),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _tokenize(
    batches: Batches, tokenizer: Tokenizer, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches, encoding each distinct chunk once. Texts are encoded whole if chunking could change the ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_chunk = _uses_regex_split_only(tokenizer)
    chunk_tokenizer = ChunkTokenizer(
        _BatchedWordTokenizer(tokenizer).ids
        if can_chunk
        else partial(_tokenize_texts, tokenizer)
    )
    added_tokens_pattern = "|".join(
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    for batch in split_batches_by_bytes(batches, size=2 * BATCH_BYTES):
        skip_chunking = np.full(len(batch), not can_chunk)
        if added_tokens_pattern:
            skip_chunking |= pc.match_substring_regex(
                batch["text"], added_tokens_pattern
            ).to_numpy(zero_copy_only=False)
        ids = chunk_tokenizer.encode(batch["text"], np.flatnonzero(skip_chunking))
        ids_with_eos = RaggedArray(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(len(ids) + 1),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids_with_eos.to_binary()}
        )


def _tokenize_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _TOKENIZER_BATCH_SIZE], add_special_tokens=False
        )
        yield from (encoding.ids for encoding in encodings)


class _BatchedWordTokenizer:
    """Concatenates words into longer inputs for a byte-level tokenizer, which halves the cost per word.

    Each word has a leading space, so no token spans two words and boundaries can be recovered from token byte lengths.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(str(token).encode())
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._sizes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)

    def ids(self, chunks: list[str]) -> Iterator[list[int]]:
        is_word = [chunk[0] == " " and chunk[1:].isalpha() for chunk in chunks]
        words = list(compress(chunks, is_word))
        runs = [
            "".join(words[start : start + _WORDS_PER_RUN])
            for start in range(0, len(words), _WORDS_PER_RUN)
        ]
        ids = list(chain.from_iterable(_tokenize_texts(self._tokenizer, runs)))
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._sizes[ids]),
            lengths_to_offsets([len(word.encode()) for word in words]),
        )
        word_tokens = (ids[start:end] for start, end in pairwise(word_offsets.tolist()))
        non_word_tokens = _tokenize_texts(
            self._tokenizer,
            [
                chunk
                for chunk, chunk_is_word in zip(chunks, is_word)
                if not chunk_is_word
            ],
        )
        return (
            next(word_tokens if chunk_is_word else non_word_tokens)
            for chunk_is_word in is_word
        )


def _uses_regex_split_only(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_regex_only = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_regex_only and tokenizer.normalizer is None


def _count_ids(batches: Batches, id_limit: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_limit, np.int64)
    for batch in split_batches_by_bytes(batches, "ids"):
        ids = RaggedArray.of_binary(batch["ids"], np.uint32).values
        if ids.max(initial=0) >= id_limit:
            raise ValueError(f"id {ids.max()} is not below {id_limit}")
        batch_counts = np.bincount(ids)
        counts[: len(batch_counts)] += batch_counts
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_batches(
    batches: Batches, code: CanonicalHuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "ids", BATCH_BYTES // 4):
        ids = RaggedArray.of_binary(batch["ids"], np.uint32)
        payloads, checkpoints = code.encode(ids)
        columns = [
            batch["doc_id"],
            ids.lengths,
            checkpoints.to_lists(),
            payloads.to_binary(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "checkpoints", "payload"])


def _number(batches: Batches) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        batch_with_shard = batch.append_column("shard", pa.repeat(shard, len(batch)))
        yield batch_with_shard.append_column("offset", pa.array(offsets[:-1]))


def _decode_batches(
    batches: Batches, code: CanonicalHuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "payload", BATCH_BYTES // 2):
        checkpoints = RaggedArray.of_lists(batch["checkpoints"])
        ids = code.decode(
            RaggedArray.of_binary(batch["payload"]),
            checkpoints,
            batch["n_tokens"].to_numpy(),
        )
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", ids.to_binary()
        )
