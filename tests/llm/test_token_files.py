import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, create_test_df, generate_text
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import token_files
from weirlake.llm.chunks import resolve_tokenizer_path
from weirlake.llm.huffman import (
    IDS_PER_BLOCK,
    CanonicalHuffmanCode,
    limited_code_lengths,
)
from weirlake.llm.ragged import RaggedArray, lengths_to_offsets


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def tokens(spark, rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    payloads = [payload for _, payload in rows]
    return create_test_df(
        spark, doc_id=(doc_ids, pa.int64()), ids=(payloads, pa.binary())
    )


def test_stored_tokens_match_reference_tokenizer_in_order(spark, data_root, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_table(data_root / "sf0.001", "documents")),
        generate_text(0, 80_000),
    ]
    documents(spark, texts[::-1], range(len(texts))[::-1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = reference_token_ids(token_files.DEFAULT_TOKENIZER, texts)
    starts = accumulate(map(len, expected), initial=0)
    assert collect_sorted_tuples(
        token_files.stored_document_tokens(spark, str(tmp_path))
    ) == [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for doc_id, (ids, start) in enumerate(zip(expected, starts))
    ]


def test_normalizing_tokenizer_encodes_unsplit_texts(spark):
    tokens_df = token_files.tokenize_documents(
        documents(spark, EDGE_CASE_TEXTS), resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert collect_sorted_tuples(tokens_df) == list(
        enumerate(
            map(packed, reference_token_ids("word_bpe_49k.json", EDGE_CASE_TEXTS))
        )
    )


def test_shards_are_sorted_and_size_bounded_with_skewed_doc_ids(
    spark, at_scale, tmp_path
):
    rows = [(doc_id, packed([doc_id] * 10)) for doc_id in range(200)] + [
        (7, packed([1] * 10))
    ] * 100
    rows += [(None, packed([5])), (300, None)]
    token_files.write_token_files(tokens(spark, rows), str(tmp_path), shard_ids=300)
    shards = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert sum(shards, []) == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert max(map(len, shards)) < 60
    stored = collect_sorted_tuples(
        token_files.read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [start for start, *_ in stored] == [0, *range(1, 3002, 10)]
    assert [doc_id for _, doc_id, _ in stored] == sum(shards, [])
    assert {row[1:] for row in stored} == {(doc_id, ids or b"") for doc_id, ids in rows}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, b"")], [(1, packed([9] * 300))]],
    ids=["no rows", "no ids", "one id"],
)
def test_degenerate_corpora_round_trip(spark, tmp_path, rows):
    token_files.write_token_files(tokens(spark, rows), str(tmp_path))
    assert (
        collect_sorted_tuples(
            token_files.read_token_files(spark, str(tmp_path)), "doc_id", "ids"
        )
        == rows
    )


@pytest.mark.parametrize("max_bits", [3, 4, 6])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [7] * 5, [1000, 1, 1, 30, 1, 200]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    lengths = limited_code_lengths(np.array(counts), max_bits)
    assert tuple(lengths) in valid_lengths and lengths @ counts == min(
        np.array(valid_lengths) @ counts
    )


def test_codewords_are_canonical():
    code = CanonicalHuffmanCode(np.array([4, 5, 6, 9]), np.array([3, 1, 3, 2]))
    payloads, _ = code.encode(RaggedArray(np.array([5, 9, 4, 6]), np.array([0, 4])))
    assert payloads.values.tolist() == [0b0_10_110_11, 0b1_0000000]


def test_block_decodes_independently_from_checkpoint():
    lengths = np.array([0, 1, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 0, 5000])
    rows = RaggedArray(
        np.random.default_rng(0).integers(0, 40, lengths.sum()),
        lengths_to_offsets(lengths),
    )
    code = CanonicalHuffmanCode(
        np.arange(40), limited_code_lengths(2 ** np.arange(40), 24)
    )
    payloads, checkpoints = code.encode(rows)
    assert code.lengths.max() == 24 and np.array_equal(
        code.decode(payloads, checkpoints, lengths).values, rows.values
    )
    last_row_index = np.array([5])
    third_checkpoint = RaggedArray(
        checkpoints.take(last_row_index).values[2:3], np.array([0, 1])
    )
    decoded = code.decode(
        payloads.take(last_row_index), third_checkpoint, np.array([IDS_PER_BLOCK])
    )
    assert np.array_equal(
        decoded.values,
        rows.take(last_row_index).values[2 * IDS_PER_BLOCK : 3 * IDS_PER_BLOCK],
    )
