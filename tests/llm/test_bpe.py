import hashlib
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_test_df,
    generate_text,
)
from tests.support import read_table, collect_sorted_tuples
from weirlake.llm import bpe
from weirlake.llm.chunks import SPLIT_PATTERN, ChunkTokenizer, resolve_tokenizer_path
from weirlake.llm.transducer import MergeTransducer

examples = settings(max_examples=150, deadline=None, derandomize=True, database=None)


@cache
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(bpe.MULTILINGUAL_RANKS))


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


@cache
def library():
    return build_tiktoken_encoding(ranks())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_match_tiktoken_and_round_trip(spark, data_root, tmp_path):
    sample_texts = [
        row["text"] for row in read_table(data_root / "sf0.001", "documents")
    ]
    code_point_text = "".join(
        f"a{chr(code_point)} {chr(code_point)}1 " for code_point in range(0x800)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        code_point_text,
        generate_text(0, 400_000),
        "a" * 5000,
        " " * 999 + "x",
        "=-" * 2000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(ids := library().encode_ordinary(text or "")),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(bpe.document_round_trips(spark, str(tmp_path)))
        == expected
    )


@examples
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", max_size=40)),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(tokens, pieces):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = {token: rank for rank, token in enumerate(token_bytes)}
    transducer = MergeTransducer(vocabulary, max_arcs=25)
    reference = build_tiktoken_encoding(vocabulary)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(reference.encode_ordinary, pieces)
    )


def test_lookahead_is_bounded_for_long_inputs():
    transducer = MergeTransducer(ranks())
    for piece in (generate_text(1, 3000).replace(" ", ""), "a" * 10_000, "." * 10_000):
        assert transducer.encode(piece.encode()) == library().encode_ordinary(piece)
    assert transducer.lookahead <= 2 * max(map(len, ranks()))


@examples
@given(st.lists(st.text(" \n\t\u00a0\u2003\x85'stlé日1.×", max_size=25), max_size=6))
def test_chunking_preserves_token_ids(texts):
    tokenizer = ChunkTokenizer(
        lambda chunks: map(library().encode_ordinary, chunks), capacity=4
    )
    for _ in range(2):
        ids = tokenizer.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert ids == list(map(library().encode_ordinary, texts))


@examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            )
        )
    )
)
def test_incremental_decode_matches_full_decode_for_any_split(chunks):
    decoder = bpe.IncrementalUtf8Decoder()
    decoded = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert decoded == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decoder_emits_character_on_final_byte():
    decoder = bpe.IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


@pytest.mark.parametrize("ids_at_once", [1, 3, 1000])
def test_invalid_token_sequences_decode_to_replacement_characters(spark, ids_at_once):
    letter_id = ranks()[b"a"]
    lead_byte_id = ranks()[b"\xc3"]
    byte_ids = [ranks()[bytes([byte])] for byte in "é😀".encode()]
    ids = [
        None,
        [letter_id, lead_byte_id],
        byte_ids[1:2],
        [],
        byte_ids,
        [-1, None, letter_id, 10**6],
        [],
    ]
    tokens_df = create_test_df(
        spark, doc_id=(range(len(ids)), pa.int64()), ids=(ids, pa.list_(pa.int32()))
    )
    decoded = collect_by_id(bpe.decode_documents(tokens_df, ranks(), ids_at_once))
    assert [decoded[doc_id]["text"] for doc_id in range(len(ids))] == [
        "",
        "a�",
        "�",
        "",
        "é😀",
        "��a�",
        "",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    ids = library().encode_ordinary("same")
    encoded_df = bpe.encode_documents(
        documents(spark, ["same"] * 3, [1, 1, None]), ranks()
    )
    assert collect_sorted_tuples(encoded_df) == [(None, ids), (1, ids), (1, ids)]
    assert (
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, []), ranks()), ranks()
        ).count()
        == 0
    )
