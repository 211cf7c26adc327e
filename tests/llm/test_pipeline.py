"""End-to-end tests for the corpus pipeline. All personal data is synthetic."""

import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, documents, create_test_df, generate_text
from tests.support import collect_sorted_tuples
from weirlake.storage.scratch import materialize_as_parquet

BENCHMARK_QUESTION = generate_text(99, 30)
ROWS = [
    (1, generate_text(1, 300)),
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300).upper()),
    (3, None),
    (4, ""),
    (5, "12 34 !!"),
    (6, f"{generate_text(6, 50)} {BENCHMARK_QUESTION}"),
    (7, f"{generate_text(7, 50)} 4111111111111111"),
    (8, generate_text(8, 50_000)),
    (9, generate_text(8, 50_000) + " onemore"),
    (None, generate_text(10, 50)),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_test_df(
        spark, item_id=([0], pa.int64()), text=([BENCHMARK_QUESTION], pa.string())
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    ids, texts = zip(*ROWS)
    input_df = docs = documents(
        spark, list(texts), ids, lang=(["aa"] * (len(ROWS) - 1) + [None], pa.string())
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert ids_per_stage == [
        [None, 1, 1, 2, 6, 7, 8, 9],
        [None, 1, 6, 7, 8],
        [None, 1, 7, 8],
        [None, 1, 7, 8],
    ]
    cleaned = collect_by_id(docs)
    encoded = collect_by_id(corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, folder))
    assert [
        doc_id for doc_id, row in cleaned.items() if row["text"] != dict(ROWS)[doc_id]
    ] == [7]
    for doc_id, row in cleaned.items():
        assert (
            encoded[doc_id]["decoded_sha256"]
            == hashlib.sha256(row["text"].encode()).hexdigest()
        )
        assert encoded[doc_id]["n_tokens"] == len(encoded[doc_id]["ids"]) > 0


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, [], lang=([], pa.string())).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).count() == 0
