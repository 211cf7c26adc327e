"""Test that corpus jobs return the same result when executor loss is simulated after every Parquet write."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.support import assert_rows_equal, simulate_executor_loss, rows
from weirlake.llm.embeddings import embedding_near_duplicates
from weirlake.llm.secrets import document_secrets
from weirlake.llm.token_files import stored_document_tokens

JOBS = [
    corpus_pipeline.run,
    embedding_near_duplicates,
    document_secrets,
    stored_document_tokens,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_executor_loss(spark, data_root, monkeypatch, job):
    sf_dir = str(data_root / "sf0.001")
    expected = rows(job(spark, sf_dir))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert expected
    assert_rows_equal(job(spark, sf_dir), expected)
