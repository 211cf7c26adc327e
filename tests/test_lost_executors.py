"""Tests that job results are unchanged when executors lose shuffle output and cached blocks mid-run."""

import pytest

from tests.support import assert_rows_equal, simulate_executor_loss, rows
from weirlake.plans.index import discover_jobs
from weirlake.storage.paths import StoragePath

JOBS = [
    "clients_ingest_run",
    "stream_sales_state_upsert",
    "client_identity_clusters",
    "sales_price_changes",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_executor_loss(spark, odd_dir, at_scale, monkeypatch, name):
    job = discover_jobs()[name]
    expected = rows(job(spark, odd_dir))
    original_touch = StoragePath.touch

    def touch_with_executor_loss(path):
        original_touch(path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(StoragePath, "touch", touch_with_executor_loss)
    result_df = job(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)
