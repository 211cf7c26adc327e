"""Test that every job handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from weirlake.plans.index import discover_jobs

# These jobs emit rows per table, column or hour, even when the input is empty.
FIXED_ROW_COUNTS = {
    "client_erasure": 4,
    "hourly_sales_forecast": 336,
    "sales_tables_setup": 21,
    "writes_per_topic": 3,
}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize(("name", "job"), discover_jobs().items(), ids=discover_jobs())
def test_every_job_runs_on_empty_tables(spark, empty_dir, name, job):
    assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_empty_history_preserves_existing_snapshot(spark, empty_dir, odd_dir, tmp_path):
    for source_dir, name in (
        (empty_dir, "client_history"),
        (odd_dir, "client_snapshot"),
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    expected_count = pq.read_metadata(tmp_path / "client_snapshot.parquet").num_rows
    assert (
        discover_jobs()["replaced_snapshot"](spark, str(tmp_path)).count()
        == expected_count
        > 0
    )
