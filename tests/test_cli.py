"""End-to-end CLI tests, from outbox publishing to data erasure. All names are fictional."""

import json
import os
import uuid

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FileLogProducer,
    assert_rows_equal,
    get_file_mtimes,
    read_table,
    query_duckdb,
    collect_sorted_tuples,
)
from weirlake.cli import main
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.publish import clients_outbox_to_snapshot
from weirlake.plans.index import discover_jobs
from weirlake.plans.live.named import LIVE_TABLES
from weirlake.plans.statements import load_statement
from weirlake.storage.snapshots import Snapshot


@pytest.fixture
def run(spark):
    return lambda command: main(command.split())


@pytest.fixture
def database():
    return f"sales_{uuid.uuid4().hex}"


def test_list_describes_every_job(run, capsys):
    run("list")
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())


def test_run_writes_job_output(run, odd_dir, tmp_path):
    run(f"run sales_price_changes {odd_dir} --output {tmp_path}/changes.parquet")
    assert_rows_equal(
        read_table(tmp_path, "changes"),
        query_duckdb(odd_dir, load_statement("sales_price_changes")),
    )


def test_clients_from_outbox_to_snapshot(spark, run, odd_dir, tmp_path):
    log_args = f"--log {tmp_path}/log"
    client_args = f"--clients-root {tmp_path}/lake"
    run(f"publish clients --outbox {odd_dir}/client_outbox.parquet {log_args}")
    bootstrap_args = (
        f"--first-snapshot {odd_dir}/client_snapshot.parquet --run-time 2024-02-01"
    )
    run(
        f"ingest-clients {log_args} {client_args} --checkpoint {tmp_path}/checkpoint {bootstrap_args}"
    )
    lake = ClientLake.at(spark, f"{tmp_path}/lake")
    assert_rows_equal(lake.latest.read(), clients_outbox_to_snapshot(spark, odd_dir))

    processed_rows = collect_sorted_tuples(lake.processed.read())
    for command in (
        "redrive",
        "reprocess-clients",
        f"rebuild-clients {log_args} --run-time 2024-02-01",
    ):
        run(f"{command} {client_args}")
        assert collect_sorted_tuples(lake.processed.read()) == processed_rows


def test_sales_from_outbox_through_maintenance(
    spark, run, odd_dir, tmp_path, database, capsys
):
    log_args = f"--log {tmp_path}/log"
    date_args = "--first-day 2024-01-01 --last-day 2024-01-16"
    sales_args = f"--sales-root {tmp_path}/lake --database {database}"
    run(f"publish sales --outbox {odd_dir}/sale_outbox.parquet {log_args}")
    run(f"preview-sales {log_args} --action delete")
    assert "reason" in capsys.readouterr().out
    commands = [
        f"ingest-sales {log_args} {sales_args} --checkpoint {tmp_path}/checkpoint --once"
    ]
    commands += [
        f"backfill-sales {log_args} {sales_args} {date_args}",
        f"compact-sales {sales_args} {date_args}",
        f"restore-sales {sales_args} {date_args}",
    ]
    for command in commands:
        run(command)
        assert_rows_equal(
            spark.table(f"{database}.sales_trusted"),
            query_duckdb(odd_dir, load_statement("sales_outbox_to_lake")),
        )


def test_ingest_both_resumes_from_per_domain_checkpoints(
    spark, run, tmp_path, database
):
    producer = FileLogProducer(spark, tmp_path / "log")
    log_path = producer.log.path
    client_args = f"--clients-root {tmp_path}/clients"
    sales_args = f"--sales-root {tmp_path}/sales --database {database}"
    producer.send("clients.create.v2", {"client_id": 7, "name": "ana"})
    producer.send("sales.create.v1", {"sale_id": 1, "client_id": 7})
    run(
        f"ingest-clients --log {log_path} {client_args} --checkpoint {tmp_path}/a --topics clients.*"
    )
    run(f"ingest-sales --log {log_path} {sales_args} --checkpoint {tmp_path}/b --once")
    producer.send("sales.create.v1", {"sale_id": 2, "client_id": 7})
    checkpoint_args = f"--client-checkpoint {tmp_path}/a --sale-checkpoint {tmp_path}/b"
    run(
        f"ingest-both --client-log {log_path} --sale-log {log_path} {client_args} {sales_args} {checkpoint_args} --overview {tmp_path}/c"
    )
    assert collect_sorted_tuples(
        Snapshot(spark, f"{tmp_path}/c").read(), "name", "bookings"
    ) == [("Ana", 2)]
    assert spark.table(f"{database}.sales_trusted").count() == 2


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_follow_writes_rows_and_resumes_from_checkpoint(spark, run, tmp_path, table):
    producer = FileLogProducer(spark, tmp_path / "log")
    for topic in ("clients.create.v1", "sales.create.v1", "sales.delete.v1"):
        producer.send(topic, {"sale_id": 1, "timestamp": 0})
    command = f"follow {table} --log {producer.log.path} --root {tmp_path}/table --checkpoint {tmp_path}/state --once"
    run(command)
    initial_mtimes = get_file_mtimes(tmp_path / "table")
    assert sum(
        pq.read_metadata(path).num_rows
        for path in initial_mtimes
        if path.suffix == ".parquet"
    )
    run(command)
    assert get_file_mtimes(tmp_path / "table") == initial_mtimes


def test_new_catalog_recovers_existing_partitions(spark, run, tmp_path, database):
    FileLogProducer(spark, tmp_path / "log").send(
        "sales.create.v1", {"sale_id": 1, "timestamp": 0}
    )
    for database_name in (database, f"{database}_again"):
        sales_args = f"--sales-root {tmp_path}/lake --database {database_name}"
        run(
            f"ingest-sales --log {tmp_path}/log {sales_args} --checkpoint {tmp_path}/checkpoint --once"
        )
        assert collect_sorted_tuples(
            spark.table(f"{database_name}.sales_trusted"), "sale_id", "year"
        ) == [(1, 1970)]


def test_relative_root_resolves_against_working_directory(run, tmp_path, database):
    (tmp_path / "log").mkdir()
    sales_args = f"--sales-root {os.path.relpath(tmp_path)}/lake --database {database}"
    run(
        f"ingest-sales --log {tmp_path}/log {sales_args} --checkpoint {tmp_path}/checkpoint --once"
    )
    assert (tmp_path / "lake").is_dir()


def test_rejects_reversed_date_range(run, tmp_path, database):
    with pytest.raises(ValueError, match="before it begins"):
        run(
            f"restore-sales --sales-root {tmp_path} --database {database} --first-day 2024-01-02 --last-day 2024-01-01"
        )


def test_erase_removes_client_from_raw_archive_and_payloads(
    spark, run, tmp_path, database
):
    producer = FileLogProducer(spark, tmp_path / "log")
    producer.send(
        "clients.create.v1",
        {"client_id": 7, "name": "ana"},
        {"client_id": 8, "name": "ben"},
    )
    producer.send("clients.delete.v1", {"client_id": 7})
    producer.send(
        "sales.create.v1", {"event_id": ',"client_id":7', "sale_id": 1, "client_id": 7}
    )
    producer.send("sales.create.v1", {"sale_id": 2, "client_id": 8})
    log_args = f"--log {producer.log.path}"
    client_args = f"--clients-root {tmp_path}/a"
    sales_args = f"--sales-root {tmp_path}/b --database {database}"
    run(f"ingest-clients {log_args} {client_args} --checkpoint {tmp_path}/c")
    run(f"ingest-sales {log_args} {sales_args} --checkpoint {tmp_path}/d --once")
    run(f"erase {log_args} {client_args} {sales_args}")
    lake = ClientLake.at(spark, f"{tmp_path}/a")
    assert (
        collect_sorted_tuples(lake.raw.read(), "client_id")
        == collect_sorted_tuples(lake.latest.read(), "client_id")
        == [(8,)]
    )
    assert collect_sorted_tuples(
        spark.table(f"{database}.sales_trusted"), "sale_id", "client_id"
    ) == [(1, None), (2, 8)]
    payloads = [
        json.loads(text)
        for _, text in collect_sorted_tuples(
            spark.table(f"{database}.sales_raw"), "sale_id", "payload"
        )
    ]
    assert [(sale["event_id"], sale["client_id"]) for sale in payloads] == [
        (',"client_id":7', None),
        (None, 8),
    ]


def test_passes_broker_options_and_batch_sizes_to_log(spark, run, monkeypatch):
    logs = []
    monkeypatch.setattr(
        "weirlake.cli.ingest_clients", lambda log, *_, **__: logs.append(log)
    )
    tuning_args = "--broker-option kafka.request.timeout.ms=9000 --batch-records 7 --batch-bytes 8"
    for address in ("kafka://one.example:9092", "log"):
        run(
            f"ingest-clients --log {address} --clients-root lake --checkpoint state {tuning_args}"
        )
    assert logs[0].reader_options(None)["kafka.request.timeout.ms"] == "9000"
    assert (logs[0].batch_records, logs[1].batch_bytes) == (7, 8)
