"""Tests for jobs that span the client and sales domains. All personal names are fictional."""

import math
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain_clients as plain
from tests.support import (
    NEW_YEAR,
    FileLogProducer,
    assert_rows_equal,
    get_file_mtimes,
    read_table,
    query_duckdb,
    collect_sorted_tuples,
)
from weirlake.plans.clients.ingest import ingest_clients
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.sales.ingest import ingest_sales
from weirlake.plans.sales.lake import SalesLake, scratch_database
from weirlake.plans.shared.mesh import Domain, both_domains_run, run_both_domains
from weirlake.plans.shared.privacy import (
    ErasureTarget,
    erase_clients,
    erase_from_lakes,
    read_erasure_requests,
    shared_clients_masked,
)
from weirlake.plans.shared.sample import (
    TABLES,
    client_consistent_sample,
    copy_sample,
    is_sampled,
)
from weirlake.plans.statements import load_statement
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone


def test_client_overview_matches_reference(spark, data_dir):
    records = plain.latest(
        read_table(data_dir, "client_snapshot")
        + plain.processed(plain.messages(data_dir))
    )
    clients = {row["client_id"]: row for row in records}
    events = {
        tuple(row.items())
        for row in query_duckdb(data_dir, load_statement("stored_and_logged_events"))
    }
    create_events = [
        event for event in map(dict, events) if event["event_type"] == "CREATE"
    ]
    expected = []
    for client_id in (
        clients.keys() | {event["client_id"] for event in create_events}
    ) - {None}:
        client_events = [
            event for event in create_events if event["client_id"] == client_id
        ]
        expected.append(
            plain.pick(clients.get(client_id, {}), "name", "email")
            | {"client_id": client_id, "in_snapshot": client_id in clients}
            | {
                "bookings": len(client_events),
                "revenue": math.fsum(event["price"] or 0 for event in client_events),
            }
            | {
                "last_sale_at": max(
                    filter(None, (event["timestamp"] for event in client_events)),
                    default=None,
                )
            }
        )
    assert_rows_equal(both_domains_run(spark, data_dir), expected)


def test_overview_updates_only_when_both_domains_succeed(spark, tmp_path):
    client_producer = FileLogProducer(spark, tmp_path / "client_log")
    sale_producer = FileLogProducer(spark, tmp_path / "sale_log")
    clients = Domain(
        client_producer.log,
        ClientLake.at(spark, f"{tmp_path}/clients"),
        f"{tmp_path}/client_checkpoint",
    )
    sales = Domain(
        sale_producer.log,
        SalesLake.set_up(scratch_database(spark)),
        str(tmp_path / "sale_checkpoint"),
    )
    overview = Snapshot(spark, str(tmp_path / "overview"))
    sale_producer.send("sales.create.v1", {"client_id": 1, "price": 5})
    for _ in range(2):
        run_both_domains(clients, sales, overview, NEW_YEAR)
    client_producer.send("clients.create.v1", {"client_id": 1, "name": "ana"})
    sale_producer.send("sales.create.v1", b"{bad")
    with pytest.raises(StreamingQueryException):
        run_both_domains(clients, sales, overview, NEW_YEAR)
    assert collect_sorted_tuples(clients.lake.latest.read(), "name") == [("Ana",)]
    assert collect_sorted_tuples(overview.read()) == [
        (1, False, None, None, 1, 5.0, None)
    ]


def test_masked_clients_table_is_replaced_at_output_path(spark, odd_dir, tmp_path):
    keys = [
        set(
            collect_sorted_tuples(
                shared_clients_masked(spark, odd_dir, salt, str(tmp_path)), "client_key"
            )
        )
        for salt in "ab"
    ]
    assert keys[0].isdisjoint(keys[1])
    assert (
        set(collect_sorted_tuples(Snapshot(spark, str(tmp_path)).read(), "client_key"))
        == keys[1]
    )


@pytest.mark.parametrize(
    "stop", [(Zone, "_overwrite"), (Snapshot, "overwrite_previous")]
)
def test_retrying_interrupted_erasure_removes_client_from_all_files(
    spark, tmp_path, stop_at, stop
):
    fields = {"client_id": "bigint", "day": "int"}
    df = spark.createDataFrame(
        [(7, 1), (7, 2), (8, 2), (None, 2), (9, 3)], "client_id long, day int"
    )
    zone, sales = (
        Zone(spark, str(tmp_path / name), fields, ["day"]) for name in ("zone", "sales")
    )
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    for write in (zone.append, sales.append, snapshot.replace, snapshot.replace):
        write(df)
    mtimes_before = get_file_mtimes(tmp_path / "zone/day=3")
    targets = {"zone": ErasureTarget(zone), "snapshot": ErasureTarget(snapshot)}
    targets["sales"] = ErasureTarget(sales, detach={"client_id": F.lit(None)})

    with stop_at(*stop):
        erase_clients(df.filter("client_id = 7"), targets)
    report_df = erase_clients(df.filter("client_id = 7"), targets)
    remaining_counts = collect_sorted_tuples(
        report_df, "table_name", "rows_after", "clients_after"
    )
    assert remaining_counts == [("sales", 5, 2), ("snapshot", 3, 2), ("zone", 3, 2)]
    files = [path for path in get_file_mtimes(tmp_path) if path.suffix == ".parquet"]
    assert {
        value
        for path in files
        for value in pq.ParquetFile(path).read()["client_id"].to_pylist()
    } == {8, 9, None}
    assert get_file_mtimes(tmp_path / "zone/day=3") == mtimes_before


@pytest.mark.parametrize(
    "stop", [(Zone, "_move_in"), (Zone, "_staged_files")], ids=["receipt", "no receipt"]
)
def test_erasure_covers_interrupted_appends_and_persists_after_resume(
    spark, tmp_path, stop_at, stop
):
    client_producer = FileLogProducer(spark, tmp_path / "client_log")
    sale_producer = FileLogProducer(spark, tmp_path / "sale_log")
    clients = ClientLake.at(spark, f"{tmp_path}/lake/clients")
    sales = SalesLake.set_up(
        replace(scratch_database(spark), location=f"{tmp_path}/lake/sales")
    )
    client_producer.send(
        "clients.create.v1",
        {"client_id": 424242, "name": "ana"},
        {"client_id": 8, "name": "ben"},
    )
    client_producer.send("clients.delete.v1", {"client_id": 424242})
    sale_producer.send(
        "sales.create.v1",
        {"sale_id": 1, "client_id": 424242},
        {"sale_id": 2, "client_id": 8},
    )
    jobs = (
        lambda: ingest_clients(
            client_producer.log, clients, f"{tmp_path}/client_checkpoint", NEW_YEAR
        ),
        lambda: ingest_sales(sale_producer.log, sales, f"{tmp_path}/sale_checkpoint"),
    )

    def any_file_contains_client():
        files = (tmp_path / "lake").rglob("*.parquet")
        return any(
            "424242" in str(pq.ParquetFile(path).read().to_pylist()) for path in files
        )

    for job in jobs:
        with stop_at(*stop):
            job()
    assert any_file_contains_client()
    erase_from_lakes(read_erasure_requests(client_producer.log), clients, sales)
    assert not any_file_contains_client()
    for job in jobs:
        job()
    assert not any_file_contains_client() and collect_sorted_tuples(
        clients.latest.read(), "name"
    ) == [("Ben",)]
    assert (
        collect_sorted_tuples(sales.trusted.read(), "sale_id", "client_id")
        == [(1, None), (2, 8)]
        and sales.raw.read().count() == 2
    )


def test_sample_contains_each_row_of_sampled_clients_exactly_once(
    spark, data_dir, tmp_path
):
    copy_sample(spark, data_dir, str(tmp_path), rate=0.5, seed=3)
    sampled_ids = {row["client_id"] for row in read_table(tmp_path, "client_snapshot")}
    snapshot, history, events = (read_table(data_dir, name) for name in TABLES)

    def get_events_for_clients(client_ids):
        sale_ids = {
            event["sale_id"] for event in events if event["client_id"] in client_ids
        } - {None}
        return [
            event
            for event in events
            if event["client_id"] in client_ids or event["sale_id"] in sale_ids
        ]

    assert 0 < len(sampled_ids) < len(snapshot)
    assert_rows_equal(
        read_table(tmp_path, "client_history"),
        [row for row in history if row["client_id"] in sampled_ids],
    )
    assert_rows_equal(
        read_table(tmp_path, "sale_history"), get_events_for_clients(sampled_ids)
    )
    history_counts = Counter(row["client_id"] for row in history)
    expected = [
        (client_id, history_counts[client_id], len(get_events_for_clients({client_id})))
        for client_id in sorted(sampled_ids)
    ]
    assert (
        collect_sorted_tuples(
            client_consistent_sample(spark, data_dir, rate=0.5, seed=3)
        )
        == expected
    )


@pytest.mark.parametrize(("start", "step"), [(0, 1), (10**9, 10), (-(10**6), 1024)])
def test_sampling_rate_is_uniform_across_id_ranges(spark, start, step):
    count = 40_000
    clients_df = spark.range(start, start + count * step, step).toDF("client_id")
    assert abs(
        clients_df.filter(is_sampled(0.1, seed=0)).count() - count / 10
    ) <= 1.5 * math.sqrt(count)
    assert (
        clients_df.filter(is_sampled(0.1, seed=0) & is_sampled(0.1, seed=1)).count()
        < count / 50
    )
