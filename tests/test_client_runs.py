"""Test the client jobs across multiple runs, failures and restarts. All names and addresses are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import plain_clients as plain
from tests.support import (
    NEW_YEAR,
    FileLogProducer,
    assert_rows_equal,
    get_file_mtimes,
    read_table,
    collect_sorted_tuples,
)
from weirlake.operators.skew import HOT_KEY_SETTING
from weirlake.plans.clients.changes import rekey
from weirlake.plans.clients.dead_letters import redrive
from weirlake.plans.clients.history import deduplicate
from weirlake.plans.clients.ingest import (
    archive_clients,
    ingest_clients,
    rebuild_clients,
    reprocess_archive,
)
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.retention import _expire_before, client_zones_retention
from weirlake.sources.logs import FileLog
from weirlake.storage.paths import StoragePath
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone

CREATE = "clients.create.v1"
UPDATE = "clients.update.v1"
DAY_1, DAY_2, DAY_3 = (NEW_YEAR + timedelta(days=days) for days in range(3))


def save(client_id, name, seconds=0.0, **extra):
    return {
        "event_id": f"e{client_id}{name}",
        "client_id": client_id,
        "name": name,
        "timestamp": seconds,
        **extra,
    }


@pytest.fixture
def inbox(spark, tmp_path):
    return FileLogProducer(spark, tmp_path / "log")


@pytest.fixture
def lake(spark, tmp_path):
    return ClientLake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(inbox, lake, tmp_path):
    return lambda run_time, **kwargs: ingest_clients(
        inbox.log, lake, str(tmp_path / "checkpoint"), run_time, **kwargs
    )


def test_ingest_is_incremental_and_later_runs_take_precedence(
    inbox, lake, run, tmp_path
):
    inbox.send(CREATE, save(1, "ana", 50), save(2, "ben", 50), save(2, "bea", 60))
    run(DAY_1)
    inbox.send(CREATE, save(2, "late but older", 10), save(3, "cy", 70))
    run(DAY_2)
    latest = collect_sorted_tuples(lake.latest.read(), "client_id", "name", "day")
    assert latest == [(1, "Ana", "01"), (2, "Late But Older", "02"), (3, "Cy", "02")]
    assert lake.processed.read().count() == lake.raw.read().count() == 5

    mtimes_before = get_file_mtimes(tmp_path / "lake")
    run(DAY_3)
    assert get_file_mtimes(tmp_path / "lake") == mtimes_before


def test_multi_batch_backlog_is_processed_as_single_run(inbox, lake, tmp_path):
    for name, seconds in (("first", 20), ("newest", 30), ("oldest", 10)):
        inbox.send(CREATE, save(1, name, seconds))
    ingest_clients(
        replace(inbox.log, batch_bytes=1), lake, str(tmp_path / "checkpoint")
    )
    processed_df = lake.processed.read()
    assert (
        len(processed_df.inputFiles()) == 3
        and len(set(collect_sorted_tuples(processed_df, "processed_at"))) == 1
    )
    assert collect_sorted_tuples(lake.latest.read(), "name") == [("Newest",)]
    assert (
        len(
            [
                path
                for path in get_file_mtimes(lake.latest.path)
                if path.name.startswith("_VERSION")
            ]
        )
        == 1
    )


def test_skips_writes_for_tables_without_new_rows(inbox, lake, run):
    inbox.send(
        UPDATE, {"client_id": 1, "changed_field": "email", "new_value": "a@b.example"}
    )
    run(DAY_1)
    assert collect_sorted_tuples(lake.dead_letters.read(), "invalid_reason") == [
        ("invalid_name",)
    ]
    assert not get_file_mtimes(lake.processed.path) and not get_file_mtimes(
        lake.latest.path
    )


def test_missing_email_is_rejected_only_when_required(inbox, lake, run):
    inbox.send(CREATE, save(1, "ana"))
    run(DAY_1)
    inbox.send(CREATE, save(2, "ben"))
    run(DAY_2, require_email=True)
    assert collect_sorted_tuples(lake.latest.read(), "client_id") == [(1,)]
    assert collect_sorted_tuples(
        lake.dead_letters.read(), "client_id", "invalid_reason"
    ) == [(2, "invalid_email")]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(Zone, "append", 2), (StoragePath, "move_to", 2), (Snapshot, "replace", 1)],
)
def test_interrupted_run_resumes_with_original_run_time(
    inbox, lake, run, stop_at, owner, step, call
):
    inbox.send(CREATE, save(1, "ana"))
    run(DAY_1)
    inbox.send(CREATE, save(1, "anna"), save(2, ""))
    with stop_at(owner, step, call):
        run(DAY_2)
    assert collect_sorted_tuples(lake.latest.read(), "name") == [("Ana",)]

    run(DAY_3)
    assert collect_sorted_tuples(
        lake.rows_per_run(), "zone", "run_time", "row_count"
    ) == [
        ("dlq", DAY_2, 1),
        ("latest", DAY_2, 1),
        ("processed", DAY_1, 1),
        ("processed", DAY_2, 1),
        ("raw", DAY_1, 1),
        ("raw", DAY_2, 2),
    ]


def test_corrupt_snapshot_is_not_treated_as_initial_load(inbox, lake, run):
    inbox.send(CREATE, save(1, "ana"))
    run(DAY_1)
    for path in get_file_mtimes(lake.latest.location()):
        if path.suffix == ".parquet":
            path.write_bytes(b"corrupted for this test")
    inbox.send(CREATE, save(2, "ben"))
    with pytest.raises(Exception, match="(?i)parquet"):
        run(DAY_2)


@pytest.mark.parametrize(("keep_new_columns", "width"), [(False, 3), (True, 10)])
def test_snapshot_schema_evolution_is_opt_in(
    spark, inbox, lake, run, keep_new_columns, width
):
    schema = "name string, client_id long, processed_at timestamp"
    lake.latest.replace(spark.createDataFrame([("Old", 1, DAY_1)], schema))
    inbox.send(CREATE, save(1, "ana", 20), save(1, "zoe", 10))
    run(DAY_2, keep_new_columns=keep_new_columns)
    merged_df = lake.latest.read()
    assert (
        merged_df.columns[:3] == ["name", "client_id", "processed_at"]
        and len(merged_df.columns) == width
    )
    assert collect_sorted_tuples(merged_df, "name") == [("Ana",)]


def test_archive_ingests_arbitrary_payloads_exactly_once(inbox, lake, tmp_path):
    inbox.send(CREATE, b"\xff{", None, b"")
    for run_time in (DAY_1, DAY_2):
        archive_clients(inbox.log, lake.raw, str(tmp_path / "checkpoint"), run_time)
    assert collect_sorted_tuples(lake.raw.read(), "value", "day") == [
        (None, "01"),
        ("", "01"),
        ("\ufffd{", "01"),
    ]


def test_rebuild_replaces_all_existing_partitions(inbox, lake, run):
    inbox.send(CREATE, save(1, "ana"), save(2, "ben", email="b@c.example"))
    run(DAY_1)
    rebuild_clients(inbox.log, lake, DAY_2, require_email=True)
    for table in (lake.processed, lake.latest):
        assert collect_sorted_tuples(table.read(), "client_id", "day") == [(2, "02")]
    assert collect_sorted_tuples(lake.dead_letters.read(), "client_id", "day") == [
        (1, "02")
    ]

    rebuild_clients(inbox.log, lake, DAY_3, topics=["no.such.topic"])
    assert collect_sorted_tuples(lake.processed.read(), "client_id", "day") == [
        (2, "02")
    ]


def test_reprocessing_with_same_rules_leaves_rows_unchanged(inbox, lake, run):
    for run_time, name, seconds in ((DAY_1, "ana", 50), (DAY_2, "late but older", 10)):
        inbox.send(CREATE, save(1, name, seconds), b"{bad", None)
        run(run_time)
    tables = (lake.dead_letters, lake.processed, lake.latest)
    rows_before = [collect_sorted_tuples(table.read()) for table in tables]
    reprocess_archive(lake)
    assert [collect_sorted_tuples(table.read()) for table in tables] == rows_before


def test_rebuild_without_valid_records_preserves_snapshot(inbox, lake, run):
    inbox.send(CREATE, save(1, "ana"))
    run(DAY_1)
    rebuild_clients(inbox.log, lake, DAY_2, require_email=True)
    assert collect_sorted_tuples(lake.latest.read(), "name") == [("Ana",)]


def test_reprocessing_preserves_records_older_than_archive(spark, inbox, lake, run):
    schema = "client_id long, name string, processed_at timestamp"
    lake.latest.replace(
        spark.createDataFrame([(1, "Seeded", DAY_1 - timedelta(hours=1))], schema)
    )
    inbox.send(CREATE, save(2, "ben", email="b@c.example"))
    run(DAY_1)
    inbox.send(CREATE, save(2, "bea"), save(3, "cy"))
    run(DAY_2)
    lake.raw.replace(lake.raw.read([]), [("2024", "01", "01")])
    rows_before = collect_sorted_tuples(lake.latest.read())
    reprocess_archive(lake)
    assert (
        collect_sorted_tuples(lake.latest.read()) == rows_before
        and len(rows_before) == 3
    )
    reprocess_archive(lake, require_email=True)
    assert collect_sorted_tuples(lake.latest.read(), "client_id", "name") == [
        (1, "Seeded"),
        (2, "Ben"),
    ]


def test_interrupted_retention_resumes_and_preserves_recent_partitions(
    inbox, lake, run, stop_at, tmp_path
):
    inbox.send(
        CREATE,
        save(1, "expired", 1),
        save(1, "ana", 2),
        save(1, "ana", 2),
        save(2, "expired"),
        b"{bad",
    )
    run(DAY_1)
    inbox.send(CREATE, save(2, "expired"))
    run(DAY_2)
    inbox.send(CREATE, save(2, "ben"), save(2, "ben"))
    run(DAY_3)
    recent_mtimes = get_file_mtimes(f"{lake.processed.path}/year=2024/month=01/day=03")
    with stop_at(Zone, "_overwrite"):
        _expire_before(lake, DAY_3.date())
    for _ in range(2):
        _expire_before(lake, DAY_3.date())
        stored_tables = (
            pq.ParquetFile(path).read()
            for path in (tmp_path / "lake").rglob("*.parquet")
        )
        assert collect_sorted_tuples(lake.processed.read(), "name") == [
            ("Ana",),
            ("Ben",),
            ("Ben",),
        ]
    assert [zone.read().count() for zone in (lake.raw, lake.dead_letters)] == [2, 0]
    assert recent_mtimes.items() <= get_file_mtimes(lake.processed.path).items()
    assert (
        sum(
            table.num_rows
            for table in stored_tables
            if "year" not in table.column_names
        )
        == 5
    )


def test_retention_keeps_recent_rows_and_latest_record_per_client(spark, data_dir):
    cutoff = datetime(2023, 12, 11, tzinfo=UTC)
    columns = ("event_id", "client_id", "name", "email", "source_topic")
    tables = {
        "raw": "client_archive",
        "dlq": "client_rejects",
        "processed": "client_history",
    }
    expected = []
    for zone, table in tables.items():
        rows = [
            row | {"stored_at": row.get("ingest_ts") or row["processed_at"]}
            for row in read_table(data_dir, table)
        ]
        retained_rows = [row for row in rows if row["stored_at"] >= cutoff]
        retained_rows += (
            [row for row in plain.latest(rows) if row["stored_at"] < cutoff]
            if zone == "processed"
            else []
        )
        expected += [
            plain.pick(row, "stored_at", *columns) | {"zone": zone}
            for row in retained_rows
        ]
    assert_rows_equal(client_zones_retention(spark, data_dir), expected)


def test_repeated_deduplication_preserves_duplicate_counts(inbox, lake, tmp_path):
    inbox.send(CREATE, save(1, "ana"))
    for run_index, run_time in enumerate((DAY_1, DAY_2, DAY_3)):
        ingest_clients(
            inbox.log, lake, str(tmp_path / f"checkpoint-{run_index}"), run_time
        )
    for _ in range(2):
        assert collect_sorted_tuples(
            deduplicate(lake.processed).read(), "day", "copies"
        ) == [("01", 3)]
    assert lake.processed.read().count() == 1


def test_interrupted_redrive_recovers_each_message_exactly_once(
    inbox, lake, run, stop_at
):
    inbox.send(CREATE, save("7", "ana"), save("7", "ana"))
    run(DAY_1)
    inbox.send(CREATE, save("7", "ana"), save("x", "ben"))
    run(DAY_2)
    with stop_at(Zone, "rewrite"):
        redrive(lake, DAY_3)
    for _ in range(2):
        redrive(lake, DAY_3)
        assert collect_sorted_tuples(lake.processed.read(), "client_id", "name") == [
            (7, "Ana")
        ]
        assert collect_sorted_tuples(lake.dead_letters.read(), "name", "day") == [
            ("ben", "02")
        ]


def test_rekey_preserves_payloads_and_routes_unkeyed_messages_to_side_output(
    spark, inbox, tmp_path
):
    first = b'{"client_id": 4, "timestamp": 1, "note": "\xff"}'
    second = b'{ "client_id":4,"timestamp":2 }'
    inbox.send(CREATE, second, first, b"{bad")
    keyed_log = FileLog(spark, str(tmp_path / "keyed"))
    rekey(inbox.log, keyed_log, str(tmp_path / "side"))
    assert collect_sorted_tuples(keyed_log.read(), "log_offset", "key", "value") == [
        (0, b"4", first),
        (1, b"4", second),
    ]
    assert collect_sorted_tuples(
        FileLog(spark, str(tmp_path / "side")).read(), "value"
    ) == [(b"{bad",)]


def test_rekey_keeps_hot_key_ordered_in_one_partition_at_any_threshold(
    spark, inbox, tmp_path, at_scale, settings
):
    inbox.send(
        CREATE,
        *(
            {"client_id": seconds % 3 and seconds, "timestamp": -seconds}
            for seconds in range(300)
        ),
    )
    logs = []
    for threshold in (5, 1000):
        settings({HOT_KEY_SETTING: threshold})
        keyed_log = FileLog(spark, str(tmp_path / f"keyed-{threshold}"))
        rekey(inbox.log, keyed_log, str(tmp_path / "side"))
        logs.append(
            collect_sorted_tuples(
                spark.read.parquet(keyed_log.path),
                "partition_no",
                "log_offset",
                "key",
                "sequence_no",
            )
        )
    hot_key_rows = [
        (partition, sequence_no)
        for partition, _, key, sequence_no in logs[0]
        if key == b"0"
    ]
    assert logs[0] == logs[1] and hot_key_rows == [
        (hot_key_rows[0][0], sequence_no) for sequence_no in range(1, 101)
    ]
    rekey(inbox.log, keyed_log, str(tmp_path / "side"))
    assert (
        len(set(collect_sorted_tuples(keyed_log.read(), "partition_no", "log_offset")))
        == 600
    )
