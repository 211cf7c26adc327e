"""Tests for zones, snapshots and scratch storage, including failure recovery."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_file_mtimes, collect_sorted_tuples
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import CHECKPOINT_DIR_KEY, materialize, new_scratch_path
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), "day string, n int")


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path / "a zone"), {"day": "string", "n": "int"}, ["day"])


def failing(rows):
    return rows.withColumn(
        "n",
        F.when(F.col("n") < 2, F.col("n")).otherwise(
            F.raise_error(F.lit("task failure"))
        ),
    )


def test_zone_is_stored_as_partitioned_parquet(spark, zone, frame):
    assert zone.read().isEmpty()
    zone.append(frame(("01", 1), (None, 2)), "batch-0")
    assert collect_sorted_tuples(zone.read()) == [(None, 2), ("01", 1)]
    assert collect_sorted_tuples(zone.read([(None,), ("09",)])) == [(None, 2)]
    assert spark.read.parquet(zone.path).count() == 2


def test_empty_append_creates_no_files(zone, frame):
    assert not zone.append(frame(), "batch-0")
    assert not get_file_mtimes(zone.path)


def test_retry_completes_partially_committed_batch_without_duplicates(
    zone, frame, stop_at
):
    batch_df = frame(("01", 1), ("02", 2), ("03", 3))
    with stop_at(StoragePath, "move_to", 2):
        zone.append(batch_df, "batch-0")
    assert 0 < zone.read().count() < 3
    for _ in range(2):
        assert zone.append(batch_df, "batch-0")
        assert collect_sorted_tuples(zone.read()) == collect_sorted_tuples(batch_df)


@pytest.mark.parametrize(
    "write",
    [
        lambda zone: zone.append(failing(zone.read())),
        lambda zone: zone.replace(failing(zone.read()), zone.partitions()),
        lambda zone: zone.rewrite(failing),
    ],
)
def test_failed_write_leaves_rows_unchanged(zone, frame, write):
    zone.append(frame(("01", 1), ("02", 2)))
    with pytest.raises(Exception, match="task failure"):
        write(zone)
    zone.append(frame(("03", 3)))
    assert collect_sorted_tuples(zone.read()) == [("01", 1), ("02", 2), ("03", 3)]


def test_replace_overwrites_only_specified_partitions(zone, frame):
    zone.append(frame(("01", 1), ("02", 2), ("03", 3), (None, 4)))
    zone.replace(frame(("01", 10)), [("01",), ("02",), (None,), ("09",)])
    assert collect_sorted_tuples(zone.read()) == [("01", 10), ("03", 3)]


def test_compacts_only_partitions_with_many_small_files(zone, frame):
    for n in range(3):
        zone.append(frame(("01", n), ("02" if n else "03", n)), f"batch-{n}")
    rows_before = collect_sorted_tuples(zone.read())
    zone.merge_small_files(zone.partitions(), tolerated=2)
    zone.append(frame(("01", 2)), "batch-2")
    assert [len(zone.read([(day,)]).inputFiles()) for day in ("01", "02")] == [1, 2]
    assert collect_sorted_tuples(zone.read()) == rows_before


def test_next_write_recovers_partition_lost_in_interrupted_rewrite(
    zone, frame, stop_at
):
    zone.append(frame(("01", 1), ("02", 2)))
    with stop_at(Zone, "_overwrite"):
        zone.rewrite(lambda rows: rows.withColumn("n", F.col("n") * 10))
    # Simulate the worst-case crash: Spark has cleared a partition but not yet committed its new files.
    frame().drop("day").write.mode("overwrite").parquet(f"{zone.path}/day=01")
    for n in (3, 4):
        zone.append(frame(("02", n)))
    assert collect_sorted_tuples(zone.read()) == [
        ("01", 10),
        ("02", 3),
        ("02", 4),
        ("02", 20),
    ]


def test_snapshot_can_be_derived_from_previous_version(spark, frame, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    assert snapshot.read_if_exists() is None
    snapshot.replace(frame(("01", 0)))
    for _ in range(11):
        previous_df = snapshot.read()
        snapshot.replace(previous_df.withColumn("n", F.col("n") + 1))
    assert collect_sorted_tuples(previous_df) == [("01", 10)]
    assert collect_sorted_tuples(spark.read.parquet(snapshot.location())) == [
        ("01", 11)
    ]


def test_failed_replace_leaves_snapshot_unchanged(spark, frame, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "snapshot"))
    for expected in (None, [("01", 2)]):
        with pytest.raises(Exception, match="task failure"):
            snapshot.replace(failing(frame(("01", 2))))
        assert (
            collect_sorted_tuples(snapshot.read()) if snapshot.exists() else None
        ) == expected
        snapshot.replace(frame(("01", 2)))


def test_snapshot_rejects_directory_with_unrelated_files(spark, frame, tmp_path):
    frame(("01", 1)).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(OSError, match="no snapshot"):
        Snapshot(spark, str(tmp_path / "plain")).replace(frame())


def test_scratch_storage_uses_shared_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert Path(new_scratch_path(spark)).parent == Path(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(frame(("01", 1)))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 1
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(cluster_session)


@pytest.mark.parametrize(
    ("step", "after"), [("_overwrite", False), ("_clear", False), ("_overwrite", True)]
)
def test_recovered_rewrite_clears_stale_partitions_and_keeps_new_columns(
    zone, frame, stop_at, step, after
):
    zone.append(frame(("01", 1), ("02", 2), (None, 3)))
    evolved_zone = replace(zone, fields={**zone.fields, "total": "bigint"})
    with stop_at(Zone, step, after=after):
        evolved_zone.rewrite(
            lambda rows: rows.selectExpr(
                "min(day) AS day", "min(n) AS n", "sum(n) AS total"
            )
        )
    zone.recover()
    assert collect_sorted_tuples(evolved_zone.read()) == [("01", 1, 6)]


def test_snapshot_replace_unless_empty_skips_empty_input(spark, frame, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    for df, expected in (
        (frame(), None),
        (frame(("01", 1)), [("01", 1)]),
        (frame(), [("01", 1)]),
    ):
        snapshot.replace(df, unless_empty=True)
        assert (
            collect_sorted_tuples(snapshot.read()) if snapshot.exists() else None
        ) == expected


def test_catalog_readers_stay_pinned_to_their_snapshot_version(spark, frame, tmp_path):
    snapshot = Snapshot(
        spark, str(tmp_path / "a snapshot"), "published", kept_versions=3
    )
    version_dfs = []
    for n in range(5):
        snapshot.replace(frame(("01", n)))
        version_dfs.append(spark.table("published"))
    assert [df.first().n for df in version_dfs[2:]] == [2, 3, 4]
    assert collect_sorted_tuples(spark.read.parquet(f"{snapshot.path}/*"), "n") == [
        (2,),
        (3,),
        (4,),
    ]
    with pytest.raises(Exception, match="task failure"):
        snapshot.replace(failing(frame(("01", 9))))
    assert [df.first().n for df in (*version_dfs[3:], spark.table("published"))] == [
        3,
        4,
        4,
    ]
