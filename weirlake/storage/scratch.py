"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from weirlake.storage.snapshots import Snapshot

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the context if unset. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weirlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"


def create_scratch_snapshot(df: DataFrame) -> Snapshot:
    """Write `df` to a new snapshot in scratch storage and return the snapshot."""
    snapshot = Snapshot(df.sparkSession, new_scratch_path(df.sparkSession))
    snapshot.replace(df)
    return snapshot


def replace_snapshot(df: DataFrame, path: str | None = None) -> DataFrame:
    """Replace the snapshot at `path` (a new scratch path by default) with `df` and read it back."""
    snapshot = Snapshot(df.sparkSession, path or new_scratch_path(df.sparkSession))
    snapshot.replace(df)
    return snapshot.read()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which allows scan pruning and gives Spark accurate size statistics.

    Use this in loops. A checkpoint retains its plan's size estimate, which every join multiplies until
    Spark spends minutes just computing the estimate.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
