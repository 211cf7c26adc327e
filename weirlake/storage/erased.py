"""Suppression list of erased clients, needed because a lake's source logs still contain their messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.operators.skew import fits_broadcast
from weirlake.storage.snapshots import Snapshot

IS_ERASED_COLUMN = "_is_erased"


@dataclass(frozen=True)
class ErasedClients:
    """A suppression list that stores only hashed client IDs. Jobs read it at startup."""

    table: Snapshot

    def add(self, client_ids: DataFrame) -> None:
        new_hashes = client_ids.dropna(subset="client_id").select(
            F.xxhash64(F.col("client_id").cast("long")).alias("hash")
        )
        stored_hashes = self.table.read_if_exists()
        self.table.replace(
            (
                new_hashes if stored_hashes is None else new_hashes.union(stored_hashes)
            ).distinct(),
            unless_empty=True,
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `IS_ERASED_COLUMN` based on `client_id`. Supports streams and skips the join if the list is empty."""
        stored_hashes = self.table.read_if_exists()
        if stored_hashes is None:
            return df.withColumn(IS_ERASED_COLUMN, F.lit(False))
        lookup_df = (
            F.broadcast(stored_hashes)
            if fits_broadcast(self.table.spark, stored_hashes.count())
            else stored_hashes
        )
        joined_df = df.join(
            lookup_df.toDF("_hash"),
            F.xxhash64(F.col("client_id").cast("long")) == F.col("_hash"),
            "left",
        )
        return joined_df.withColumn(IS_ERASED_COLUMN, F.col("_hash").isNotNull()).drop(
            "_hash"
        )

    def leave_out(self, df: DataFrame) -> DataFrame:
        return self.mark(df).filter(~F.col(IS_ERASED_COLUMN)).drop(IS_ERASED_COLUMN)
