"""Tables updated incrementally from a stream without dropping late events.

Without a watermark, Spark's state store would have to retain every event indefinitely, with each key in one
task. These tables keep that state in partitioned files instead. Each batch reads only the affected
partitions and writes only the changed rows.
"""

import dataclasses
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.payloads import Fields
from weirlake.functions.times import date_partition_columns, utc_date
from weirlake.operators.layouts import align_to_schema
from weirlake.operators.merges import replace_keys, find_new_rows
from weirlake.operators.skew import (
    fits_broadcast,
    prefilter_by_batch_keys,
    sized_lookup,
)
from weirlake.session import with_settings
from weirlake.sources.logs import ENVELOPE_FIELDS
from weirlake.storage.paths import StoragePath
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import COMPACTION_FILE_THRESHOLD, Zone
from weirlake.streaming.batches import MicroBatch, cached, for_each_batch

STATE_PARTITIONS = 4
IDS_PER_RANGE = 1 << 20
DIGEST_COLUMN = "row_digest"

_BASE, _PATCHES = "base", "patches"


def start_aggregate_upsert(
    totals_df: DataFrame,
    keys: Sequence[str],
    table: Snapshot,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a time-windowed aggregate into a table.

    The state and table have one row per window, not per event. Rows hold totals, so retries are idempotent.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            table.replace(
                replace_keys(table.read_if_exists(), updates_df, keys).coalesce(
                    STATE_PARTITIONS
                )
            )

    # Use few partitions: each has a state store that commits every batch and only receives partial aggregates.
    with with_settings(
        table.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return for_each_batch(
            totals_df, upsert_batch, checkpoint, interval, output_mode="update"
        )


def append_deduplicated(
    zone: Zone, df: DataFrame, batch_name: str | None = None
) -> None:
    """Append the distinct rows that are not already in the zone.

    Duplicates share a partition, so only affected partitions are read. Each row's hash is stored in an
    extra digest column, which is scanned first. Full rows are compared only in files where a digest
    matches, or is missing because another job wrote the file.
    """
    columns = list(zone.fields)
    zone = dataclasses.replace(zone, fields={**zone.fields, DIGEST_COLUMN: "bigint"})
    zone.recover()
    digest = F.xxhash64(*columns)
    file_path = F.col("_metadata.file_path")
    distinct_df = (
        align_to_schema(df, {name: zone.fields[name] for name in columns})
        .distinct()
        .withColumn(DIGEST_COLUMN, digest)
    )
    if not zone.partitions():
        zone.append(distinct_df, batch_name)
        return
    with cached(distinct_df) as incoming_df:
        affected_partitions = set(zone.partitions_of(incoming_df)).intersection(
            zone.partitions()
        )
        existing_df = zone.read(affected_partitions)
        if affected_partitions:
            digests_df = existing_df.select(DIGEST_COLUMN, file_path)
            matches_df = sized_lookup(
                digests_df,
                incoming_df.select(DIGEST_COLUMN),
                DIGEST_COLUMN,
                incoming_df.count(),
                "semi",
            )
            candidate_files = (
                matches_df.union(digests_df.filter(F.col(DIGEST_COLUMN).isNull()))
                .select("file_path")
                .distinct()
                .collect()
            )
            existing_df = existing_df.filter(
                file_path.isin([row.file_path for row in candidate_files])
            )
        candidates_df = prefilter_by_batch_keys(
            existing_df.withColumn(DIGEST_COLUMN, F.coalesce(DIGEST_COLUMN, digest)),
            incoming_df,
            DIGEST_COLUMN,
        )
        zone.append(find_new_rows(incoming_df, candidates_df, columns), batch_name)
    zone.merge_small_files(affected_partitions)


def quarantine_envelopes(envelopes_df: DataFrame, output_dir: str) -> None:
    """Quarantine unprocessable envelopes, partitioned by arrival month and deduplicated across runs."""
    zone = Zone(
        envelopes_df.sparkSession,
        output_dir,
        {**ENVELOPE_FIELDS, "year": "int", "month": "int"},
        ["year", "month"],
    )
    append_deduplicated(
        zone,
        envelopes_df.withColumns(date_partition_columns(utc_date(F.col("timestamp")))),
    )


def id_range_bucket(key: str) -> Column:
    """Bucket IDs by range, so that recently issued IDs fall into few buckets. IDs beyond 32 bits wrap around."""
    return F.pmod(F.floor(F.col(key) / IDS_PER_RANGE), (1 << 32) // IDS_PER_RANGE)


@dataclasses.dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table whose rows for each key are derived from all entries received for that key.

    Entries are stored in a journal, sorted by key. Each batch appends the recomputed rows for its keys as a
    numbered patch. Reads use the latest patch per key, and a bucket's patches are compacted into its base
    layer once their file count exceeds `tolerated_patches`.

    The journal and table are partitioned by `bucket`, an integer expression over their common columns. Keys
    must not be null. `derive` must not combine entries across keys or buckets, and once a key has rows,
    later entries must always leave it with at least one.
    """

    spark: SparkSession
    path: str
    key: str
    bucket: Column
    entry_fields: Fields
    row_fields: Fields
    derive: Callable[[DataFrame], DataFrame]
    tolerated_patches: int = COMPACTION_FILE_THRESHOLD

    def read(self) -> DataFrame:
        return self._patched(self._current.read()).select(*self.row_fields)

    def load(self, history_df: DataFrame) -> None:
        """Bootstrap the table from entries that predate the stream. Repeated loads have no effect."""
        self._journal.append(self._bucketed(history_df), "history")
        self._current.append(self._derived(self._journal.read(), _BASE), "history")

    def apply(self, entries_df: DataFrame, batch_name: str) -> None:
        """Journal a batch's entries and append the recomputed rows for their keys. Both writes are idempotent."""
        is_initial_load = not self._current.partitions()
        with cached(self._bucketed(entries_df)) as incoming_df:
            if not self._journal.append(incoming_df, batch_name):
                return
            buckets = self._journal.partitions_of(incoming_df)
            journal_df = self._journal.read(buckets)
            updates_df = (
                self._derived(journal_df, _BASE)
                if is_initial_load
                else self._derived(self._of_keys(journal_df, incoming_df), _PATCHES)
            )
            self._current.append(updates_df, batch_name)
        self._journal.merge_small_files(buckets)
        self._fold_patches([bucket for (bucket,) in buckets])

    def _of_keys(self, entries_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Filter entries to the incoming keys. The range predicate lets the scan skip most of the sorted journal."""
        min_key, max_key, row_count = incoming_df.agg(
            F.min(self.key), F.max(self.key), F.count("*")
        ).first()
        in_range_df = entries_df.filter(F.col(self.key).between(min_key, max_key))
        return sized_lookup(
            in_range_df,
            incoming_df.select(self.key).distinct(),
            self.key,
            row_count,
            "semi",
        )

    def _derived(self, entries_df: DataFrame, layer: str) -> DataFrame:
        metadata_columns = {
            "layer": F.lit(layer),
            "patch_no": F.lit(self._next_patch_no()),
        }
        return self._bucketed(self.derive(entries_df.drop("bucket"))).withColumns(
            metadata_columns
        )

    def _next_patch_no(self) -> int:
        """Increment and return the patch number, stored as a marker file's name to survive checkpoint resets."""
        counter_dir = StoragePath(self.spark, self.path) / "_patch_no"
        last_patch_no = max(map(int, counter_dir.find("[0-9]*")), default=0)
        if last_patch_no:
            (counter_dir / str(last_patch_no)).move_to(
                counter_dir / str(last_patch_no + 1)
            )
        else:
            (counter_dir / "1").touch()
        return last_patch_no + 1

    def _patched(self, df: DataFrame) -> DataFrame:
        """Apply each key's latest patch to the base layer. Only patches are shuffled if their keys can be broadcast."""
        base_df, patches_df = (
            df.filter(F.col("layer") == layer) for layer in (_BASE, _PATCHES)
        )
        keys_df = patches_df.select(self.key, "bucket")
        replaced_keys_df = (
            F.broadcast(keys_df)
            if fits_broadcast(self.spark, keys_df.count())
            else keys_df
        )
        patch_rank = F.rank().over(
            Window.partitionBy(*keys_df.columns).orderBy(F.desc("patch_no"))
        )
        latest_df = (
            patches_df.withColumn("_age", patch_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        return base_df.join(replaced_keys_df, keys_df.columns, "anti").unionByName(
            latest_df
        )

    def _fold_patches(self, buckets: Sequence[str]) -> None:
        buckets_to_compact = [
            bucket
            for bucket in buckets
            if len(self._current.file_sizes((bucket, _PATCHES)))
            > self.tolerated_patches
        ]
        partitions = product(buckets_to_compact, (_BASE, _PATCHES))
        self._current.rewrite(
            lambda df: self._patched(df).withColumn("layer", F.lit(_BASE)), partitions
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self.bucket)

    @cached_property
    def _journal(self) -> Zone:
        fields = {**self.entry_fields, "bucket": "int"}
        return Zone(
            self.spark, f"{self.path}/journal", fields, ["bucket"], sort_by=[self.key]
        )

    @cached_property
    def _current(self) -> Zone:
        fields = {
            **self.row_fields,
            "patch_no": "bigint",
            "bucket": "int",
            "layer": "string",
        }
        return Zone(self.spark, f"{self.path}/current", fields, ["bucket", "layer"])
