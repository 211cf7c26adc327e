"""Partitioned file storage with retry-safe appends and rewrites."""

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import Fields, to_ddl
from weirlake.storage.paths import StoragePath

DAY_COLUMNS = ("year", "month", "day")
COMPACTION_FILE_THRESHOLD = 50

Partition = tuple[str | None, ...]
"""Partition column values, as they appear in the partition's directory path."""

Layout = Callable[[DataFrame], DataFrame]
"""Distributes rows across write tasks, which determines the number and size of output files."""

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_GLOB = "[!_.]*"
_MAX_CONCURRENT_CALLS = 16
_SMALL_FILE_BYTES = 1 << 20
_MOVE_LOCKS: dict[str, Lock] = {}

_log = logging.getLogger(__name__)


def unshuffled(rows: DataFrame) -> DataFrame:
    """Skip the write shuffle. Use this layout when rows share one partition or are already clustered by partition."""
    return rows


def get_day_partitions(start_date: date, end_date: date) -> list[Partition]:
    """Return the partitions for an inclusive date range, assuming integer year, month and day columns."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends ({end_date}) before it begins ({start_date})"
        )
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    return [(str(day.year), str(day.month), str(day.day)) for day in days]


@dataclasses.dataclass(frozen=True)
class Zone:
    """A Hive-style partitioned directory that any engine can read, with metadata in hidden subdirectories.

    Partition columns are low-cardinality numbers, such as days or buckets, so partition lists are
    handled on the driver. Data rows are never collected.
    """

    spark: SparkSession
    path: str
    fields: Fields
    partition_by: Sequence[str] = DAY_COLUMNS
    file_format: str = "parquet"
    sort_by: Sequence[str] = ()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return the stored rows, or an empty DataFrame. If `partitions` is given, list only their files."""
        paths = self._folders_to_read(None if partitions is None else set(partitions))
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(to_ddl(self.fields)).option(
            "basePath", self.path
        )
        return reader.load(paths, self.file_format).select(*self.fields)

    def partitions(self) -> list[Partition]:
        """List the existing partitions."""
        return [
            self._partition(partition_dir)
            for partition_dir in self._root.find(self._folder_pattern)
        ]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `rows`."""
        partitions_df = rows.select(
            *(F.col(name).cast("string") for name in self.partition_by)
        ).distinct()
        return [tuple(partition) for partition in partitions_df.collect()]

    def has_taken(self, batch_name: str) -> bool:
        """Return whether a previous attempt already committed this batch."""
        return self._receipt(batch_name).exists()

    def finish(self, batch_name: str) -> None:
        """Move a committed batch's remaining staged files into place after an interrupted write."""
        staging_dir = self._root / f"_staging/{batch_name}"
        self._move_in(staging_dir, self._staged_files(staging_dir))

    def append(
        self,
        rows: DataFrame,
        batch_name: str | None = None,
        layout: Layout | None = None,
    ) -> bool:
        """Append the rows and return whether there were any. Empty input creates no files.

        Files are staged and moved into place once all are complete, so a failed write adds nothing.
        Passing `batch_name` makes the append idempotent: a retry that finds the commit marker only
        moves the remaining staged files.
        """
        self.recover()
        staging_dir = self._root / f"_staging/{batch_name or uuid.uuid4().hex}"
        if batch_name and self.has_taken(batch_name):
            _log.info(
                "%s: batch %s was already written; moving in what is left",
                self.path,
                batch_name,
            )
            self.finish(batch_name)
            return True
        self._writer(rows, layout).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(str(staging_dir))
        files = self._staged_files(staging_dir)
        if batch_name and files:
            self._receipt(batch_name).touch()
        self._move_in(staging_dir, files)
        staging_dir.discard_staging()
        _log.info("%s: appended %d files", self.path, len(files))
        return bool(files)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        layout: Layout | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any of `partitions` that receive no rows.

        The input may be read from the partitions being overwritten. A failed task changes nothing, but
        a crash while Spark swaps directories can lose a partition: use `rewrite` unless the rows can be
        recomputed.
        """
        self.recover()
        self._overwrite(rows, partitions, layout)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[Partition] | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Apply `transform` to the given partitions (all by default) and overwrite them with the result.

        The result is fully staged before any existing file is modified. If the job is interrupted after
        that, the zone's next write first completes the rewrite from the staged copy.
        """
        self.recover()
        partitions = self.partitions() if partitions is None else list(partitions)
        if not partitions:
            return
        rewrite_dir = self._root / "_rewrite"
        rows = transform(self.read(partitions)).select(*self.fields)
        rows.write.mode("overwrite").parquet(str(rewrite_dir / "rows"))
        (rewrite_dir / "partitions").write_line(json.dumps(partitions))
        (rewrite_dir / "pending").touch()
        self.recover(layout)
        (rewrite_dir / "rows").discard_staging()

    def file_sizes(self, partition: Partition) -> list[int]:
        partition_dir = self._root / self._folder(partition)
        return partition_dir.file_sizes() if partition_dir.exists() else []

    def merge_small_files(
        self,
        partitions: Iterable[Partition],
        tolerated: int = COMPACTION_FILE_THRESHOLD,
    ) -> None:
        """Compact any of the given partitions that have more than `tolerated` small files."""

        def count_small_files(partition: Partition) -> int:
            return sum(size < _SMALL_FILE_BYTES for size in self.file_sizes(partition))

        self.rewrite(
            lambda rows: rows,
            [
                partition
                for partition in partitions
                if count_small_files(partition) > tolerated
            ],
        )

    def recover(self, layout: Layout | None = None) -> None:
        """Complete a pending rewrite, if any, from its staged rows."""
        rewrite_dir = self._root / "_rewrite"
        if (rewrite_dir / "pending").exists():
            _log.info("%s: swapping in rewritten partitions", self.path)
            rows = self.spark.read.parquet(str(rewrite_dir / "rows"))
            partitions = map(
                tuple, json.loads((rewrite_dir / "partitions").read_line())
            )
            # Use the staged schema, which may have more columns than the recovering job's schema.
            dataclasses.replace(self, fields=dict(rows.dtypes))._overwrite(
                rows, partitions, layout
            )
            (rewrite_dir / "pending").move_to(rewrite_dir / f"done-{uuid.uuid4().hex}")

    def settle(self) -> None:
        """Complete committed writes and purge leftover staging data, so no rows remain outside the partitions."""
        self.recover()
        for batch_name in filter(self.has_taken, (self._root / "_staging").find("*")):
            self.finish(batch_name)
        for pattern in ("_staging", "_rewrite/rows", ".spark-staging-*"):
            for staging_dir in self._root.find(pattern):
                (self._root / staging_dir).overwrite_with_nothing()

    def _folders_to_read(self, requested: set[Partition] | None) -> list[str]:
        """Return the paths to load, checking small partition sets individually to avoid listing a large zone."""
        if requested is not None and len(requested) <= _MAX_CONCURRENT_CALLS:
            return sorted(
                str(path)
                for part in requested
                if (path := self._root / self._folder(part)).exists()
            )
        existing = set(self.partitions())
        if requested is None or requested >= existing:
            return [self.path] if existing else []
        return sorted(
            f"{self.path}/{self._folder(part)}" for part in existing & requested
        )

    def _overwrite(
        self, rows: DataFrame, partitions: Iterable[Partition], layout: Layout | None
    ) -> None:
        old_files = {partition: self._data_files(partition) for partition in partitions}
        self._writer(rows, layout).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so clear any that still have their old files.
        self._clear(
            partition
            for partition, files in old_files.items()
            if files & self._data_files(partition)
        )

    def _clear(self, partitions: Iterable[Partition]) -> None:
        non_empty_dirs = [
            self._root / self._folder(partition)
            for partition in partitions
            if self._data_files(partition)
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(StoragePath.overwrite_with_nothing, non_empty_dirs))

    def _data_files(self, partition: Partition) -> set[str]:
        return set((self._root / self._folder(partition)).find(_DATA_FILE_GLOB))

    def _writer(self, rows: DataFrame, layout: Layout | None = None) -> DataFrameWriter:
        typed_df = rows.select(
            *(F.col(name).cast(data_type) for name, data_type in self.fields.items())
        )
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = (
            layout(typed_df)
            if layout
            else typed_df.hint("rebalance", *self.partition_by)
        )
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return output_df.write.format(self.file_format).partitionBy(*self.partition_by)

    def _receipt(self, batch_name: str) -> StoragePath:
        return self._root / f"_receipts/{batch_name}"

    def _staged_files(self, staging_dir: StoragePath) -> list[str]:
        return staging_dir.find(f"{self._folder_pattern}/{_DATA_FILE_GLOB}")

    def _move_in(self, staging_dir: StoragePath, files: list[str]) -> None:
        """Move staged data into place, with one call per new partition or per file in an existing partition."""

        def iter_paths_to_move() -> Iterator[str]:
            for partition_dir, staged_files in groupby(
                sorted(files), key=lambda file: file.rpartition("/")[0]
            ):
                if (self._root / partition_dir).exists():
                    # Object stores move by copying, so an interrupted move can leave a file in both places.
                    yield from set(staged_files).difference(
                        self._root.find(f"{partition_dir}/{_DATA_FILE_GLOB}")
                    )
                else:
                    (self._root / partition_dir).make_parents()
                    yield partition_dir

        # Lock so that concurrent appends in a job cannot both treat a partition as new and nest its directories.
        with _MOVE_LOCKS.setdefault(self.path, Lock()), ThreadPoolExecutor(
            _MAX_CONCURRENT_CALLS
        ) as pool:
            list(
                pool.map(
                    lambda path: (staging_dir / path).move_to(self._root / path),
                    iter_paths_to_move(),
                )
            )

    def _no_rows(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in self.fields.items()
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    @cached_property
    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    @property
    def _folder_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _folder(self, partition: Partition) -> str:
        values = (
            _HIVE_DEFAULT_PARTITION if value is None else value for value in partition
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _partition(self, path: str) -> Partition:
        values = (
            segment.split("=", 1)[1]
            for segment in path.split("/")[: len(self.partition_by)]
        )
        return tuple(
            None if value == _HIVE_DEFAULT_PARTITION else value for value in values
        )
