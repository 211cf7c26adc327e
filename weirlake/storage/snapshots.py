"""An unpartitioned Parquet table with atomic full overwrites."""

import logging
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weirlake.storage.paths import StoragePath

_VERSION_MARKER = "_VERSION"
_SLOT_PREFIX = "slot-"

_log = logging.getLogger(__name__)


class _Version(NamedTuple):
    number: int
    batch: str
    slot: str


@dataclass(frozen=True)
class Snapshot:
    """A versioned table that rotates writes across a few subdirectories (slots).

    A new version overwrites the oldest and is committed by adding an empty, numbered marker file
    to its slot. It can therefore be derived from the current version, which a failed write leaves
    intact. This also avoids directory renames, which are not atomic on object stores.

    If `name` is set, a catalog view with that name points to the current version, giving readers
    without this library a stable reference. A version that a reader has opened stays valid until it
    is the oldest of `kept_versions` and another write begins.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    kept_versions: int = 2

    def __post_init__(self):
        if self.kept_versions < 2:
            raise ValueError(
                "a snapshot needs room for two versions, the current and the next"
            )

    def exists(self) -> bool:
        """Return whether a committed version exists. Raises if the storage is unreachable."""
        return bool(self._versions())

    def location(self) -> str:
        """Return the path of the plain Parquet directory containing the current version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no snapshot has been written to {self.path}")
        return f"{self.path}/{versions[0].slot}"

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.read.parquet(self.location())

    def read_if_exists(self) -> DataFrame | None:
        """Read the current version, or return None if none has been committed. Raises if the version is corrupt."""
        return self.read() if self.exists() else None

    def written_by(self, batch: str) -> bool:
        """Return whether the given batch wrote the current version."""
        return any(version.batch == batch for version in self._versions()[:1])

    def replace(
        self, df: DataFrame, batch: str = "none", unless_empty: bool = False
    ) -> None:
        """Commit `df` as the current version. With `unless_empty`, skip the write if `df` is empty."""
        if unless_empty and df.isEmpty():
            return
        versions = self._versions()
        retained_slots = {
            version.slot for version in versions[: self.kept_versions - 1]
        }
        free_slot = next(
            slot_name
            for index in count()
            if (slot_name := f"{_SLOT_PREFIX}{index}") not in retained_slots
        )
        slot_path = self._folder / free_slot
        next_version = versions[0].number + 1 if versions else 0
        df.write.mode("overwrite").parquet(str(slot_path))
        (slot_path / f"{_VERSION_MARKER}.{next_version}.{batch}").touch()
        _log.info(
            "%s: version %d is current, in %s", self.path, next_version, free_slot
        )
        self.publish()

    def publish(self) -> None:
        """Point the catalog view at the current version if `name` is set. Called after every commit."""
        if self.name and self.exists():
            escaped_location = (
                StoragePath(self.spark, self.location()).absolute().replace("`", "``")
            )
            ddl_command = (
                "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
            )
            self.spark.sql(
                f"{ddl_command} VIEW {self.name} AS SELECT * FROM parquet.`{escaped_location}`"
            )

    def overwrite_previous(self) -> None:
        """Overwrite all other slots with the current data to purge superseded rows from storage."""
        current_slot, *previous_slots = (version.slot for version in self._versions())
        for slot in {*self._folder.find(f"{_SLOT_PREFIX}*"), *previous_slots} - {
            current_slot
        }:
            self.read().write.mode("overwrite").parquet(str(self._folder / slot))

    @property
    def _folder(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _versions(self) -> list[_Version]:
        """List the committed versions, newest first."""
        root = self._folder
        markers = [
            marker.replace(f"/{_VERSION_MARKER}", "").split(".", 2)
            for marker in root.find(f"*/{_VERSION_MARKER}.*")
        ]
        if not markers and not all(
            name.startswith(_SLOT_PREFIX) for name in root.find("[!_.]*")
        ):
            raise OSError(f"{self.path} holds files, but no snapshot")
        return sorted(
            (_Version(int(number), batch, slot) for slot, number, batch in markers),
            reverse=True,
        )
