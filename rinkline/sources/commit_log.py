"""Commit log for a versioned table, with one manifest per version listing its active data directories.

`<version>.json` is written atomically and is immutable; an empty `<version>.expired` marks it as expired. Versions are
contiguous and expire oldest first, so both ends of the log are found by binary search, without directory listings.
"""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from rinkline.sources.storage import (
    exists,
    write_text_atomically,
    read_text,
    release,
    write_marker,
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one `version`: the writer's `label`, the JSON `schema`, and `folders` per partition, oldest first."""

    version: int
    label: str | None
    schema: dict
    folders: list[list[str]]

    def paths(self) -> set[str]:
        """Return all directories referenced by this version, relative to the table root."""
        return {path for partition_dirs in self.folders for path in partition_dirs}


@dataclass(frozen=True)
class CommitLog:
    """Reads and writes the manifests in a log directory."""

    spark: SparkSession
    folder: str

    def next_version(self) -> int:
        """Return the version number of the next commit, or 0 if the log is empty."""
        upper = 1
        while self._was_committed(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper - 1),
            True,
            upper // 2,
            key=lambda version: not self._was_committed(version),
        )

    def versions(self) -> range:
        """Return the committed versions that have not expired."""
        committed = range(self.next_version())
        return committed[
            bisect_left(
                committed, True, key=lambda version: not self._has_expired(version)
            ) :
        ]

    def read(self, version: int | None = None) -> Manifest:
        """Read the manifest of `version` (default: latest). Raises FileNotFoundError if expired or uncommitted."""
        version = self.next_version() - 1 if version is None else version
        if self._has_expired(version):
            raise FileNotFoundError(
                f"That version has expired: {self._path(version, 'expired')}"
            )
        if not self._was_committed(version):
            raise FileNotFoundError(
                f"That version has not been stored in {self.folder}."
            )
        return Manifest(
            **json.loads(read_text(self.spark, self._path(version, "json")))
        )

    def commit(self, manifest: Manifest) -> None:
        """Commit the next version. Fails if another writer has already committed that version number."""
        write_text_atomically(
            self.spark,
            self._path(manifest.version, "json"),
            json.dumps(asdict(manifest)),
        )

    def expire(self, version: int) -> None:
        """Expire `version`, which must be the oldest retained version."""
        write_marker(self.spark, self._path(version, "expired"))
        release(self.spark, self._path(version, "json"))

    def _was_committed(self, version: int) -> bool:
        return exists(self.spark, self._path(version, "json")) or self._has_expired(
            version
        )

    def _has_expired(self, version: int) -> bool:
        return exists(self.spark, self._path(version, "expired"))

    def _path(self, version: int, extension: str) -> str:
        return f"{self.folder}/{version:012}.{extension}"
