"""A versioned Parquet table with keyed upserts whose cost depends only on the affected partitions."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkline.operators.skew import semi_join_keys, lookup
from rinkline.session import get_table_partition_count
from rinkline.sources.commit_log import CommitLog, Manifest
from rinkline.sources.storage import (
    matching_paths,
    create_unique_folder,
    release,
    create_local_dataframe,
    stage,
)

_PARTITION_PATH_PATTERN = re.compile(r"data/[^/]+/version=(\d+)/part=(\d+)$")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of delta directories tracked by a `CommitLog`. Reads return the latest row for each key.

    Rows are hash-partitioned by `spread_by`, or by `keys` if it is empty. Key lookups scan only the matching
    partitions. An update writes only the changed rows to a new directory and becomes visible once its manifest is
    committed, so a failure at any point leaves the old or the new version readable. Partitions that have accumulated
    `snapshot_every` directories are compacted on their next update, a few per version. This bounds both read and
    write amplification.

    If the table is `grouped`, a key may have any number of rows, and upserting the key replaces them all. Such keys
    must not be null.

    Assumes a single writer. The column names `version` and `part` are reserved. `options` are Parquet write options.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    snapshot_every: int = 16
    spread_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    grouped: bool = False

    @property
    def log(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, f"{self.folder}/_log")

    def next_version(self) -> int:
        """Return the version number of the next commit, or 0 if nothing has been committed."""
        return self.log.next_version()

    def read(
        self, keys_df: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read `version` (default: latest). If `keys_df` is given, return all rows of only the partitions it hashes to."""
        manifest = self.log.read(version)
        parts = range(len(manifest.folders))
        if keys_df is not None:
            parts = [
                part
                for (part,) in keys_df.select(self._part(manifest)).distinct().collect()
            ]
        df = self._stored(manifest, parts)
        if any(len(manifest.folders[part]) > 1 for part in parts):
            df = self._newest(df)
        return df.filter("NOT _removed").drop("_removed", "_written")

    def read_or_empty(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching the keys in `keys_df`, or an empty DataFrame with its schema before any commit."""
        if not self.next_version():
            return keys_df.limit(0)
        return self.read(keys_df).join(
            keys_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def upsert(self, updates_df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert the rows in `updates_df` and delete the keys in `removed` in a single commit."""
        df = updates_df.withColumn("_removed", F.lit(False))
        if removed is not None:
            df = df.unionByName(
                removed.selectExpr(*self.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        self._commit(df.withColumn("version", F.lit(0)), [None])

    def upsert_each(
        self, updates_df: DataFrame, step: str, labels: Sequence[str]
    ) -> None:
        """Commit one version per label from a single write job. The `step` column holds each row's index in `labels`."""
        self._commit(
            updates_df.withColumn("_removed", F.lit(False)).withColumnRenamed(
                step, "version"
            ),
            labels,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` in a single commit, using the session's configured partition count."""
        self._commit(
            df.withColumns({"_removed": F.lit(False), "version": F.lit(0)}),
            [None],
            afresh=True,
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` versions and delete the directories that are no longer referenced.

        A version is marked as expired before its data is deleted. Only directories written by this process are deleted.
        Those from earlier runs are returned, and remain in `unused_folders` until the table's owner removes them.
        """
        if keep < 1:
            raise ValueError("At least one version must be kept.")
        versions = self.log.versions()
        undeleted_paths = []
        parent_dirs = set()
        if len(versions) <= keep:
            return undeleted_paths
        for older, newer in pairwise(
            map(self.log.read, versions[: len(versions) - keep + 1])
        ):
            self.log.expire(older.version)
            for rel_path in sorted(older.paths() - newer.paths()):
                if release(self.spark, path := f"{self.folder}/{rel_path}"):
                    parent_dirs |= {dirname(path), dirname(dirname(path))}
                else:
                    undeleted_paths.append(path)
        for parent in sorted(parent_dirs, reverse=True):
            if not matching_paths(self.spark, f"{parent}/*=*"):
                release(self.spark, parent)
        return undeleted_paths

    def unused_folders(self) -> list[str]:
        """List orphan directories from expired versions or aborted writes that no retained or future version can use."""
        versions = self.log.versions()
        referenced = set().union(
            *(self.log.read(version).paths() for version in versions)
        )
        written_dirs = self._part_folders(f"{self.folder}/data/*")
        return [
            f"{self.folder}/{rel_path}"
            for version, _, rel_path in written_dirs
            if version < versions.stop and rel_path not in referenced
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        """Keep the rows from each key's latest update. Grouped tables use a semi-join so no task holds a whole group."""
        if self.grouped:
            latest_versions_df = df.groupBy(*self.keys).agg(
                F.max("_written").alias("_written")
            )
            return semi_join_keys(df, latest_versions_df).select(*df.columns)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_written"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _commit(
        self, df: DataFrame, labels: Sequence[str | None], afresh: bool = False
    ) -> None:
        """Write `df`, whose `version` column is a zero-based offset, then commit each version in order."""
        first_version = self.next_version()
        empty_manifest = Manifest(
            first_version - 1,
            None,
            StructType().jsonValue(),
            [[] for _ in range(get_table_partition_count(self.spark))],
        )
        base = (
            self.log.read(first_version - 1)
            if first_version and not afresh
            else empty_manifest
        )
        version_col = F.col("version").cast("long") + first_version
        df, snapshots = (
            df.withColumns(
                {
                    "version": version_col,
                    "_written": version_col,
                    "part": self._part(base),
                }
            ),
            set(),
        )
        if max(map(len, base.folders)) + len(labels) > self.snapshot_every:
            df = stage(df, "changes", self.options)
            if snapshots := self._due_snapshots(
                base, df.select("version", "part").distinct().collect()
            ):
                df = df.unionByName(
                    self._carried_over(base, df, snapshots), allowMissingColumns=True
                )

        output_dir = create_unique_folder(
            self.spark, f"{self.folder}/data", str(first_version)
        )
        writer = df.hint("rebalance", "version", "part").write.options(**self.options)
        writer.parquet(output_dir, mode="append", partitionBy=["version", "part"])

        columns = {
            column.name: column
            for column in [*StructType.fromJson(base.schema), *df.schema]
        }
        schema = StructType(
            [
                column
                for name, column in columns.items()
                if name not in ("version", "part")
            ]
        )
        partition_dirs = list(base.folders)
        written_dirs = defaultdict(dict)
        for version, part, rel_path in self._part_folders(output_dir):
            written_dirs[version][part] = rel_path
        for version, label in enumerate(labels, first_version):
            for part, rel_path in written_dirs[version].items():
                partition_dirs[part] = (
                    [rel_path]
                    if (version, part) in snapshots
                    else [*partition_dirs[part], rel_path]
                )
            self.log.commit(
                Manifest(version, label, schema.jsonValue(), partition_dirs)
            )

    def _due_snapshots(
        self, base: Manifest, updated: Iterable[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Select the updated (version, partition) pairs to compact: a few per version, most directories first."""
        dir_counts = list(map(len, base.folders))
        parts_by_version = defaultdict(list)
        snapshots = set()
        for version, part in sorted(updated):
            parts_by_version[version].append(part)
        for version, parts in parts_by_version.items():
            candidates = sorted(parts, key=lambda part: -dir_counts[part])[
                : math.ceil(len(dir_counts) / self.snapshot_every)
            ]
            snapshots |= {
                (version, part)
                for part in candidates
                if dir_counts[part] >= self.snapshot_every
            }
            for part in parts:
                dir_counts[part] = (
                    1 if (version, part) in snapshots else dir_counts[part] + 1
                )
        return snapshots

    def _carried_over(
        self, base: Manifest, changes_df: DataFrame, snapshots: set[tuple[int, int]]
    ) -> DataFrame:
        """Return the rows from earlier versions that are still current in each (version, partition) of `snapshots`."""
        parts = {part for _, part in snapshots}
        df = changes_df.filter(F.col("part").isin(parts)).drop("version", "part")
        df = df.unionByName(self._stored(base, parts), allowMissingColumns=True)
        superseded_at = F.lead("_written").over(
            Window.partitionBy(*self.keys).orderBy("_written")
        )
        if self.grouped:
            join_keys = [*self.keys, "_written"]
            df = lookup(
                df,
                df.select(*join_keys).distinct().withColumn("_replaced", superseded_at),
                join_keys,
            )
        else:
            df = df.withColumn("_replaced", superseded_at)
        df = df.withColumn("part", self._part(base)).filter("NOT _removed")
        snapshot_df = df.join(
            create_local_dataframe(self.spark, snapshots, "version long, part long"),
            "part",
        )
        return snapshot_df.filter(
            "_written < version AND (_replaced <= version) IS NOT TRUE"
        ).drop("_replaced")

    def _part(self, manifest: Manifest) -> Column:
        hash_cols = (F.col(name).cast("string") for name in self.spread_by or self.keys)
        return F.pmod(F.xxhash64(*hash_cols), F.lit(len(manifest.folders)))

    def _part_folders(self, pattern: str) -> list[tuple[int, int, str]]:
        """List the (version, partition, relative path) of each partition directory under the glob `pattern`."""
        matches = map(
            _PARTITION_PATH_PATTERN.search,
            matching_paths(self.spark, f"{pattern}/version=*/part=*"),
        )
        return sorted((int(match[1]), int(match[2]), match[0]) for match in matches)

    def _stored(self, manifest: Manifest, parts: Iterable[int]) -> DataFrame:
        """Read the active directories of the given partitions, including superseded rows and tombstones."""
        schema = StructType.fromJson(manifest.schema)
        return self.spark.read.schema(schema).parquet(
            *(
                f"{self.folder}/{rel_path}"
                for part in parts
                for rel_path in manifest.folders[part]
            )
        )
