"""A Parquet table with atomic commits.

Overwriting a partition in place loses it if the job fails midway. Here each write goes to a new
folder, and a small commit file that lists each partition's folders is written last::

    <table>/data/<write id>/partition=<label>/*.parquet
    <table>/commits/<version>.json

Upserts are merge-on-read: only changed rows are written, to a delta folder of their partition, and
readers take the latest row per key. Only one job may write at a time, and files are immutable.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripmill.functions.times import format_month, utc_date
from tripmill.operators.dedup import max_row_per_key
from tripmill.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    join_null_safe,
    size_in_bytes_by,
)
from tripmill.storage import files
from tripmill.storage.sinks import rebalance_for_write, in_files, write_unsorted
from tripmill.storage.workspace import cached

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Compaction plans files larger than the target by this factor, as most shrink when rewritten.
_SHRINKAGE_ALLOWANCE = 1.25

# Maps each partition label to its folders, oldest first.
PartitionFolders = dict[str, list[str]]


def month_partition(timestamp_col: str) -> Column:
    """Return the UTC month of a timestamp column as a partition label."""
    return F.coalesce(format_month(utc_date(timestamp_col)), F.lit("unknown"))


class StoredTable:
    """A table's latest snapshot at the time it is opened. A new table is empty.

    ``partition`` gives each row a label that is safe in a folder name. With ``keys``, which must
    determine the partition, the table holds one row per key. ``notes`` is arbitrary metadata that
    the writer committed with the rows, such as the names of the files it has loaded.

    ``together`` is an optional subset of the keys. Set it only if every append or merge writes
    those groups in full, such as all trips of a route. Readers then deduplicate without shuffling
    the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        keys: Sequence[str] = (),
        together: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._partition = partition
        self._keys = keys
        self._together = together
        commit = _latest_commit(spark, self._path)
        self.version: int = commit.get("version", 0)
        self.folders: PartitionFolders = commit.get("folders", {})
        self.notes: dict[str, Any] = commit.get("notes", {})

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        selected_labels = (
            self.folders.keys() if labels is None else self.folders.keys() & labels
        )
        return self._read({label: self.folders[label] for label in selected_labels})

    def usage(self) -> dict[str, files.StorageUsage]:
        """Return the number and size of each partition's data files."""
        return {label: self._usage(folders) for label, folders in self.folders.items()}

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows as a write would, so that wide columns can be added after the shuffle."""
        labelled_df = rows.withColumn("partition", self._partition)
        return rebalance_for_write(labelled_df, "partition").drop("partition")

    def replace(
        self,
        rows: DataFrame,
        labels: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and clear any others listed in ``labels``.

        Set ``arranged`` to skip the shuffle for rows that come from ``arrange`` or ``read``.
        """
        retained = {
            label: folders
            for label, folders in self.folders.items()
            if label not in labels
        }
        self._commit(
            retained | self._write_evenly(self._labelled(rows), arranged), notes
        )

    def append(
        self, rows: DataFrame, load: Column | None = None, arranged: bool = False
    ) -> None:
        """Append rows, superseding any with the same key. ``load`` subpartitions the files."""
        labelled_df = self._labelled(rows)
        if load is None:
            self._add(self._write_evenly(labelled_df, arranged))
        else:
            self._add(
                self._write_evenly(
                    labelled_df.withColumn("load", load), arranged, "load"
                )
            )

    def merge(
        self,
        incoming_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
        limit_bytes: int = BROADCAST_LIMIT_BYTES,
    ) -> None:
        """Upsert rows, using ``resolve`` to reduce existing and incoming rows to one per key.

        Only the affected partitions are read, and they are not shuffled as long as the incoming
        keys can be broadcast. Only changed rows, if any, are written. Incoming rows for existing
        partitions are cached, so they are computed only once.
        """
        source_df = incoming_df.select(*self._schema.names)
        partition_exists = self._partition.isin(list(self.folders))
        new_partitions_df = self._opening(source_df.filter(~partition_exists), resolve)
        with cached(source_df.filter(partition_exists)) as updates_df:
            sizes = (
                size_in_bytes_by(updates_df, self._partition) if self.folders else {}
            )
            if not sizes:
                self._add(self._write(new_partitions_df), notes)
                return
            keys_df = updates_df.select(*self._keys).distinct()
            if sum(sizes.values()) <= limit_bytes:
                keys_df = F.broadcast(keys_df)
            target_df = self.read(sizes.keys())
            with cached(
                join_null_safe(target_df, keys_df, self._keys, "left_semi")
            ) as matched_df:
                # Populate the cache first, or its two concurrent readers would each scan the table.
                matched_df.count()
                resolved_df = resolve(matched_df.union(updates_df))
                changed_df = join_null_safe(
                    resolved_df, matched_df, source_df.columns, "left_anti"
                )
                self._add(
                    self._write(
                        new_partitions_df.union(self._in_files(changed_df, sizes))
                    ),
                    notes,
                )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact partitions with superseded rows or too many small files; return their labels.

        Data shrinks when files are combined, so a partition may need another pass.
        """
        compacted = set()
        while fragmented := {
            label: self.folders[label]
            for label, usage in self.usage().items()
            if usage.files > math.ceil(usage.bytes / target_bytes)
            or (self._keys and len(self.folders[label]) > 1)
        }:
            self._rewrite(fragmented, target_bytes)
            compacted.update(fragmented)
        return sorted(compacted)

    def _read(self, folders: PartitionFolders) -> DataFrame:
        versioned_base_df = self._scan([paths[0] for paths in folders.values()])
        base_df = versioned_base_df.drop("_version")
        delta_folders = [folder for paths in folders.values() for folder in paths[1:]]
        if not delta_folders:
            return base_df
        delta_df = self._scan(delta_folders)
        if self._together:
            max_versions = delta_df.groupBy(*self._together).agg(
                F.max("_version").alias("_latest")
            )
            rows = versioned_base_df.union(delta_df)
            max_versions = broadcast_if_small(max_versions)
            is_current = F.isnull("_latest") | (F.col("_version") >= F.col("_latest"))
            current_df = join_null_safe(
                rows, max_versions, self._together, "left"
            ).filter(is_current)
            return current_df.drop("_version", "_latest")
        if self._keys:
            superseded_keys = broadcast_if_small(delta_df.select(*self._keys))
            base_df = join_null_safe(base_df, superseded_keys, self._keys, "left_anti")
            delta_df = max_row_per_key(delta_df, self._keys, ["_version"])
        return base_df.union(delta_df.drop("_version"))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        versioned_schema = StructType(
            [*self._schema, StructField("_version", LongType())]
        )
        reader = self._spark.read.schema(versioned_schema)
        return reader.parquet(*self._paths(folders), recursiveFileLookup=True)

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self._path}/{folder}" for folder in sorted(folders)]

    def _usage(self, folders: Sequence[str]) -> files.StorageUsage:
        return files.usage(self._spark, *self._paths(folders))

    def _rewrite(self, existing: PartitionFolders, target_bytes: int) -> None:
        """Rewrite each partition into a single folder, and commit only if the row counts match."""
        file_bytes = _SHRINKAGE_ALLOWANCE * target_bytes
        file_counts = {
            label: int(self._usage(paths).bytes / file_bytes)
            for label, paths in existing.items()
        }
        written = self._write(
            in_files(self._labelled(self._read(existing)), "partition", file_counts)
        )
        before, after = (
            dict(self._read(folders).groupBy(self._partition).count().collect())
            for folders in (existing, written)
        )
        if before != after:
            raise OSError(
                f"{self._path}: rewriting turned the row counts {before} into {after}"
            )
        self._commit(self.folders | written)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        version = F.lit(self.version + 1).cast("long").alias("_version")
        return rows.select(
            *self._schema.names, version, self._partition.alias("partition")
        )

    def _opening(
        self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Resolve, label and repartition the rows of new partitions for writing.

        AQE sizes the files automatically. Without it, the partition sizes are measured first.
        """
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return rebalance_for_write(self._labelled(resolve(rows)), "partition")
        sizes = size_in_bytes_by(rows, self._partition)
        if not sizes:
            # The input is empty; limit(0) keeps the write from scanning it again.
            return self._labelled(rows.limit(0))
        return self._in_files(resolve(rows), sizes)

    def _in_files(self, rows: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
        file_counts = {
            label: math.ceil(size / TARGET_FILE_BYTES) for label, size in sizes.items()
        }
        return in_files(self._labelled(rows), "partition", file_counts)

    def _write_evenly(
        self, labelled_df: DataFrame, arranged: bool, *subpartition_cols: str
    ) -> PartitionFolders:
        rows = (
            labelled_df
            if arranged
            else rebalance_for_write(labelled_df, "partition", *subpartition_cols)
        )
        return self._write(rows, *subpartition_cols)

    def _write(
        self, labelled_df: DataFrame, *subpartition_cols: str
    ) -> PartitionFolders:
        relative_path = f"data/{uuid.uuid4().hex}"
        folder = f"{self._path}/{relative_path}"
        write_unsorted(
            labelled_df, folder, partition_by=["partition", *subpartition_cols]
        )
        written = files.list_folder(self._spark, folder)
        if not written:
            # This write created the folder but produced no rows, so it is safe to remove.
            files.register_owned_folders([folder])
            files.remove_if_owned(self._spark, folder)
        files.register_owned_folders(entry.path for entry in written)
        return {
            entry.name.removeprefix("partition="): [f"{relative_path}/{entry.name}"]
            for entry in written
        }

    def _add(
        self, written: PartitionFolders, notes: Mapping[str, Any] | None = None
    ) -> None:
        if written or notes:
            updated = {
                label: self.folders.get(label, []) + paths
                for label, paths in written.items()
            }
            self._commit(self.folders | updated, notes)

    def _commit(
        self, folders: PartitionFolders, notes: Mapping[str, Any] | None = None
    ) -> None:
        version = self.version + 1
        notes = {**self.notes, **(notes or {})}
        commit = {"version": version, "folders": folders, "notes": notes}
        staging_path = f"{self._path}/commits/_draft-{uuid.uuid4().hex}"
        files.write_text(
            self._spark, staging_path, json.dumps(commit, indent=1, sort_keys=True)
        )
        files.rename(
            self._spark, staging_path, f"{self._path}/commits/{version:012d}.json"
        )
        self.version, self.folders, self.notes = version, folders, notes


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of older versions and aborted writes, for a retention policy to expire.

    The result includes writes in progress, so call this only when no job is writing to the table.
    """
    referenced = set().union(*_latest_commit(spark, path).get("folders", {}).values())
    return [
        partition.path
        for write_folder in files.list_folder(spark, f"{path}/data")
        for partition in files.list_folder(spark, write_folder.path)
        if f"data/{write_folder.name}/{partition.name}" not in referenced
    ]


def expire_unused(spark: SparkSession, path: str) -> list[str]:
    """Remove the unused folders written by this run, and return the remaining unused folders.

    Call this only when no reader uses an older version. Data from earlier runs is never removed.
    """
    return [
        folder
        for folder in list_unused_folders(spark, path)
        if not files.remove_if_owned(spark, folder)
    ]


def _latest_commit(spark: SparkSession, path: str) -> dict[str, Any]:
    commit_path = files.last_glob_match(spark, f"{path}/commits/*.json")
    commit = json.loads(files.read_text(spark, commit_path)) if commit_path else {}
    # Backward compatibility: version 0.1 stored a single folder per partition.
    for label, folders in commit.get("folders", {}).items():
        commit["folders"][label] = [folders] if isinstance(folders, str) else folders
    return commit
