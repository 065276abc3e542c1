"""Atomic multi-table commits using versioned snapshots.

A job writes its tables to new folders, then commits a small manifest listing each table's current
folders. Readers use the latest manifest:

    <root>/_published/0000000002.json
    <root>/fact_sales/version=1-9f2c41d7/order_month=202312/...
    <root>/fact_sales/version=2-51be07aa/order_month=202401/...

An interrupted job publishes nothing, readers never see a partially written table, and unchanged
partitions are not copied. Nothing is overwritten or deleted. Partition columns must be integers
or dates.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymart.session import run_concurrently
from tallymart.sources import files
from tallymart.sources.tables import literal_table

# Minimum number of similarly sized appended layers that triggers compaction.
LAYERS_PER_MERGE = 4


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_published/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass
class Release:
    """One version of the tables under `root`, with the publishing job's metadata in `notes`."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def _listed(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def partitions(self, name: str) -> list[str]:
        """Return the partition value of each table folder. Values can repeat after appends."""
        return [_parse_partition_value(folder) for folder in self._listed(name)]

    def folders(self, name: str, partitions: Collection | None = None) -> list[str]:
        """Return a table's folder paths, optionally filtered by partition value."""
        folders = self._listed(name)
        if partitions is not None:
            selected = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected
            ]
        return [f"{self.root}/{name}/{folder}" for folder in folders]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table, or selected partitions of it, with the schema it was written with."""
        if name not in self.tables:
            raise FileNotFoundError(f"No table {name} is published at {self.root}")
        return self._load(name, self.folders(name, partitions))

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.load(folders, **metadata["storage"]).select(*schema.names)

    def superseded_folders(self) -> Iterator[str]:
        """Yield older folders this snapshot doesn't reference, for a retention job to delete."""
        for name in files.names(self.spark, f"{self.root}/*"):
            referenced = set(self.folders(name))
            for version_dir in files.names(self.spark, f"{self.root}/{name}/version=*"):
                path = f"{self.root}/{name}/{version_dir}"
                if (
                    path in referenced
                    or int(re.split("[=-]", version_dir)[1]) > self.number
                ):
                    continue
                partition_paths = {
                    f"{path}/{part}" for part in files.names(self.spark, f"{path}/*=*")
                }
                yield from (
                    sorted(partition_paths - referenced)
                    if partition_paths & referenced
                    else [path]
                )


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version by exponential search, which relies on contiguous version numbers."""
    latest, step = 0, 1
    while files.exists(spark, _manifest_path(root, latest + step)):
        latest, step = latest + step, step * 2
    while step := step // 2:
        if files.exists(spark, _manifest_path(root, latest + step)):
            latest += step
    return latest


def get_latest_snapshot(spark: SparkSession, root: str) -> Release | None:
    """Return the latest snapshot published under `root`, or None if there is none."""
    version = _find_latest_version(spark, root)
    if not version:
        return None
    return Release(
        spark, root, **json.loads(files.read_text(spark, _manifest_path(root, version)))
    )


def require_snapshot(
    spark: SparkSession, root: str, description: str = "output"
) -> Release:
    """Return the latest snapshot under `root`, or raise FileNotFoundError if there is none."""
    snapshot = get_latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"No {description} is published at {root}")
    return snapshot


class PendingSnapshot(Release):
    """An uncommitted snapshot, visible only to its writer. Based on the latest unless `empty`."""

    def __init__(self, spark: SparkSession, root: str, empty: bool = False):
        base = get_latest_snapshot(spark, root) or Release(spark, root)
        super().__init__(
            spark, root, base.number + 1, {} if empty else base.tables, base.notes
        )
        self._earlier_tables = set(base.tables)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, **storage
    ) -> None:
        """Replace a table. `storage` sets the format and its options; the default is Parquet."""
        self._add(name, df, partition_by, [], storage)

    def write_all(self, tables: Mapping[str, DataFrame], **storage) -> None:
        """Replace several tables, writing them concurrently."""
        writes = [
            partial(self.write, name, df, **storage) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows to a Parquet table as a new layer in each affected partition.

        Compaction is size-tiered: a partition's smallest layers are rewritten as one, applying
        `merge`, once the largest of them is no bigger than the rest combined. The layer count and
        write amplification therefore grow only logarithmically with table size.
        """
        existing = self._listed(name)
        self._add(name, df, partition_by, existing, {})
        layers = defaultdict(list)
        added = set(self._listed(name)[len(existing) :])
        for folder in self._listed(name):
            layers[folder.partition("/")[2]].append(folder)
        candidates = (folders for folders in layers.values() if folders[-1] in added)
        if to_compact := {
            folder for folders in candidates for folder in self._due(name, folders)
        }:
            layers_df = self._load(
                name, [f"{self.root}/{name}/{folder}" for folder in sorted(to_compact)]
            )
            retained_folders = [
                folder for folder in self._listed(name) if folder not in to_compact
            ]
            self._add(name, merge(layers_df), partition_by, retained_folders, {})

    def _due(self, name: str, layers: list[str]) -> list[str]:
        if len(layers) < LAYERS_PER_MERGE:
            return []
        by_size = sorted(
            (files.size(self.spark, f"{self.root}/{name}/{f}"), f) for f in layers
        )
        running_sizes = accumulate(size for size, _ in by_size)
        counts = [
            n
            for n, total in enumerate(running_sizes, 1)
            if total >= 2 * by_size[n - 1][0]
        ]
        count = max(counts, default=0)
        return (
            [folder for _, folder in by_size[:count]]
            if count >= LAYERS_PER_MERGE
            else []
        )

    def drop_partitions(self, name: str, partitions: Collection) -> None:
        """Remove the given partitions of a table from this snapshot."""
        dropped = set(map(str, partitions))
        retained_folders = [
            folder
            for folder in self._listed(name)
            if _parse_partition_value(folder) not in dropped
        ]
        self.tables[name] = {**self.tables[name], "folders": retained_folders}

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, partitions: Collection
    ) -> None:
        """Drop the given partitions of a Parquet table and append the rows of `df`."""
        self.drop_partitions(name, partitions)
        self.append(name, df, partition_by)

    def _add(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        retained_folders: list[str],
        storage: dict,
    ) -> None:
        storage = {"format": "parquet", **storage}
        version_dir = f"version={self.number}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version_dir}"
        df.write.save(path, partitionBy=partition_by, **storage)
        new_folders = [version_dir]
        if partition_by:
            names = files.names(self.spark, f"{path}/{partition_by}=*")
            new_folders = [f"{version_dir}/{partition}" for partition in names]
        schema = df.schema.jsonValue()
        self.tables[name] = {
            "schema": schema,
            "storage": storage,
            "folders": retained_folders + new_folders,
        }

    def publish(self, **notes) -> Release:
        """Commit the snapshot, making all changes visible to readers atomically.

        Raises FileExistsError if a concurrent job committed first or `root` holds unrelated tables.
        """
        if self._earlier_tables and self._earlier_tables.isdisjoint(self.tables):
            existing_tables = ", ".join(sorted(self._earlier_tables))
            raise FileExistsError(
                f"{self.root} already holds other output: {existing_tables}"
            )
        manifest = {"number": self.number, "tables": dict(self.tables), "notes": notes}
        files.create_text(
            self.spark, _manifest_path(self.root, self.number), json.dumps(manifest)
        )
        return Release(self.spark, self.root, **manifest)


def publish_tables(spark: SparkSession, root: str, **tables: DataFrame) -> Release:
    """Publish a snapshot under `root` that contains only the given Parquet tables."""
    pending = PendingSnapshot(spark, root, empty=True)
    pending.write_all(tables)
    return pending.publish()
