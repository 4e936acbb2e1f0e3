"""Parquet tables updated incrementally by merges and streaming jobs.

An update writes only the changed rows to new folders, then commits a versioned manifest listing
each table's folders. Readers see the previous snapshot until the commit, so interrupted updates are
safe and multi-table updates are atomic. Only one writer at a time is supported.

Each table has a small number of folders, and large folders are bucketed by its lookup columns. A
lookup reads only the buckets for the requested keys and shuffles only those keys.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, max_by, substring_index
from pyspark.sql.types import StructType

from linemill import files
from linemill.settings import get_bucketing_threshold_bytes
from linemill.sinks.buckets import MAX_BUCKETS, BucketSpec
from linemill.sinks.outputs import cached

# Compact a table's latest folders once it has this many, to keep reads cheap.
COMPACT_AT = 8

BUCKET_BYTES = 2**27


class Store:
    """A snapshot of the tables under one folder, taken when the store is opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifest = {"number": 0, "applied": {}, "tables": {}}
        if latest := self._latest_number():
            self._manifest = json.loads(
                files.read_metadata_file(spark, self._manifest_path(latest))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. A missing table is empty if ``like`` provides a schema."""
        if like is not None and name not in self:
            return like.limit(0)
        keys, (base, *deltas) = self._table(name)["keys"], self._layers(name)
        if keys and deltas:
            deltas = [_get_latest_records(reduce(DataFrame.union, deltas), keys)]
            base = base.join(deltas[0], keys, "anti")
        return self._visible(name, reduce(DataFrame.unionByName, deltas, base))

    def read_matching(
        self,
        name: str,
        rows: DataFrame,
        on: Sequence[str],
        among: Column | str = "true",
    ) -> DataFrame:
        """Read the current rows that match any of ``rows`` on the join keys ``on``.

        ``rows`` should be cached or saved, since it may be evaluated more than once. The predicate
        ``among`` filters the scan; once true for a key, it must be true for all later versions.
        """
        if name not in self:
            return rows.limit(0)
        table = self._table(name)
        lookup_keys = rows.select(*on)
        matches, unbucketed_folders = [], []
        for folder, layer in zip(table["folders"], self._layers(name)):
            if not (bucket_spec := self._buckets(name, folder)):
                unbucketed_folders.append(folder)
            elif bucket_spec.by == list(on):
                matches.append(bucket_spec.matching(layer.filter(among), lookup_keys))
            else:
                matches.append(layer.filter(among).join(lookup_keys, list(on), "semi"))
        if unbucketed_folders:
            layers = self._loose_layers(name, unbucketed_folders).filter(among)
            matches.append(layers.join(lookup_keys, list(on), "semi"))
        stored = reduce(DataFrame.unionByName, matches)
        needs_dedup = table["keys"] and len(table["folders"]) > 1
        return self._visible(
            name, _get_latest_records(stored, table["keys"]) if needs_dedup else stored
        )

    def superseded(self) -> list[str]:
        """List unreferenced folders from past updates, for a retention policy to expire."""
        return [
            f"{self.path}/{name}/{folder}"
            for name, table in self._manifest["tables"].items()
            for folder in files.list_names(self.spark, f"{self.path}/{name}")
            if folder not in table["folders"]
            and int(folder[:8]) <= self._manifest["number"]
        ]

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_manifests/{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest manifest version by exponential search, avoiding a directory listing.

        This relies on manifests being numbered consecutively from 1.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.path} holds no table {name!r}")
        return self._manifest["tables"][name]

    def _buckets(self, name: str, folder: str) -> BucketSpec | None:
        """Return the folder's bucket spec, or None if its name has no bucket count suffix."""
        table = self._table(name)
        count = folder.partition("-in-")[2]
        return BucketSpec(table["by"], table["within"], int(count)) if count else None

    def _read_folder(self, name: str, folder: str) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        path = f"{self.path}/{name}/{folder}"
        if bucket_spec := self._buckets(name, folder):
            return bucket_spec.read(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _layers(self, name: str) -> list[DataFrame]:
        """Read a table's folders, oldest first, tagging each with its ``_layer`` index."""
        return [
            self._read_folder(name, folder).withColumn("_layer", lit(index))
            for index, folder in enumerate(self._table(name)["folders"])
        ]

    def _loose_layers(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read unbucketed folders in one scan, since Spark joins each union branch separately."""
        table = self._table(name)
        paths = (f"{self.path}/{name}/{folder}" for folder in folders)
        rows = self.spark.read.schema(StructType.fromJson(table["schema"])).parquet(
            *paths
        )
        folder_col = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return rows.withColumn(
            "_layer", array_position(lit(table["folders"]), folder_col) - 1
        )

    def _visible(self, name: str, rows: DataFrame) -> DataFrame:
        columns = [field["name"] for field in self._table(name)["schema"]["fields"]]
        rows = rows.select(*columns)
        return (
            rows.filter("NOT _deleted").drop("_deleted")
            if "_deleted" in columns
            else rows
        )


def _get_latest_records(layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = (
        max_by(name, "_layer").alias(name)
        for name in layers.columns
        if name not in keys
    )
    return layers.groupBy(*keys).agg(*values)


class Update(Store):
    """A store with uncommitted changes. Each write method returns the rows it wrote.

    ``by`` specifies a table's lookup columns and must be the same in every update.
    """

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        self._manifest["tables"].pop(name, None)
        return self.append(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        by: Sequence[str] = (),
        within: Sequence[str] = (),
        expected_bytes: int = 0,
    ) -> DataFrame:
        """Append rows to an unkeyed table. Large folders are partitioned by ``within``.

        A size estimate in ``expected_bytes`` avoids staging a large folder just to measure it.
        """
        return self._add(
            name, rows, expected_bytes, keys=[], by=list(by), within=list(within)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delete: Column | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace one row per key, deleting keys whose rows match ``delete``."""
        rows = rows.withColumn("_deleted", lit(delete).eqNullSafe(True))
        written = self._add(name, rows, keys=list(keys), by=list(by or keys), within=[])
        return written.drop("_deleted")

    def merge(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        delete: Column | None = None,
        among: Column | str = "true",
    ) -> DataFrame:
        """Upsert one row per key, using ``combine`` to merge the stored and incoming rows.

        Stored rows that fail ``among`` (see :meth:`read_matching`) are replaced without being read.
        """
        if name not in self:
            return self.upsert(name, rows, keys, delete)
        with cached(rows):
            stored = self.read_matching(name, rows, keys, among)
            return self.upsert(name, combine(stored.unionByName(rows)), keys, delete)

    @contextmanager
    def merging(
        self, name: str, rows: DataFrame, keys: Sequence[str], combine: Callable
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Like :meth:`merge`, but yield the affected rows before and after the merge."""
        if name not in self:
            yield rows.limit(0), self.upsert(name, rows, keys)
            return
        with cached(rows), cached(self.read_matching(name, rows, keys)) as stored:
            yield stored, self.upsert(name, combine(stored.unionByName(rows)), keys)

    def is_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch or a later one has been committed for ``source``."""
        return self._manifest["applied"].get(source, -math.inf) >= batch_id

    def commit(self, source: str | None = None, batch_id: int = 0) -> None:
        """Commit all changes atomically, recording their source and batch ID."""
        self._manifest["number"] += 1
        if source is not None and not self.is_applied(source, batch_id):
            self._manifest["applied"][source] = batch_id
        manifest_path = self._manifest_path(self._manifest["number"])
        files.write_metadata_file(self.spark, manifest_path, json.dumps(self._manifest))

    def _add(
        self, name: str, rows: DataFrame, expected_bytes: int = 0, **layout: list[str]
    ) -> DataFrame:
        folders = self._table(name)["folders"] if name in self else []
        table = {**layout, "schema": rows.schema.jsonValue(), "folders": folders}
        self._manifest["tables"][name] = table
        folders.append(self._write_folder(name, rows, expected_bytes))
        written = self._read_folder(name, folders[-1])
        if len(folders) >= COMPACT_AT:
            self._compact(name)
        return written

    def _compact(self, name: str) -> None:
        """Compact the latest folders, skipping older ones over twice the size of all later data."""
        keys = self._table(name)["keys"]
        folders = self._table(name)["folders"]
        sizes = [
            files.total_bytes(self.spark, f"{self.path}/{name}/{folder}")
            for folder in folders
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > 2 * sum(sizes[start + 1 :]):
            start += 1
        layers = self._layers(name)[start:]
        merged = reduce(DataFrame.union, layers)
        if keys:
            merged = _get_latest_records(merged, keys).select(*layers[0].columns)
            merged = merged if start else merged.filter("NOT _deleted")
        else:
            merged = merged.hint("rebalance")
        folders[start:] = [self._write_folder(name, merged.drop("_layer"))]

    def _write_folder(self, name: str, rows: DataFrame, expected_bytes: int = 0) -> str:
        """Write a new folder, bucketing it if its expected or actual size exceeds the threshold."""
        table = self._table(name)
        folder = f"{self._manifest['number'] + 1:08d}-{uuid4().hex[:12]}"
        if table["by"] and expected_bytes > get_bucketing_threshold_bytes(self.spark):
            return self._write_buckets(name, folder, rows, expected_bytes)
        unbucketed_path = f"{self.path}/{name}/{folder}"
        rows.write.parquet(unbucketed_path)
        size = files.total_bytes(self.spark, unbucketed_path) if table["by"] else 0
        if size <= get_bucketing_threshold_bytes(self.spark):
            return folder
        folder = self._write_buckets(
            name, folder, self._read_folder(name, folder), size
        )
        # Safe to delete: the unbucketed copy was just written and no manifest references it.
        fs, hadoop_path = files.resolve_path(self.spark, unbucketed_path)
        fs.delete(hadoop_path, True)
        return folder

    def _write_buckets(self, name: str, folder: str, rows: DataFrame, size: int) -> str:
        # One task reads a bucket across all partitions, so base the bucket count on the total size.
        folder += f"-in-{min(MAX_BUCKETS, 1 + math.ceil(size / BUCKET_BYTES))}"
        self._buckets(name, folder).write(rows, f"{self.path}/{name}/{folder}")
        return folder
