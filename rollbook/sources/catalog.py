"""Versioned Parquet tables with atomic commits.

A job first *stages* rows in a new folder that is invisible to readers, then *publishes* a small
version manifest listing the folders of every table. A job that fails before publishing leaves the
previous version intact, and tables published together are committed atomically. Files are never
overwritten or deleted::

    <root>/<table>/<part>/*.parquet
    <root>/versions/<number>.json

A catalog supports only one writer job at a time.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.errors import InvalidRequest, PublishConflict
from rollbook.operators.merge import align_to_schema, filter_to_range
from rollbook.operators.places import ROW_LOCATOR, ROW_LOCATOR_TYPE, with_row_locator
from rollbook.sources.filesystem import Folder, escape_glob
from rollbook.sources.tables import create_empty_df

# Patches are merged into the base parts once they exceed this fraction of the base size in bytes.
_MAX_PATCH_RATIO = 1 / 8
# Number of similarly sized folders that triggers compaction; base parts qualify only while small.
_COMPACTION_THRESHOLD = 6
_SMALL_PART_BYTES = 128 * 1024 * 1024
# Model data is largely hexadecimal keys, which zstd compresses by half and Snappy not at all.
_COMPRESSION = "zstd"

Parts = tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table snapshot: its schema and data folders.

    ``patches`` are merged on read: each patch's rows replace all earlier rows with the same
    ``keys``.
    """

    schema: StructType
    parts: Parts
    patches: Parts = ()
    keys: tuple[str, ...] = ()

    def read(self, spark: SparkSession, placed: bool = False) -> DataFrame:
        """Read this snapshot with patches applied; ``placed`` adds the ``ROW_LOCATOR`` column."""
        base_df = self.scan(spark, self.parts, placed)
        if not self.patches:
            return base_df
        return self._overlay(base_df, self.changes(spark, self.patches, placed))

    def scan(
        self, spark: SparkSession, folders: Parts, placed: bool = False
    ) -> DataFrame:
        """Read all rows from the given folders without applying patches."""
        if not folders:
            df = create_empty_df(spark, self.schema)
            return (
                df.withColumn(ROW_LOCATOR, F.lit(None).cast(ROW_LOCATOR_TYPE))
                if placed
                else df
            )
        df = spark.read.schema(self.schema).parquet(*map(escape_glob, folders))
        return with_row_locator(df) if placed else df

    def changes(
        self, spark: SparkSession, patches: Parts, placed: bool = False
    ) -> DataFrame:
        """Merge consecutive patches into one change set, with later patches taking precedence."""
        return reduce(
            self._overlay, (self.scan(spark, (patch,), placed) for patch in patches)
        )

    def _overlay(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return new_df.unionByName(
            old_df.join(new_df.select(*self.keys), list(self.keys), "anti")
        )


class Catalog:
    """A catalog of the tables under a root folder, opened at the latest published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.properties: dict[str, Any] = {}
        self._tables: dict[str, Table] = {}
        self._known_sizes: dict[str, int] = {}
        self._version = 0
        self._publishing = threading.Lock()
        if manifest_paths := self.folder.glob("versions/[0-9]*.json"):
            self._open(json.loads(self.folder.read_text(manifest_paths[-1])))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def is_new(self, name: str) -> bool:
        """Return whether the table is missing or has no data folders yet."""
        return name not in self or not self._tables[name].parts

    def read(self, name: str, placed: bool = False) -> DataFrame:
        """Read a table's published snapshot. Later versions do not affect the result."""
        if name not in self:
            raise InvalidRequest(
                f"no table {name} has been published in {self.folder.uri}"
            )
        return self._tables[name].read(self.spark, placed)

    def stage(self, name: str, df: DataFrame) -> Table:
        """Write ``df`` to a new folder that stays invisible to readers until published."""
        part_uri = f"{self.folder.uri}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(part_uri, compression=_COMPRESSION)
        return Table(df.schema.toNullable(), (part_uri,))

    def appended(self, name: str, staged: Table) -> Table:
        """Return a snapshot with staged rows appended; they need the same columns and new keys."""
        current = self._tables.get(name, Table(staged.schema, ()))
        return self._with_parts(
            name, replace(current, schema=staged.schema), staged.parts
        )

    def upserted(self, name: str, staged: Table, keys: Sequence[str]) -> Table:
        """Return a snapshot in which staged rows replace all published rows with the same keys.

        A small change is stored as a patch without rewriting existing rows. Once patches exceed
        the size threshold, the parts containing any of their keys are rewritten. If the schema has
        changed, all remaining rows are rewritten to match the staged schema.
        """
        if self.is_new(name):
            return staged
        current, keys = self._tables[name], tuple(keys)
        staged_keys_df = staged.read(self.spark).select(*keys)
        schema_matches = current.schema.simpleString() == staged.schema.simpleString()
        if not schema_matches or current.keys not in ((), keys):
            unmatched_df = current.read(self.spark).join(
                staged_keys_df, list(keys), "anti"
            )
            rewritten = self.stage(name, align_to_schema(unmatched_df, staged.schema))
            return replace(staged, parts=rewritten.parts + staged.parts)
        # Merging a large patch on read requires a shuffle, so check whether an append is enough.
        is_large = sum(self._sizes(staged.parts)) >= _SMALL_PART_BYTES
        if (
            is_large
            and not current.patches
            and not self._parts_holding(current, staged_keys_df)
        ):
            return self.appended(name, staged)
        table = replace(current, patches=current.patches + staged.parts, keys=keys)
        if sum(self._sizes(table.patches)) > _MAX_PATCH_RATIO * sum(
            self._sizes(table.parts)
        ):
            return self._without_patches(name, table)
        patches = self._gathered(
            name, table.patches, partial(table.changes, self.spark)
        )
        return replace(table, patches=patches)

    def publish(
        self, tables: Mapping[str, Table] | None = None, **properties: Any
    ) -> None:
        """Atomically commit the given table snapshots and properties as a new version."""
        with self._publishing:
            manifest = {
                "version": self._version + 1,
                "properties": {**self.properties, **properties},
                "tables": {
                    name: {**vars(table), "schema": table.schema.jsonValue()}
                    for name, table in {**self._tables, **(tables or {})}.items()
                },
            }
            try:
                self.folder.create_text(
                    f"versions/{manifest['version']:010d}.json", json.dumps(manifest)
                )
            except FileExistsError as exc:
                raise PublishConflict(f"another job has published {exc}") from exc
            self._open(manifest)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's entire contents with ``df`` and return the published table."""
        self.publish({name: self.stage(name, df)})
        return self.read(name)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into a table by ``keys`` and return the published table."""
        self.publish({name: self.upserted(name, self.stage(name, df), keys)})
        return self.read(name)

    def declare(self, name: str, schema: StructType) -> None:
        """Publish an empty table if it does not already exist."""
        if name not in self:
            self.publish({name: Table(schema.toNullable(), ())})

    def adopt(self, name: str, path: str, schema: str) -> None:
        """Register external Parquet data as a table without copying it."""
        self.publish(
            {name: Table(StructType.fromDDL(schema), (Folder(self.spark, path).uri,))}
        )

    def unused_parts(self) -> list[str]:
        """List folders left by old versions and failed jobs, for a retention policy to expire."""
        active = {
            part
            for table in self._tables.values()
            for part in table.parts + table.patches
        }
        written = (
            f"{self.folder.uri}/{part}"
            for part in self.folder.glob("*/" + "[0-9a-f]" * 32)
        )
        return [part for part in written if part not in active]

    def _open(self, manifest: Mapping[str, Any]) -> None:
        self._version = manifest["version"]
        self.properties = manifest["properties"]
        self._tables = {
            name: Table(
                StructType.fromJson(metadata["schema"]),
                *(
                    tuple(metadata.get(field, ()))
                    for field in ("parts", "patches", "keys")
                ),
            )
            for name, metadata in manifest["tables"].items()
        }

    def _sizes(self, folders: Parts) -> list[int]:
        for folder in set(folders) - self._known_sizes.keys():
            parent, name = posixpath.split(folder)
            self._known_sizes[folder] = Folder(self.spark, parent).size(name)
        return [self._known_sizes[folder] for folder in folders]

    def _gathered(
        self, name: str, folders: Parts, read_fn: Callable[[Parts], DataFrame]
    ) -> Parts:
        """Compact the newest folders if there are enough and their oldest is relatively small.

        Folder sizes then decrease geometrically, keeping folder count and write amplification low.
        """
        if len(folders) < _COMPACTION_THRESHOLD:
            return folders
        sizes = self._sizes(folders)
        for start in range(len(folders) - _COMPACTION_THRESHOLD + 1):
            if 3 * sizes[start] <= sum(sizes[start + 1 :]):
                compacted = self.stage(name, read_fn(folders[start:]).hint("rebalance"))
                return folders[:start] + compacted.parts
        return folders

    def _with_parts(self, name: str, table: Table, new_parts: Parts) -> Table:
        parts = table.parts + new_parts
        sizes = dict(zip(parts, self._sizes(parts), strict=True))
        small_parts = tuple(part for part in parts if sizes[part] < _SMALL_PART_BYTES)
        large_parts = tuple(part for part in parts if part not in small_parts)
        small_parts = self._gathered(name, small_parts, partial(table.scan, self.spark))
        return replace(table, parts=large_parts + small_parts)

    def _without_patches(self, name: str, table: Table) -> Table:
        spark, new_parts = self.spark, table.patches
        if len(new_parts) > 1:
            new_parts = self.stage(name, table.changes(spark, new_parts)).parts
        patch_keys_df = table.scan(spark, new_parts).select(*table.keys)
        if affected := self._parts_holding(table, patch_keys_df):
            unmatched_df = table.scan(spark, affected).join(
                patch_keys_df, list(table.keys), "anti"
            )
            new_parts = self.stage(name, unmatched_df).parts + new_parts
        unaffected = tuple(part for part in table.parts if part not in affected)
        return self._with_parts(name, Table(table.schema, unaffected), new_parts)

    def _parts_holding(self, table: Table, keys_df: DataFrame) -> tuple[str, ...]:
        """Return the catalog-managed parts containing any of the keys, plus all external parts."""
        managed = tuple(
            part for part in table.parts if part.startswith(f"{self.folder.uri}/")
        )
        if not managed:
            return table.parts
        part_name_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        managed_df = table.scan(self.spark, managed).withColumn(
            "_part", F.expr(part_name_expr)
        )
        in_range_df = filter_to_range(managed_df, keys_df.columns[0], keys_df)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
        matches_df = (
            in_range_df.join(keys_df.hint("merge"), keys_df.columns, "semi")
            .select("_part")
            .distinct()
        )
        matched_names = {name for (name,) in matches_df.collect()}
        unaffected = {
            part for part in managed if posixpath.basename(part) not in matched_names
        }
        return tuple(part for part in table.parts if part not in unaffected)
