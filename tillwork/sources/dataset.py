"""Versioned datasets: folders of Parquet tables with atomic multi-table commits.

    <root>/<table>/<run>/part-*.parquet
    <root>/_versions/000000000007.json

A job writes its rows to new folders and then publishes a small manifest that lists the folders of
every table. Readers use the latest manifest, so a job that fails midway has no visible effect.
Nothing is overwritten or deleted. New rows are appended, and changed rows are written as patches
that are merged on read, so a batch writes only the affected rows. Compaction merges both into the
base table. A dataset supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import partial
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.errors import ConcurrentWriteError, MissingTablesError
from tillwork.model import MODEL, REQUIRED_TABLES
from tillwork.operators.skew import max_bytes_per_task
from tillwork.runtime import run_concurrently, new_scratch_path, create_local_df
from tillwork.sources.catalog import CATALOG_PREFIX, load_catalog_tables
from tillwork.sources.export import (
    EXPORT_TABLE_BY_MODEL_TABLE,
    export_path,
    load_export_tables,
)
from tillwork.sources.files import Folder
from tillwork.tables import (
    PERIOD_COLUMN,
    TOMBSTONE_COLUMN,
    Change,
    Tables,
    conform_to_schema,
    conformed_patch,
)

log = logging.getLogger(__name__)

# A job's input: an export or dataset folder, `catalog:<database>`, or an existing `Tables` instance.
Source = str | Tables


class _TableLocation(NamedTuple):
    """A table's schema and storage paths. Paths that start with `./` are relative to the dataset root."""

    schema: dict
    folders: list[str]
    extends_export: bool = False
    patches: Sequence[str] = ()

    @property
    def is_kept_by_period(self) -> bool:
        return not self.extends_export and all(
            basename(folder).startswith(PERIOD_COLUMN) for folder in self.folders
        )


class _Manifest(NamedTuple):
    """Metadata for one dataset version. Model tables not in `tables` are read from `export`, if set."""

    export: str | None
    tables: dict[str, _TableLocation]
    last_ids: dict[str, int]
    progress: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        manifest = cls(**json.loads(text))
        return manifest._replace(
            tables={
                name: _TableLocation(**location)
                for name, location in manifest.tables.items()
            }
        )

    def stored(self, name: str) -> _TableLocation:
        return self.tables.get(
            name, _TableLocation({}, [], name in MODEL and self.export is not None)
        )

    def to_json(self) -> str:
        tables = {name: location._asdict() for name, location in self.tables.items()}
        return json.dumps(self._asdict() | {"tables": tables})


_EMPTY_MANIFEST = _Manifest(None, {}, {}, {})


class DataSet:
    """The latest version of the dataset in `root`, or an empty dataset if none has been published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self.version, self._listing = 0, _EMPTY_MANIFEST
        if manifest_files := [
            name for name in self._versions.names() if name.endswith(".json")
        ]:
            self.version = int(manifest_files[-1].removesuffix(".json"))
            self._listing = _Manifest.from_json(
                self._versions.read_text(manifest_files[-1])
            )

    def __contains__(self, table: str) -> bool:
        return table in self._listing.tables or (
            table in MODEL and self._listing.export is not None
        )

    @property
    def names(self) -> list[str]:
        """The names of all tables in this version, including logs and summaries."""
        return [name for name in {**MODEL, **self._listing.tables} if name in self]

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker of each resumable job."""
        return dict(self._listing.progress)

    @property
    def tables(self) -> Tables:
        """The model tables of this version, plus any log and summary tables written by jobs."""
        manifest = self._listing
        base_tables = (
            load_export_tables(self.spark, manifest.export)
            if manifest.export
            else Tables(self.spark, {})
        )

        def read_table(name: str, location: _TableLocation) -> DataFrame:
            if not location.extends_export:
                return self._scan(location)
            return (
                base_tables[name].unionByName(self._scan(location))
                if location.folders
                else base_tables[name]
            )

        readers = {
            name: partial(read_table, name, location)
            for name, location in manifest.tables.items()
        }
        patch_folders = {
            name: location.patches
            for name, location in manifest.tables.items()
            if location.patches
        }
        patch_readers = {
            name: partial(self._latest_patches, name, folders)
            for name, folders in patch_folders.items()
        }
        return base_tables.overlay(readers, manifest.last_ids, patch_readers)

    def periods(self, table: str, periods: Collection[date]) -> DataFrame:
        """Read only the given partitions of a table that is partitioned by period."""
        location = self._listing.tables[table]
        partition_names = {f"{PERIOD_COLUMN}={period}" for period in periods}
        return self._scan(
            location._replace(
                folders=[
                    path
                    for path in location.folders
                    if basename(path) in partition_names
                ]
            )
        )

    def holds(self, table: str) -> bool:
        """Return whether the table is in this version and all its folders exist in storage."""
        return table in self and all(self._found(table))

    def require_model(self) -> None:
        """Raise `MissingTablesError` listing all missing required tables and partially missing model tables."""

        def is_missing(name: str) -> bool:
            return not self.holds(name) and (
                name in REQUIRED_TABLES or any(self._found(name))
            )

        if missing := [name for name in MODEL if is_missing(name)]:
            raise MissingTablesError(self.root, missing)

    def rewritten(self, names: Iterable[str]) -> Change:
        """Return a change that compacts the given tables, preserving ID counters and progress markers."""
        tables = self.tables
        unpartitioned_tables = {}
        partitioned_tables = {}
        for name in names:
            if name in MODEL or not self._listing.tables[name].is_kept_by_period:
                unpartitioned_tables[name] = tables[name].hint("rebalance")
            else:
                period = F.regexp_extract(
                    F.input_file_name(), f"/{PERIOD_COLUMN}=([^/]+)/[^/]+$", 1
                )
                partitioned_tables[name] = tables[name].withColumn(
                    PERIOD_COLUMN, period.cast("date")
                )
        return Change(
            replace=unpartitioned_tables,
            replace_periods=partitioned_tables,
            last_ids=self._listing.last_ids,
            progress=self.progress,
        )

    def start_from(self, source: str) -> None:
        """Initialise this dataset as a shallow clone of an export or another dataset.

        No data is copied. Tables are read from `source` until a job replaces them, so it must not change.
        """
        source_dataset = DataSet(self.spark, Folder(self.spark, source).uri)
        source_locations = {
            name: location._replace(
                folders=list(map(source_dataset._locate, location.folders)),
                patches=list(map(source_dataset._locate, location.patches)),
            )
            for name, location in source_dataset._listing.tables.items()
        }
        export = (
            source_dataset._listing.export
            if source_dataset.version
            else source_dataset.root
        )
        self._listing = source_dataset._listing._replace(
            export=export, tables=source_locations
        )

    def commit(
        self, change: Change, *, afresh: bool = False, without: Collection[str] = ()
    ) -> None:
        """Write `change` and publish it as the next version.

        If `afresh` is true, the new version contains only `change`. Tables named in `without` are
        dropped from the manifest.
        """
        base_manifest = _EMPTY_MANIFEST if afresh else self._listing
        new_locations = run_concurrently(
            self.spark,
            {
                name: partial(self._write, name, change, base_manifest)
                for name in change.frames
            },
        )
        manifest = _Manifest(
            base_manifest.export,
            {
                name: location
                for name, location in (base_manifest.tables | new_locations).items()
                if name not in without
            },
            {**base_manifest.last_ids, **change.last_ids},
            {**base_manifest.progress, **change.progress},
        )
        if not self._versions.publish(
            f"{self.version + 1:012d}.json", manifest.to_json().encode()
        ):
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran; run the job again"
            )
        self.version, self._listing = self.version + 1, manifest
        log.info("published version %d of %s", self.version, self.root)

    def unlisted_folders(self) -> list[str]:
        """Return orphaned data folders: those no longer in the manifest or left by a failed job.

        An administrator can delete them once no job or other dataset reads older versions.
        """
        folders = (
            path
            for location in self._listing.tables.values()
            for path in (*location.folders, *location.patches)
        )
        referenced_folders = {
            folder.partition(f"/{PERIOD_COLUMN}=")[0] for folder in folders
        }
        table_names = (
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        )
        run_folders = (
            f"./{table}/{run}"
            for table in table_names
            for run in Folder(self.spark, f"{self.root}/{table}").names()
        )
        return [
            self._locate(folder)
            for folder in run_folders
            if folder not in referenced_folders
        ]

    def _locate(self, folder: str) -> str:
        return self.root + folder[1:] if folder.startswith("./") else folder

    def _scan(self, location: _TableLocation) -> DataFrame:
        schema = StructType.fromJson(location.schema)
        if not location.folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(self._locate, location.folders)
        )

    def _latest_patches(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Return the latest patch row for each key."""
        table = MODEL[name]
        schema = f"{table.ddl}, {TOMBSTONE_COLUMN} boolean, patch_no int"
        patches_df = self.spark.read.schema(schema).parquet(*map(self._locate, folders))
        value_columns = [
            column
            for column in (*table.columns, TOMBSTONE_COLUMN)
            if column not in table.key
        ]
        return patches_df.groupBy(table.key).agg(
            *(F.max_by(column, "patch_no").alias(column) for column in value_columns)
        )

    def _found(self, name: str) -> list[bool]:
        """Return whether each of the table's storage paths exists and is non-empty."""
        location = self._listing.stored(name)
        export_paths = (
            [export_path(self._listing.export, EXPORT_TABLE_BY_MODEL_TABLE[name])]
            if location.extends_export
            else []
        )
        paths = (*export_paths, *location.folders, *location.patches)
        return [Folder(self.spark, self._locate(path)).has_contents() for path in paths]

    def _write(
        self, name: str, change: Change, base_manifest: _Manifest
    ) -> _TableLocation:
        """Write one table's rows from `change` and return the table's updated location."""
        df = conform_to_schema(name, change.frames[name])
        folder = f"./{name}/{uuid.uuid4().hex}"
        path = self._locate(folder)
        base_location = base_manifest.stored(name)._replace(
            schema=df.schema.jsonValue()
        )
        if name in change.replace_periods:
            # Rebalancing avoids small files and splits any period that is too large for one task.
            df.hint("rebalance", PERIOD_COLUMN).write.partitionBy(
                PERIOD_COLUMN
            ).parquet(path)
            written_partitions = [
                partition
                for partition in Folder(self.spark, path).names()
                if partition.startswith(PERIOD_COLUMN)
            ]
            retained_folders = [
                old_folder
                for old_folder in base_location.folders
                if basename(old_folder) not in written_partitions
            ]
            return _TableLocation(
                df.drop(PERIOD_COLUMN).schema.jsonValue(),
                retained_folders
                + [f"{folder}/{partition}" for partition in written_partitions],
            )
        if name in change.patch:
            patch_df = conformed_patch(name, change.patch[name])
            patch_df.withColumn(
                "patch_no", F.lit(len(base_location.patches))
            ).write.parquet(path)
            return base_location._replace(patches=[*base_location.patches, folder])
        # Readers can't split a row group, so keep each one small enough for a single task to validate.
        df.write.option("parquet.block.size", max_bytes_per_task(self.spark)).parquet(
            path
        )
        if name in change.append:
            return base_location._replace(folders=[*base_location.folders, folder])
        return _TableLocation(base_location.schema, [folder])


def open_stored_dataset(spark: SparkSession, folder: str) -> DataSet:
    """Open the dataset in `folder` without validating it. An export is wrapped in an unpublished dataset."""
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    dataset = DataSet(spark, folder)
    if not dataset.version:
        dataset.start_from(folder)
    return dataset


def is_folder(source: Source) -> bool:
    """Return whether `source` is the path of an export or a dataset."""
    return not isinstance(source, Tables) and not str(source).startswith(CATALOG_PREFIX)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the model tables of an export, a dataset or a catalog database for reading."""
    if isinstance(source, Tables):
        return source
    if str(source).startswith(CATALOG_PREFIX):
        return load_catalog_tables(spark, source.removeprefix(CATALOG_PREFIX))
    dataset = DataSet(spark, source)
    if not dataset.version:
        return load_export_tables(spark, source)
    dataset.require_model()
    return dataset.tables


def open_target_dataset(spark: SparkSession, folder: str | None) -> DataSet:
    """Open the dataset in `folder`, or a new one in the shared scratch folder if none is given."""
    return DataSet(spark, folder or new_scratch_path(spark, "dataset"))


def open_working_dataset(
    spark: SparkSession, source: str, folder: str | None
) -> DataSet:
    """Open the dataset that a job writes to, initialising it from `source` if it is new.

    Without a `folder` the job is a dry run: it executes in full but writes to a scratch dataset.
    """
    dataset = open_target_dataset(spark, folder)
    if not dataset.version:
        dataset.start_from(source)
    # Skip validation when starting from an export, which may contain only the tables the job uses.
    if dataset.version or DataSet(spark, source).version:
        dataset.require_model()
    return dataset
