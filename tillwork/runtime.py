"""Spark session setup, shared scratch storage, and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork.sources.files import Folder

Key = TypeVar("Key")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let loop iterations and streaming micro-batches reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Writer options to pass to `materialise` for intermediate results as large as the job's input.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# When a join shuffles each child of a union by the same key, as it does with a table and its appended rows,
# Spark 4.1 may plan the next join without a shuffle and then fail with "Can't zip RDDs with unequal numbers of
# partitions". With this setting it shuffles the union, as earlier versions did.
_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

# Concurrent writers let a partitioned write skip sorting each task's rows. Instead, a task keeps one file
# open per partition value, up to this limit, and buffers `_BYTES_PER_OPEN_FILE` for each.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_BYTES_PER_OPEN_FILE = 16 * 2**20

# Folders created by `materialise` within the innermost `temporary_steps` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run on any other classic session."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwork-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tillwork-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame, options: Mapping[str, str] | None = None, by: str | None = None
) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    table is compressed, supports column pruning, and gives Spark accurate size statistics. `options`
    are passed to the Parquet writer, and `by` names an optional partition column.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    writer = (
        rows.write.option("parquet.block.size", _BYTES_PER_OPEN_FILE)
        if by
        else rows.write
    )
    with session_settings(spark, _CONCURRENT_WRITERS_CONF if by else {}):
        writer.options(**(options or {})).parquet(folder, partitionBy=by)
    _temporary_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialise` created within this block.

    Use this for work that commits its results before exiting, such as a streaming micro-batch. Such work
    joins tables that earlier batches have appended to, so it is planned with `_UNION_PARTITIONING_CONF`.
    """
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        with session_settings(spark, _UNION_PARTITIONING_CONF):
            yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions in a thread pool, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation with exact size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {
        key: original
        for key, value in values.items()
        if (original := spark.conf.get(key, None)) != value
    }
    for key in original_values:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, original in original_values.items():
            if original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)
