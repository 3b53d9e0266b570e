"""Exactly-once processing of a stream into a dataset."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwork.errors import TillworkError
from tillwork.runtime import create_local_df, temporary_steps
from tillwork.sources.dataset import DataSet
from tillwork.sources.export import export_path, stream_export
from tillwork.sources.files import Folder
from tillwork.tables import Change


class TriggerConfig(NamedTuple):
    """Trigger and input options for a stream.

    files_per_batch: maximum number of files per micro-batch; if unset, all available files.
    interval: processing-time trigger interval, such as "1 minute"; if unset, the stream stops after
        processing the available input.
    accept_late: apply out-of-order requests instead of failing the stream.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    accept_late: bool = False


AVAILABLE_NOW = TriggerConfig()


def open_file_stream(
    spark: SparkSession, export_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Open a file stream on `<export_dir>/<name>.parquet`, which need not exist yet.

    Raises ValueError for a dataset without that path: it stores its rows elsewhere, so the stream would be empty.
    """
    if (
        DataSet(spark, export_dir).version
        and not Folder(spark, export_path(export_dir, name)).exists()
    ):
        raise ValueError(
            f"a stream follows the files of an export, but {export_dir} is a data set without {name}.parquet"
        )
    return stream_export(spark, export_dir, name, pace.files_per_batch)


def run_stream(
    dataset: DataSet,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataSet, DataFrame], Change],
    pace: TriggerConfig,
) -> None:
    """Run `process_batch` on each micro-batch and commit its change atomically with the batch ID.

    Spark replays a micro-batch if the query stopped before checkpointing it. The stored batch ID makes
    this idempotent: a batch that was already committed is skipped.
    """
    checkpoint_dir = f"{dataset.root}/_streams/{name}"
    if (
        dataset.progress.get(name, -1) >= 0
        and not Folder(dataset.spark, checkpoint_dir).exists()
    ):
        raise TillworkError(
            f"{name} has run on these tables before, but {checkpoint_dir} is missing"
        )
    if (
        name not in dataset.progress
        and Folder(dataset.spark, f"{checkpoint_dir}/commits").names()
    ):
        raise TillworkError(
            f"{checkpoint_dir} is from tables that have been replaced; remove it to start {name} afresh"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if name not in dataset.progress or batch_id > dataset.progress[name]:
            with temporary_steps(dataset.spark):
                dataset.commit(
                    process_batch(dataset, batch) | Change(progress={name: batch_id})
                )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in dataset.progress:
        # No files have arrived yet. Commit an empty batch so that the stream's tables are still created.
        commit_batch(create_local_df(dataset.spark, [], stream.schema), -1)
