"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    BASE_TABLES,
    assert_matches_reference_sql,
    assert_tables,
    request,
    rows,
    make_tables,
    write_export,
    write_records,
)
from tillwork import Change, DataSet
from tillwork.errors import TillworkError
from tillwork.streaming.requests import (
    checkout_stream,
)
from tillwork.streaming.runner import TriggerConfig
from tillwork.streaming.takings import (
    DAILY_SALES,
    merge_daily_sales,
    store_takings_stream,
)


class StreamingExport:
    """A test export that delivers each of the `streamed_tables` as three separate files."""

    def __init__(self, folder, streamed_tables):
        self.folder = str(folder)
        self.streamed = streamed_tables
        self.records = generate_edge_case_tables()
        for name, records in self.records.items():
            if name not in streamed_tables:
                write_records(folder / f"{name}.parquet", name, records)
            elif name != "request_log":
                random.Random(name).shuffle(records)

    def deliver(self, *parts):
        for name in self.streamed:
            size = len(self.records[name]) // 3 + 1
            for part in parts:
                path = Path(self.folder, f"{name}.parquet", f"{part}.parquet")
                write_records(
                    path, name, self.records[name][part * size : (part + 1) * size]
                )
                os.utime(path, (10**9 + part, 10**9 + part))


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_crash_around_commit(
    spark, awkward, dataset, monkeypatch, published
):
    original_commit = DataSet.commit

    def failing_commit(self, change):
        if published:
            original_commit(self, change)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(DataSet, "commit", failing_commit)
        with pytest.raises(Exception, match="power cut"):
            store_takings_stream(spark, awkward, dataset=dataset)

    result = store_takings_stream(spark, awkward, dataset=dataset)
    assert DataSet(spark, dataset).version == 1
    assert_matches_reference_sql(store_takings_stream, awkward, result.toArrow())


def test_stream_starts_with_no_input_files(spark, awkward, tmp_path, dataset):
    inbox = StreamingExport(tmp_path / "inbox", ["sale"])
    assert rows(store_takings_stream(spark, inbox.folder, dataset=dataset)) == []
    inbox.deliver(0, 1, 2)
    result = store_takings_stream(spark, inbox.folder, dataset=dataset)
    assert_matches_reference_sql(store_takings_stream, awkward, result.toArrow())


def test_stream_fails_when_checkpoint_is_missing(spark, awkward, dataset):
    target_dataset = DataSet(spark, dataset)
    target_dataset.start_from(awkward)
    target_dataset.commit(Change(progress={"store_takings_stream": 4}))
    with pytest.raises(TillworkError, match="is missing"):
        store_takings_stream(spark, awkward, dataset=dataset)


def test_stream_rejects_stale_checkpoint_after_tables_are_replaced(
    spark, awkward, dataset
):
    store_takings_stream(spark, awkward, dataset=dataset)
    target_dataset = DataSet(spark, dataset)
    target_dataset.start_from(awkward)
    target_dataset.commit(Change())
    with pytest.raises(TillworkError, match="have been replaced"):
        store_takings_stream(spark, awkward, dataset=dataset)


def test_merge_daily_sales_is_idempotent_and_preserves_other_partitions(spark, dataset):
    def make_sales(*id_day_pairs):
        return make_tables(
            spark,
            sale=[
                (sale_id, 1, None, datetime(2025, 5, day), 10)
                for sale_id, day in id_day_pairs
            ],
        ).sale

    target_dataset = DataSet(spark, dataset)
    merge_daily_sales(target_dataset, make_sales((1, 1), (2, 2)))
    first_day_files = target_dataset.periods(
        DAILY_SALES, [date(2025, 5, 1)]
    ).inputFiles()
    for _ in range(2):
        merge_daily_sales(DataSet(spark, dataset), make_sales((3, 3), (4, 2)))

    summary_df = DataSet(spark, dataset).tables[DAILY_SALES]
    daily_totals = rows(
        summary_df.selectExpr("day(sale_day)", "sale_count", "total_sales")
    )
    assert daily_totals == [(1, 1, 10), (2, 2, 20), (3, 1, 10)]
    assert len(first_day_files) == 1 and first_day_files[0] in summary_df.inputFiles()


def test_merge_daily_sales_includes_late_sale_with_lower_id(spark, dataset, either_way):
    for sale_ids in ([5], [3, 5]):
        merge_daily_sales(
            DataSet(spark, dataset),
            make_tables(spark, sale=[(i, 1, None, NOON, i) for i in sale_ids]).sale,
        )
    assert rows(
        DataSet(spark, dataset).tables[DAILY_SALES].select("sale_count", "total_sales")
    ) == [(2, 8)]


def test_stream_rejects_dataset_as_source(spark, awkward, dataset):
    source_dataset = DataSet(spark, dataset)
    source_dataset.start_from(awkward)
    source_dataset.commit(Change())
    with pytest.raises(ValueError, match="is a data set"):
        store_takings_stream(spark, dataset)


def test_out_of_order_requests_fail_stream_unless_accept_late_is_set(
    spark, tmp_path, dataset
):
    target_dataset = DataSet(spark, dataset)
    target_dataset.start_from(write_export(tmp_path / "shop", **BASE_TABLES))
    target_dataset.commit(Change())
    for file_index, record in enumerate(
        [request(2, "sale", ("a", "7")), request(1, "sale", ("a", "2"))]
    ):
        path = tmp_path / "inbox" / "request_log.parquet" / f"{file_index}.parquet"
        write_records(path, "request_log", [record])
        os.utime(path, (10**9 + file_index, 10**9 + file_index))

    inbox = str(tmp_path / "inbox")
    with pytest.raises(Exception, match="request 1 has arrived after request 2"):
        checkout_stream(
            spark, inbox, dataset=dataset, pace=TriggerConfig(files_per_batch=1)
        )
    assert_tables(spark, dataset, {"store_inventory": [(1, "a", 3, 25)]})
    assert rows(
        checkout_stream(
            spark, inbox, dataset=dataset, pace=TriggerConfig(accept_late=True)
        )
    ) == [(1, "a", 2, 9, 225, 1)]
