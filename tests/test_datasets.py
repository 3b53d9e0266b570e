"""Test that dataset commits are atomic and that datasets are validated on load and open."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    NOON,
    BASE_TABLES,
    assert_tables,
    request,
    rows,
    make_tables,
    write_export,
)
from tillwork import Change, DataSet, open_tables
from tillwork.errors import (
    ConstraintViolationError,
    ConcurrentWriteError,
    MissingTablesError,
)
from tillwork.model import MODEL, REQUIRED_TABLES
from tillwork.plans.upkeep.loading import (
    compact_dataset,
    dataset_status,
    load_dataset,
    open_dataset,
)
from tillwork.plans.upkeep.quality import check_dataset
from tillwork.plans.workflows.selling import checkout_batch
from tillwork.runtime import (
    run_concurrently,
    materialise,
    shared_folder,
    temporary_steps,
)
from tillwork.sources.files import Folder
from tillwork.streaming.takings import DAILY_SALES, merge_daily_sales


def make_brands_df(spark, *ids):
    return make_tables(
        spark, brand=[(brand_id, f"brand {brand_id}") for brand_id in ids]
    ).brand


def read_brand_ids(spark, path):
    return [row[0] for row in rows(DataSet(spark, path).tables.brand)]


def commit_empty_tables(spark, path, table_names):
    DataSet(spark, path).commit(
        Change(replace={name: make_tables(spark)[name] for name in table_names})
    )


def test_failed_write_commits_no_tables(spark, dataset):
    ds = DataSet(spark, dataset)
    ds.commit(Change(replace={"brand": make_brands_df(spark, 1)}))
    failing_df = spark.range(1).selectExpr("raise_error('disk full')::string AS note")
    with pytest.raises(Exception, match="disk full"):
        ds.commit(
            Change(append={"brand": make_brands_df(spark, 2), "notes": failing_df})
        )
    assert read_brand_ids(spark, dataset) == [1]

    ds.commit(Change(append={"brand": make_brands_df(spark, 3)}))
    assert read_brand_ids(spark, dataset) == [1, 3]


def test_stale_writer_raises_concurrent_write_error(spark, dataset):
    first_writer = DataSet(spark, dataset)
    stale_writer = DataSet(spark, dataset)
    first_writer.commit(Change(replace={"brand": make_brands_df(spark, 1)}))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(Change(replace={"brand": make_brands_df(spark, 2)}))
    assert read_brand_ids(spark, dataset) == [1]


def test_commit_to_clone_does_not_modify_source_dataset(spark, tmp_path, dataset):
    DataSet(spark, dataset).commit(Change(replace={"brand": make_brands_df(spark, 1)}))
    clone = DataSet(spark, str(tmp_path / "trial"))
    clone.start_from(dataset)
    clone.commit(Change(append={"brand": make_brands_df(spark, 2)}))
    assert (read_brand_ids(spark, dataset), read_brand_ids(spark, clone.root)) == (
        [1],
        [1, 2],
    )


def test_changes_to_same_table_cannot_be_combined(spark):
    with pytest.raises(ValueError, match="brand"):
        Change(append={"brand": make_brands_df(spark, 1)}) | Change(
            replace={"brand": make_brands_df(spark, 2)}
        )


def test_load_replaces_tables_unless_constraints_are_violated(spark, dataset):
    DataSet(spark, dataset).commit(
        Change(
            replace={
                "brand": make_brands_df(spark, 1),
                "notes": make_brands_df(spark, 1),
            }
        )
    )
    counts = dict(
        rows(
            load_dataset(
                spark, make_tables(spark, brand=[(2, "b"), (3, "c")]), dataset=dataset
            )
        )
    )
    assert counts == dict.fromkeys(MODEL, 0) | {"brand": 2}
    assert "notes" not in DataSet(spark, dataset)

    invalid_tables = make_tables(
        spark,
        brand=[(1, "same"), (2, "same"), (3, None)],
        sale=[(1, 9, None, datetime(2025, 1, 1), -1)],
        product_type=[(1, "own parent", 1), (1, "again", None)],
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        load_dataset(spark, invalid_tables, dataset=dataset, strict=True)
    assert exc_info.value.counts == {
        "brand.brand_name is null": 1,
        "brand.brand_name is repeated": 2,
        "product_type.type_id is repeated": 2,
        "sale.store_id is not in store": 1,
        "sale.total_amount is below 0": 1,
    }
    assert dict(
        rows(load_dataset(spark, invalid_tables, dataset=dataset))
    ) == dict.fromkeys(MODEL)
    assert read_brand_ids(spark, dataset) == [2, 3]


def test_check_dataset_reports_constraint_violations(spark):
    assert rows(check_dataset(spark, make_tables(spark, non_member=[(1,)]))) == [
        ("records", "non_member", "foreign_key", "customer_id", 1)
    ]


def test_compaction_preserves_rows_and_lists_stale_folders_without_deleting_them(
    spark, dataset
):
    commit_empty_tables(spark, dataset, MODEL)
    ds = DataSet(spark, dataset)
    ds.commit(
        Change(
            append={
                "brand": make_brands_df(spark, 1),
                "notes": make_brands_df(spark, 1),
            }
        )
    )
    ds.commit(Change(append={"brand": make_brands_df(spark, 2)}), without=["notes"])
    stale_folders = sorted(
        str(folder)
        for name in ("brand", "notes")
        for folder in Path(dataset, name).iterdir()
    )

    assert [
        row[0] for row in rows(compact_dataset(spark, dataset, tables=["brand"]))
    ] == stale_folders
    assert (
        read_brand_ids(spark, dataset) == [1, 2]
        and len(DataSet(spark, dataset).tables.brand.inputFiles()) == 1
    )
    assert all(Path(folder).exists() for folder in stale_folders)


def test_temporary_steps_deletes_only_data_materialised_in_its_scope(spark):
    outer_df = materialise(make_brands_df(spark, 1))
    with temporary_steps(spark):
        temp_df = run_concurrently(
            spark, {"in a thread": lambda: materialise(outer_df)}
        )["in a thread"]
        assert rows(temp_df) == rows(outer_df)
    assert not Folder(spark, temp_df.inputFiles()[0]).exists() and rows(outer_df) == [
        (1, "brand 1")
    ]


def test_open_creates_supply_tables_once(spark, dataset):
    commit_empty_tables(spark, dataset, REQUIRED_TABLES)
    statuses = {row[0]: row[1:] for row in rows(dataset_status(spark, dataset))}
    assert [statuses[name] for name in ("sale", "supply_record", "product_type")] == [
        ("present", 0),
        ("created", 0),
        ("absent", None),
    ]
    reopened = open_dataset(spark, dataset)
    assert reopened.version == 2
    assert reopened.tables.supply_record.dtypes == [
        (field.name, field.type) for field in MODEL["supply_record"].fields
    ]


def test_open_reports_all_missing_tables_without_committing(spark, dataset):
    commit_empty_tables(
        spark, dataset, set(REQUIRED_TABLES) - {"member", "sale_detail"}
    )
    for open_fn in (open_dataset, open_tables):
        with pytest.raises(MissingTablesError, match="member, sale_detail$"):
            open_fn(spark, dataset)
    assert rows(
        dataset_status(spark, dataset).where(
            "status = 'missing' OR row_count IS NOT NULL"
        )
    ) == [
        ("member", "missing", None),
        ("sale_detail", "missing", None),
    ]
    assert DataSet(spark, dataset).version == 1


def test_open_checks_storage_instead_of_trusting_manifest(spark, tmp_path, dataset):
    def copy_excluding(source, *names):
        return str(
            shutil.copytree(
                source, tmp_path / names[0], ignore=shutil.ignore_patterns(*names)
            )
        )

    commit_empty_tables(spark, dataset, MODEL)
    incomplete_path = copy_excluding(dataset, "member", "sale_detail", "supply_record")
    for open_fn in (open_dataset, open_tables, check_dataset, checkout_batch):
        with pytest.raises(MissingTablesError, match=": member, sale_detail$"):
            open_fn(spark, incomplete_path)
    missing_df = dataset_status(spark, incomplete_path).where("status <> 'present'")
    assert [row[1] for row in rows(missing_df)] == ["missing", "missing", "absent"]

    legacy_df = dataset_status(
        spark, copy_excluding(dataset, "product_type", "supply_record")
    ).where("status <> 'present'")
    assert rows(legacy_df) == [
        ("product_type", "absent", None),
        ("supply_record", "created", 0),
    ]

    export = copy_excluding(
        write_export(tmp_path / "export"),
        "sale.parquet",
        "product.parquet",
        "supply_record.parquet",
    )
    for open_fn in (open_dataset, load_dataset):
        with pytest.raises(MissingTablesError, match=": brand, product, sale$"):
            open_fn(spark, export)


def test_latest_patch_applies_before_and_after_compaction(spark, dataset):
    commit_empty_tables(spark, dataset, MODEL)
    ds = DataSet(spark, dataset)
    ds.commit(Change(append={"brand": make_brands_df(spark, 1, 2, 3)}))
    for name, delete_expr in (("first", "brand_id = 2"), ("second", "brand_id = 3")):
        patch_df = make_brands_df(spark, 2, 3, 4).selectExpr(
            "brand_id", f"'{name}' AS brand_name", f"{delete_expr} AS removed"
        )
        ds.commit(Change(patch={"brand": patch_df}))
    expected = {"brand": [(1, "brand 1"), (2, "second"), (4, "second")]}
    assert_tables(spark, dataset, expected)
    assert ds.unlisted_folders() == []

    compact_dataset(spark, dataset, tables=["brand"])
    assert_tables(spark, dataset, expected)
    assert len(DataSet(spark, dataset).tables.brand.inputFiles()) == 1


def test_reloaded_dataset_does_not_reprocess_requests_or_reuse_ids(
    spark, tmp_path, dataset
):
    request_log = [request(1, "sale", ("a", "4")), request(2, "sale", ("a", "1"))]
    checkout_batch(
        spark,
        write_export(tmp_path / "shop", **BASE_TABLES, request_log=request_log[:1]),
        dataset=dataset,
    )
    DataSet(spark, dataset).commit(Change(last_ids={"sale": 8}))
    copy_path = str(tmp_path / "copy")
    load_dataset(spark, dataset, dataset=copy_path, strict=True)
    checkout_batch(
        spark,
        write_export(tmp_path / "inbox", request_log=request_log),
        dataset=copy_path,
    )
    expected_lines = [(1, "a", 4, 25), (9, "a", 1, 25)]
    assert_tables(
        spark,
        copy_path,
        {"sale_detail": expected_lines, "store_inventory": [(1, "a", 5, 25)]},
    )


def test_compaction_preserves_summary_periods(spark, dataset):
    commit_empty_tables(spark, dataset, MODEL)
    sales = [
        (1, 1, None, NOON, 10),
        (2, 1, None, datetime(2025, 1, 1), 10),
        (3, 1, None, NOON, 10),
    ]
    merge_daily_sales(DataSet(spark, dataset), make_tables(spark, sale=sales[:2]).sale)
    assert any(DAILY_SALES in row[0] for row in rows(compact_dataset(spark, dataset)))
    merge_daily_sales(DataSet(spark, dataset), make_tables(spark, sale=sales).sale)
    summary_df = DataSet(spark, dataset).tables[DAILY_SALES]
    assert rows(summary_df.selectExpr("month(sale_day)", "total_sales")) == [
        (1, 10),
        (7, 20),
    ]


def test_open_raises_for_missing_folder(spark, dataset):
    with pytest.raises(FileNotFoundError, match=dataset):
        open_dataset(spark, dataset)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(cluster_session) == "hdfs:///shared"
