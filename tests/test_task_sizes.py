"""Test that full-table stages scale their partition count with input size, keeping per-task memory bounded."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    BASE_TABLES,
    assert_matches_reference_sql,
    get_physical_plan,
    rows,
    settings,
    write_export,
)
from tillwork import runtime
from tillwork.plans.baskets.associations import basket_pair_rules
from tillwork.plans.baskets.companions import bought_together_all
from tillwork.plans.reports.sales import sale_digest
from tillwork.plans.upkeep.loading import load_dataset
from tillwork.plans.upkeep.quality import check_dataset

NUM_SALES = 400

# At 100 rows per task, the 1,200 sale lines need 12 partitions, more than the session's shuffle partition count.
SMALL_TASKS_CONF = {"spark.tillwork.taskRows": "100"}
TWELVE_PARTITION_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(sale_id#\d+L, 12\)"


def write_sales_export(folder, *override_lines):
    lines = [
        (sale_id, barcode, 1 + sale_id % 3, 5)
        for sale_id in range(NUM_SALES)
        for barcode in "abc"
    ]
    sales = [(sale_id, 1, None, NOON, 0) for sale_id in range(NUM_SALES)]
    return write_export(
        folder,
        **BASE_TABLES,
        sale=sales,
        sale_detail=[*override_lines, *lines[len(override_lines) :]],
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, SMALL_TASKS_CONF):
        yield


def test_sale_digest_scales_partitions_with_line_count(spark, tmp_path):
    export = write_sales_export(tmp_path)
    digest_df = sale_digest(spark, export)
    assert re.search(TWELVE_PARTITION_SHUFFLE_PATTERN, get_physical_plan(digest_df))
    assert_matches_reference_sql(sale_digest, export, digest_df.toArrow())


def test_materialise_partitions_by_table_without_sorting(spark, tmp_path, monkeypatch):
    @F.udf("int")
    def count_started_partitions(row_id):
        if row_id < 299_999:
            return 0
        # The UDF runs ahead of the writer, so block on the last row until the writer catches up.
        deadline = time.monotonic() + 20
        while (
            num_started := len(list(tmp_path.rglob("table_name=*")))
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        return num_started

    interleaved_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id", "STRING(id % 3) AS table_name"
    )
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    materialised_df = runtime.materialise(
        interleaved_df.withColumn("begun", count_started_partitions("id")),
        by="table_name",
    )
    assert tuple(materialised_df.selectExpr("count(*)", "max(begun)").first()) == (
        300_000,
        3,
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("job", [bought_together_all, basket_pair_rules])
def test_basket_aggregation_scales_partitions_with_line_count(
    spark, tmp_path, monkeypatch, job
):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    export = write_sales_export(tmp_path)
    assert_matches_reference_sql(job, export, job(spark, export).toArrow())
    assert re.search(TWELVE_PARTITION_SHUFFLE_PATTERN, "\n".join(plans))


@pytest.fixture
def collected_plans(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    return plans


def test_key_checks_scale_partitions_with_row_count(
    spark, tmp_path, collected_plans, either_way
):
    orphan = (NUM_SALES, "a", 1, 5)
    export = write_sales_export(
        tmp_path,
        (9, "a", 1, 5),
        orphan,
        orphan,
        (None, "b", 1, 5),
        (NUM_SALES + 1, None, 1, 5),
    )
    assert rows(check_dataset(spark, export).drop("dataset", "table_name")) == [
        ("foreign_key", "sale_id", 3),
        ("not_null", "barcode_number", 1),
        ("not_null", "sale_id", 1),
        ("primary_key", "sale_id|barcode_number", 4),
    ]
    assert re.search(TWELVE_PARTITION_SHUFFLE_PATTERN, "\n".join(collected_plans))


def test_load_validation_scales_partitions_with_row_count(
    spark, tmp_path, collected_plans
):
    counts = dict(rows(load_dataset(spark, write_sales_export(tmp_path / "sound"))))
    assert (counts["sale"], counts["sale_detail"]) == (NUM_SALES, 3 * NUM_SALES)
    assert re.search(TWELVE_PARTITION_SHUFFLE_PATTERN, "\n".join(collected_plans))
    rejected_load_df = load_dataset(
        spark, write_sales_export(tmp_path / "repeated", (9, "a", 1, 5))
    )
    assert dict(rows(rejected_load_df)) == dict.fromkeys(counts)
