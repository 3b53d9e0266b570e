"""Tests that the CLI opens a data source and runs any job with its parameters."""

from datetime import datetime

import pytest

from tests.support import rows
from tillwork import DataSet
from tillwork.cli import main
from tillwork.jobs import all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_result_is_printed_or_written_to_parquet(spark, awkward, tmp_path, capsys):
    assert (
        main(["run_query", awkward, "--statement", "SELECT max(city) FROM store"]) == 0
    )
    assert "city 2" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "customers_by_phone",
                awkward,
                "--texts",
                "(0",
                "1234",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert [row[2] for row in rows(spark.read.parquet(output_path))] == [
        "(099)77",
        "1234",
    ]


def test_jobs_run_sequentially_on_same_dataset(spark, awkward, tmp_path, dataset):
    keys_path = str(tmp_path / "keys")
    mapping_path = str(tmp_path / "mapping")
    spark.sql("SELECT 8L AS store_id").write.parquet(keys_path)
    spark.sql("SELECT 7L AS store_id, 70L AS new_store_id").write.parquet(mapping_path)

    assert (
        main(
            [
                "auto_reorder",
                awkward,
                "--dataset",
                dataset,
                "--target",
                "12",
                "--now",
                "2030-01-02 03:04:05",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "delete_by_keys",
                dataset,
                "--dataset",
                dataset,
                "--table",
                "store",
                "--keys",
                keys_path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "change_keys",
                dataset,
                "--dataset",
                dataset,
                "--table",
                "store",
                "--mapping",
                mapping_path,
            ]
        )
        == 0
    )

    tables = DataSet(spark, dataset).tables
    assert [row[0] for row in rows(tables.store)] == [1, 2, 3, 4, 5, 6, 70]
    assert tables.purchase_order.where("store_id = 70").first().order_date == datetime(
        2030, 1, 2, 3, 4, 5
    )


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    awkward, dataset, capsys
):
    assert main(["top_stores", dataset]) == 1
    assert main(["auto_reorder", awkward, "--target", "1"]) == 1
    stderr = capsys.readouterr().err
    assert "there is no folder" in stderr and "above the threshold" in stderr
