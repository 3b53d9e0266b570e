"""Tests that the SQL console only runs read-only queries."""

import pytest
from pyspark.errors import AnalysisException

from tests.support import rows
from tillwork.errors import StatementNotAllowedError
from tillwork.model import MODEL
from tillwork.plans.upkeep.querying import adhoc_sql, open_console


@pytest.fixture(scope="module")
def console(spark, awkward):
    return open_console(spark, awkward)


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "RESET",
        "SET spark.sql.ansi.enabled = false",
        "DROP VIEW sale",
        "SELECT 1; DROP VIEW sale",
        "CREATE OR REPLACE TEMP VIEW sale AS SELECT 1",
        "CACHE TABLE sale",
        "EXECUTE IMMEDIATE 'DROP VIEW sale'",
        "BEGIN DROP VIEW sale; END",
        "/* SELECT */ WITH t AS (SELECT 1 AS x) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM t",
        "FROM sale INSERT INTO sale SELECT *",
        "SELECT TRANSFORM (sale_id) USING 'touch {target}' FROM sale",
        "SELECT (SELECT java_method('java.lang.System', 'setProperty', 'a', 'b'))",
        "SELECT try_reflect('java.lang.System', 'setProperty', 'a', 'b')",
    ],
)
def test_rejects_statements_with_possible_side_effects(console, tmp_path, statement):
    with pytest.raises(StatementNotAllowedError):
        console.run(statement.format(target=tmp_path / "written"))
    assert not (tmp_path / "written").exists()


def test_allows_parameters_recursive_ctes_and_keywords_in_literals_or_comments(console):
    assert rows(
        console.run("\n select city FROM store WHERE store_id = :id ; ", {"id": 2})
    ) == [("city 2",)]
    assert rows(console.run("SELECT 'reflect(); DELETE' -- insert")) == [
        ("reflect(); DELETE",)
    ]
    assert rows(console.run("SELECT * FROM NonMember")) == rows(
        console.run("TABLE non_member")
    )
    descendants_sql = """
        WITH RECURSIVE below AS (
            SELECT 18L AS id UNION ALL SELECT type_id FROM product_type JOIN below ON parent_type_id = id
        ) SELECT * FROM below"""
    assert rows(console.run(descendants_sql)) == [(18,), (19,), (20,)]


def test_lists_and_describes_tables_without_registering_them_in_caller_session(
    spark, console
):
    assert rows(console.run("show tables;")) == sorted((name,) for name in MODEL)
    assert [row[0] for row in rows(console.run("DESCRIBE brand"))] == MODEL[
        "brand"
    ].columns
    assert not spark.catalog.tableExists("sale")


@pytest.mark.parametrize(
    "statement", ["SELECT nothing FROM sale", "SELECT * FROM sale WHERE ("]
)
def test_invalid_query_raises_analysis_exception(console, statement):
    with pytest.raises(AnalysisException):
        console.run(statement)


def test_script_continues_after_runtime_error(spark, awkward):
    report_df = adhoc_sql(
        spark,
        awkward,
        statements=["SELECT raise_error(city) FROM store", "SELECT * FROM store"],
    )
    assert rows(report_df) == [(1, "error", None), (2, "ok", 8)]


def test_comments_and_query_errors_do_not_affect_statement_classification(
    spark, awkward
):
    expected_statuses = {
        "SELECT from_json(city,'a int',map('mode','FAILFAST')) FROM store": "error",
        "SELECT * FROM store; -- all": "ok",
        "WITH t AS (SELECT * FROM store) SELECT * FROM t WHERE (": "error",
        "/* it's; */ SELECT '--;' /* a /* nested */ one */": "ok",
        "-- why\nSELECT ';', 'insert' FROM (": "error",
        "SHOW TABLES; /* all */ ;": "ok",
        "WITH t AS (SELECT 1) INSERT INTO (": "refused",
        "SELECT 1; -- first\nDROP VIEW sale": "refused",
    }
    assert [
        row[1]
        for row in rows(adhoc_sql(spark, awkward, statements=list(expected_statuses)))
    ] == list(expected_statuses.values())
