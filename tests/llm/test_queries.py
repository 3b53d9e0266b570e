"""Tests for the LLM jobs and the corpus pipeline on sample data and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    prose,
    add_conflicting_columns,
)
from tests.support import ordered, rows
from tillwork.cli import main
from tillwork.jobs import get_module_jobs, load_reference_sql
from tillwork.llm import queries
from tillwork.runtime import materialise, create_local_df

JOBS = get_module_jobs(queries)
TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, samples, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{samples}/sf0.01/{table}.parquet'"
        )
    expected = connection.sql(load_reference_sql(JOBS[name]))
    result = JOBS[name](spark, str(samples / "sf0.01"))
    assert result.columns == expected.columns
    assert rows(result) == ordered(expected.fetchall())


def test_empty_tables_give_empty_results(spark, samples, tmp_path):
    for table in TABLES:
        schema = pq.read_schema(samples / f"sf0.001/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    jobs = [corpus_pipeline.run, *JOBS.values()]
    with ThreadPoolExecutor(6) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)


def test_job_runs_from_cli(spark, samples, capsys):
    assert (
        main(["license_report", str(samples / "sf0.01"), "--show", "1000"], JOBS) == 0
    )
    assert "Apache-2.0" in capsys.readouterr().out


def test_each_stage_affects_only_its_target_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    benchmark_text = queries.read_table(spark, data_dir, "benchmark").first().text
    passage, original = prose(1, 60), prose(2, 3000)
    test_docs = [
        # These insults are made up for the test.
        (1, f"{prose(3, 40)} stupid idiot, worthless clown"),
        (2, f"{prose(4, 50)}\n{passage}"),
        (3, f"{passage}\n{prose(5, 50)}"),
        (4, original),
        (5, f"{original} again"),
        (6, f"{prose(6, 50)} {benchmark_text}"),
    ]
    records = [
        (*doc, None, [None, "a", "b"][i % 3], None)
        for i, doc in enumerate(test_docs + EDGE_CASE_DOCS)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    stage_dfs = [add_conflicting_columns(create_local_df(spark, records, schema))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], data_dir)))

    stage_rows = [df.collect() for df in stage_dfs]
    id_counts = [Counter(row.doc_id for row in collected) for collected in stage_rows]
    assert [before - after for before, after in zip(id_counts[:4], id_counts[1:])] == [
        {1: 1},
        {},
        {5: 1, 9001: 1, 9002: 1, 9003: 1, None: 1},
        {6: 1},
    ]
    assert [(row.text, row.n_chars) for row in stage_rows[2] if row.doc_id == 3] == [
        (prose(5, 50), len(prose(5, 50)))
    ]
    assert [df.columns for df in stage_dfs[1:]] == [stage_dfs[0].columns] * 4 + [
        [*stage_dfs[0].columns, "epoch"]
    ]
    assert set(id_counts[5]) <= set(id_counts[4]) and {
        row.epoch for row in stage_rows[5]
    } == {1, 2}
    assert {row[name] for row in stage_rows[5] for name in CONFLICTING_COLUMNS} == {
        "untouched"
    }
