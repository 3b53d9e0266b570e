"""Test helpers for building small exports and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwork.jobs import load_reference_sql
from tillwork.model import MODEL
from tillwork.operators.skew import HOT_KEY_ROWS_SETTING
from tillwork.runtime import run_concurrently, create_local_df
from tillwork.sources.dataset import DataSet
from tillwork.sources.export import EXPORT_SCHEMAS
from tillwork.tables import Tables

SKEW_STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}

NOON = datetime(2025, 7, 2, 12)

BASE_TABLES = {
    "store": [(1, "state", "city", "street", "1", "00:00", "24:00")],
    "product": [(code, f"product {code}", None, None, 1, "brand") for code in "abc"],
    "store_inventory": [(1, "a", 10, 25)],
    "supplier_catalog": [(1, "one", None, [("a", 5), ("b", 5)]), (2, "two", None, [])],
}


def request(request_id, kind, *entries, **fields):
    """Build a request log row, defaulting to the store in `BASE_TABLES`."""
    defaults = {"requested_at": NOON, "store_id": 1, "phone": None}
    entry_dicts = [
        {"barcode_number": barcode, "quantity": quantity}
        for barcode, quantity in entries
    ]
    return {
        "request_id": request_id,
        "kind": kind,
        "entries": entry_dicts,
        **defaults,
        **fields,
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_records(path, table_name, records):
    """Write tuples or dicts to a single Parquet file using the export schema for `table_name`."""
    ddl = (
        EXPORT_SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace(":", "")
    )
    ddl = (
        ddl.replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace("array<string>", "string[]")
    )
    schema = (
        duckdb.connect()
        .sql(f"CREATE TABLE shape ({ddl}); FROM shape")
        .to_arrow_table()
        .schema
    )
    dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(dicts, schema), path)


def write_export(export_dir, **tables):
    """Write an export with the given records and return its path. Omitted tables are empty."""
    for name in EXPORT_SCHEMAS:
        write_records(Path(export_dir, f"{name}.parquet"), name, tables.get(name, []))
    return str(export_dir)


def make_tables(spark, **tables):
    """Build model tables from tuples. Omitted tables are empty."""
    return Tables.of(
        spark,
        {
            name: create_local_df(spark, records, MODEL[name].ddl)
            for name, records in tables.items()
        },
    )


def connect_duckdb(export_dir):
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def collect_in_order(frame):
    return [tuple(row) for row in frame.collect()]


def ordered(records):
    def sort_key(record):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(frame):
    return ordered(frame.collect())


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_tables(spark, dataset_dir, expected):
    """Assert that each table in `expected` has exactly those rows in the dataset at `dataset_dir`."""
    tables = DataSet(spark, dataset_dir).tables
    actual = run_concurrently(
        spark, {name: partial(rows, tables[name]) for name in expected}
    )
    assert actual == {name: ordered(records) for name, records in expected.items()}


def assert_matches_reference_sql(job, export_dir, result):
    """Assert that the Arrow table `result` matches the job's reference SQL in schema, rows and any ORDER BY."""
    sql = load_reference_sql(job)
    expected = connect_duckdb(export_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    normalise_order = list if sql.splitlines()[-1].startswith("ORDER BY") else ordered
    actual_rows, expected_rows = (
        normalise_order(tuple(row.values()) for row in table.to_pylist())
        for table in (result, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    assert [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_match, left, right))
    ][:3] == []


def _values_match(one, other):
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else one == other
    )
