"""Test parsing, validating and loading a raw export. The malformed payloads are synthetic."""

from datetime import datetime

import pytest
from tests.support import rows, write_export
from tillwork import DataSet
from tillwork.errors import ConstraintViolationError
from tillwork.plans.upkeep.importing import (
    apply_defaults,
    assign_sale_ids,
    import_raw_export,
)
from tillwork.runtime import create_local_df
from tillwork.sources.export import EXPORT_SCHEMAS
from tillwork.sources.raw_rows import parse_rows

VALID_PAYLOADS = [
    "{}",
    ' {"sale_id": -9223372036854775808}\n',
    '{"sale_\\u0069d": 1, "SALE_ID": "other", "fault": 1, "items": 2, "quantity": "not a column of sale"}',
    '{"sale_date": "2024-02-29 23:59:59", "extra": {"deep": [1.5, null]}}',
]
INVALID_TIMESTAMPS = [
    '"2025-02-29 10:00:00"',
    '"2025-01-01 24:00:00"',
    '"2025-01-01"',
    '"2025-01-01T10:00:00"',
    '""',
    5,
]
MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "1", '""', "[]", "[{}]"),
    *("{} x", "{}{}", "{},{}", "{}]}", '{}],"more":[1', '{"sale_id": 1'),
    *(
        "{'sale_id': 1}",
        "{sale_id: 1}",
        '{"sale_id": 1,}',
        '{"extra": NaN}',
        '{"extra": "a\tb"}',
    ),
    *(
        f'{{"sale_id": {value}}}'
        for value in ("1.0", "1e2", '"1"', '""', "01", "true", "[1]", "{}", 2**63)
    ),
    *(f'{{"sale_date": {value}}}' for value in INVALID_TIMESTAMPS),
]


def test_parses_only_well_formed_json_objects_matching_schema(spark):
    raw_rows = [
        (row_id, "sale", payload)
        for row_id, payload in enumerate(VALID_PAYLOADS + MALFORMED_PAYLOADS)
    ]
    parsed_df = parse_rows(
        create_local_df(spark, raw_rows, EXPORT_SCHEMAS["import_row"])
    )
    assert parsed_df.count() == len(raw_rows)
    assert [
        payload
        for _, payload in rows(
            parsed_df.where("cells IS NOT NULL").select("row_id", "payload")
        )
    ] == VALID_PAYLOADS


def test_defaults_apply_only_to_omitted_columns(spark, tmp_path):
    now = datetime(2025, 3, 9, 2, 30)
    raw_rows = [
        (1, "sale", "{}"),
        (2, "sale", '{"sale_date": null, "total_amount": -5}'),
        (3, "member", '{"x": {"point": 1}}'),
    ]
    assert rows(
        apply_defaults(spark, write_export(tmp_path, import_row=raw_rows), now=now)
    ) == [
        (1, "sale", None, 0, now, None, 2),
        (2, "sale", None, -5, None, None, 0),
        (3, "member", 0, None, None, None, 1),
    ]


def test_duplicate_of_orphan_stays_rejected_and_strict_mode_commits_nothing(
    spark, tmp_path, dataset
):
    raw_rows = [
        (
            1,
            "product",
            '{"barcode_number": "a", "product_name": "orphan", "brand_id": 2}',
        ),
        (
            2,
            "product",
            '{"barcode_number": "a", "product_name": "sound", "brand_id": 1}',
        ),
        (3, "brand", '{"brand_id": 1, "brand_name": "same"}'),
        (4, "brand", '{"brand_id": 2, "brand_name": "same"}'),
    ]
    with pytest.raises(ConstraintViolationError) as exc_info:
        import_raw_export(
            spark,
            write_export(tmp_path / "raw", import_row=raw_rows),
            dataset=dataset,
            strict=True,
        )
    assert exc_info.value.counts == {
        "orphan": 1,
        "duplicate_key": 1,
        "duplicate_value": 1,
    }
    assert DataSet(spark, dataset).version == 0


def test_sale_ids_are_not_reused_across_batches(spark, tmp_path, dataset):
    export = write_export(
        tmp_path / "raw",
        sale=[(45, 1, None, datetime(2025, 1, 1), 0)],
        import_row=[(1, "sale", '{"sale_id": 7}')],
    )
    assert rows(assign_sale_ids(spark, export, dataset=dataset)) == [(1, "sale", 7, 46)]
    assert rows(assign_sale_ids(spark, export, dataset=dataset)) == [(1, "sale", 7, 47)]
