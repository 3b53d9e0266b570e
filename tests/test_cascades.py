"""Tests that deletes and primary key updates respect the model's foreign keys."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support import rows, make_tables
from tillwork.errors import ConstraintViolationError
from tillwork.model import CASCADE, MODEL, RESTRICT, SET_NULL, get_referencing_keys
from tillwork.operators.cascades import (
    REJECTED_DELETES,
    Deletion,
    delete_rows,
    update_primary_keys,
)
from tillwork.runtime import create_local_df

DAY = datetime(2025, 5, 1)


@pytest.fixture
def tables(spark):
    return make_tables(
        spark,
        store=[(store_id, *["x"] * 6) for store_id in (1, 2)],
        product=[(code, "name", None, None, 1) for code in "ab"],
        product_type=[(1, "root", None), (2, "child", 1)],
        store_inventory=[(1, "a", 1, 1), (2, "a", 2, 2)],
        sale=[(8, 1, None, DAY, 0)],
        purchase_order=[(5, 1, 1, DAY)],
        purchase_order_detail=[(5, "a", 1)],
        supply_record=[(6, 5, 1, DAY)],
        supply_record_detail=[(6, "a", 1)],
    )


def test_model_foreign_keys_satisfy_operator_assumptions():
    foreign_keys = [
        (table, field) for table in MODEL.values() for field in table.foreign_keys
    ]
    assert Counter(field.on_delete for _, field in foreign_keys) == {
        CASCADE: 11,
        RESTRICT: 9,
        SET_NULL: 2,
    }
    cascade_tables = {
        table.name for table, field in foreign_keys if field.on_delete is CASCADE
    }
    assert not any(
        field.on_delete is RESTRICT
        for name in cascade_tables
        for _, field in get_referencing_keys(name)
    )
    assert all(
        MODEL[field.parent].key == MODEL[field.parent].columns[:1]
        for _, field in foreign_keys
    )


def test_restricted_row_keeps_children_while_other_rows_are_deleted(spark, tables):
    keys_df = create_local_df(spark, [(1,), (2,), (2,), (3,)], "store_id bigint")
    updated = tables.after(delete_rows(tables, [Deletion("store", keys_df)]))
    assert (
        rows(updated.store.select("store_id"))
        == rows(updated.store_inventory.select("store_id"))
        == [(1,)]
    )
    assert rows(updated[REJECTED_DELETES]) == [("store", "1", "sale")]


def test_delete_cascades_to_grandchildren_and_preserves_last_ids(tables):
    updated = tables.after(delete_rows(tables, [Deletion("purchase_order")]))
    for name in ("purchase_order_detail", "supply_record", "supply_record_detail"):
        assert rows(updated[name]) == []
    assert (updated.last_id("purchase_order"), updated.last_id("supply_record")) == (
        5,
        6,
    )


def test_swaps_keys_in_self_referencing_table(spark, tables):
    mapping_df = create_local_df(
        spark, [(1, 2), (2, 1)], "type_id bigint, new_type_id bigint"
    )
    updated = tables.after(update_primary_keys(tables, "product_type", mapping_df))
    assert rows(updated.product_type) == [(1, "child", 2), (2, "root", None)]


def test_increasing_serial_key_advances_last_id(spark, tables):
    mapping_df = create_local_df(spark, [(8, 80)], "sale_id bigint, new_sale_id bigint")
    updated = tables.after(update_primary_keys(tables, "sale", mapping_df))
    assert updated.last_id("sale") == 80


@pytest.mark.parametrize(
    ("moves", "refusal", "message"),
    [
        ([(1, "a", 2, "a")], ConstraintViolationError, "is repeated"),
        ([(1, "a", 1, "unknown")], ConstraintViolationError, "is not in product"),
        ([(1, "a", 1, "b"), (1, "a", 2, "b")], ValueError, "exactly one new key"),
        ([(1, "a", 1, None)], ValueError, "without nulls"),
    ],
)
def test_rejects_invalid_key_update(spark, tables, moves, refusal, message):
    schema = "store_id bigint, barcode_number string, new_store_id bigint, new_barcode_number string"
    with pytest.raises(refusal, match=message):
        update_primary_keys(
            tables, "store_inventory", create_local_df(spark, moves, schema)
        )


def test_rejects_unknown_table(tables):
    with pytest.raises(ValueError, match="not a model table"):
        delete_rows(tables, [Deletion("stores")])
