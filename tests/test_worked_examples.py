"""Test jobs against hand-computed results on a small synthetic dataset with ties, nulls and boundary values."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import ordered, request, write_export
from tillwork.jobs import all_jobs

# Sale timestamps. T2 falls exactly on a store's closing time, and T3 on the start of the trailing 28-day window.
T1 = datetime(2025, 4, 30, 12)
T2 = datetime(2025, 6, 2, 22)
T3 = datetime(2025, 6, 3)
T4 = datetime(2025, 6, 30, 6)
T5 = datetime(2025, 6, 30, 2, 0, 5)
APRIL, JUNE = date(2025, 4, 1), date(2025, 6, 1)
ORDERED = datetime(2025, 6, 1)
EARLY = datetime(2025, 5, 31)
DELIVERED = datetime(2025, 6, 3)

RAW_ROWS = [
    ("brand", {"brand_id": 1, "brand_name": "x"}),
    ("brand", {"brand_name": "x", "brand_id": 1}),
    ("brand", {"brand_id": 2, "brand_name": "X"}),
    ("member", {"customer_id": 7, "member_name": ""}),
    ("member", {"point": None}),
    (
        "sale_detail",
        {"sale_id": 1, "barcode_number": "01", "quantity": 0, "unit_price": -1},
    ),
    ("product", {"barcode_number": "1", "product_name": "p", "brand_id": 1}),
    ("product_type", {"type_id": 3, "type_name": "own parent", "parent_type_id": 3}),
    ("sale", {"sale_id": 1.5}),
]

EXAMPLE_TABLES = {
    "store": [
        (1, "north", "twin", "road", "1", "06:00", "22:00"),
        (2, "south", "twin", "road", "2", "06:00", "02:00"),
        (3, "south", "idle", "road", "3", "00:00", "24:00"),
    ],
    "product": [
        ("010", "milk", None, "", 1, "Dairy"),
        ("9", "milk", "1L", None, 1, "Dairy"),
        ("c", "Red Blue cola", None, None, 2, "Élan"),
    ],
    "product_type": [
        (1, "food", None, ["9"]),
        (2, "dairy", 1, ["010", "9"]),
        (3, "ring", 3, []),
    ],
    "supplier_catalog": [
        (2, "same", None, [("010", 40), ("9", 0)]),
        (1, "same", "12", [("010", 40)]),
    ],
    "store_inventory": [(1, "010", 10, 100), (1, "9", 0, 50), (2, "c", 11, 0)],
    "customer_account": [
        (1, "a", True, "", 0, True),
        (2, "", False, None, None, True),
        (3, "c", False, None, None, False),
    ],
    "sale": [
        (5, 1, 1, T1, 100),
        (2, 1, 1, T2, 160),
        (3, 2, 2, T3, 360),
        (4, 1, None, T4, 100),
        (6, 2, None, T5, 0),
    ],
    "sale_detail": [
        (5, "010", 1, 100),
        (2, "010", 1, 80),
        (2, "9", 3, 20),
        (3, "9", 2, 30),
        (3, "c", 3, 100),
        (4, "010", 1, 100),
    ],
    "purchase_order": [
        (1, 1, 1, ORDERED, [("010", 8), ("c", 2)]),
        (2, 1, 2, ORDERED, [("9", 7)]),
        (3, 2, 2, ORDERED, []),
    ],
    "supply_record": [
        (1, 1, 1, DELIVERED, [("010", 5)]),
        (2, 1, 2, DELIVERED, [("010", 4)]),
        (3, 3, 2, EARLY, []),
    ],
    "request_log": [
        request(
            1, "sale", ("010", "6"), ("010", "6"), ("c", "x"), phone=" new ", enroll="Y"
        ),
        request(2, "sale", ("010", "1.0"), (" 010", "+4"), ("9", "1"), phone="a"),
        request(3, "sale", ("010", "1"), store_id=None, phone="never"),
        request(4, "receipt", ("9", "0"), supplier_id=2, order_id=2),
    ],
    "import_row": [
        (row_no, table, json.dumps(payload))
        for row_no, (table, payload) in enumerate(RAW_ROWS, start=1)
    ],
}

JOB_PARAMETERS = {
    "top_barcodes_by_store": {"k": 1},
    "top_barcodes_by_city": {"k": 2},
    "product_duel": {
        "pairs": [
            ("MILK", "cola"),
            ("red", "blue"),
            ("milk", "nothing"),
            ("nothing", "nothing"),
        ]
    },
    "co_purchase_pairs": {"text": "milk", "k": 2},
    "products_by_brand": {"texts": ["élan", "_LAN"]},
    "price_elasticity": {"min_lines": 2},
    "reorder_points": {"safety": 2.0},
}

# These jobs must return their rows in the order listed.
EXPECTED_ORDERED = {
    "top_barcodes_by_store": [
        (1, "010", "milk", 3, 1),
        (2, "c", "Red Blue cola", 3, 1),
    ],
    "top_barcodes_by_city": [
        ("twin", "9", "milk", 5, 1),
        ("twin", "010", "milk", 3, 2),
    ],
    "top_products_by_state": [
        ("north", 1, "milk", 6, 340),
        ("south", 1, "Red Blue cola", 3, 300),
        ("south", 2, "milk", 2, 60),
    ],
    "top_stores_revenue": [(1, "twin", 360), (2, "twin", 360)],
    "co_purchase_pairs": [("010", "milk", 1), ("9", "milk", 1)],
    "inventory_value": [(1, "north", "twin", 1000), (2, "south", "twin", 0)],
    "product_catalog": [
        ("c", "Red Blue cola", None, None, "Élan"),
        ("010", "milk", None, "", "Dairy"),
        ("9", "milk", "1L", None, "Dairy"),
    ],
    "supplier_list": [(1, "same", "12"), (2, "same", None)],
    "member_list": [(1, "a", "", 0)],
    "non_member_list": [(1, "a"), (2, "")],
    "sale_listing": sorted(EXAMPLE_TABLES["sale"]),
    "purchase_order_status": [
        (1, 1, "twin", 1, "same", ORDERED, "Supplied"),
        (1, 1, "twin", 1, "same", ORDERED, "Supplied"),
        (2, 1, "twin", 2, "same", ORDERED, "Pending"),
        (3, 2, "twin", 2, "same", ORDERED, "Supplied"),
    ],
    "supply_record_report": [
        (1, 1, 1, "same", DELIVERED),
        (2, 1, 2, "same", DELIVERED),
        (3, 3, 2, "same", EARLY),
    ],
}

EXPECTED_UNORDERED = {
    "product_duel": [
        ("MILK", "cola", 1),
        ("red", "blue", 0),
        ("milk", "nothing", 2),
        ("nothing", "nothing", 0),
    ],
    "check_not_null": [
        (5, "member", "customer_id"),
        (5, "member", "member_name"),
        (5, "member", "point"),
    ],
    "check_ranges": [
        (6, "sale_detail", "quantity", 0),
        (6, "sale_detail", "unit_price", -1),
    ],
    "check_unique": [
        ("brand", "primary_key", "1", 2, 1),
        ("brand", "brand_name", "x", 2, 1),
    ],
    "check_foreign_keys": [
        (4, "member", "customer_id", "customer", "7"),
        (6, "sale_detail", "barcode_number", "product", "01"),
        (6, "sale_detail", "sale_id", "sale", "1"),
    ],
    "check_dataset": [
        ("import", "brand", "primary_key", "brand_id", 2),
        ("import", "brand", "unique", "brand_name", 2),
        ("import", "member", "foreign_key", "customer_id", 1),
        *(
            ("import", "member", "not_null", column, 1)
            for column in ("customer_id", "member_name", "point")
        ),
        *(
            ("import", "sale_detail", "foreign_key", column, 1)
            for column in ("sale_id", "barcode_number")
        ),
        *(
            ("import", "sale_detail", "range", column, 1)
            for column in ("quantity", "unit_price")
        ),
    ],
    "audit_business_rules": [
        ("both_subtypes", 1),
        ("no_subtype", 3),
        ("sale_without_lines", 6),
        ("total_mismatch", 2),
        ("order_without_lines", 3),
        ("line_not_offered", 1),
        ("received_twice", 1),
        ("other_supplier", 2),
        ("received_before_ordered", 3),
    ],
    "products_by_brand": [("_LAN", "c", "Red Blue cola", None, None, "Élan")],
    "cheapest_supplier": [("010", 1, "same", 40, 2), ("9", 2, "same", 0, 1)],
    "reorder_candidates": [(1, "010", "milk", 10)],
    "sale_digest": [
        (2, 1, 1, T2, 160, 2, 140, "010", "milk"),
        (3, 2, 2, T3, 360, 2, 360, "9", "milk"),
        (4, 1, None, T4, 100, 1, 100, "010", "milk"),
        (5, 1, 1, T1, 100, 1, 100, "010", "milk"),
        (6, 2, None, T5, 0, 0, 0, None, None),
    ],
    "category_closure": [
        (1, 1, "food", 0, True, False),
        (2, 1, "food", 1, True, False),
        (2, 2, "dairy", 0, False, False),
        (3, 3, "ring", 0, False, True),
    ],
    "category_sales_rollup": [
        (1, "food", 2, 4, 8, 400),
        (2, "dairy", 2, 4, 8, 400),
        (3, "ring", 0, 0, 0, 0),
    ],
    "customer_value_scores": [(1, 28, 2, 260, 1, 3, 1), (2, 27, 1, 360, 3, 1, 3)],
    "customer_cohort_retention": [
        (APRIL, 0, 1, 1, 0, 100, 1.0),
        (APRIL, 1, 1, 0, 0, 0, 0.0),
        (APRIL, 2, 1, 1, 1, 160, 1.0),
        (JUNE, 0, 1, 1, 0, 360, 1.0),
    ],
    "price_history": [
        (1, "010", 1, 100, T1, T2, 1),
        (1, "010", 2, 80, T2, T4, 1),
        (1, "010", 3, 100, T4, None, 1),
        (1, "9", 1, 20, T2, None, 3),
        (2, "9", 1, 30, T3, None, 2),
        (2, "c", 1, 100, T3, None, 3),
    ],
    "price_elasticity": [("010", 3, 2, 0.0, 0.0), ("9", 2, 2, -1.0, math.log(60))],
    "sales_outside_hours": [(2, 1, T2, 160, 0), (6, 2, T5, 0, 5)],
    "days_of_cover": [
        (1, "010", 10, 0, 1, 280.0, T4),
        (1, "9", 0, 7, 0, None, T2),
        (2, "c", 11, 0, 3, 308 / 3, T3),
    ],
    "reorder_points": [
        (1, "010", 10, 1, 2.0, 1 / 28, 2 / 28 + 2 * math.sqrt(2 * 27) / 28),
        (1, "9", 0, 2, None, 0.0, None),
        (2, "c", 11, None, None, 3 / 28, None),
    ],
    "stock_ledger": [
        (1, "010", T1.date(), 1, 0, 3),
        (1, "010", T2.date(), 1, 0, 2),
        (1, "010", DELIVERED.date(), 0, 9, 11),
        (1, "010", T4.date(), 1, 0, 10),
        (1, "9", T2.date(), 3, 0, 0),
        (2, "c", T3.date(), 3, 0, 11),
    ],
    "stock_ageing": [
        (1, "010", 1, 2, 4, 28, 400),
        (1, "010", 2, 1, 5, 28, 500),
        (1, "010", 3, None, 1, None, 100),
        (2, "c", 1, None, 11, None, 0),
    ],
    "supplier_scorecard": [
        (1, 1, 0, 10, 9, 1, 0.8, 48.0),
        (2, 2, 1, 0, 0, 0, None, None),
    ],
    "gross_margin_by_brand": [
        (1, "Dairy", APRIL, 1, 100, 0, 40, 60, 0.6),
        (1, "Dairy", JUNE, 7, 300, 0, 80, 220, 220 / 300),
        (2, "Élan", JUNE, 3, 300, 300, 0, 0, None),
    ],
    "regional_sales_rollup": [
        (APRIL, "store", "north", "twin", 1, 1, 100, 1, 100.0),
        (APRIL, "city", "north", "twin", None, 1, 100, 1, 100.0),
        (APRIL, "state", "north", None, None, 1, 100, 1, 100.0),
        (APRIL, "chain", None, None, None, 1, 100, 1, 100.0),
        (JUNE, "store", "north", "twin", 1, 2, 260, 1, 130.0),
        (JUNE, "city", "north", "twin", None, 2, 260, 1, 130.0),
        (JUNE, "state", "north", None, None, 2, 260, 1, 130.0),
        (JUNE, "store", "south", "twin", 2, 2, 360, 1, 180.0),
        (JUNE, "city", "south", "twin", None, 2, 360, 1, 180.0),
        (JUNE, "state", "south", None, None, 2, 360, 1, 180.0),
        (JUNE, "chain", None, None, None, 4, 620, 2, 155.0),
    ],
    "daily_sales_upsert": [
        (1, T1.date(), 1, 0, 100, T1),
        (1, T2.date(), 1, 0, 160, T2),
        (1, T4.date(), 1, 1, 100, T4),
        (2, T3.date(), 1, 0, 360, T3),
        (2, T5.date(), 1, 1, 0, T5),
    ],
    "price_cart_lines": [
        (1, 1, 1, "010", 6, 100, "priced"),
        (1, 2, 1, "010", 6, 100, "priced"),
        (1, 3, 1, "c", None, None, "not_stocked"),
        (2, 1, 1, "010", None, 100, "bad_quantity"),
        (2, 2, 1, "010", 4, 100, "priced"),
        (2, 3, 1, "9", 1, 50, "priced"),
        (3, 1, None, "010", 1, None, "unknown_store"),
    ],
    "allocate_stock": [
        (1, 1, "admitted", 100, 4),
        (1, 2, "insufficient_stock", 100, 4),
        (1, 3, "not_stocked", None, None),
        (2, 1, "bad_quantity", 100, None),
        (2, 2, "admitted", 100, 0),
        (2, 3, "insufficient_stock", 50, 0),
        (3, 1, "unknown_store", None, None),
    ],
    "lost_sales": [(1, "010", 1, 1, 6.0, 600.0), (1, "9", 1, 2, 1.0, 50.0)],
    "resolve_customers": [("a", 1, "known", None), ("new", 4, "new_member", 1)],
    "post_sales": [(7, "010", 6, 100), (8, "010", 4, 100)],
    "deplete_stock": [(1, "010", 10, 0), (1, "9", 0, 0), (2, "c", 11, 11)],
    "restock": [(1, "010", 10, 10), (1, "9", 0, 7), (2, "c", 11, 11)],
}


def round_floats(records):
    return [
        tuple(
            round(value, 6) if isinstance(value, float) else value for value in record
        )
        for record in records
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_export(tmp_path_factory.mktemp("by_hand"), **EXAMPLE_TABLES)

    def run_job(name):
        return round_floats(
            all_jobs()[name](spark, folder, **JOB_PARAMETERS.get(name, {})).collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in EXPECTED_ORDERED | EXPECTED_UNORDERED
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_job_returns_expected_rows_in_order(results, name):
    assert results[name].result() == EXPECTED_ORDERED[name]


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_job_returns_expected_rows_in_any_order(results, name):
    assert ordered(results[name].result()) == ordered(
        round_floats(EXPECTED_UNORDERED[name])
    )
