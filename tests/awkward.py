"""Generate a small synthetic export that is dense with edge cases.

The data satisfies the model's constraints but includes frequent ties, ids beyond double precision,
timestamps in a DST gap, category cycles, duplicate and malformed requests, and corrupted payloads.
"""

import json
import random
from datetime import datetime, timedelta

from tillwork.model import MODEL, NUMBER, TIME

LARGE_ID_BASE = 2**60
LAST_ORDER_ID = LARGE_ID_BASE + 39

NAMES = [
    "우유",
    "우유",
    "바나나 우유",
    "하늬콜라",
    "도란콜라 LITE",
    "도란 하늬콜라",
    "Max lite",
    "M\nx",
    "m_x",
    "50% \\ 'off'",
    "bread",
    "bread",
    "Bread",
    "bread ",
    "콜라 티슈",
    "물티슈",
    "생수",
    "\N{GRINNING FACE}",
    "ｚ",
    "",
]
BRANDS = ["ZelvoQ", "Élvuna", "élvuNA", "100% Juice", "q\\o", "서리"]
BARCODES = [
    "12345678",
    "012345678",
    "0000012345678",
    "87654321",
    *(f"77{i:010d}" for i in range(14)),
    "9" * 14,
    "1",
]
OPENING_HOURS = [
    ("07:30", "22:30"),
    ("06:00", "02:00"),
    ("00:00", "23:59"),
    ("05:30", "24:00"),
    ("09:00", "09:00"),
    ("9:00", "late"),
    ("00:00", "24:00"),
    ("00:00", "24:00"),
]
PHONES = [
    "099-77",
    "099 77",
    "(099)77",
    "",
    "-",
    "011-2",
    "1234",
    "12-34",
    *(f"098-{i}" for i in range(12)),
]
RAW_PHONE_INPUTS = [
    *PHONES,
    *(f"097-{i}" for i in range(25)),
    " 099-77\t",
    "\N{IDEOGRAPHIC SPACE}097-1",
    " ",
    None,
]
QUANTITIES = [
    *"1111222346",
    "+2",
    "007",
    " 3\n",
    "\N{NO-BREAK SPACE}1",
    "0",
    "-1",
    "3.0",
    "1e2",
    "1_0",
    "３",
    "",
    None,
    str(2**40),
    str(2**63 - 1),
    str(2**63),
]
TIMESTAMP_STRINGS = [
    *["2025-03-09 02:30:00", "2025-01-02 03:04:05"] * 9,
    "2025-02-30 10:00:00",
    "2025-1-2",
    "",
]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2),
    datetime(2025, 3, 8, 23, 59),
    datetime(2025, 4, 1),
    datetime(2025, 3, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 6, 2, 22, 30),
    datetime(2025, 6, 3, 7, 30),
]


def generate_edge_case_tables(seed=1):
    """Return the records for every export table, keyed by table name."""
    rng = random.Random(seed)

    def random_timestamp():
        uniform_ts = datetime(2025, 2, 20) + timedelta(
            seconds=rng.randrange(131 * 86400)
        )
        return rng.choice([rng.choice(TIMESTAMPS), uniform_ts])

    def sample_barcodes(max_count):
        return rng.sample(BARCODES[:-2], rng.randint(0, max_count))

    def random_customer_id(i):
        return rng.choice([None, -3, i % 17 - 3])

    def random_order_lines():
        return [(barcode, rng.randint(1, 9)) for barcode in sample_barcodes(3)]

    sales = [
        (
            LARGE_ID_BASE + 3 * i,
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            random_customer_id(i),
            random_timestamp(),
            50 * (i % 7),
        )
        for i in range(220)
    ]
    sales.append((-1, 1, 15, datetime(2025, 3, 31, 23, 59, 59), 199))
    orders = [
        (
            LARGE_ID_BASE + i,
            rng.randint(1, 3),
            rng.choice([1, 1, 2]),
            random_timestamp(),
            random_order_lines(),
        )
        for i in range(40)
    ]
    receipts = [
        (
            i * 5,
            order[0],
            rng.randint(1, 3),
            order[3] + timedelta(hours=rng.choice([-1, 0, 30, 168, 169])),
            [
                (barcode, rng.randint(1, 9))
                for barcode, _ in order[4][: rng.randint(0, 3)]
            ],
        )
        for i, order in enumerate(rng.choices(orders[:20], k=25))
    ]
    parent_ids = [None, *range(0, 20), 23, 21, 22, 21, 25, None]
    return {
        "store": [
            (i, f"state {i % 2}", f"city {i % 3}", "road", "1", *hours)
            for i, hours in enumerate(OPENING_HOURS, 1)
        ],
        "product": [
            (barcode, name, rng.choice([None, "", "1L"]), None, i % 6, BRANDS[i % 6])
            for i, (barcode, name) in enumerate(zip(BARCODES, NAMES))
        ],
        "product_type": [
            (i, f"type {i % 9}", parent_id, sample_barcodes(2))
            for i, parent_id in enumerate(parent_ids)
        ],
        "supplier_catalog": [
            (
                i,
                f"supplier {i % 3}",
                None,
                [(barcode, rng.choice([0, 70, 70])) for barcode in BARCODES[i:16:i]],
            )
            for i in (1, 2, 3, 4, 20)
        ],
        "store_inventory": [
            (
                store_id,
                barcode,
                rng.choice([0, 3, 10, 11, 25]),
                rng.choice([0, 99, 150]),
            )
            for store_id in (1, 2, 3, 7)
            for barcode in BARCODES[store_id // 2 : -2 : 1 + store_id // 3]
        ],
        "customer_account": [
            (
                i - 3,
                phone,
                i % 2 == 0,
                *((f"name {i}", 500 * i) if i % 2 == 0 else (None, None)),
                i % 3 == 1,
            )
            for i, phone in enumerate(PHONES)
        ],
        "sale": sales,
        "sale_detail": [
            (sale[0], barcode, rng.randint(1, 3), rng.choice([0, 100, 100, 100, 150]))
            for sale in sales[3:]
            for barcode in dict.fromkeys(
                [BARCODES[0], *sample_barcodes(rng.choice([1, 2, 3, 12]))]
            )
        ],
        "purchase_order": orders,
        "supply_record": receipts,
        "request_log": _generate_requests(rng),
        "import_row": _generate_raw_rows(rng),
    }


def _generate_requests(rng):
    def random_entry():
        barcode = rng.choice(
            [*BARCODES[:1] * 12, *BARCODES, f" {BARCODES[1]}\r\n", None]
        )
        return rng.choice(
            [
                None,
                *[{"barcode_number": barcode, "quantity": rng.choice(QUANTITIES)}] * 30,
            ]
        )

    requests = []
    for i in range(450):
        kind = rng.choice(
            [
                "sale",
                "sale",
                "sale",
                "order",
                "receipt",
                "receipt",
                "member",
                "non_member",
                "SALE",
            ]
        )
        requests.append(
            {
                "request_id": (i - 5) * 2**40,
                "kind": kind,
                "requested_at": rng.choice(TIMESTAMPS),
                "store_id": rng.choice([1, 1, 1, 1, 2, 3, 8, 99, None]),
                "supplier_id": rng.choice([1, 1, 1, 2, 2, 99, None]),
                "order_id": rng.choice(
                    [None, LAST_ORDER_ID, *[LAST_ORDER_ID + rng.randint(-30, 20)] * 6]
                ),
                "phone": rng.choice(
                    [
                        PHONES[0],
                        rng.choice(RAW_PHONE_INPUTS),
                        rng.choice(RAW_PHONE_INPUTS),
                    ]
                ),
                "enroll": rng.choice(["y", " Y ", "yes", "n", None]),
                "member_name": rng.choice([f" typed {i} ", None]),
                "entries": rng.choice(
                    [None, *[[random_entry() for _ in range(rng.randint(0, 6))]] * 9]
                ),
            }
        )
        if i % 9 == 0:
            requests.append(rng.choice(requests))
    return requests


def _generate_raw_rows(rng):
    def random_value(field):
        if field.type == TIME:
            return rng.choice(TIMESTAMP_STRINGS)
        if field.type != NUMBER:
            return rng.choice(
                PHONES + ["new"]
                if field.name == "phone_number"
                else ["a", "A", "é|", "01", "1", ""]
            )
        valid_int = (
            rng.randint(0, 7) if field.key or field.parent else rng.randint(-1, 9)
        )
        return (
            rng.choice([2.5, "3", 2**63, 3.0, True])
            if rng.random() < 0.02
            else valid_int
        )

    def random_payload(table):
        fields = {
            field.name: None if rng.random() < 0.04 else random_value(field)
            for field in table.fields
        }
        present_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.05
        }
        payload = json.dumps(
            {"quantity_note": [1, {}], **present_fields},
            ensure_ascii=rng.random() < 0.5,
        )
        return (
            rng.choice([payload[:-1], f"{payload} x", f"[{payload}]", "null", "", None])
            if rng.random() < 0.04
            else payload
        )

    tables = rng.choices(
        [*MODEL.values(), MODEL["customer"], MODEL["member"], MODEL["sale"]], k=500
    )
    return [
        (
            LARGE_ID_BASE - i,
            rng.choice([table.name.upper(), None]) if i % 50 == 0 else table.name,
            random_payload(table),
        )
        for i, table in enumerate(tables)
    ]
