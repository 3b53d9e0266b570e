"""Sequential reference implementation of the workflows, used to verify the set-based jobs."""

import re
from collections import Counter, defaultdict

MAX_BIGINT = 2**63 - 1


def text(value):
    return (value or "").strip()


def entries(request):
    for entry in request["entries"] or []:
        raw_quantity = text((entry or {}).get("quantity"))
        is_valid = (
            re.fullmatch(r"\+?[0-9]+", raw_quantity) and 0 < int(raw_quantity) < 2**63
        )
        yield text((entry or {}).get("barcode_number")), (
            int(raw_quantity) if is_valid else None
        )


class ReferenceSimulator:
    """Mutable in-memory state built from an export's records. Each applied request appends a row to `journal`."""

    def __init__(self, records):
        self.stores = {row[0] for row in records["store"]}
        self.offers = {row[0]: dict(row[3]) for row in records["supplier_catalog"]}
        self.stock = {row[:2]: row[2] for row in records["store_inventory"]}
        self.prices = {row[:2]: row[3] for row in records["store_inventory"]}
        self.customers = {row[1]: row[0] for row in records["customer_account"]}
        self.members = {
            row[0]: list(row[3:5]) for row in records["customer_account"] if row[2]
        }
        self.non_members = {row[0] for row in records["customer_account"] if row[5]}
        self.sales = list(records["sale"])
        self.sale_lines = list(records["sale_detail"])
        self.orders = {row[0]: row for row in records["purchase_order"]}
        self.receipts = list(records["supply_record"])
        self.journal = []

    def apply(
        self, requests, kinds=("sale", "order", "receipt", "member", "non_member")
    ):
        for request_id, request in sorted(
            {request["request_id"]: request for request in requests}.items()
        ):
            if request["kind"] in kinds:
                self.journal.append(
                    (
                        request_id,
                        request["kind"],
                        *getattr(self, f"_{request['kind']}")(request),
                    )
                )
        return self

    def reorder(self, now, threshold=10, target=40):
        """Create and return automatic purchase orders for low-stock products."""
        received_order_ids = {receipt[1] for receipt in self.receipts}
        on_order = {
            (order[1], line[0])
            for order_id, order in self.orders.items()
            if order_id not in received_order_ids
            for line in order[4]
        }
        order_lines = defaultdict(list)
        for (store, barcode), stock in self.stock.items():
            offers = [
                (prices[barcode], supplier)
                for supplier, prices in self.offers.items()
                if barcode in prices
            ]
            if stock <= threshold and (store, barcode) not in on_order and offers:
                order_lines[store, min(offers)[1]].append((barcode, target - stock))
        sorted_keys = sorted(
            order_lines,
            key=lambda key: (
                key[0],
                -max(units for _, units in order_lines[key]),
                key[1],
            ),
        )
        new_orders = [
            (order_id, *key, now, order_lines[key])
            for order_id, key in enumerate(sorted_keys, max(self.orders, default=0) + 1)
        ]
        self.orders.update((order[0], order) for order in new_orders)
        return new_orders

    def tables(self):
        return {
            "store_inventory": [
                (*key, stock, self.prices[key]) for key, stock in self.stock.items()
            ],
            "customer": [
                (customer, phone) for phone, customer in self.customers.items()
            ],
            "member": [
                (customer, *details) for customer, details in self.members.items()
            ],
            "non_member": [(customer,) for customer in self.non_members],
            "sale": self.sales,
            "sale_detail": self.sale_lines,
            "purchase_order": [order[:4] for order in self.orders.values()],
            "purchase_order_detail": [
                (order[0], *line) for order in self.orders.values() for line in order[4]
            ],
            "supply_record": [receipt[:4] for receipt in self.receipts],
            "supply_record_detail": [
                (receipt[0], *line) for receipt in self.receipts for line in receipt[4]
            ],
        }

    def _account(self, request):
        phone = text(request["phone"])
        is_new = phone not in self.customers
        return (
            self.customers.setdefault(
                phone, max(self.customers.values(), default=0) + 1
            ),
            is_new,
        )

    def _sale(self, request):
        store, basket = request["store_id"], Counter()
        if store not in self.stores:
            return "unknown_store", None, None
        for barcode, quantity in entries(request):
            if (
                quantity
                and quantity <= self.stock.get((store, barcode), 0) - basket[barcode]
            ):
                basket[barcode] += quantity
        if not basket:
            return "empty_cart", None, None
        if (
            sum(
                units * self.prices[store, barcode] for barcode, units in basket.items()
            )
            > MAX_BIGINT
        ):
            return "too_large", None, None
        for barcode, units in basket.items():
            self.stock[store, barcode] -= units
        customer, is_new = (
            self._account(request) if text(request["phone"]) else (None, False)
        )
        if is_new and text(request["enroll"]) in ("y", "Y"):
            self.members[customer] = [text(request["member_name"]), 0]
        elif is_new:
            self.non_members.add(customer)
        sale_id = max((sale[0] for sale in self.sales), default=0) + 1
        lines = [
            (sale_id, barcode, units, self.prices[store, barcode])
            for barcode, units in basket.items()
        ]
        total = sum(units * price for *_, units, price in lines)
        self.sales.append((sale_id, store, customer, request["requested_at"], total))
        self.sale_lines += lines
        if customer in self.members:
            self.members[customer][1] += total // 100
        return "sold", sale_id, customer

    def _order(self, request):
        store = request["store_id"]
        supplier = request["supplier_id"]
        lines = Counter()
        if store not in self.stores or supplier not in self.offers:
            return (
                "unknown_supplier" if store in self.stores else "unknown_store",
                None,
                None,
            )
        for barcode, quantity in entries(request):
            if quantity and barcode in self.offers[supplier]:
                lines[barcode] += quantity
        if not lines:
            return "empty_order", None, None
        if lines.total() > MAX_BIGINT:
            return "too_large", None, None
        order_id = max(self.orders, default=0) + 1
        self.orders[order_id] = (
            order_id,
            store,
            supplier,
            request["requested_at"],
            list(lines.items()),
        )
        return "created", order_id, None

    def _receipt(self, request):
        supplier = request["supplier_id"]
        order = self.orders.get(request["order_id"])
        if supplier not in self.offers:
            return "unknown_supplier", None, None
        if (
            not order
            or order[2] != supplier
            or any(receipt[1] == order[0] for receipt in self.receipts)
        ):
            return "not_receivable", None, None
        if not order[4]:
            return "no_lines", None, None
        received_units = dict(reversed(list(entries(request))))
        lines = [
            (barcode, received_units.get(barcode) or ordered_units)
            for barcode, ordered_units in order[4]
        ]
        stock_levels = [
            self.stock.get((order[1], barcode), 0) + units for barcode, units in lines
        ]
        if max(*stock_levels, sum(units for _, units in lines)) > MAX_BIGINT:
            return "too_large", None, None
        for barcode, units in lines:
            if (order[1], barcode) in self.stock:
                self.stock[order[1], barcode] += units
        receipt_id = max((receipt[0] for receipt in self.receipts), default=0) + 1
        self.receipts.append(
            (receipt_id, order[0], supplier, request["requested_at"], lines)
        )
        return "received", receipt_id, None

    def _member(self, request):
        customer, is_new = self._account(request)
        if customer in self.members:
            return "already_member", None, customer
        self.members[customer] = [text(request["member_name"]), 0]
        self.non_members.discard(customer)
        return "created" if is_new else "converted", None, customer

    def _non_member(self, request):
        customer, is_new = self._account(request)
        if customer in self.non_members or customer in self.members:
            return (
                (
                    "already_non_member"
                    if customer in self.non_members
                    else "already_member"
                ),
                None,
                customer,
            )
        self.non_members.add(customer)
        return "created" if is_new else "classified", None, customer
