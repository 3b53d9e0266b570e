"""Reports on products and suppliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.text import WHITE_SPACE
from tillwork.operators.ordering import (
    SupplierRule,
    get_cheapest_offers,
    match_suppliers_by_rule,
)
from tillwork.operators.sequencing import row_number_within
from tillwork.plans.reports.filters import only, search
from tillwork.sources.dataset import Source, open_tables
from tillwork.sources.export import read_export
from tillwork.sources.requests import explode_entries

_PRODUCT_COLUMNS = [
    "barcode_number",
    "product_name",
    "specification",
    "packaging",
    "brand_name",
]

# Default search terms for `products_by_brand`.
BRAND_SEARCHES = ("zelvoq", "élvuna", "Z_L", "0%u", "q\\O", "서리", "")

# Cola, cider and bottled water come from the drinks supplier, and tissues from the household
# supplier. Everything else defaults to the food supplier. Supplier 3 carries all products.
SUPPLIER_RULES = ((("콜라", "사이다", "생수"), (2, 3)), (("티슈",), (4, 3)))
DEFAULT_SUPPLIERS = (1, 3)


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return all products with their brand, ordered by product name."""
    catalog = open_tables(spark, source).catalog
    return catalog.select(_PRODUCT_COLUMNS).orderBy("product_name", "barcode_number")


def product_by_barcode(
    spark: SparkSession, source: str, *, barcode: str | None = None
) -> DataFrame:
    """Look up a product by `barcode`, or all products referenced in the request log if it is None."""
    products = open_tables(spark, source).catalog.select(_PRODUCT_COLUMNS)
    if barcode is not None:
        return products.where(F.col("barcode_number") == barcode.strip(WHITE_SPACE))
    requested_barcodes = (
        explode_entries(read_export(spark, source, "request_log"))
        .select("barcode_number")
        .distinct()
    )
    return products.join(requested_barcodes, "barcode_number", "left_semi")


def products_by_brand(
    spark: SparkSession, source: Source, *, texts: Sequence[str] = BRAND_SEARCHES
) -> DataFrame:
    """Return the products whose brand name matches each search term, ordered by term and product name."""
    products = open_tables(spark, source).catalog.select(_PRODUCT_COLUMNS)
    return search(products, "brand_name", texts).orderBy(
        "search_text", "product_name", "barcode_number"
    )


def supplier_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all suppliers, ordered by supplier_id."""
    return open_tables(spark, source).supplier.orderBy("supplier_id")


def products_by_supplier(
    spark: SparkSession, source: Source, *, supplier_id: int | None = None
) -> DataFrame:
    """Return supplier price lists, numbered by product name and optionally filtered by `supplier_id`."""
    tables = open_tables(spark, source)
    return (
        only(tables.offers, "supplier_id", supplier_id)
        .join(tables.product_names, "barcode_number")
        .select(
            "supplier_id",
            row_number_within(
                ["supplier_id"], ["product_name", "barcode_number"]
            ).alias("line_no"),
            "supplier_name",
            "barcode_number",
            "product_name",
            "supply_price",
        )
    )


def cheapest_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cheapest supplier and the number of offers for each product that has an offer."""
    tables = open_tables(spark, source)
    return (
        get_cheapest_offers(tables)
        .join(tables.supplier, "supplier_id")
        .select(
            "barcode_number",
            "supplier_id",
            "supplier_name",
            "supply_price",
            "offer_count",
        )
    )


def assign_suppliers(
    spark: SparkSession,
    source: Source,
    *,
    rules: Sequence[SupplierRule] = SUPPLIER_RULES,
    default: Sequence[int] = DEFAULT_SUPPLIERS,
) -> DataFrame:
    """Propose suppliers for each product, using the first keyword rule that matches its name."""
    return match_suppliers_by_rule(open_tables(spark, source).product, rules, default)
