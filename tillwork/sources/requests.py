"""Parsing of the request log: raw staff input from checkouts and service desks, not yet applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.text import stripped, valid_quantity

SALE = "sale"
ORDER = "order"
RECEIPT = "receipt"
MEMBER = "member"
NON_MEMBER = "non_member"

# Values of `enroll` that sign a new customer up as a member.
YES_VALUES = ("y", "Y")


def extract_requests(request_log: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds, deduplicated by request_id, with phone and member_name trimmed.

    `enroll` is converted to the boolean `enrols`. Entries are left unparsed; see `explode_entries`.
    """
    return (
        request_log.where(F.col("kind").isin(*kinds))
        .dropDuplicates(["request_id"])
        .withColumns(
            {
                "phone": stripped("phone"),
                "member_name": stripped("member_name"),
                "enrols": stripped("enroll").isin(*YES_VALUES),
            }
        )
        .drop("enroll")
    )


def explode_entries(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per entry with request_id, `passthrough_columns`, a 1-based line_no, the trimmed
    barcode_number, and quantity, which is null if invalid."""
    return requests.selectExpr("*", "posexplode(entries) AS (position, entry)").select(
        "request_id",
        *passthrough_columns,
        F.expr("position + 1L AS line_no"),
        stripped("entry.barcode_number").alias("barcode_number"),
        valid_quantity("entry.quantity").alias("quantity"),
    )
