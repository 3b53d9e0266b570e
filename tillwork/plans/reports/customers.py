"""Reports on customer accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwork.functions.retail import customer_type
from tillwork.plans.reports.filters import search
from tillwork.sources.dataset import Source, open_tables

# Default search terms for `customers_by_phone`.
PHONE_SEARCHES = ("77", "1_-2", "12%34", "")


def member_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return all loyalty members with their point balances."""
    members = open_tables(spark, source).accounts.where("is_member")
    return members.select(
        "customer_id", "phone_number", "member_name", "point"
    ).orderBy("customer_id")


def non_member_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers explicitly registered as non-members, which is not the same as `NOT is_member`."""
    non_members = open_tables(spark, source).accounts.where("is_non_member")
    return non_members.select("customer_id", "phone_number").orderBy("customer_id")


def customers_by_phone(
    spark: SparkSession, source: Source, *, texts: Sequence[str] = PHONE_SEARCHES
) -> DataFrame:
    """Return the customers whose phone number matches each search term, with their customer type."""
    return (
        search(open_tables(spark, source).accounts, "phone_number", texts)
        .select(
            "search_text",
            "customer_id",
            "phone_number",
            customer_type().alias("customer_type"),
        )
        .orderBy("search_text", "customer_id")
    )
