"""Deduplicate and upsert customer accounts, preserving all sales and points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.accounts import credit_points
from tillwork.operators.sequencing import assign_ids
from tillwork.operators.skew import lookup_join
from tillwork.runtime import materialise
from tillwork.tables import Change, Tables

IMPORTED_CUSTOMER_IDS = "imported_customer_ids"

# Accounts match on the digits of their phone number; an account with no digits is never merged.
_CUSTOMER_MATCH_KEY = ["digits", "lone_id"]


def merge_accounts_by_phone_digits(tables: Tables) -> tuple[DataFrame, Change]:
    """Return the merged accounts with their account_count, and the change that stores them.

    The account with the smallest ID survives. It inherits all sales and points, and the name of
    the member with the smallest ID.
    """
    accounts = tables.accounts.selectExpr(
        "*",
        "regexp_replace(phone_number, '[^0-9]', '') AS digits",
        "IF(digits = '', customer_id, 0) AS lone_id",
    )
    merged_accounts = materialise(
        accounts.groupBy(_CUSTOMER_MATCH_KEY).agg(
            F.expr("min(customer_id) AS customer_id"),
            F.expr("min_by(phone_number, customer_id) AS phone_number"),
            F.expr("count(*) AS account_count"),
            F.expr("bool_or(is_member) AS is_member"),
            F.expr("bool_or(is_non_member) AS is_non_member"),
            F.expr(
                "min_by(member_name, IF(is_member, customer_id, NULL)) AS member_name"
            ),
            F.expr("sum(IF(is_member, coalesce(point, 0), NULL)) AS point"),
        )
    )
    survivors = merged_accounts.where("account_count > 1").selectExpr(
        *_CUSTOMER_MATCH_KEY, "customer_id AS survivor_id"
    )
    id_mapping = materialise(
        lookup_join(
            accounts.select(*_CUSTOMER_MATCH_KEY, "customer_id"),
            survivors,
            _CUSTOMER_MATCH_KEY,
            "inner",
        )
        .where("customer_id <> survivor_id")
        .drop(*_CUSTOMER_MATCH_KEY)
    )
    sales = lookup_join(tables.sale, id_mapping, "customer_id")
    return merged_accounts, Change(
        replace={
            "customer": merged_accounts,
            "member": merged_accounts.where("is_member"),
            "non_member": merged_accounts.where(
                "is_non_member AND NOT (is_member AND account_count > 1)"
            ),
            "sale": sales.withColumn(
                "customer_id", F.coalesce("survivor_id", "customer_id")
            ),
        }
    )


def upsert_customers(tables: Tables, incoming: DataFrame) -> Change:
    """Upsert another chain's customers by phone number. Existing members keep their name.

    `incoming` has one row per phone_number, with its imported_id, a row_id that orders the new
    IDs, and member_name and point if it is a member. `IMPORTED_CUSTOMER_IDS` maps the imported
    IDs to the final ones. Customers already in that table are skipped, so reruns are idempotent.
    """
    if IMPORTED_CUSTOMER_IDS in tables:
        incoming = incoming.join(
            tables[IMPORTED_CUSTOMER_IDS], ["imported_id", "phone_number"], "left_anti"
        )
    matched = incoming.join(tables.customer, "phone_number", "left").selectExpr(
        "*", "customer_id IS NULL AS is_new"
    )
    id_assignment = assign_ids(
        matched, "new_id", ["row_id"], tables.last_id("customer"), "is_new"
    )
    imported_customers = id_assignment.rows.withColumn(
        "customer_id", F.coalesce("customer_id", "new_id")
    )
    imported_members = imported_customers.where("point IS NOT NULL").withColumnRenamed(
        "point", "points_earned"
    )
    new_members = imported_members.join(tables.member, "customer_id", "left_anti")
    all_members = tables.member.fillna(0, "point").unionByName(
        new_members.selectExpr("customer_id", "member_name", "0L AS point")
    )
    return Change(
        append={
            "customer": imported_customers.where("is_new"),
            IMPORTED_CUSTOMER_IDS: imported_customers.select(
                "imported_id", "phone_number", "customer_id", "is_new"
            ),
        },
        replace={
            "member": credit_points(all_members, imported_members),
            "non_member": tables.non_member.join(
                imported_members, "customer_id", "left_anti"
            ),
        },
    )
