"""Look up, create and enrol customers by phone number.

Carts, sign-ups and non-member registrations all carry a phone number. An account has few state
transitions: it is created once, registered as a non-member at most once, and enrolled as a member
at most once. A whole batch can therefore be resolved from the first request of each kind per phone
number, no matter how many requests share that number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.retail import points_for_sale
from tillwork.operators.sequencing import assign_ids
from tillwork.operators.skew import lookup_join
from tillwork.sources.requests import MEMBER, NON_MEMBER, SALE
from tillwork.tables import TOMBSTONE_COLUMN, Change, Tables

REGISTRATION_OUTCOMES = "registration_outcomes"

VISIT_COLUMNS = ["request_id", "kind", "phone", "enrols", "member_name"]

_JOINED_BY_SQL = """
    CASE WHEN is_member THEN NULL
         WHEN customer_id IS NULL AND first_enrolment = first_request THEN first_request
         ELSE first_signup END
"""

_LISTED_BY_SQL = """
    CASE WHEN customer_id IS NULL THEN nullif(first_request, joined_by)
         WHEN is_member OR is_non_member OR joined_by < first_listing THEN NULL
         ELSE first_listing END
"""

_REGISTRATION_OUTCOME_SQL = f"""
    CASE WHEN request_id = created_by THEN 'created'
         WHEN request_id = joined_by THEN 'converted'
         WHEN request_id = listed_by THEN 'classified'
         WHEN kind = '{MEMBER}' OR joined_by < request_id THEN 'already_member'
         WHEN was_non_member OR listed_by < request_id THEN 'already_non_member'
         ELSE 'already_member' END
"""


def resolve_accounts(tables: Tables, visits: DataFrame) -> DataFrame:
    """Resolve the account state for each phone number after applying `visits` in request order.

    `visits` must have `VISIT_COLUMNS`. The result has one row per phone number:

    customer_id: the account ID; new numbers get sequential IDs after the largest one, in first-seen order.
    was_member, was_non_member: the membership flags before the batch.
    created_by, listed_by, joined_by: the request that created the account, registered it as a non-member,
        and enrolled it as a member; null if none did. A cart can only enrol a new phone number.
    member_name, point: the name and points balance of the existing or newly enrolled member.
    """
    first_requests = visits.groupBy("phone").agg(
        F.expr("min(request_id) AS first_request"),
        F.expr(
            f"min(IF(kind = '{SALE}' AND enrols, request_id, NULL)) AS first_enrolment"
        ),
        F.expr(f"min(IF(kind = '{MEMBER}', request_id, NULL)) AS first_signup"),
        F.expr(f"min(IF(kind = '{NON_MEMBER}', request_id, NULL)) AS first_listing"),
        F.expr("min_by(member_name, request_id) AS first_name"),
        F.expr(
            f"min_by(member_name, IF(kind = '{MEMBER}', request_id, NULL)) AS signup_name"
        ),
    )
    existing_accounts = tables.accounts_for(visits.selectExpr("phone AS phone_number"))
    accounts = (
        first_requests.join(
            existing_accounts.withColumnRenamed("phone_number", "phone"),
            "phone",
            "left",
        )
        .selectExpr("*", f"{_JOINED_BY_SQL} AS joined_by")
        .selectExpr(
            "phone",
            "customer_id",
            "is_member IS TRUE AS was_member",
            "is_non_member IS TRUE AS was_non_member",
            "IF(customer_id IS NULL, first_request, NULL) AS created_by",
            f"{_LISTED_BY_SQL} AS listed_by",
            "joined_by",
            "CASE WHEN is_member THEN member_name WHEN joined_by = first_request THEN first_name "
            "ELSE signup_name END AS member_name",
            "CASE WHEN is_member THEN point WHEN joined_by IS NOT NULL THEN 0 END AS point",
        )
    )
    with_ids = assign_ids(
        accounts,
        "new_id",
        ["created_by", "phone"],
        tables.last_id("customer"),
        "customer_id IS NULL",
    )
    return with_ids.rows.withColumn(
        "customer_id", F.coalesce("customer_id", "new_id")
    ).drop("new_id")


def update_accounts(
    resolved_accounts: DataFrame, earned: DataFrame | None = None
) -> Change:
    """Build the change that upserts resolved accounts into the customer tables and credits any `earned` points."""
    new_customers = resolved_accounts.where("created_by IS NOT NULL").selectExpr(
        "customer_id", "phone AS phone_number"
    )
    non_member_changes = resolved_accounts.where(
        "IF(joined_by IS NULL, listed_by IS NOT NULL, was_non_member)"
    )
    if earned is None:
        members = resolved_accounts.where("joined_by IS NOT NULL")
    else:
        members = credit_points(
            resolved_accounts.where("was_member OR joined_by IS NOT NULL"), earned
        )
    non_members = non_member_changes.selectExpr(
        "customer_id", f"joined_by IS NOT NULL AS {TOMBSTONE_COLUMN}"
    )
    return Change(
        append={"customer": new_customers},
        patch={"member": members, "non_member": non_members},
    )


def credit_points(members: DataFrame, earned: DataFrame) -> DataFrame:
    """Return `members` with every (customer_id, points_earned) row of `earned` added to their balances."""
    totals = earned.groupBy("customer_id").agg(
        F.sum("points_earned").alias("points_earned")
    )
    return members.join(totals, "customer_id", "left").selectExpr(
        "customer_id",
        "member_name",
        "coalesce(coalesce(point, 0) + points_earned, point) AS point",
    )


def points_statement(members: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each member's points balance before and after crediting `sales`."""
    earned = sales.groupBy("customer_id").agg(
        F.count("*").alias("sale_count"),
        F.sum(points_for_sale()).alias("points_earned"),
    )
    return (
        members.withColumnRenamed("point", "point_before")
        .join(earned, "customer_id", "left")
        .fillna(0, ["point_before", "sale_count", "points_earned"])
        .selectExpr("*", "point_before + points_earned AS point_after")
    )


def registration_outcomes(
    requests: DataFrame, resolved_accounts: DataFrame
) -> DataFrame:
    """Return each registration's outcome and the account state immediately after that request."""
    is_member = "was_member OR joined_by <= request_id"
    return lookup_join(
        requests.select("request_id", "kind", "phone"), resolved_accounts, "phone"
    ).selectExpr(
        "request_id",
        "kind",
        f"{_REGISTRATION_OUTCOME_SQL} AS outcome",
        "customer_id",
        f"IF({is_member}, member_name, NULL) AS member_name",
        f"IF({is_member}, point, NULL) AS point",
    )


def register(tables: Tables, requests: DataFrame) -> Change:
    """Apply member sign-ups and non-member registrations as if processed sequentially in request order."""
    resolved_accounts = resolve_accounts(tables, requests)
    outcomes = registration_outcomes(requests, resolved_accounts)
    return update_accounts(resolved_accounts) | Change(
        append={REGISTRATION_OUTCOMES: outcomes}
    )
