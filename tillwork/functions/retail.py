"""Business rules for line amounts, loyalty points and customer types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Members earn one point for every whole 100 won of a sale.
WON_PER_POINT = 100


def line_amount() -> Column:
    """Return the line amount (quantity times the unit price paid), in whole won."""
    return F.expr("quantity * unit_price")


def points_for_sale() -> Column:
    """Return the loyalty points a member earns on a sale's `total_amount`, rounded down per sale."""
    return F.expr(
        f"(total_amount - pmod(total_amount, {WON_PER_POINT})) div {WON_PER_POINT}"
    )


def customer_type() -> Column:
    """Classify an account by its membership flags as `Member`, `NonMember` or `Unknown`, in that order of precedence."""
    return F.expr(
        "CASE WHEN is_member THEN 'Member' WHEN is_non_member THEN 'NonMember' ELSE 'Unknown' END"
    )
