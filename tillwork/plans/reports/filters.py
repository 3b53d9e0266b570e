"""Optional filters shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.text import matches


def only(df: DataFrame, column: str, value: int | None) -> DataFrame:
    """Filter to rows where `column` equals `value`, or return `df` unchanged if `value` is None."""
    return df if value is None else df.where(F.col(column) == value)


def search(df: DataFrame, column: str, search_terms: Sequence[str]) -> DataFrame:
    """Return one row per matching (search_text, input row) pair, using a single scan of `df`."""
    unique_terms = dict.fromkeys(
        [search_terms] if isinstance(search_terms, str) else search_terms
    )
    matched_terms = F.array(
        *(F.when(matches(column, term), term) for term in unique_terms)
    ).cast("array<string>")
    return df.select(F.explode(matched_terms).alias("search_text"), "*").where(
        "search_text IS NOT NULL"
    )
