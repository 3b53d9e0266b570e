"""Helpers for cleaning manually entered text and matching search terms."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ASCII_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def stripped(column: Column | str) -> Column:
    """Trim leading and trailing whitespace, and replace null with an empty string."""
    return F.coalesce(F.btrim(column, F.lit(WHITE_SPACE)), F.lit(""))


def valid_quantity(column: Column | str) -> Column:
    """Parse a quantity string as a positive 64-bit integer, or return null if it is invalid.

    Only ASCII digits with an optional plus sign are accepted: `+2` and `007` are valid, `3.0` and `1e2` are not.
    """
    digits = F.regexp_extract(
        column, rf"\A[{WHITE_SPACE}]*+\+?0*+([0-9]+)[{WHITE_SPACE}]*\z", 1
    )
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def ascii_lower(column: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def matches(column: Column | str, search_term: str) -> Column:
    """Return whether `search_term` occurs anywhere in the column, using SQL `LIKE` wildcards.

    `%` matches any sequence of characters and `_` matches exactly one, while a backslash is treated
    as a literal. Matching is case-insensitive for A-Z only, and no Unicode normalisation is applied.
    """
    pattern = (
        search_term.strip(WHITE_SPACE).translate(_ASCII_TO_LOWER).replace("\\", "\\\\")
    )
    if any(character in ascii_lowercase for character in pattern):
        column = ascii_lower(column)
    return F.like(column, F.lit(f"%{pattern}%"))


def strip_or_default(text: str, default: str) -> str:
    """Return the stripped text, or `default` if it is blank."""
    return text.strip(WHITE_SPACE) or default
