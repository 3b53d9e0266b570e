"""Date and time expressions for store-local wall-clock timestamps (`TIMESTAMP_NTZ`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert these timestamps through the
session time zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal_sql(value: datetime) -> str:
    """Return a `TIMESTAMP_NTZ` SQL literal, truncated to whole seconds."""
    return f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'"


def timestamp_literal(value: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal column."""
    return F.expr(timestamp_literal_sql(value))


def parse_time_sql(sql_expr: str) -> str:
    """Return SQL that parses `sql_expr` as `YYYY-MM-DD HH:MM:SS`, yielding null for invalid input."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return f"CASE WHEN {sql_expr} RLIKE r'{pattern}' THEN try_cast({sql_expr} AS timestamp_ntz) END"


def hour_start(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = f"CAST(to_date({column}) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def week_start(column: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.expr(f"date_sub(to_date({column}), weekday(to_date({column})))")


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(to_date({column}), 'month')")


def second_of_day(column: str) -> Column:
    """Return the number of seconds since midnight."""
    return F.expr(f"hour({column}) * 3600L + minute({column}) * 60 + second({column})")


def opening_second(column: str) -> Column:
    """Parse a store's opening or closing time (`HH:MM`, up to `24:00`) as seconds since midnight, or null if invalid."""
    pattern = r"\A(([01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z"
    seconds = f"try_cast(left({column}, 2) AS int) * 3600L + try_cast(right({column}, 2) AS int) * 60"
    return F.expr(f"CASE WHEN {column} RLIKE r'{pattern}' THEN {seconds} END")


def lead_hours(start: str, end: str) -> Column:
    """Return the fractional hours from `start` to `end`, or null if `end` is null or precedes `start`."""
    return F.expr(
        f"CASE WHEN {end} >= {start} THEN CAST({end} - {start} AS bigint) / 3600D END"
    )
