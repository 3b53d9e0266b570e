"""Test text input parsing, search matching and wall-clock time arithmetic."""

from datetime import date, datetime

import pytest

from tests.support import collect_in_order
from tillwork.functions import clock
from tillwork.functions.text import WHITE_SPACE, matches, stripped, valid_quantity
from tillwork.runtime import create_local_df


def applied(spark, column_fn, values):
    return dict(
        collect_in_order(
            create_local_df(spark, [(value,) for value in values], "x string").select(
                "x", column_fn("x")
            )
        )
    )


def test_stripped_removes_only_leading_and_trailing_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    expected = {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        None: "",
        WHITE_SPACE: "",
        zero_width: zero_width,
        "가": "가",
    }
    assert applied(spark, stripped, expected) == expected


def test_valid_quantity_accepts_only_positive_ascii_integers(spark):
    valid = {
        "+2": 2,
        "007": 7,
        "0" * 40 + "10": 10,
        f"{WHITE_SPACE}1{WHITE_SPACE}": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "0",
        "+00",
        "-1",
        "++1",
        "+ 1",
        "3.0",
        "1e2",
        "1_0",
        "2 3",
        "３",
        "1\nx",
        "",
        None,
        str(2**63),
    ]
    assert applied(spark, valid_quantity, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (" cq ", {"CQ"}),
        ("C_", {"CQ", "École"}),
        ("école", set()),
        ("ÉCOLE", {"École"}),
        ("\\", {"a\\b"}),
        ("a\\%", {"a\\b"}),
        ("a_b", {"a\\b", "a\nb", "a\N{GRINNING FACE}b"}),
        ("", {"CQ", "École", "a\\b", "a\nb", "a\N{GRINNING FACE}b", ""}),
    ],
)
def test_matches_uses_wildcards_without_escapes_and_ignores_ascii_case_only(
    spark, text, found
):
    names = ["CQ", "École", "a\\b", "a\nb", "a\N{GRINNING FACE}b", ""]
    assert {
        name
        for name, is_match in applied(
            spark, lambda column: matches(column, text), names
        ).items()
        if is_match
    } == found


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps_df = create_local_df(
        spark,
        [(datetime(2025, 3, 8, 2), datetime(2025, 3, 9, 2, 30))],
        "before timestamp_ntz, gap timestamp_ntz",
    )
    result_df = timestamps_df.select(
        clock.hour_start("gap"),
        clock.week_start("gap"),
        clock.second_of_day("gap"),
        clock.lead_hours("before", "gap"),
        clock.lead_hours("gap", "before"),
    )
    assert collect_in_order(result_df) == [
        (datetime(2025, 3, 9, 2), date(2025, 3, 3), 9000, 24.5, None)
    ]


def test_opening_second_parses_only_valid_times(spark):
    expected = {"00:00": 0, "24:00": 86400, "23:59": 86340} | dict.fromkeys(
        ["24:01", "9:00", "10:60", "10:00\n", ""]
    )
    assert applied(spark, clock.opening_second, expected) == expected
