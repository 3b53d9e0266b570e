"""Tests that the separate code path for wide baskets produces the same exact counts as the ordinary one."""

import random

import pytest

from tests.support import (
    assert_matches_reference_sql,
    collect_in_order,
    rows,
    make_tables,
    write_export,
)
from tillwork.operators import baskets
from tillwork.plans.baskets.associations import (
    approx_heavy_pairs,
    basket_pair_rules,
    frequent_baskets,
)
from tillwork.plans.baskets.companions import (
    bought_together,
    bought_together_all,
    co_purchase_pairs,
)
from tillwork.plans.baskets.network import product_centrality, product_families
from tillwork.runtime import create_local_df


@pytest.fixture(scope="module")
def mixed_baskets(tmp_path_factory):
    """Write an export with many small baskets and a few wide ones that mix frequent and rare products."""
    rng = random.Random(5)
    barcodes = [f"{i:02d}" for i in range(90)]
    itemsets = [
        set(rng.choices(barcodes[:25], k=rng.randint(1, 4))) for _ in range(400)
    ]
    itemsets += [
        {*rng.sample(barcodes[20:28], 5), *rng.sample(barcodes, rng.randint(2, 20))}
        for _ in range(9)
    ]
    return write_export(
        tmp_path_factory.mktemp("baskets"),
        product=[
            (code, f"name {i % 80}", None, None, 1, "brand")
            for i, code in enumerate(barcodes)
        ],
        sale_detail=[
            (sale_id, code, rng.randint(1, 3), 1)
            for sale_id, items in enumerate(itemsets)
            for code in sorted(items)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        basket_pair_rules,
        approx_heavy_pairs,
        frequent_baskets,
        bought_together_all,
        product_families,
        product_centrality,
    ],
)
def test_wide_basket_results_match_reference_sql(
    spark, mixed_baskets, monkeypatch, job
):
    monkeypatch.setattr(baskets, "WIDE_BASKET", 4)
    assert_matches_reference_sql(
        job, mixed_baskets, job(spark, mixed_baskets).toArrow()
    )


def test_single_wide_basket_is_not_self_joined(spark):
    lines = [(0, item) for item in range(20_000)] + [(1, 7), (1, 9)]
    basket_groups = baskets.build_baskets(
        create_local_df(spark, lines, "sale_id bigint, item int")
    )
    assert rows(
        baskets.count_pairs(basket_groups.ordinary, basket_groups.wide, min_count=2)
    ) == [(7, 9, 2)]


def test_two_matching_products_count_co_purchase_once_by_name_and_twice_by_line(spark):
    tables = make_tables(
        spark,
        product=[
            (code, name, None, None, 1)
            for code, name in zip("abc", ["milk a", "MILK b", "bread"])
        ],
        sale_detail=[(1, "a", 1, 0), (1, "b", 1, 0), (1, "c", 2, 0), (2, "c", 5, 0)],
    )
    assert collect_in_order(bought_together(spark, tables, text="milk")) == [
        ("bread", 1, 2)
    ]
    pairs_df = co_purchase_pairs(spark, tables, text="milk")
    assert collect_in_order(pairs_df) == [
        ("c", "bread", 2),
        ("a", "milk a", 1),
        ("b", "MILK b", 1),
    ]
