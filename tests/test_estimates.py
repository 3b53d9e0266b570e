"""Test that sketch- and hash-based approximations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from itertools import combinations

import pytest

from tests.support import connect_duckdb, rows, make_tables
from tillwork import Tables
from tillwork.operators import similarity
from tillwork.plans.analytics.stores import approx_similar_stores
from tillwork.plans.analytics.takings import (
    approx_basket_quantiles,
    approx_buyers_by_product,
)

PERIODS_SQL = "unnest([strftime(sale_date, '%Y-%m'), 'all']) AS period"


def test_approx_buyer_counts_are_within_five_percent(spark, samples):
    folder = str(samples / "sf0.01")
    lines_sql = f"SELECT *, {PERIODS_SQL} FROM sale JOIN sale_detail USING (sale_id) WHERE customer_id IS NOT NULL"
    query = f"SELECT barcode_number, period, count(*), count(DISTINCT customer_id) FROM ({lines_sql}) GROUP BY ALL"
    exact = sorted(connect_duckdb(folder).sql(query).fetchall())
    estimated = rows(approx_buyers_by_product(spark, folder))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_overall_count_deduplicates_buyers_across_months(spark):
    sales = [
        (i, 1, i % 30_000, datetime(2025, 1 + i // 20_000, 1), 0) for i in range(60_000)
    ]
    tables = make_tables(
        spark, sale=sales, sale_detail=[(sale[0], "a", 1, 0) for sale in sales]
    )
    buyer_counts = [row[3] for row in rows(approx_buyers_by_product(spark, tables))]
    assert buyer_counts == pytest.approx([20_000, 20_000, 20_000, 30_000], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, samples):
    folder = str(samples / "sf0.01")
    sales_sql = f"SELECT *, {PERIODS_SQL} FROM sale JOIN store USING (store_id)"
    query = f"SELECT state, period, list_sort(list(total_amount)) FROM ({sales_sql}) GROUP BY ALL"
    exact = sorted(connect_duckdb(folder).sql(query).fetchall())
    estimated = rows(approx_basket_quantiles(spark, folder))

    assert [row[:3] for row in estimated] == [
        (state, period, len(amounts)) for state, period, amounts in exact
    ]
    for (_, _, count, *quantiles), (_, _, amounts) in zip(estimated, exact):
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= (probability + 0.005) * count + 1
            assert bisect_right(amounts, quantile) >= (probability - 0.005) * count - 1


def test_similar_stores_have_exact_scores_and_high_recall(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 4)
    rng = random.Random(11)
    base_assortments = [rng.sample(range(300), 40) for _ in range(6)]
    assortments = [
        {*rng.sample(rng.choice(base_assortments), 36), *rng.sample(range(300), 3)}
        for _ in range(100)
    ]
    assortments += [assortments[0]] * 20 + [{1}, {1}, {2}]
    expected = {
        (
            a,
            b,
            len(products_a & products_b),
            len(products_a & products_b) / len(products_a | products_b),
        )
        for (a, products_a), (b, products_b) in combinations(enumerate(assortments), 2)
        if len(products_a & products_b) * 10 >= len(products_a | products_b) * 7
    }
    inventory = [
        (store, str(product), 0, 0)
        for store, products in enumerate(assortments)
        for product in products
    ]
    actual = rows(
        approx_similar_stores(spark, make_tables(spark, store_inventory=inventory))
    )

    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 400


@pytest.mark.parametrize(
    "job", [approx_buyers_by_product, approx_basket_quantiles, approx_similar_stores]
)
def test_empty_input_returns_no_rows(spark, job):
    assert rows(job(spark, Tables.of(spark, {}))) == []
