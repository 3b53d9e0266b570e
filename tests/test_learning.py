"""Test that the models beat their baselines on holdout data without leaking it into training."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import connect_duckdb, rows, make_tables
from tillwork import Change, Tables, open_tables
from tillwork.plans.learning.customers import customer_return_model, customer_segments
from tillwork.plans.learning.deliveries import delivery_time_model
from tillwork.plans.learning.demand import demand_forecast, compute_forecast_rmse
from tillwork.plans.learning.recommendations import recommend_products

MODEL_JOBS = [
    demand_forecast,
    recommend_products,
    customer_segments,
    customer_return_model,
    delivery_time_model,
]


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


def exclude_future_rows(spark, folder, table, keep_condition):
    tables = open_tables(spark, folder)
    return tables.after(
        Change(replace={table: tables[table].where(keep_condition).repartition(3)})
    )


def test_demand_forecast_beats_last_week_baseline(spark, folder):
    forecasts_df = demand_forecast(spark, folder)
    rmse = compute_forecast_rmse(forecasts_df)
    assert rmse["forecast"] <= 0.95 * rmse["baseline"]
    assert forecasts_df.where(
        "(forecast_units BETWEEN 0 AND 1e9) IS NOT TRUE"
    ).isEmpty()

    expected_sql = """
        WITH daily AS (
            SELECT barcode_number, sale_date::DATE AS day, sum(quantity) AS units
            FROM sale JOIN sale_detail USING (sale_id) GROUP BY ALL
        ),
        wanted AS (
            SELECT DISTINCT barcode_number, DATE '2025-06-17' + no::INT AS day, DATE '2025-06-10' + no::INT % 7 AS base
            FROM daily, range(14) days (no) WHERE daily.day < '2025-06-17'
        )
        SELECT barcode_number, day, coalesce(daily.units, 0), coalesce(earlier.units, 0)
        FROM wanted
        LEFT JOIN daily USING (barcode_number, day)
        LEFT JOIN daily earlier (barcode_number, base) USING (barcode_number, base)"""
    assert rows(forecasts_df.drop("forecast_units")) == sorted(
        connect_duckdb(folder).sql(expected_sql).fetchall()
    )

    no_holdout_df = demand_forecast(
        spark,
        exclude_future_rows(spark, folder, "sale", "to_date(sale_date) < '2025-06-17'"),
    )
    assert rows(no_holdout_df.drop("actual_units")) == rows(
        forecasts_df.drop("actual_units")
    )


def test_demand_forecast_tracks_seasonality_at_high_volume(spark):
    # Noise is low at this volume, so a forecast that lags the seasonal trend loses to the last-week baseline.
    rng = np.random.default_rng(0)
    days = np.arange(181)
    sale_lines = [
        (day, str(product), units, 1)
        for product in range(12)
        for day, units in enumerate(
            rng.poisson(
                5e4 * (1 + days % 7 / 9) * (2 + np.sin(days / 58 + product))
            ).tolist()
        )
    ]
    sales = [
        (day, 1, None, datetime(2025, 1, 1) + timedelta(day), 0) for day in range(181)
    ]
    rmse = compute_forecast_rmse(
        demand_forecast(spark, make_tables(spark, sale=sales, sale_detail=sale_lines))
    )
    assert rmse["forecast"] <= 0.8 * rmse["baseline"]


def test_recommendations_beat_popularity_baseline(spark, folder):
    purchases_sql = """
        SELECT DISTINCT customer_id, barcode_number, sale_date < '2025-06-01' AS is_past
        FROM sale JOIN sale_detail USING (sale_id) JOIN customer_account USING (customer_id) WHERE is_member"""
    purchases = connect_duckdb(folder).sql(purchases_sql).df()
    history = (
        purchases[purchases.is_past]
        .groupby("customer_id")
        .barcode_number.agg(set)
        .to_dict()
    )
    holdout_pairs = set(
        purchases[~purchases.is_past].iloc[:, :2].itertuples(index=False, name=None)
    )
    popular = (
        purchases[purchases.is_past]
        .groupby("barcode_number")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (member, code)
        for member, seen in history.items()
        for code in [c for c in popular if c not in seen][:10]
    }

    recommended = rows(recommend_products(spark, folder))
    predicted_pairs = {(member, code) for member, _, code, _ in recommended}
    assert [row[:2] for row in recommended] == [
        (member, rank) for member in sorted(history) for rank in range(1, 11)
    ]
    assert len(predicted_pairs) == len(recommended) and not any(
        code in history[member] for member, code in predicted_pairs
    )
    assert all(
        row[3] >= next_row[3]
        for row, next_row in zip(recommended, recommended[1:])
        if row[0] == next_row[0]
    )
    assert len(predicted_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)

    no_holdout_tables = exclude_future_rows(
        spark, folder, "sale", "to_date(sale_date) < '2025-06-01'"
    )
    assert rows(recommend_products(spark, no_holdout_tables)) == recommended


def test_segments_are_non_empty_with_low_inertia(spark, folder):
    customers = customer_segments(spark, folder).toPandas()
    features = np.log1p(customers[["recency_days", "sale_count", "average_sale"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.45 * features.size
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_return_model_meets_auc_and_calibration_thresholds(spark, folder):
    customers = customer_return_model(spark, folder).orderBy("customer_id").toPandas()
    num_positives = customers.came_back.sum()
    u_statistic = (
        customers.probability.rank()[customers.came_back].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(customers) - num_positives)) >= 0.70
    assert abs(customers.probability.mean() - customers.came_back.mean()) <= 0.10

    expected_sql = """
        SELECT customer_id, count_if(sale_date < '2025-06-01') AS before, bool_or(month(sale_date) = 6)
        FROM sale WHERE customer_id IS NOT NULL GROUP BY ALL HAVING before > 0 ORDER BY ALL"""
    assert (
        list(customers.iloc[:, :3].itertuples(index=False, name=None))
        == connect_duckdb(folder).sql(expected_sql).fetchall()
    )

    no_holdout_df = customer_return_model(
        spark,
        exclude_future_rows(spark, folder, "sale", "to_date(sale_date) < '2025-06-01'"),
    )
    assert [row[3] for row in rows(no_holdout_df)] == pytest.approx(
        list(customers.probability), abs=1e-9
    )


def test_delivery_time_model_beats_median_baseline(spark, folder):
    predictions_df = delivery_time_model(spark, folder)
    lead_times_sql = """
        SELECT order_id, order_date >= '2025-06-01' AS is_new, min(supplied_at) < '2025-06-01' AS is_known,
               min(epoch(supplied_at - order_date)) / 3600 AS hours
        FROM purchase_order LEFT JOIN supply_record USING (order_id) GROUP BY ALL ORDER BY ALL"""
    lead_times = connect_duckdb(folder).sql(lead_times_sql).df()
    lead_times.loc[lead_times.hours < 0, "hours"] = np.nan
    orders = predictions_df.orderBy("order_id").toPandas()
    np.testing.assert_allclose(orders.actual_hours, lead_times.hours[lead_times.is_new])

    median = lead_times.hours[lead_times.is_known.fillna(False)].median()
    mae = (orders.predicted_hours - orders.actual_hours).abs().mean()
    assert mae <= 0.8 * (median - orders.actual_hours).abs().mean()
    assert (orders.predicted_hours >= 0).all()

    no_holdout_tables = exclude_future_rows(
        spark, folder, "supply_record", "to_date(supplied_at) < '2025-06-01'"
    )
    assert rows(
        delivery_time_model(spark, no_holdout_tables).drop("actual_hours")
    ) == rows(predictions_df.drop("actual_hours"))


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, job):
    assert rows(job(spark, Tables.of(spark, {}))) == []


@pytest.mark.parametrize(("job", "row_count"), list(zip(MODEL_JOBS, [28, 1, 3, 3, 1])))
def test_minimal_input_returns_predictions(spark, job, row_count):
    tables = make_tables(
        spark,
        member=[(1, "name", 0)],
        sale=[(i, i, i, datetime(2025, 5, 30), 100 * (i == 1)) for i in (1, 2, 3)],
        sale_detail=[(1, "a", 1, 100), (2, "b", 1, 0)],
        purchase_order=[(1, 1, 1, datetime(2025, 6, 2))],
    )
    predictions = [row[-1] for row in rows(job(spark, tables))]
    assert len(predictions) == row_count and all(
        0 <= value < 1e6 for value in predictions
    )
