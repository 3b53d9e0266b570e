"""Customer segmentation and repeat-purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.habits import compute_rfm_metrics
from tillwork.runtime import materialise
from tillwork.sources.dataset import Source, open_tables
from tillwork.tables import Tables

TRAINING_CUTOFF = date(2025, 6, 1)

_SEED = 7
_SEGMENT_FEATURES = ("recency_days", "sale_count", "average_sale")


def customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster purchasing customers by recency, frequency and basket value, using k-means.

    The features are log-transformed and standardised so that high spenders don't dominate.
    """
    customers = materialise(
        compute_rfm_metrics(open_tables(spark, source)).selectExpr(
            "customer_id",
            "recency_days",
            "sale_count",
            "total_spent / sale_count AS average_sale",
        )
    )
    log_exprs = [f"log1p(greatest({feature}, 0))" for feature in _SEGMENT_FEATURES]
    feature_stats = customers.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled_exprs = [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev) in zip(log_exprs, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return customers.selectExpr("*", "0L AS segment")
    features_df = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=segments, seed=_SEED, maxIter=50, tol=0.01).fit(features_df)
    return model.transform(features_df).selectExpr(
        *customers.columns, "BIGINT(prediction) AS segment"
    )


def customer_return_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = TRAINING_CUTOFF,
    days: int = 30,
) -> DataFrame:
    """Predict each customer's probability of buying again within `days` days from `cutoff`, with the actual outcome.

    A logistic regression is trained on a snapshot from `days` days earlier, so all training labels
    are known by `cutoff`.
    """
    tables = open_tables(spark, source)
    features = array_to_vector(F.col("signals")).alias("features")
    training_snapshot = materialise(
        _build_features_and_labels(tables, cutoff - timedelta(days), days)
    )
    training_df = training_snapshot.select(
        features, F.expr("DOUBLE(came_back) AS label")
    )
    customers = _build_features_and_labels(tables, cutoff, days).select("*", features)
    total_count, positive_count = training_snapshot.selectExpr(
        "count(*)", "count_if(came_back)"
    ).first()
    if 0 < positive_count < total_count:
        customers = (
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
            .fit(training_df)
            .transform(customers)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((positive_count + 1) / (total_count + 2))
    return customers.select(
        "customer_id", "sale_count", "came_back", probability.alias("probability")
    )


def _build_features_and_labels(
    tables: Tables, as_of_date: date, days: int
) -> DataFrame:
    """Build point-in-time features and a repeat-purchase label for each customer who bought before `as_of_date`."""
    return (
        tables.sale.where("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id", f"datediff(DATE '{as_of_date}', to_date(sale_date)) AS age"
        )
        .where(f"age > {-days:d}")
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age > 0) AS sale_count"),
            F.expr(f"count_if(age BETWEEN 1 AND {days:d}) AS recent_count"),
            F.expr("min(IF(age > 0, age, NULL)) AS recency"),
            F.expr("max(age) AS tenure"),
            F.expr("min(age) <= 0 AS came_back"),
        )
        .where("sale_count > 0")
        .join(
            tables.member.selectExpr("customer_id", "1D AS membership"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "sale_count",
            "came_back",
            # The fourth feature estimates the purchases missed since the last one, at the customer's usual rate.
            f"""array(ln(recency), log1p(recent_count), ln(sale_count / (tenure + {days:d})),
                      log1p(recency * sale_count / (tenure - recency + {days:d})),
                      coalesce(membership, 0D)) AS signals""",
        )
    )
