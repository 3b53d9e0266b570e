"""Recency, frequency and monetary value (RFM) metrics per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.tables import Tables


def compute_rfm_metrics(tables: Tables) -> DataFrame:
    """Return recency_days, sale_count and total_spent for each customer with a sale.

    Recency is measured relative to the chain's latest sale.
    """
    recency = F.datediff(F.lit(tables.latest_sale_day()), F.to_date(F.max("sale_date")))
    return (
        tables.sale.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            recency.cast("bigint").alias("recency_days"),
            F.count("*").alias("sale_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
