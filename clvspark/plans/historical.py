"""Historical CLV: a formula value per customer from past purchases.

value = (order value * purchase frequency / churn rate) * profit margin, with
purchase frequency measured against the number of customers rather than time.
It simplifies to ``profit * total_price^2 / one-time buyers``: a ranking score
that grows with the square of revenue.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.operators.cleaning import clean_historical
from clvspark.operators.customers import customer_totals, repeat_rates
from clvspark.operators.segments import quantile_segments
from clvspark.workspace import table_path, write_table

HISTORICAL_COLUMNS = [
    "customer_id",
    "total_transaction",
    "total_unit",
    "total_price",
    "avg_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
]
HISTORICAL_MEASURES = HISTORICAL_COLUMNS[1:]


def historical_values(totals: DataFrame, profit: float = 0.10) -> DataFrame:
    """Add the value columns to per-customer totals.

    The population counts come from one small aggregate; ``cltv`` is null when
    nobody churned (no one-time buyer), where the formula divides by zero.
    """
    stats = repeat_rates(totals).first()
    customers = stats["customers"] or 0
    churn = stats["churn_rate"]
    aov = F.col("total_price") / F.col("total_transaction")
    freq = F.col("total_transaction") / F.lit(float(customers)) if customers else F.lit(None)
    margin = F.col("total_price") * F.lit(profit)
    out = totals.select(
        "customer_id",
        "total_transaction",
        "total_unit",
        "total_price",
        aov.cast("double").alias("avg_order_value"),
        freq.cast("double").alias("purchase_frequency"),
        margin.cast("double").alias("profit_margin"),
    ).withColumn("customer_value", F.col("avg_order_value") * F.col("purchase_frequency"))
    if churn is None or churn == 0:
        cltv = F.lit(None).cast("double")
    else:
        cltv = (F.col("customer_value") / F.lit(float(churn))) * F.col("profit_margin")
    return out.withColumn("cltv", cltv)


def historical_clv(
    lines: DataFrame,
    profit: float = 0.10,
    segments: str = "exact",
    output_dir: str | None = None,
    table: str = "historical_clv",
    source: str | None = None,
) -> DataFrame:
    """Per-customer historical CLV with quartile segments A (highest) to D.

    Writes the customer table and returns it read back. ``segments="approx"``
    uses approximate quartile edges for customer bases too large for exact
    percentiles. ``source`` names what the lines are, for later readers of the
    table.
    """
    spark = lines.sparkSession
    # One pass over the lines: the population counts, the values and the
    # segment edges all read the cached per-customer totals.
    totals = customer_totals(clean_historical(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = historical_values(totals, profit)
        segmented = quantile_segments(values, "cltv", method=segments)
        return write_table(segmented, table_path(spark, table, output_dir), source=source)
    finally:
        totals.unpersist()
