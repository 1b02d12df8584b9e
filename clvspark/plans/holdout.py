"""Judge the value models by what customers did afterwards.

The models see only lines before a date; the weeks after it show how good
their forecasts were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions.predicates import money
from clvspark.models.fitting import fit_bgnbd
from clvspark.operators.cleaning import clean_historical, predictive_base, with_line_total
from clvspark.operators.customers import lifetime_summary
from clvspark.plans.historical import historical_clv
from clvspark.plans.predictive import predictive_clv, record_models
from clvspark.workspace import table_path, write_table


def _before_and_after(lines: DataFrame, cut: dt.datetime, weeks: int) -> tuple[DataFrame, DataFrame]:
    """Lines sold before ``cut``, and in the ``weeks`` from then on."""
    edges = [F.lit(day.isoformat(" ")).cast("timestamp_ntz") for day in (cut, cut + dt.timedelta(weeks=weeks))]
    sold = F.col("invoice_ts")
    return lines.where(sold < edges[0]), lines.where((sold >= edges[0]) & (sold < edges[1]))


def holdout_forecasts(lines: DataFrame, cut: dt.datetime, weeks: int = 12) -> DataFrame:
    """Forecast each repeat customer's purchases after ``cut`` from the lines before it, beside the actual ones.

    The purchase model is fitted on the same earlier lines. ``predicted`` are
    the purchases expected in the ``weeks`` from ``cut`` on, ``actual`` the
    distinct invoices of that time. Later lines change nothing else. Customers
    with fewer than two invoices before ``cut`` are left out, as in the
    lifetime summary.
    """
    spark = lines.sparkSession
    past, later = _before_and_after(lines, cut, weeks)
    summary = lifetime_summary(with_line_total(predictive_base(past)), cut).drop("monetary")
    summary = write_table(summary, table_path(spark, "holdout_summary"))
    model = fit_bgnbd(summary)
    record_models(spark, model, None, table_path(spark, "holdout_models"))
    bought = (
        predictive_base(later).groupBy("customer_id", "invoice").agg(F.lit(1).alias("one"))
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))
    )
    return summary.join(bought, "customer_id", "left").select(
        "customer_id", "frequency", "recency", "tenure",
        model.expected_purchases(float(weeks)).alias("predicted"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )


def segment_backtest(lines: DataFrame, cut: dt.datetime, weeks: int = 12) -> DataFrame:
    """What the segments of both value analyses, made at ``cut``, really bought in the ``weeks`` after it.

    Per ``method`` (``historical`` or ``predictive``) and ``segment``:
    ``customers``, those with later purchases (``buyers``), the revenue the
    predictive analysis expected for about that time (three months) and the
    real ``revenue``. Every customer known at ``cut`` counts once under each
    method; one-time buyers have no predictive segment.
    """
    past, later = _before_and_after(lines, cut, weeks)
    formula = historical_clv(past, table="backtest_historical_clv").select("customer_id", F.col("segment").alias("historical"))
    model = predictive_clv(past, as_of=cut, table="backtest_predictive_clv").select(
        "customer_id", F.col("segment").alias("predictive"), (F.col("expected_purc_3_month") * F.col("expected_average_profit")).alias("expected")
    )
    spent = clean_historical(later).groupBy("customer_id").agg(F.sum(money(F.col("line_total"))).alias("spent"))
    customers = formula.join(model, "customer_id", "left").join(spent, "customer_id", "left")
    both = F.array(
        F.struct(F.lit("historical").alias("method"), F.col("historical").alias("segment"), F.lit(None).cast("double").alias("expected"), "spent"),
        F.struct(F.lit("predictive").alias("method"), F.col("predictive").alias("segment"), "expected", "spent"),
    )
    return customers.select(F.inline(both)).groupBy("method", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("spent").alias("buyers"),
        F.sum("expected").alias("expected_revenue"),
        F.coalesce(F.sum("spent").cast("double"), F.lit(0.0)).alias("revenue"),
    )
