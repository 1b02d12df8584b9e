"""Predictive CLV: BG/NBD purchase forecasts times Gamma-Gamma spend, discounted."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions.clv import WEEKS_PER_MONTH
from clvspark.models.fitting import fit_bgnbd, fit_both, fit_gamma_gamma
from clvspark.models.records import PurchaseModel, SpendModel
from clvspark.operators.cleaning import predictive_base, with_line_total
from clvspark.operators.customers import default_as_of, lifetime_summary
from clvspark.operators.outliers import cap_upper, outlier_fences
from clvspark.operators.partitioning import parallel
from clvspark.operators.segments import quantile_segments
from clvspark.schema import SUMMARY_COLUMNS
from clvspark.workspace import table_path, write_rows, write_table

CAPPED_COLUMNS = ["quantity", "price"]
HORIZONS = {"expected_purc_1_week": 1, "expected_purc_1_month": 4, "expected_purc_3_month": 12}
PREDICTIVE_MEASURES = SUMMARY_COLUMNS[1:] + list(HORIZONS) + ["expected_average_profit", "clv"]


def clean_predictive(lines: DataFrame, upper: str = "additive", method: str = "exact") -> DataFrame:
    """Filter lines for the purchase models, cap quantity and price, add line totals.

    The fences come from the filtered rows. Nothing is capped from below and
    no row is dropped by capping.
    """
    base = predictive_base(lines)
    fences = outlier_fences(base, CAPPED_COLUMNS, upper=upper, method=method)
    return with_line_total(cap_upper(base, fences))


def build_lifetime_summary(
    lines: DataFrame,
    as_of=None,
    output_dir: str | None = None,
    monetary: str = "mean",
    table: str = "lifetime_summary",
) -> DataFrame:
    """Clean and cap the lines, summarise repeat customers, write the summary.

    The written table is what the model fits and the scoring read, so they
    never go back to the raw lines.
    """
    clean = clean_predictive(lines)
    if as_of is None:
        as_of = default_as_of(clean)
    summary = lifetime_summary(clean, as_of, monetary=monetary)
    return write_table(summary, table_path(lines.sparkSession, table, output_dir))


def with_forecasts(
    summary: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int = 3,
    discount_rate: float = 0.01,
    weeks_per_month: float = WEEKS_PER_MONTH,
) -> DataFrame:
    """Add the purchase horizons, expected spend and discounted value columns."""
    cols = {name: purchases.expected_purchases(t) for name, t in HORIZONS.items()}
    cols["expected_average_profit"] = spend.expected_spend()
    cols["clv"] = spend.discounted_value(purchases, months, discount_rate, weeks_per_month)
    return summary.withColumns(cols)


def record_models(spark, purchases: PurchaseModel | None, spend: SpendModel | None, path: str) -> DataFrame:
    """Write the parameter sets used for scoring as a one-row-per-model table."""
    rows = []
    if purchases is not None:
        rows.append(("bgnbd", {"r": purchases.r, "alpha": purchases.alpha, "a": purchases.a, "b": purchases.b},
                     purchases.objective, purchases.iterations, purchases.converged))
    if spend is not None:
        rows.append(("gamma_gamma", {"p": spend.p, "q": spend.q, "v": spend.v},
                     spend.objective, spend.iterations, spend.converged))
    return write_rows(
        spark,
        rows,
        "model string, params map<string,double>, objective double, iterations int, converged boolean",
        path,
    )


def score_and_segment(
    summary: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int,
    discount_rate: float,
    path: str,
    segments: str = "exact",
    strict: bool = True,
    source: str | None = None,
) -> DataFrame:
    """Score every summary customer, add clv quartile segments, write the table."""
    scored = with_forecasts(parallel(summary), purchases, spend, months, discount_rate).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        segmented = quantile_segments(scored, "clv", method=segments, strict=strict)
        return write_table(segmented, path, source=source)
    finally:
        scored.unpersist()


def predictive_clv(
    lines: DataFrame,
    months: int = 3,
    as_of=None,
    discount_rate: float = 0.01,
    purchase_model: PurchaseModel | None = None,
    spend_model: SpendModel | None = None,
    output_dir: str | None = None,
    segments: str = "exact",
    table: str = "predictive_clv",
    source: str | None = None,
) -> DataFrame:
    """Predictive CLV per repeat customer with quartile segments.

    Fits both models on the written and cached lifetime summary unless fitted models are
    given, records the parameters used, scores, segments and writes the table.
    ``source`` names what the lines are, for later readers of the table.
    """
    spark = lines.sparkSession
    summary = build_lifetime_summary(lines, as_of, output_dir, table=f"{table}_summary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if purchase_model is None and spend_model is None:
            purchases, spend = fit_both(summary, summary)
        else:
            purchases = purchase_model or fit_bgnbd(summary)
            spend = spend_model or fit_gamma_gamma(summary)
        record_models(spark, purchases, spend, table_path(spark, f"{table}_models", output_dir))
        return score_and_segment(
            summary, purchases, spend, months, discount_rate,
            table_path(spark, table, output_dir), segments, source=source,
        )
    finally:
        summary.unpersist()


def purchase_totals(summary: DataFrame, purchases: PurchaseModel, horizons: list[int]) -> DataFrame:
    """Total expected purchases over all customers, one row per horizon in weeks.

    Customers with equal purchase histories are forecast once, for all
    horizons together. Only one row per horizon and task is shuffled after that.
    """
    histories = summary.groupBy("frequency", "recency", "tenure").agg(F.count(F.lit(1)).alias("customers"))
    forecast = purchases.expected_purchases_over_time([float(h) for h in horizons])
    weeks = F.array(*(F.lit(h) for h in horizons))
    each = histories.select("customers", forecast.alias("forecast")).select(
        "customers", F.inline(F.arrays_zip(weeks.alias("horizon_weeks"), F.col("forecast").alias("purchases")))
    )
    return each.groupBy("horizon_weeks").agg(F.sum(F.col("purchases") * F.col("customers")).alias("expected_purchases"))


def frequency_calibration(summary: DataFrame, purchases: PurchaseModel, max_count: int = 6) -> DataFrame:
    """Observed against expected customers per purchase count 0..max_count.

    The expected count for ``n`` sums each customer's probability of exactly
    ``n`` purchases over their own tenure. Bins are exact counts.
    """
    aggs = []
    for n in range(max_count + 1):
        aggs.append(F.count_if(F.col("frequency") == n).alias(f"o{n}"))
        aggs.append(F.sum(purchases.purchase_count_probability(n, F.col("tenure"))).alias(f"e{n}"))
    row = summary.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).cast("int").alias("n"),
                        F.col(f"o{n}").cast("bigint").alias("observed"),
                        F.coalesce(F.col(f"e{n}"), F.lit(0.0)).cast("double").alias("expected"),
                    )
                    for n in range(max_count + 1)
                ]
            )
        )
    )
