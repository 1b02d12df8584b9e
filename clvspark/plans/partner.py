"""Jobs over a partner's exported customer summaries.

The partner's ``frequency`` counts repeat purchases (purchases after the
first), as the BG/NBD model defines it, and customers without repeat purchases
are part of the data. Rows are validated first; invalid rows go to a
quarantine table with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.models.fitting import fit_bgnbd, fit_both, fit_gamma_gamma
from clvspark.models.records import PurchaseModel, SpendModel
from clvspark.operators.validation import validate_summaries
from clvspark.plans.predictive import HORIZONS, record_models, score_and_segment
from clvspark.schema import SUMMARY_COLUMNS
from clvspark.workspace import table_path, write_table

SCORE_COLUMNS = ["customer_id", *HORIZONS, "expected_average_profit", "clv"]


def split_valid(summaries: DataFrame, output_dir: str | None = None, table: str = "summary_quarantine") -> DataFrame:
    """Return the valid rows; write the invalid ones with their reason."""
    checked = validate_summaries(summaries)
    write_table(
        checked.where(~F.col("valid")).select(*SUMMARY_COLUMNS, "reason"),
        table_path(summaries.sparkSession, table, output_dir),
    )
    return checked.where(F.col("valid")).select(*SUMMARY_COLUMNS)


def fit_purchases(valid: DataFrame, penalizer: float = 0.001) -> PurchaseModel:
    """BG/NBD fit over every valid customer, with or without repeat purchases."""
    return fit_bgnbd(valid, penalizer)


def fit_spend(valid: DataFrame, penalizer: float = 0.01) -> SpendModel:
    """Gamma-Gamma fit over the valid customers with repeat purchases."""
    return fit_gamma_gamma(valid.where(F.col("frequency") > 0), penalizer)


def score_summaries(
    valid: DataFrame,
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int = 3,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Forecasts, expected spend and discounted value per valid customer."""
    from clvspark.plans.predictive import with_forecasts

    return with_forecasts(valid, purchases, spend, months, discount_rate).select(*SCORE_COLUMNS)


def clv_given_summaries(
    summaries: DataFrame,
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_model: PurchaseModel | None = None,
    spend_model: SpendModel | None = None,
    output_dir: str | None = None,
    table: str = "partner_clv",
) -> DataFrame:
    """Validate, fit both models (unless given), score and segment every valid customer.

    When the fitted ``q`` is at most 1 the spend of customers without repeat
    purchases has no expectation: their spend and value are null and they get
    no segment.
    """
    spark = summaries.sparkSession
    valid = split_valid(summaries, output_dir, f"{table}_quarantine")
    valid = write_table(valid, table_path(spark, f"{table}_valid", output_dir))
    if purchase_model is None and spend_model is None:
        purchases, spend = fit_both(valid, valid.where(F.col("frequency") > 0))
    else:
        purchases = purchase_model or fit_purchases(valid)
        spend = spend_model or fit_spend(valid)
    record_models(spark, purchases, spend, table_path(spark, f"{table}_models", output_dir))
    # Many partner customers can share one score (same counts and whole-day
    # times), so repeated edges just leave a segment empty here.
    scored = score_and_segment(
        valid, purchases, spend, months, discount_rate,
        table_path(spark, table, output_dir), strict=False,
    )
    return scored.select(*SCORE_COLUMNS, "segment")
