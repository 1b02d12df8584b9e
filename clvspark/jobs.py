"""Ready-to-run jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder holding ``invoice_lines``,
``workbook_files`` and ``lifetime_summaries`` as Parquet, and returns a
DataFrame. Jobs that persist results write them under the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.models.fitting import fit_bgnbd, fit_gamma_gamma
from clvspark.models.records import PurchaseModel, SpendModel
from clvspark.operators import cleaning, outliers, profiling, ranking, segments
from clvspark.operators.customers import customer_totals as _customer_totals
from clvspark.operators.customers import customer_cohorts, repeat_rates
from clvspark.operators.customers import entry_products as _entry_products
from clvspark.operators.customers import lifetime_summary as summarise_customers
from clvspark.operators.returns import net_of_returns
from clvspark.operators.validation import validate_summaries
from clvspark.plans import historical, holdout, partner, predictive
from clvspark.sources.tables import read_invoice_lines, read_summaries, read_workbook_files
from clvspark.sources.workbooks import ingest_workbooks
from clvspark.workspace import read_built_from, source_id, table_path, write_table

# The shop's analysis date: two days after the last sale in the export.
ANALYSIS_DATE = dt.datetime(2011, 12, 11)

# Twelve weeks before the analysis date: what was known then is judged by what customers did since.
HOLDOUT_START = ANALYSIS_DATE - dt.timedelta(weeks=12)

# Parameters of the purchase and spend models fitted earlier and kept for scoring.
STORED_PURCHASE_MODEL = PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
STORED_SPEND_MODEL = SpendModel(p=6.25, q=3.74, v=15.44)

NUMERIC_COLUMNS = ["quantity", "price", "customer_id"]
SUMMARY_MEASURES = ["recency", "tenure", "frequency", "monetary"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, f"{data_dir}/invoice_lines.parquet")


def _summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_summaries(spark, f"{data_dir}/lifetime_summaries.parquet")


def _lines_id(spark: SparkSession, data_dir: str) -> str:
    """Names the present lines and the settings of the jobs that make customer tables from them."""
    stored = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    return source_id(stored, ANALYSIS_DATE, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL)


def _customers(spark: SparkSession, data_dir: str, table: str, job) -> DataFrame:
    """The customer table that ``job`` made from the present lines before, or else makes now."""
    known = read_built_from(spark, table, _lines_id(spark, data_dir))
    return job(spark, data_dir) if known is None else known


# Cleaning -------------------------------------------------------------------


def drop_cancelled(spark, data_dir):
    """Lines not belonging to a cancellation invoice (no upper-case C in the invoice)."""
    return cleaning.drop_cancelled(_lines(spark, data_dir))


def cancelled_lines(spark, data_dir):
    """Only the lines of cancellation invoices, for return analysis."""
    return cleaning.cancelled_lines(_lines(spark, data_dir))


def positive_quantity(spark, data_dir):
    """Lines with a quantity above zero."""
    return cleaning.positive_quantity(_lines(spark, data_dir))


def positive_price(spark, data_dir):
    """Lines with a unit price above zero."""
    return cleaning.positive_price(_lines(spark, data_dir))


def drop_incomplete(spark, data_dir):
    """Lines with no missing value in any column."""
    return cleaning.drop_incomplete(_lines(spark, data_dir))


def line_totals(spark, data_dir):
    """Every line with its amount, quantity times unit price."""
    return cleaning.with_line_total(_lines(spark, data_dir))


def clean_historical(spark, data_dir):
    """Lines cleaned for the historical formula, written as a table."""
    clean = cleaning.clean_historical(_lines(spark, data_dir))
    return write_table(clean, table_path(spark, "clean_historical"))


def clean_predictive(spark, data_dir):
    """Lines cleaned and capped for the purchase models, written as a table."""
    clean = predictive.clean_predictive(_lines(spark, data_dir))
    return write_table(clean, table_path(spark, "clean_predictive"))


def cleaning_row_counts(spark, data_dir):
    """Rows left after each cleaning step of both paths, for data-quality monitoring."""
    return cleaning.cleaning_row_counts(_lines(spark, data_dir))


# Profiling and previews -------------------------------------------------------


def describe_numeric_raw(spark, data_dir):
    """Count, mean, spread, extremes and quartiles of the raw numeric columns."""
    return profiling.describe_numeric(_lines(spark, data_dir), NUMERIC_COLUMNS)


def approx_describe_numeric(spark, data_dir):
    """Raw numeric profile with exact moments and approximate quartiles."""
    return profiling.describe_numeric(_lines(spark, data_dir), NUMERIC_COLUMNS, quartiles="approx")


def null_counts_raw(spark, data_dir):
    """Missing values per column of the raw lines."""
    return profiling.null_counts(_lines(spark, data_dir))


def describe_after_cancel_filter(spark, data_dir):
    """Numeric profile after cancelled invoices are removed."""
    return profiling.describe_numeric(cleaning.drop_cancelled(_lines(spark, data_dir)), NUMERIC_COLUMNS)


def describe_lifetime_summary(spark, data_dir):
    """Profile of the per-customer summary the models read."""
    return profiling.describe_numeric(lifetime_summary(spark, data_dir), SUMMARY_MEASURES)


def preview_rows(spark, data_dir):
    """First five raw lines in a fixed order of all columns."""
    return ranking.preview_rows(_lines(spark, data_dir))


# Outliers -----------------------------------------------------------------------


def _fences(spark, data_dir, upper="additive", method="exact"):
    base = cleaning.predictive_base(_lines(spark, data_dir))
    return base, outliers.outlier_fences(base, predictive.CAPPED_COLUMNS, upper=upper, method=method)


def column_quantiles(spark, data_dir):
    """1st and 99th percentiles of quantity and price on the model rows."""
    _, fences = _fences(spark, data_dir)
    return outliers.fences_frame(spark, fences, ["lo", "hi"])


def outlier_fences(spark, data_dir):
    """Low and up fences of quantity and price from their 1st and 99th percentiles."""
    _, fences = _fences(spark, data_dir)
    return outliers.fences_frame(spark, fences, ["low", "up"])


def outlier_fences_product(spark, data_dir):
    """Fences with the upper one in its literal product form."""
    _, fences = _fences(spark, data_dir, upper="product")
    return outliers.fences_frame(spark, fences, ["low", "up"])


def approx_outlier_fences(spark, data_dir):
    """Fences from approximate 1st and 99th percentiles."""
    _, fences = _fences(spark, data_dir, method="approx")
    return outliers.fences_frame(spark, fences, ["lo", "hi", "low", "up"])


def cap_outliers(spark, data_dir):
    """Model rows with quantity and price capped at their up fences, flagged where capped."""
    base, fences = _fences(spark, data_dir)
    return outliers.cap_upper(base, fences, flag_suffix="_capped")


def outlier_cap_report(spark, data_dir):
    """Per capped column: fence, values capped and largest value before capping."""
    base, fences = _fences(spark, data_dir)
    return outliers.cap_report(base, fences)


# Historical CLV ---------------------------------------------------------------------


def _clean_totals(spark, data_dir):
    return _customer_totals(cleaning.clean_historical(_lines(spark, data_dir)))


def customer_totals(spark, data_dir):
    """Distinct invoices, units and revenue per customer from the cleaned lines."""
    return _clean_totals(spark, data_dir)


def customer_count(spark, data_dir):
    """Customers left after historical cleaning."""
    return _clean_totals(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


def repeat_churn_rates(spark, data_dir):
    """Share of repeat customers and its complement, the churn rate."""
    return repeat_rates(_clean_totals(spark, data_dir))


def repeat_customers(spark, data_dir):
    """Customers with more than one invoice, with their totals."""
    return _clean_totals(spark, data_dir).where(F.col("total_transaction") > 1)


def historical_clv(spark, data_dir):
    """Historical CLV per customer with quartile segments, written as a table."""
    return historical.historical_clv(_lines(spark, data_dir), source=_lines_id(spark, data_dir))


def approx_historical_segments(spark, data_dir):
    """Historical CLV segments from approximate quartile edges."""
    table = historical.historical_clv(
        _lines(spark, data_dir), segments="approx", table="historical_clv_approx"
    )
    return table.select("customer_id", "cltv", "segment")


def historical_clv_segment_report(spark, data_dir):
    """Customers, mean and total of every measure per historical segment."""
    return segments.segment_report(_customers(spark, data_dir, "historical_clv", historical_clv), historical.HISTORICAL_MEASURES)


def _cltv_order():
    return [F.col("cltv").desc_nulls_last(), F.col("customer_id").asc()]


def _cltv_reverse():
    return [F.col("cltv").asc_nulls_first(), F.col("customer_id").desc()]


def rank_customers_by_cltv(spark, data_dir):
    """Every customer ranked by historical CLV, highest first."""
    return ranking.rank_all(_customers(spark, data_dir, "historical_clv", historical_clv).select("customer_id", "cltv"), _cltv_order())


def top_customers_by_cltv(spark, data_dir):
    """The five customers with the highest historical CLV."""
    table = _customers(spark, data_dir, "historical_clv", historical_clv).select("customer_id", "cltv", "segment")
    return ranking.top_k(table, _cltv_order(), 5)


def bottom_customers_by_cltv(spark, data_dir):
    """The five customers at the bottom of the historical CLV ranking."""
    table = _customers(spark, data_dir, "historical_clv", historical_clv).select("customer_id", "cltv", "segment")
    return ranking.bottom_k(table, _cltv_order(), _cltv_reverse(), 5)


# Lifetime summary and stored-model scoring --------------------------------------------


def lifetime_summary(spark, data_dir):
    """Recency, tenure, purchase count and mean order value per repeat customer, written as a table."""
    return predictive.build_lifetime_summary(_lines(spark, data_dir), ANALYSIS_DATE)


def lifetime_summary_total_monetary(spark, data_dir):
    """The summary with monetary as each customer's total revenue, not revenue per invoice."""
    return predictive.build_lifetime_summary(
        _lines(spark, data_dir), ANALYSIS_DATE, monetary="total", table="lifetime_summary_total"
    )


def expected_purchases(spark, data_dir):
    """Expected purchases next week per customer under the stored purchase model."""
    summary = lifetime_summary(spark, data_dir)
    return summary.select(
        "customer_id", STORED_PURCHASE_MODEL.expected_purchases(1.0).alias("expected_purchases")
    )


def purchase_horizons(spark, data_dir):
    """Summary customers with expected purchases over one week, one month and three months."""
    summary = lifetime_summary(spark, data_dir)
    return summary.withColumns(
        {name: STORED_PURCHASE_MODEL.expected_purchases(float(t)) for name, t in predictive.HORIZONS.items()}
    )


def total_expected_purchases(spark, data_dir):
    """Purchases expected from all customers over the next month and three months."""
    return predictive.purchase_totals(lifetime_summary(spark, data_dir), STORED_PURCHASE_MODEL, [4, 12])


def purchase_forecast_curve(spark, data_dir):
    """Weekly curve of total expected purchases over the coming year."""
    return predictive.purchase_totals(
        lifetime_summary(spark, data_dir), STORED_PURCHASE_MODEL, list(range(1, 53))
    )


def frequency_calibration(spark, data_dir):
    """Observed against model-expected customers per purchase count."""
    return predictive.frequency_calibration(lifetime_summary(spark, data_dir), STORED_PURCHASE_MODEL)


def expected_average_profit(spark, data_dir):
    """Expected spend per future purchase under the stored spend model."""
    summary = lifetime_summary(spark, data_dir)
    return summary.select(
        "customer_id", STORED_SPEND_MODEL.expected_spend().alias("expected_average_profit")
    )


def discounted_clv(spark, data_dir):
    """Three-month discounted CLV per customer under the stored models."""
    summary = lifetime_summary(spark, data_dir)
    return summary.select(
        "customer_id", STORED_SPEND_MODEL.discounted_value(STORED_PURCHASE_MODEL).alias("clv")
    )


def attach_clv(spark, data_dir):
    """The customer summary with its discounted CLV joined on."""
    summary = lifetime_summary(spark, data_dir)
    scores = summary.select(
        "customer_id", STORED_SPEND_MODEL.discounted_value(STORED_PURCHASE_MODEL).alias("clv")
    )
    return summary.join(scores, "customer_id", "left")


def predictive_clv_fixed_models(spark, data_dir):
    """Predictive CLV table with segments from the stored models, written as a table."""
    return predictive.predictive_clv(
        _lines(spark, data_dir),
        as_of=ANALYSIS_DATE,
        purchase_model=STORED_PURCHASE_MODEL,
        spend_model=STORED_SPEND_MODEL,
        table="predictive_clv_fixed",
        source=_lines_id(spark, data_dir),
    )


def approx_predictive_segments(spark, data_dir):
    """Predictive CLV segments from approximate quartile edges."""
    table = predictive.predictive_clv(
        _lines(spark, data_dir),
        as_of=ANALYSIS_DATE,
        purchase_model=STORED_PURCHASE_MODEL,
        spend_model=STORED_SPEND_MODEL,
        segments="approx",
        table="predictive_clv_fixed_approx",
    )
    return table.select("customer_id", "clv", "segment")


def _clv_order():
    return [F.col("clv").desc_nulls_last(), F.col("customer_id").asc()]


def top_expected_buyers_week(spark, data_dir):
    """The ten customers expected to buy most often next week."""
    table = _customers(spark, data_dir, "predictive_clv_fixed", predictive_clv_fixed_models)
    order = [F.col("expected_purc_1_week").desc_nulls_last(), F.col("customer_id").asc()]
    return ranking.top_k(
        table.select("customer_id", "expected_purc_1_week", "clv", "segment"), order, 10
    )


def top_expected_spenders(spark, data_dir):
    """The ten customers with the highest expected spend per purchase."""
    table = _customers(spark, data_dir, "predictive_clv_fixed", predictive_clv_fixed_models)
    order = [F.col("expected_average_profit").desc_nulls_last(), F.col("customer_id").asc()]
    return ranking.top_k(
        table.select("customer_id", "expected_average_profit", "clv", "segment"), order, 10
    )


def top_customers_by_clv(spark, data_dir):
    """The fifty customers with the highest three-month discounted CLV."""
    table = _customers(spark, data_dir, "predictive_clv_fixed", predictive_clv_fixed_models)
    return ranking.top_k(table.select("customer_id", "clv", "segment"), _clv_order(), 50)


def historical_vs_predictive_segments(spark, data_dir):
    """Customers per pair of historical and predictive segment."""
    hist = _customers(spark, data_dir, "historical_clv", historical_clv)
    pred = _customers(spark, data_dir, "predictive_clv_fixed", predictive_clv_fixed_models)
    return segments.segment_crosstab(
        hist, pred, "customer_id", "historical_segment", "predictive_segment"
    )


# Fitted models ------------------------------------------------------------------------


def _params_frame(spark, row: dict, names: list[str]) -> DataFrame:
    schema = ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([tuple(float(row[n]) for n in names)], schema)


def bgnbd_fit(spark, data_dir):
    """Fitted BG/NBD parameters and objective on the customer summary; parameters are recorded."""
    summary = lifetime_summary(spark, data_dir)
    model = fit_bgnbd(summary)
    predictive.record_models(spark, model, None, table_path(spark, "bgnbd_fit"))
    return _params_frame(spark, model.as_row(), ["r", "alpha", "a", "b", "objective"])


def gamma_gamma_fit(spark, data_dir):
    """Fitted Gamma-Gamma parameters and objective on the customer summary; parameters are recorded."""
    summary = lifetime_summary(spark, data_dir)
    model = fit_gamma_gamma(summary)
    predictive.record_models(spark, None, model, table_path(spark, "gamma_gamma_fit"))
    return _params_frame(spark, model.as_row(), ["p", "q", "v", "objective"])


def predictive_clv(spark, data_dir):
    """End-to-end predictive CLV with both models fitted, written as a table."""
    return predictive.predictive_clv(_lines(spark, data_dir), as_of=ANALYSIS_DATE, source=_lines_id(spark, data_dir))


def predictive_clv_segment_report(spark, data_dir):
    """Customers, mean and total of every measure per predictive segment."""
    return segments.segment_report(_customers(spark, data_dir, "predictive_clv", predictive_clv), predictive.PREDICTIVE_MEASURES)


# Partner summaries ------------------------------------------------------------------------


def summary_validation(spark, data_dir):
    """Every partner summary row marked valid or with the first rule it breaks."""
    summaries = _summaries(spark, data_dir)
    partner.split_valid(summaries)
    return validate_summaries(summaries).select("customer_id", "valid", "reason")


def bgnbd_fit_given_summaries(spark, data_dir):
    """BG/NBD fitted to the valid partner summaries."""
    valid = partner.split_valid(_summaries(spark, data_dir))
    model = partner.fit_purchases(valid)
    predictive.record_models(spark, model, None, table_path(spark, "partner_bgnbd_fit"))
    return _params_frame(spark, model.as_row(), ["r", "alpha", "a", "b", "objective"])


def gamma_gamma_fit_given_summaries(spark, data_dir):
    """Gamma-Gamma fitted to the valid partner summaries with repeat purchases."""
    valid = partner.split_valid(_summaries(spark, data_dir))
    model = partner.fit_spend(valid)
    predictive.record_models(spark, None, model, table_path(spark, "partner_gamma_gamma_fit"))
    return _params_frame(spark, model.as_row(), ["p", "q", "v", "objective"])


def score_given_summaries(spark, data_dir):
    """Forecasts, expected spend and discounted CLV for valid partner summaries, stored models."""
    valid = partner.split_valid(_summaries(spark, data_dir))
    scored = partner.score_summaries(valid, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL)
    return write_table(scored, table_path(spark, "partner_scores"))


def clv_given_summaries(spark, data_dir):
    """Both models fitted to the partner summaries, then every valid customer scored and segmented."""
    return partner.clv_given_summaries(_summaries(spark, data_dir))


# Spreadsheet uploads ---------------------------------------------------------------------

# The worksheet the shop's analyses read.
ANALYSIS_SHEET = "Year 2009-2010"


def _workbook_ingest(spark, data_dir, sheets, name):
    files = read_workbook_files(spark, f"{data_dir}/workbook_files.parquet")
    lines, rejects, release = ingest_workbooks(files, sheets)
    try:
        lines = write_table(lines, table_path(spark, name))
        rejects = write_table(rejects, table_path(spark, f"{name}_quarantine"))
    finally:
        release()
    return lines, rejects


def workbook_sheet_ingest(spark, data_dir):
    """Typed lines from the analysis sheet of every readable, first-copy upload."""
    lines, _ = _workbook_ingest(spark, data_dir, [ANALYSIS_SHEET], "workbook_lines")
    return lines.drop("sheet")


def workbook_all_sheets_ingest(spark, data_dir):
    """Typed lines from every sheet of every readable, first-copy upload."""
    lines, _ = _workbook_ingest(spark, data_dir, None, "workbook_lines_all_sheets")
    return lines


def workbook_ingest_errors(spark, data_dir):
    """Every upload and sheet row the sheet ingest leaves out, with the reason."""
    _, rejects = _workbook_ingest(spark, data_dir, [ANALYSIS_SHEET], "workbook_lines")
    return rejects.select("path", "sheet_row", "reason")


def workbook_clv(spark, data_dir):
    """From the shops' uploaded workbooks to one customer value table, with both analyses' segments."""
    files = read_workbook_files(spark, f"{data_dir}/sales_workbooks.parquet")
    lines, rejects, release = ingest_workbooks(files, [ANALYSIS_SHEET])
    try:
        lines = write_table(lines.drop("path", "sheet", "sheet_row"), table_path(spark, "shop_lines"))
        write_table(rejects, table_path(spark, "shop_rejects"))
    finally:
        release()
    past = historical.historical_clv(lines, table="shop_historical_clv")
    ahead = predictive.predictive_clv(lines, table="shop_predictive_clv")
    values = past.select(
        "customer_id", "total_transaction", "total_price", "cltv", F.col("segment").alias("historical_segment")
    ).join(ahead.select("customer_id", "clv", F.col("segment").alias("predictive_segment")), "customer_id", "left")
    return write_table(values, table_path(spark, "shop_customer_values"))


# Follow-up -------------------------------------------------------------------------


def repeat_purchase_summary(spark, data_dir):
    """The lifetime summary with frequency as repeat purchases, one-time buyers included."""
    clean = predictive.clean_predictive(_lines(spark, data_dir))
    summary = summarise_customers(clean, ANALYSIS_DATE, min_frequency=1)
    return summary.withColumns(
        {"frequency": F.col("frequency") - 1, "recency": F.when(F.col("frequency") > 1, F.col("recency")).otherwise(0.0)}
    )


def segment_migration(spark, data_dir, before=ANALYSIS_DATE.replace(year=2010), after=ANALYSIS_DATE):
    """How many customers moved from which value segment to which between two dates."""
    lines = _lines(spark, data_dir)
    tables = [
        historical.historical_clv(lines.where(F.col("invoice_ts") < F.lit(date).cast("timestamp_ntz")), table=f"historical_clv_{name}")
        .select("customer_id", F.col("segment").alias(f"segment_{name}"))
        for name, date in (("before", before), ("after", after))
    ]
    moved = tables[1].join(tables[0], "customer_id", "left")
    return moved.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers"))


def cohort_retention(spark, data_dir):
    """Per month of first purchase: who buys again in each later month, and for how much."""
    return customer_cohorts(cleaning.clean_historical(_lines(spark, data_dir)))


def cap_outliers_both_ends(spark, data_dir):
    """All lines with extreme quantities and prices capped at either fence, so that no single return rules net figures."""
    lines = _lines(spark, data_dir)
    fences = outliers.outlier_fences(lines, predictive.CAPPED_COLUMNS)
    return outliers.cap_upper(lines, fences, flag_suffix="_capped", lower=True)


def entry_products(spark, data_dir):
    """Per product in first purchases: customers it brought, repeat buyers among them, and their later spending."""
    return _entry_products(cleaning.clean_historical(_lines(spark, data_dir)))


def sales_net_of_returns(spark, data_dir):
    """Every cleaned sale with the units that came back and the amount the customer kept."""
    return net_of_returns(_lines(spark, data_dir))


def churn_risk(spark, data_dir):
    """Every summary customer with the probability of still being one, under the model fitted to all of them."""
    summary = lifetime_summary(spark, data_dir)
    model = fit_bgnbd(summary)
    predictive.record_models(spark, model, None, table_path(spark, "churn_models"))
    return summary.withColumn("probability_alive", model.probability_alive())


def model_holdout_check(spark, data_dir):
    """Purchases forecast for the last twelve weeks from the lines before them, beside the real ones."""
    return holdout.holdout_forecasts(_lines(spark, data_dir), HOLDOUT_START, weeks=12)


def clv_backtest(spark, data_dir):
    """What the segments of both value analyses, made twelve weeks ago, have bought since."""
    return holdout.segment_backtest(_lines(spark, data_dir), HOLDOUT_START, weeks=12)
