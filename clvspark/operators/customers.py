"""Per-customer aggregates over cleaned invoice lines.

Distinct invoice counts are computed in two explicit steps, first per
(customer, invoice) and then per customer. Both steps aggregate map-side before
the shuffle, so a wholesale account that owns a large share of all lines sends
one partial row per task, not its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions.predicates import money, whole_days


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): units, amount and invoice time span."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(money(F.col("line_total"))).alias("amount"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
    )


def customer_totals(clean_lines: DataFrame) -> DataFrame:
    """Distinct invoices, units and revenue per customer.

    Repeated lines are each counted in the sums. Lines without a customer are
    left out. Revenue is summed as a fixed-point decimal, so the result does not
    depend on how the lines are partitioned.
    """
    return (
        invoice_totals(clean_lines)
        .groupBy("customer_id")
        .agg(
            F.count(F.col("invoice")).cast("bigint").alias("total_transaction"),
            F.sum("units").cast("double").alias("total_unit"),
            F.sum("amount").cast("double").alias("total_price"),
        )
    )


def customer_activity(clean_lines: DataFrame) -> DataFrame:
    """First and last purchase time, invoices, units and revenue per customer."""
    return (
        invoice_totals(clean_lines)
        .groupBy("customer_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count(F.col("invoice")).cast("bigint").alias("invoices"),
            F.sum("units").cast("double").alias("units"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )


def repeat_rates(totals: DataFrame) -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate.

    A repeat customer has more than one distinct invoice; churn is the share of
    one-time buyers. No time window applies.
    """
    return totals.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("total_transaction") > 1).cast("bigint").alias("repeat_customers"),
    ).select(
        "customers",
        "repeat_customers",
        F.try_divide(F.col("repeat_customers"), F.col("customers")).cast("double").alias("repeat_rate"),
        (F.lit(1.0) - F.try_divide(F.col("repeat_customers"), F.col("customers"))).cast("double").alias("churn_rate"),
    )


def _timestamp_literal(value):
    """A timestamp without zone from a datetime or text, independent of any time zone."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def lifetime_summary(
    clean_lines: DataFrame, as_of, min_frequency: int = 2, monetary: str = "mean"
) -> DataFrame:
    """Recency, tenure, frequency and monetary per customer, times in weeks.

    ``recency`` is the whole days from first to last purchase and ``tenure``
    the whole days from first purchase to ``as_of``, both divided by 7.
    ``frequency`` counts distinct invoices including the first, as the
    historical formula does, and customers with fewer than ``min_frequency``
    invoices are left out. ``monetary`` is revenue per invoice (``"mean"``) or
    total revenue (``"total"``).
    """
    as_of_col = _timestamp_literal(as_of)
    per_customer = (
        invoice_totals(clean_lines)
        .groupBy("customer_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count(F.col("invoice")).cast("bigint").alias("frequency"),
            F.sum("amount").cast("double").alias("revenue"),
        )
        .where(F.col("frequency") >= min_frequency)
    )
    if monetary == "mean":
        value = F.col("revenue") / F.col("frequency")
    elif monetary == "total":
        value = F.col("revenue")
    else:
        raise ValueError(f"unknown monetary form {monetary!r}")
    # An analysis date before a purchase would give negative ages; fail the job.
    tenure = F.when(
        F.col("last_ts") > as_of_col,
        F.raise_error(F.lit(f"analysis date {as_of} precedes a purchase")),
    ).otherwise(whole_days(F.col("first_ts"), as_of_col) / F.lit(7.0))
    return per_customer.select(
        "customer_id",
        (whole_days(F.col("first_ts"), F.col("last_ts")) / F.lit(7.0)).alias("recency"),
        tenure.cast("double").alias("tenure"),
        "frequency",
        value.cast("double").alias("monetary"),
    )


def default_as_of(clean_lines: DataFrame):
    """Two days after the latest purchase, at midnight."""
    latest = clean_lines.agg(F.max("invoice_ts").alias("m")).first()["m"]
    if latest is None:
        raise ValueError("no purchases to date the analysis from")
    return dt.datetime.combine(latest.date() + dt.timedelta(days=2), dt.time())


def customer_cohorts(clean_lines: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy in each month from then on.

    One row per ``cohort_month`` and ``months_since`` with a purchase:
    ``customers`` in the cohort, ``active`` ones in that month, their share
    ``retention``, and ``revenue``. Lines are summed per customer and month
    first, so a large account weighs no more than any other.
    """
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    monthly = clean_lines.groupBy("customer_id", month.alias("month")).agg(F.sum(money(F.col("line_total"))).alias("amount"))
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))
    active = monthly.join(firsts, "customer_id").groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("amount").cast("double").alias("revenue")
    )
    return active.join(sizes, "cohort").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue",
    )


def entry_products(clean_lines: DataFrame) -> DataFrame:
    """Per product in customers' first purchases: the customers it brought and what became of them.

    A first purchase is all of a customer's lines at their earliest time. Per
    ``stock_code``: ``customers``, those with more than one invoice
    (``repeat_customers``, ``repeat_rate``) and ``later_revenue``, what they
    spent after the first purchase on any product. A customer counts in full
    for each product of the first purchase, and once however often it is in it.
    """
    visits = clean_lines.groupBy("customer_id", "invoice_ts").agg(
        F.min("invoice").alias("low"), F.max("invoice").alias("high"), F.sum(money(F.col("line_total"))).alias("amount"),
        F.collect_set("stock_code").alias("products"),
    )
    customers = visits.groupBy("customer_id").agg(
        (F.min("low") < F.max("high")).alias("repeat"), F.sum("amount").alias("total"), F.min_by(F.struct("products", "amount"), "invoice_ts").alias("first")
    )
    brought = customers.select(F.explode("first.products").alias("stock_code"), "repeat", (F.col("total") - F.col("first.amount")).alias("later"))
    return brought.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("repeat").alias("repeat_customers"),
        (F.count_if("repeat") / F.count(F.lit(1))).alias("repeat_rate"),
        F.sum("later").cast("double").alias("later_revenue"),
    )
