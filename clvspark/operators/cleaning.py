"""Row filters and derived columns for raw invoice lines.

Each step is a narrow transformation: no shuffle, and the filters reach the
Parquet scan as pushed predicates where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.functions.predicates import is_cancelled, is_complete, is_positive


def drop_cancelled(lines: DataFrame, invoice: str = "invoice") -> DataFrame:
    """Keep lines whose invoice has no upper-case ``C``; null invoices stay."""
    return lines.where(~is_cancelled(invoice))


def cancelled_lines(lines: DataFrame, invoice: str = "invoice") -> DataFrame:
    """Keep only the lines of cancellation invoices, whatever their quantity."""
    return lines.where(is_cancelled(invoice))


def positive_quantity(lines: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Keep lines with a quantity above zero (null and NaN go)."""
    return lines.where(is_positive(quantity))


def positive_price(lines: DataFrame, price: str = "price") -> DataFrame:
    """Keep lines with a unit price above zero (null and NaN go)."""
    return lines.where(is_positive(price))


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop lines with a null (or NaN) in any column, used later or not."""
    return lines.where(is_complete(lines.schema))


def with_line_total(
    lines: DataFrame, quantity: str = "quantity", price: str = "price", out: str = "line_total"
) -> DataFrame:
    """Add the line amount, quantity times unit price."""
    return lines.withColumn(out, (F.col(quantity) * F.col(price)).cast("double"))


def clean_historical(lines: DataFrame) -> DataFrame:
    """Lines for the historical CLV formula.

    Drops cancellations, non-positive quantities and incomplete lines, then adds
    ``line_total``. Zero and negative prices stay, as the formula expects.
    """
    return (
        lines.transform(drop_cancelled)
        .transform(positive_quantity)
        .transform(drop_incomplete)
        .transform(with_line_total)
    )


def predictive_base(lines: DataFrame) -> DataFrame:
    """Lines the purchase models start from, before outlier capping.

    Complete lines that are not cancelled, with positive quantity and price.
    """
    return (
        lines.transform(drop_incomplete)
        .transform(drop_cancelled)
        .transform(positive_quantity)
        .transform(positive_price)
    )


def cleaning_row_counts(lines: DataFrame) -> DataFrame:
    """Rows left after each cleaning step of both paths, from one scan.

    Every count is a conditional count over the same scan, so the table is read
    once however many steps there are.
    """
    complete = is_complete(lines.schema)
    kept = ~is_cancelled("invoice")
    qty = is_positive("quantity")
    price = is_positive("price")
    steps = [
        ("historical", 0, "raw", F.lit(True)),
        ("historical", 1, "drop_cancelled", kept),
        ("historical", 2, "positive_quantity", kept & qty),
        ("historical", 3, "drop_incomplete", kept & qty & complete),
        ("predictive", 0, "raw", F.lit(True)),
        ("predictive", 1, "drop_incomplete", complete),
        ("predictive", 2, "drop_cancelled", complete & kept),
        ("predictive", 3, "positive_quantity", complete & kept & qty),
        ("predictive", 4, "positive_price", complete & kept & qty & price),
    ]
    counts = lines.agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, _, cond) in enumerate(steps)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(path).alias("path"),
                F.lit(no).cast("int").alias("step_no"),
                F.lit(name).alias("step"),
                F.col(f"c{i}").cast("bigint").alias("rows"),
            )
            for i, (path, no, name, _) in enumerate(steps)
        ]
    )
    return counts.select(F.inline(rows))
