"""Row predicates and time arithmetic used by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_cancelled(invoice: Column | str) -> Column:
    """True when the invoice text holds an upper-case ``C`` anywhere.

    A null invoice is not cancelled; a lower-case ``c`` does not count.
    """
    col = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(col.contains("C"), F.lit(False))


def is_positive(value: Column | str) -> Column:
    """True for a value above zero, false for NaN and null for null, which a filter drops alike.

    The plain comparison lets the scan skip rows by their statistics.
    """
    col = F.col(value) if isinstance(value, str) else value
    return (col > 0) & ~F.isnan(col)


def is_missing(col_name: str, data_type: T.DataType) -> Column:
    """True for a null value, or NaN in a floating-point column."""
    col = F.col(f"`{col_name}`")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_complete(schema: T.StructType) -> Column:
    """True when no column of the row is null (or NaN)."""
    cond = F.lit(True)
    for field in schema.fields:
        cond = cond & ~is_missing(field.name, field.dataType)
    return cond


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, rounded down.

    This counts 24-hour periods, not calendar-date boundaries, so 18:00 on one
    day to 09:00 fifteen days later is 14 days.
    """
    return F.floor(F.timestamp_diff("SECOND", start, end) / F.lit(86400)).cast("double")


def money(value: Column) -> Column:
    """Round an amount to a fixed-point decimal so sums do not depend on order."""
    return value.cast(T.DecimalType(28, 6))
