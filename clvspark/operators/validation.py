"""Rule checks on exported per-customer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _missing(c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col.cast("double"))


def summary_reason():
    """The first rule a summary row breaks, or null for a valid row.

    Rules, in order: ``missing_value`` (frequency, recency or tenure missing),
    ``bad_frequency`` (negative), ``bad_tenure`` (not positive),
    ``bad_recency`` (negative, above tenure, or non-zero without repeat
    purchases), ``bad_monetary`` (missing or not positive with repeat
    purchases, or negative). NaN counts as missing.
    """
    f, rec, ten, mon = (F.col(c) for c in ("frequency", "recency", "tenure", "monetary"))
    mon_missing = _missing("monetary")
    return (
        F.when(_missing("frequency") | _missing("recency") | _missing("tenure"), "missing_value")
        .when(f < 0, "bad_frequency")
        .when(ten <= 0, "bad_tenure")
        .when((rec < 0) | (rec > ten) | ((rec != 0) & (f == 0)), "bad_recency")
        .when(
            ((f > 0) & (mon_missing | (mon <= 0))) | (~mon_missing & (mon < 0)),
            "bad_monetary",
        )
    )


def validate_summaries(summaries: DataFrame) -> DataFrame:
    """All input columns plus ``valid`` and ``reason``."""
    return summaries.withColumn("reason", summary_reason()).withColumn(
        "valid", F.col("reason").isNull()
    )
