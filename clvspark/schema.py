"""Column names and types of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per invoice line, as exported by the shop.
INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

# Per-customer purchase summary, times in weeks.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("tenure", T.DoubleType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Column headers of the shop's spreadsheet export, mapped to our names.
WORKBOOK_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def conform(df: DataFrame, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Rename user columns to ours and cast them to the declared types.

    Columns not in the schema are kept after the declared ones, so that a null
    in them still counts for the incomplete-line filter.
    """
    if rename:
        df = df.select([F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns])
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)
