"""Typed readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvspark.schema import INVOICE_LINE_COLUMNS, SUMMARY_COLUMNS, INVOICE_LINE_SCHEMA, SUMMARY_SCHEMA, conform


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines with the declared column types, in declared order."""
    return conform(spark.read.parquet(path), INVOICE_LINE_SCHEMA).select(*INVOICE_LINE_COLUMNS)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Exported per-customer summaries (frequency counts repeat purchases)."""
    return conform(spark.read.parquet(path), SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)


def read_workbook_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Uploaded spreadsheet files laid out as a binary file listing.

    ``fmt="binaryFile"`` reads a folder of ``.xlsx`` files directly; a Parquet
    table with the same columns (path, modified_at, length, content) also works.
    """
    if fmt == "binaryFile":
        return (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true")
            .load(path)
            .withColumnRenamed("modificationTime", "modified_at")
        )
    return spark.read.parquet(path)
