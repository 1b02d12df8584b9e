"""Customer lifetime value analytics on Spark DataFrames.

Every job is a function from DataFrames to DataFrames: clean invoice lines,
cap outliers, summarise customers, fit the BG/NBD purchase model and the
Gamma-Gamma spend model with distributed aggregations, forecast purchases and
discounted value, then rank and segment customers.
"""

__version__ = "0.3.0"

from clvspark.schema import INVOICE_LINE_COLUMNS, INVOICE_LINE_SCHEMA, SUMMARY_SCHEMA

__all__ = ["INVOICE_LINE_COLUMNS", "INVOICE_LINE_SCHEMA", "SUMMARY_SCHEMA"]
