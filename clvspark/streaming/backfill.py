"""Bring stored tables into the streaming jobs, in the order in which their rows arrived.

A stream that starts late first has to take in what is already stored. These
jobs cut a table into slices by arrival time, land them one after another with
distributed writes, and run the stream after each, so that it also proves to go
on from its checkpoint. A run takes its slice as one micro-batch: each batch
loads the whole state of its customers' partitions, so batches of a fixed size
would make the work grow with the square of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvspark.streaming import lines as line_streams
from clvspark.streaming import workbooks as upload_streams
from clvspark.workspace import work_root


def _folder(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}-{uuid.uuid4().hex[:10]}"


def landed(table: DataFrame, arrival: str, landing: str, runs: int = 2) -> Iterator[None]:
    """Write ``table`` below ``landing`` in ``runs`` slices of equal time span, by arrival; pause after each.

    Few tasks hold the rows of a short time span, as stored files follow the
    time too. So a slice is as long as the pauses allow.
    """
    low, high = table.agg(F.min(arrival), F.max(arrival)).first()
    if low is None:
        table.write.parquet(f"{landing}/slice=0")
        yield
        return
    edges = [low + (high - low) / runs * k for k in range(runs)]
    for k, start in enumerate(edges):
        rows = table.where(F.col(arrival) >= F.lit(start))
        if k < runs - 1:
            rows = rows.where(F.col(arrival) < F.lit(edges[k + 1]))
        rows.write.parquet(f"{landing}/slice={k}")
        yield


def _backfill_lines(spark: SparkSession, data_dir: str, name: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    folder = _folder(spark, name)
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    for _ in landed(lines, "loaded_at", f"{folder}/landing"):
        stream = line_streams.read_line_stream(spark, f"{folder}/landing/*")
        start(stream, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/table"


def transactions_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines, landed in arrival order in a table partitioned by month."""
    return spark.read.parquet(_backfill_lines(spark, data_dir, "transactions", line_streams.start_transactions_load))


def streaming_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that pass the historical cleaning, appended as they arrive."""
    return spark.read.parquet(_backfill_lines(spark, data_dir, "clean_lines", line_streams.start_clean_lines))


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units and revenue per customer, kept current with every micro-batch."""
    return line_streams.read_customer_totals(spark, _backfill_lines(spark, data_dir, "customer_totals", line_streams.start_customer_state))


def streaming_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, invoices, units and revenue per customer, kept current with every micro-batch."""
    return line_streams.read_customer_activity(spark, _backfill_lines(spark, data_dir, "customer_rfm", line_streams.start_customer_state))


def streaming_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of one sheet of every uploaded workbook, taken in as files arrive.

    The stream takes all that is new as one batch, so that of equal files the first
    uploaded counts, in whatever order the files were written.
    """
    folder = _folder(spark, "uploads")
    files = spark.read.parquet(f"{data_dir}/workbook_files.parquet")
    for _ in landed(files, "modified_at", f"{folder}/landing", runs=4):
        uploads = spark.readStream.schema(files.schema).parquet(f"{folder}/landing/*")
        upload_streams.start_workbook_ingest(
            uploads, "Year 2009-2010", f"{folder}/lines", f"{folder}/quarantine", f"{folder}/registry", f"{folder}/checkpoint"
        ).awaitTermination()
    return spark.read.parquet(f"{folder}/lines").drop("batch_id")
