"""Streaming jobs over invoice lines landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvspark.functions.predicates import money
from clvspark.operators.cleaning import clean_historical
from clvspark.schema import INVOICE_LINE_SCHEMA


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Invoice-line files under ``source`` (a folder or glob), oldest file first.

    A micro-batch takes files up to one of the two limits; set at most one.
    """
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def start_transactions_load(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append every line, unchanged, to a table partitioned by invoice month.

    The file sink records each committed micro-batch in the table's own log,
    so readers of ``table`` only ever see whole batches.
    """
    out = lines.withColumn("invoice_month", F.date_format("invoice_ts", "yyyy-MM"))
    writer = out.writeStream.format("parquet").outputMode("append").partitionBy("invoice_month")
    return _start(writer, checkpoint, available_now, processing_time).start(table)


def start_clean_lines(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Clean lines as they arrive (historical rules) and append them to ``table``."""
    writer = clean_historical(lines).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time).start(table)


def start_customer_state(
    lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep every customer's totals and activity up to date as lines arrive.

    ``read_customer_totals`` and ``read_customer_activity`` read the present
    state from ``folder`` at any time, also between two micro-batches.

    Spark's state store keeps the sums of each customer and the invoices seen,
    by key, so a micro-batch reads and changes only the state of the customers
    whose lines it holds. Their new sums go to ``customers/batch_id=<id>``. A
    replayed batch starts from the state before it and rewrites the same
    folder, so no line counts twice.

    The state grows with customers and invoices. Beyond what executors hold in
    memory, let the session keep it on disk: set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
    """
    clean = clean_historical(lines)
    sums = clean.select(
        "customer_id", "quantity", money(F.col("line_total")).alias("amount"), "invoice_ts", F.lit(0).cast("long").alias("new_invoices")
    )
    invoices = clean.select("customer_id", "invoice").dropDuplicates().select(
        "customer_id", *(F.lit(None).cast(sums.schema[c].dataType).alias(c) for c in ("quantity", "amount", "invoice_ts")), F.lit(1).cast("long").alias("new_invoices")
    )
    state = sums.unionByName(invoices).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("new_invoices").alias("invoices"),
        F.sum("quantity").alias("units"),
        F.sum("amount").cast("double").alias("revenue"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/customers/batch_id={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase, invoices, units and revenue per customer, as of the last micro-batch."""
    states = spark.read.parquet(f"{folder}/customers")
    columns = [c for c in states.columns if c not in ("customer_id", "batch_id")]
    newest = states.groupBy("customer_id").agg(F.max(F.struct("batch_id", *columns)).alias("state"))
    return newest.select("customer_id", *(f"state.{c}" for c in columns))


def read_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices, units and revenue per customer, as of the last micro-batch."""
    return read_customer_activity(spark, folder).select(
        "customer_id",
        F.col("invoices").alias("total_transaction"),
        F.col("units").alias("total_unit"),
        F.col("revenue").alias("total_price"),
    )
