"""Streaming ingest of spreadsheet uploads as they land."""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvspark.sources.workbooks import ingest_workbooks
from clvspark.workspace import exists


def read_upload_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, relative_paths: bool = True
) -> DataFrame:
    """``.xlsx`` files landing anywhere under ``folder``, oldest first, as a binary file stream.

    With ``relative_paths`` a file's ``path`` is its path below ``folder``
    (starting with ``/``), as the uploader named it.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder).withColumn(
        "modified_at", F.col("modificationTime").cast("timestamp_ntz")
    ).drop("modificationTime")
    if relative_paths:
        root = folder.rstrip("/")
        df = df.withColumn(
            "path", F.regexp_replace("path", "^(file:)?" + re.escape(root), "")
        )
    return df


def start_workbook_ingest(
    uploads: DataFrame,
    sheet: str,
    lines: str,
    quarantine: str,
    registry: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest each micro-batch of uploads into typed lines and quarantined rejects.

    ``registry`` remembers the content hash of every file taken, per batch, so a
    file whose bytes arrived before is recorded as ``duplicate_file`` and not
    read again, across restarts. Every output is written to a folder named by
    the batch id, so a replayed batch replaces its own output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("path", "modified_at", "length", "content").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            digests = files.select("path", F.sha2(F.col("content"), 256).alias("digest"))
            if exists(spark, registry):
                seen = spark.read.schema("digest string, batch_id long").parquet(registry).where(F.col("batch_id") < batch_id).select("digest")
            else:  # the first batch
                seen = spark.createDataFrame([], "digest string")
            repeats = digests.join(seen, "digest", "left_semi")
            fresh = files.join(repeats.select("path"), "path", "left_anti")
            typed, rejects, release = ingest_workbooks(fresh, [sheet], order=("modified_at", "path"))
            try:
                typed.drop("sheet").write.mode("overwrite").parquet(f"{lines}/batch_id={batch_id}")
                seen_rejects = repeats.select(
                    "path",
                    F.lit(None).cast("string").alias("sheet"),
                    F.lit(None).cast("int").alias("sheet_row"),
                    F.lit("duplicate_file").alias("reason"),
                )
                rejects.unionByName(seen_rejects).write.mode("overwrite").parquet(
                    f"{quarantine}/batch_id={batch_id}"
                )
                new_digests = digests.join(repeats.select("path"), "path", "left_anti")
                new_digests.select("digest").distinct().write.mode("overwrite").parquet(
                    f"{registry}/batch_id={batch_id}"
                )
            finally:
                release()
        finally:
            files.unpersist()

    writer = uploads.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
