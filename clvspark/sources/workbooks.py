"""Spark ingest of uploaded spreadsheet exports into typed invoice lines.

The input is a binary file listing (``path``, ``modified_at``, ``length``,
``content``), as ``spark.read.format("binaryFile")`` produces. Byte-identical
re-uploads are found by content hash and only the copy with the smallest path
is read. Files are decoded on the executors with ``mapInArrow``; each data row
comes back as raw cells and Spark expressions convert them, so a bad value
becomes a quarantined row with a reason instead of a failed job.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvspark.operators.partitioning import parallel
from clvspark.schema import WORKBOOK_HEADERS
from clvspark.sources import xlsx
from clvspark.sources.xlsx import UnreadableWorkbook, open_workbook

# The decoder depends only on the standard library; shipping it by value lets
# executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(xlsx)

CELL_COLUMNS = list(WORKBOOK_HEADERS.values())
LINE_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id", "country",
]
RAW_SCHEMA = (
    "path string, kind string, error string, sheets array<string>, sheet string, sheet_row int, "
    + ", ".join(f"{c}_text string, {c}_num double" for c in CELL_COLUMNS)
)
ROW_REASONS = ["bad_quantity", "bad_date", "bad_price", "bad_customer"]


def _arrow_schema() -> pa.Schema:
    fields = [
        pa.field("path", pa.string()),
        pa.field("kind", pa.string()),
        pa.field("error", pa.string()),
        pa.field("sheets", pa.list_(pa.string())),
        pa.field("sheet", pa.string()),
        pa.field("sheet_row", pa.int32()),
    ]
    for c in CELL_COLUMNS:
        fields += [pa.field(f"{c}_text", pa.string()), pa.field(f"{c}_num", pa.float64())]
    return pa.schema(fields)


def raw_cells(files: DataFrame, sheets: list[str] | None, batch_rows: int = 8192) -> DataFrame:
    """One ``file`` row per workbook (sheet names or error) and one ``row`` row per data row."""
    schema = _arrow_schema()
    wanted = None if sheets is None else list(sheets)

    def decode(batches):
        buffer = {name: [] for name in schema.names}

        def emit(path, kind, error, names, sheet, row_no, cells):
            buffer["path"].append(path)
            buffer["kind"].append(kind)
            buffer["error"].append(error)
            buffer["sheets"].append(names)
            buffer["sheet"].append(sheet)
            buffer["sheet_row"].append(row_no)
            for c in CELL_COLUMNS:
                text, number = cells.get(c, (None, None))
                buffer[f"{c}_text"].append(text)
                buffer[f"{c}_num"].append(number)

        def flush():
            batch = pa.RecordBatch.from_pydict(buffer, schema=schema)
            for values in buffer.values():
                values.clear()
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                try:
                    names, rows = open_workbook(contents[i].as_py(), WORKBOOK_HEADERS, wanted)
                except UnreadableWorkbook:
                    emit(path, "file", "unreadable", None, None, None, {})
                    continue
                emit(path, "file", None, names, None, None, {})
                for sheet, row_no, cells in rows:
                    emit(path, "row", None, None, sheet, row_no, cells)
                    if len(buffer["path"]) >= batch_rows:
                        yield flush()
            if buffer["path"]:
                yield flush()

    return files.select("path", "content").mapInArrow(decode, RAW_SCHEMA)


def duplicate_files(hashed: DataFrame, order: tuple[str, ...] = ("path",)) -> tuple[DataFrame, DataFrame]:
    """(first copies, duplicates) from paths and digests: per digest the first file by ``order`` is kept.

    Only paths and hashes are shuffled; the duplicates come with reason
    ``duplicate_file``.
    """
    first = hashed.groupBy("digest").agg(F.min_by("path", F.struct(*order, "path")).alias("path"))
    dupes = (
        hashed.join(first.withColumnRenamed("path", "first_path"), "digest")
        .where(F.col("path") != F.col("first_path"))
        .select("path", F.lit("duplicate_file").alias("reason"))
    )
    return first.select("path"), dupes


def _text(name: str) -> Column:
    text = F.col(f"{name}_text")
    return F.when(text != "", text)


def _number(name: str) -> Column:
    return F.col(f"{name}_num")


def _digits(name: str) -> Column:
    """Text as written, or a numeric cell as its integer digits."""
    num = _number(name)
    as_text = F.when((F.abs(num) < 1e18) & (num == F.floor(num)), num.cast("bigint").cast("string")).otherwise(num.cast("string"))
    return F.coalesce(_text(name), as_text)


_DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _timestamp_from_text(text: Column) -> Column:
    parts = [F.regexp_extract(text, _DATE_TEXT, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(_DATE_TEXT), F.try_make_timestamp_ntz(*parts))


def _timestamp_from_serial(num: Column) -> Column:
    """Date serial number: days since 1899-12-30, fraction = time of day, to the second.

    Null outside the years 1 to 9999.
    """
    seconds = F.when(num.between(-693593, 2958465.9), F.round(num * F.lit(86400.0))).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))


def typed_lines(rows: DataFrame) -> DataFrame:
    """Convert raw cells to typed columns and name the first failing check.

    quantity, price and customer_id convert only from numeric cells (customer
    ids must be whole numbers); invoice_ts from a serial number or from text
    ``YYYY-MM-DD HH:MM:SS``. Empty text is null, never an error.
    """
    ts_text = _text("invoice_ts")
    ts_num = _number("invoice_ts")
    cust = _number("customer_id")
    whole = (F.abs(cust) < 9e18) & (cust == F.floor(cust))
    typed = rows.select(
        "path",
        "sheet",
        "sheet_row",
        _digits("invoice").alias("invoice"),
        _digits("stock_code").alias("stock_code"),
        _digits("description").alias("description"),
        _number("quantity").alias("quantity"),
        F.coalesce(
            F.when(ts_num.isNotNull(), _timestamp_from_serial(ts_num)),
            _timestamp_from_text(ts_text),
        ).alias("invoice_ts"),
        _number("price").alias("price"),
        F.when(whole, cust.cast("bigint")).alias("customer_id"),
        _digits("country").alias("country"),
        F.when(_text("quantity").isNotNull(), "bad_quantity")
        .when(
            (ts_text.isNotNull() & _timestamp_from_text(ts_text).isNull())
            | (ts_num.isNotNull() & _timestamp_from_serial(ts_num).isNull()),
            "bad_date",
        )
        .when(_text("price").isNotNull(), "bad_price")
        .when(_text("customer_id").isNotNull() | (cust.isNotNull() & ~whole), "bad_customer")
        .alias("reason"),
    )
    return typed


def ingest_workbooks(files: DataFrame, sheets: list[str] | None, order: tuple[str, ...] = ("path",)):
    """Return ``(lines, rejects, release)`` for the given sheets (``None``: every sheet).

    ``lines``: path, sheet, sheet_row and the eight typed line columns.
    ``rejects``: path, sheet, sheet_row (null for a whole file) and reason:
    ``duplicate_file``, ``unreadable``, ``missing_sheet`` (single-sheet reads),
    or the first failing cell check of a row. Of equal files the first by
    ``order`` counts. Call ``release()`` once both are
    written: each file is hashed and decoded once and the results are cached
    until then.
    """
    hashed = files.select("path", *(c for c in order if c != "path"), F.sha2(F.col("content"), 256).alias("digest")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    first, dupes = duplicate_files(hashed, order)
    to_read = parallel(files.join(first, "path", "left_semi"), "path")
    raw = raw_cells(to_read, sheets).persist(StorageLevel.MEMORY_AND_DISK)
    file_rows = raw.where(F.col("kind") == "file")
    file_reason = F.when(F.col("error").isNotNull(), F.col("error"))
    if sheets is not None:
        for sheet in sheets:
            file_reason = file_reason.when(~F.array_contains(F.col("sheets"), sheet), "missing_sheet")
    file_rejects = file_rows.select(
        "path",
        F.lit(None).cast("string").alias("sheet"),
        F.lit(None).cast("int").alias("sheet_row"),
        file_reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
    typed = typed_lines(raw.where(F.col("kind") == "row"))
    lines = typed.where(F.col("reason").isNull()).select("path", "sheet", "sheet_row", *LINE_COLUMNS)
    row_rejects = typed.where(F.col("reason").isNotNull()).select("path", "sheet", "sheet_row", "reason")
    rejects = dupes.select(
        "path",
        F.lit(None).cast("string").alias("sheet"),
        F.lit(None).cast("int").alias("sheet_row"),
        "reason",
    ).unionByName(file_rejects).unionByName(row_rejects)

    def release() -> None:
        raw.unpersist()
        hashed.unpersist()

    return lines, rejects, release
