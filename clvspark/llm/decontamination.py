"""Find benchmark items that occur inside training documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.marks import hash_filter, passes
from clvspark.llm.text import group_of, record, shingles, signed, slices, words_of
from clvspark.workspace import table_path, write_table

_ITEM = pa.schema([("item", pa.int64()), ("run_words", pa.int32()), ("hash", pa.int64()), ("needed", pa.int32()), ("size", pa.int32()), ("sketch", pa.bool_())])


def _item_shingles(size: int, containment: float):
    """Each item's distinct shingles; the sketch holds its smallest hashes.

    Items are partitioned by their number of shingles. A document that holds
    the needed share of an item of ``n`` shingles misses at most ``n - needed``
    of them, so a sketch of one more always meets such a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of([text]).hashes
                if not len(words):
                    continue
                hashes = np.unique(shingles(words, np.zeros(len(words), np.int64), size)[0])
                n = len(hashes)
                needed = max(1, math.ceil(containment * n - 1e-9))
                yield record(
                    _ITEM, np.full(n, item), np.full(n, min(size, len(words)), np.int32), signed(hashes),
                    np.full(n, needed, np.int32), np.full(n, n, np.int32), np.arange(n) <= n - needed,
                )

    return run


def _document_hits(sizes: list[int], sketch, known):
    """Hashes of a document that may belong to items, if one may be in a sketch."""
    schema = pa.schema([("row", pa.int64()), ("hash", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            words = words_of(texts)
            owner = group_of(words.starts, words.text_starts)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            for size in sizes:
                hashes, docs = shingles(words.hashes, owner, size, short=False)
                met = np.zeros(len(texts), bool)
                met[docs[passes(sketch.value, hashes)]] = True
                held = met[docs] & passes(known.value, hashes)
                yield record(schema, ids[docs[held]], signed(hashes[held]))

    return run


def contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Pairs of document and item where the document holds the item's text.

    Returns ``doc_id, item_id, containment``: the share of the item's distinct
    shingles that the document has, at least the given one. An item of fewer
    than ``shingle_words`` words is found where all its words stand in a row;
    an item without words, or null, is found nowhere. Rows that repeat a
    doc_id count as one document; items that repeat an item_id keep the best
    match. Rows without an id and other columns are ignored; an empty table on
    either side gives no rows.

    Documents are read once. What leaves that scan are only the shingles that
    pass fixed-size filters of the items' shingles; the exact count follows in
    a join, so the items may outgrow any filter.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_col).alias("item_id"), F.col("text").cast("binary").alias("text")).where("item_id is not null and text is not null")
    named = named.distinct().withColumn("item", F.xxhash64("item_id", "text"))
    named = write_table(named, table_path(spark, "llm_items"))
    parts = named.select("item", "text").mapInArrow(
        _item_shingles(shingle_words, containment), "item long, run_words int, hash long, needed int, size int, sketch boolean"
    )
    parts = write_table(parts, table_path(spark, "llm_item_shingles"))
    sizes = sorted(r[0] for r in parts.select("run_words").distinct().collect())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id is not null and text is not null")
    hits = texts.mapInArrow(_document_hits(sizes, hash_filter(parts.where("sketch"), "hash"), hash_filter(parts, "hash")), "doc_id long, hash long")
    hits = write_table(hits.distinct(), table_path(spark, "llm_item_hits"))
    found = (
        hits.join(parts, "hash").groupBy("doc_id", "item", "size", "needed")
        .agg(F.count(F.lit(1)).alias("held"), F.bool_or("sketch").alias("candidate"))
        .where("candidate and held >= needed")
    )
    return (
        found.join(named.select("item", "item_id"), "item").groupBy("doc_id", "item_id")
        .agg(F.max(F.col("held") / F.col("size")).alias("containment"))
    )
