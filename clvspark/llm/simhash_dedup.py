"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.components import connected_components
from clvspark.workspace import table_path, write_table

SEED = 42
_BLOCK = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Words are runs of non-blank bytes with A-Z in lower case. Every shingle of
    ``shingle_words`` words counts, repeats included; fewer words are one
    shingle. A bit is set when it is set in more than half of the shingle
    hashes. A text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros((8, 8), np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, _BLOCK)]:
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.bincount((octets + _COLUMN).ravel(), minlength=2048).reshape(8, 256) @ _BITS
        total += len(block)
    return int(np.packbits(ones.ravel() * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, fingerprint`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    Every fingerprint visits all values within half the distance, rounded up.
    Two fingerprints within ``max_bits`` meet at one of those values, one of
    them with at most half the distance rounded down. At each meeting value
    the smallest such fingerprint is linked with the others, so links grow
    with the visits, not with the pairs, and no connection is lost. A value is
    met by no more fingerprints than it has variants, which bounds each group.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    visits = (
        prints.select("fingerprint", F.explode(F.lit(signed)).alias("mask"))
        .select("fingerprint", F.bit_count("mask").alias("bits"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    )
    hub = F.min(F.when(F.col("bits") <= near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (
        visits.select("fingerprint", hub.alias("hub"))
        .where("fingerprint <> hub").distinct()
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)
        .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (long) and
    ``component_id``, the smallest doc_id of the group. Null and empty texts
    share fingerprint 0 and link like any other. Rows that repeat a doc_id
    each get a row. A row without doc_id joins its group but never names it; a
    group without any doc_id has a null component_id. Other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = write_table(fingerprints(docs, shingle_words, id_col, text_col), table_path(spark, "llm_fingerprints"))
    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), table_path(spark, "llm_fingerprint_ids"))
    parts = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    rooted = write_table(rooted, table_path(spark, "llm_fingerprint_roots"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = write_table(rooted.join(names, "root").select("fingerprint", "component_id"), table_path(spark, "llm_fingerprint_groups"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
