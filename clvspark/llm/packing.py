"""Pack tokenized documents into training sequences by cutting-stock column generation."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clvspark.llm.text import record, slices
from clvspark.llm.tokens import CALL_BYTES, encoder
from clvspark.workspace import table_path, write_table

#: Piece lengths are counted in so many classes at most.
CLASSES = 256
#: The linear program may use this share of sequences more than the best one.
TOLERANCE = 0.001


def _best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence: an unbounded knapsack by dynamic programming."""
    best = np.full(2 * capacity + 1, -np.inf)  # of each room; negative rooms come first and can't be
    best[capacity] = 0.0
    last = [-1] * (capacity + 1)
    from_room = capacity - widths
    for room in range(1, capacity + 1):
        worth = best[from_room + room] + values
        top = worth.argmax()
        if worth[top] > best[capacity + room - 1] + 1e-12:
            best[capacity + room], last[room] = worth[top], top
        else:
            best[capacity + room] = best[capacity + room - 1]
    pattern, room = np.zeros(len(widths), np.int64), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= widths[last[room]]
    return best[-1], pattern


def cutting_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences use each, so that every piece has a place.

    ``widths`` are distinct and ascending. Solves the linear program that
    covers the demand with the fewest sequences. Its columns are patterns; the
    simplex method starts from one width per pattern and asks the knapsack for
    a better pattern until there is none. Counts are rounded down, and the few
    pieces left over go where they first fit, longest first.
    """
    n = len(widths)
    if not n:
        return []
    patterns = np.diag(capacity // widths)
    inverse = np.diag(1.0 / (capacity // widths))
    # A slight change of the demand keeps the method from going in circles.
    wanted = demand + np.random.default_rng(1).random(n) * 1e-4
    amounts = inverse @ wanted
    while True:
        worth, pattern = _best_pattern(inverse.sum(axis=0), widths, capacity)
        if worth <= 1 + TOLERANCE:  # no plan needs fewer than the present number divided by this worth
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-10, amounts / np.maximum(change, 1e-10), np.inf)
        out = int(ratio.argmin())
        amounts -= ratio[out] * change
        amounts[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    uses = np.maximum(np.floor(amounts), 0).astype(np.int64)
    left = demand - patterns @ uses
    while (left < 0).any():  # the changed demand may give one piece too many
        uses[np.flatnonzero(patterns[np.flatnonzero(left < 0)[0]] * uses)[0]] -= 1
        left = demand - patterns @ uses
    plan = [(patterns[:, k], int(uses[k])) for k in range(n) if uses[k]]
    rooms: list[int] = []
    rest: list[np.ndarray] = []
    for i in range(n - 1, -1, -1):
        for _ in range(left[i]):
            k = next((k for k, room in enumerate(rooms) if room >= widths[i]), len(rooms))
            if k == len(rooms):
                rooms.append(capacity)
                rest.append(np.zeros(n, np.int64))
            rooms[k] -= widths[i]
            rest[k][i] += 1
    return plan + [(pattern, 1) for pattern in rest]


def _pieces(path: str, end_id: int, length: int):
    """Cut each document's ids into full sequences and a rest."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path, end_id)
        for part, texts in slices(batches, 1, CALL_BYTES):
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), encode(texts)):
                ids = ids.astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids)))
            if rows:
                yield record(schema, *zip(*rows))

    return run


def _places(plan: list[tuple[np.ndarray, int]], widths: np.ndarray):
    """Give the piece of a width and rank its sequence: pattern after pattern, as each has room for that width."""
    starts, keys, per, first = np.zeros(len(widths), np.int64), [], [], []
    sequence = 0
    for pattern, uses in plan:
        for i in np.flatnonzero(pattern):
            keys.append((int(widths[i]) << 48) + int(starts[i]))
            per.append(pattern[i])
            first.append(sequence)
            starts[i] += pattern[i] * uses
        sequence += uses
    order = np.argsort(np.array(keys, np.int64))
    keys, per, first = (np.array(x, np.int64)[order] for x in (keys, per, first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = (batch["width"].to_numpy().astype(np.int64) << 48) + batch["rank"].to_numpy()
            at = np.searchsorted(keys, place, side="right") - 1
            yield batch.append_column("sequence_id", pa.array(first[at] + (place - keys[at]) // per[at]))

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lay the token ids of all documents, each with ``end_id`` behind it, into sequences of ``length`` ids.

    Returns one row per piece of a document: ``doc_id, start`` (ids of its
    document before it), ``length, ids_crc32`` (over its ids as little-endian
    unsigned 32-bit numbers, to verify a later encoding), ``doc_tokens,
    sequence_id`` and ``offset`` (place in the sequence, without gaps). A
    document longer than a sequence fills whole ones; only its rest is packed
    with others. Null texts count as empty, which leaves the end id. Repeated
    rows are packed each; a null doc_id stays null. Other columns are ignored;
    an empty table gives no rows.

    Only the histogram of lengths, at most a few hundred numbers, reaches the
    driver. Pieces of one length are ranked by partition, so it doesn't matter
    how many documents share it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    unit = max(1, length // CLASSES)
    capacity = length // unit
    width = F.least(F.ceil(F.col("length") / unit), F.lit(capacity)).cast("int")
    pieces = texts.mapInArrow(_pieces(tokenizer_path, end_id, length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = write_table(pieces.withColumns({"width": width, "part": F.spark_partition_id()}), table_path(spark, "llm_pieces"))
    counts = pieces.groupBy("width", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = counts.groupBy("width").agg(F.sum("n").alias("n")).orderBy("width").collect()
    widths = np.array([r["width"] for r in histogram], np.int64)
    plan = cutting_patterns(widths, np.array([r["n"] for r in histogram], np.int64), capacity)
    before = F.sum("n").over(Window.partitionBy("width").orderBy("part")) - F.col("n")
    in_part = F.row_number().over(Window.partitionBy("width", "part").orderBy("doc_id", "start", "ids_crc32"))
    ranked = (
        pieces.withColumn("in_part", in_part).join(counts.select("width", "part", before.alias("before")), ["width", "part"])
        .withColumn("rank", F.col("before") + F.col("in_part") - 1).drop("before", "in_part", "part")
    )
    placed = ranked.mapInArrow(_places(plan, widths), StructType([*ranked.schema.fields, StructField("sequence_id", LongType())]))
    offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank")) - F.col("length")
    return placed.withColumn("offset", offset).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
