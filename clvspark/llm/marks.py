"""A filter of hashes: it lets through all that were added and few others."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter has about this many places for each hash, so that it lets through one other hash in so many.
ROOM = 32
#: Places of the smallest and the largest filter, of 2 MB and 128 MB.
LEAST, MOST = 1 << 24, 1 << 30


def hash_filter(hashes: DataFrame, column: str | Column) -> Broadcast:
    """Broadcast the filter of a column of 64-bit hashes.

    Its size follows the number of hashes, up to ``MOST`` places. Beyond that
    it lets more through, so what passes it still needs an exact join. Tasks
    build it in pieces of 4 KB; only these reach the driver.
    """
    column = F.col(column) if isinstance(column, str) else column
    found = hashes.select(column.alias("hash")).where("hash is not null")
    places = min(MOST, max(LEAST, 1 << (ROOM * found.count()).bit_length()))
    place = F.col("hash").bitwiseAND(places - 1) + 1
    # Hashes are shuffled, not bitmaps: each task's bitmaps would be nearly as large as the whole filter.
    bits = found.select(F.bitmap_bucket_number(place).alias("piece"), F.bitmap_bit_position(place).alias("bit")).repartition("piece")
    pieces = bits.groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = np.zeros((places >> 15, 1 << 12), np.uint8)
    for piece, bits in zip(*(c.to_pylist() for c in pieces.toArrow().columns)):
        marks[piece - 1] = np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(marks.ravel())


def passes(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through."""
    place = hashes.view(np.uint64) & np.uint64(8 * len(marks) - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
