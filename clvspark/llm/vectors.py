"""Embeddings as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Replace each vector by ``vector``: its entries times ``scale``, rounded down, as 32-bit integers in bytes.

    Rows whose vector is null or holds a null or non-finite entry are left
    out. Zeros at a vector's end are not stored, so a short vector equals one
    filled up with zeros. An entry that needs more than 32 bits is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
            entries = lists.flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(size)), size)
            finite = np.isfinite(entries)
            usable = lists.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~finite], minlength=len(size)) == 0)
            whole = np.floor(scale * np.where(finite & usable[row], entries, 0.0))
            if (np.abs(whole) >= 2**31).any():
                raise ValueError(f"an entry times {scale} needs more than 32 bits")
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            held = np.zeros(len(size), np.int64)
            np.maximum.at(held, row, np.where(whole != 0, place + 1, 0))
            data = whole[place < held[row]].astype("<i4")
            ends = (4 * np.append(0, np.cumsum(held))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            out = pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], [*batch.schema.names[:-1], "vector"])
            yield out.filter(pa.array(usable))

    others = [c for c in vectors.columns if c != vector_col]
    rows = vectors.select(*others, F.col(vector_col).cast("array<double>").alias("vector"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kept}, vector binary")


def matrix(vectors: Sequence[bytes], width: int = 0) -> np.ndarray:
    """One row of integers per stored vector, filled up with zeros to the longest or to ``width``."""
    sizes = np.array([len(v) // 4 for v in vectors], np.int64)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(vectors), "<i4")
    return out
