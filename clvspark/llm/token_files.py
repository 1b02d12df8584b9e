"""Token ids in Arrow files that training jobs can map into memory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.text import record, slices
from clvspark.llm.tokens import CALL_BYTES, encoder
from clvspark.workspace import table_path, write_table

#: Sequences in one record batch.
BATCH = 512

_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class _SequenceWriter:
    """Cut a flow of ids into equal rows; the last one is padded and its mask says where."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self._length, self._dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype.newbyteorder("="))
        self._schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._file = pa.ipc.new_file(sink, self._schema)
        self._held: list[np.ndarray] = []
        self._count = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._count += len(ids)
        self.written += len(ids)
        if self._count >= BATCH * self._length:
            self._flush(self._count // self._length * self._length)

    def _flush(self, whole: int) -> None:
        flat = np.concatenate(self._held)
        for start in range(0, whole, BATCH * self._length):
            ids = flat[start : min(start + BATCH * self._length, whole)]
            mask = np.ones(-(-len(ids) // self._length) * self._length, bool)
            mask[len(ids) :] = False
            ids = np.concatenate([ids, np.zeros(len(mask) - len(ids), self._dtype)])
            rows = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
            self._file.write_batch(pa.record_batch(rows, schema=self._schema))
        self._held, self._count = [flat[whole:]], len(flat) - whole

    def close(self) -> None:
        if self._count:
            self._flush(self._count)
        self._file.close()


def _write(path: str, end_id: int, length: int, folder: str):
    schema = pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, documents = encoder(path, end_id), None, 0
        for batch, texts in slices(batches, 1, CALL_BYTES):
            if writer is None:  # a name of its own for each attempt: only a finished task's name is listed
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                sinks = [store.open_output_stream(f"{root}/{name}.{kind}.arrow") for kind in ("ids", "documents")]
                writer = _SequenceWriter(sinks[0], length, encode.dtype)
                index = pa.ipc.new_file(sinks[1], _DOCUMENTS)
            starts, sizes = [], []
            for ids in encode(texts):
                starts.append(writer.written)
                writer.add(ids)
                sizes.append(writer.written - starts[-1])
            index.write_batch(record(_DOCUMENTS, batch.column(0), starts, sizes))
            documents += batch.num_rows
        if writer:
            writer.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield record(schema, [TaskContext.get().partitionId()], [f"{folder}/{name}"], [documents], [writer.written])

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 1, length: int = 2048,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode all documents and write their ids in ascending doc_id order.

    Every task writes two Arrow files below ``folder`` (by default a new one in
    the shared folder): ``.ids.arrow`` holds fixed-size lists ``ids`` and
    ``mask``, one row per sequence of ``length`` ids, and ``.documents.arrow``
    where each document starts. Both can be mapped into memory, and any row
    read without the rest. Documents follow one another, each with ``end_id``
    behind it; only a file's last sequence is padded.

    Returns the list of files in order: ``part, file`` (path without ending),
    ``documents, tokens`` and ``start``, the ids in all files before. Files
    that are not listed come from failed attempts. Null texts count as empty;
    null ids come first and repeated ids are all written, in no set order
    among them. Other columns are ignored; an empty table gives an empty list.
    """
    spark = docs.sparkSession
    folder = folder or table_path(spark, "llm_token_files")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = texts.mapInArrow(_write(tokenizer_path, end_id, length, folder), "part int, file string, documents long, tokens long")
    files = write_table(files, table_path(spark, "llm_token_file_list"))
    return files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*_DOCUMENTS, ("ids", pa.binary())])
    for batch in batches:
        for file, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(f"{path}.ids.arrow") as source, store.open_input_file(f"{path}.documents.arrow") as listed:
                rows, index = pa.ipc.open_file(source), pa.ipc.open_file(listed)
                held, reached, at = np.zeros(0, np.uint32), 0, 0  # ids from place ``reached`` on
                for k in range(index.num_record_batches):
                    part = index.get_batch(k)
                    out, first, size = [], 0, 0
                    for i, (start, count) in enumerate(zip(part["start"].to_pylist(), part["n_tokens"].to_pylist())):
                        held, reached = held[start - reached :], start
                        if len(held) < count:  # only then copied: many documents lie in one batch
                            parts, have = [held], len(held)
                            while have < count:
                                more = rows.get_batch(at)["ids"].flatten().to_numpy().astype("<u4")
                                parts.append(more)
                                have, at = have + len(more), at + 1
                            held = np.concatenate(parts)
                        out.append(held[:count].tobytes())
                        size += count
                        if size > 1 << 22 or i == part.num_rows - 1:
                            some = part.slice(first, i + 1 - first)
                            yield record(schema, some["doc_id"], some["start"].to_numpy() + before, some["n_tokens"], pa.array(out, pa.binary()))
                            out, first, size = [], i + 1, 0


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in listed token files: ``doc_id, start, n_tokens`` and ``ids``.

    ``files`` is what ``write_token_files`` returned. ``start`` counts the ids
    of all documents before; ``ids`` are little-endian unsigned 32-bit numbers.
    Every file has a task of its own.
    """
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
