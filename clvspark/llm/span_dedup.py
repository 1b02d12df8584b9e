"""Remove passages that an earlier document, or an earlier part of the same one, already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.marks import hash_filter, passes
from clvspark.llm.text import Words, group_of, record, signed, slices, spans_hash, words_of
from clvspark.workspace import table_path, write_table

_STOP = np.isin(np.arange(256), list(b".!?"))
_BLANK = np.isin(np.arange(256), list(b" \t\r\n"))


def _window(least_words: int) -> int:
    """Half a span: a passage of two and a half spans then always holds a whole one between equal cuts."""
    return max(least_words // 2, 1)


def _pieces(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each piece of a sentence, and the text and the sentence it is in.

    A sentence ends at a line feed, or at a full stop, exclamation or question
    mark before a blank. Within it, every run of ``window`` words is cut at its
    smallest word hash. So only words nearby decide where a cut falls, copies
    of a passage are cut alike, and no piece has more than ``window`` words.
    """
    data = words.data
    ends = np.flatnonzero((data == 10) | (_STOP[data] & np.append(_BLANK[data[1:]], True)))
    sentence = np.searchsorted(ends, words.starts)
    cut = np.diff(sentence, prepend=-1) != 0
    runs = max(len(sentence) - window + 1, 0)
    smallest, at = words.hashes[:runs].copy(), np.arange(runs)
    for i in range(1, window):
        smaller = np.flatnonzero(words.hashes[i : i + runs] < smallest)
        smallest[smaller] = words.hashes[smaller + i]
        at[smaller] = smaller + i
    cut[at[sentence[:runs] == sentence[len(sentence) - runs :]]] = True
    starts = np.flatnonzero(cut)
    return starts, group_of(words.starts[starts], words.text_starts), sentence[starts]


def _runs(starts: np.ndarray, texts: np.ndarray, word_count: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First piece and end of the shortest runs of ``least_words`` words that begin or end with each piece.

    Together they cover all of any longer run, its last pieces included.
    """
    edges = np.append(starts, word_count)
    first, last = np.searchsorted(texts, texts), np.searchsorted(texts, texts, side="right")
    ends = np.searchsorted(edges, starts + least_words)
    begins = np.searchsorted(starts, edges[1:] - least_words, side="right") - 1
    forward = np.flatnonzero(ends <= last)
    backward = np.flatnonzero((begins >= first) & (ends[begins] != np.arange(len(starts)) + 1))
    return np.append(forward, begins[backward]), np.append(ends[forward], backward + 1)


def _span_hashes(least_words: int):
    """The hash of every span."""
    schema = pa.schema([("hash", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raw in slices(batches, 1):
            words = words_of(raw)
            starts, texts, _ = _pieces(words, _window(least_words))
            begins, ends = _runs(starts, texts, len(words.starts), least_words)
            edges = np.append(starts, len(words.starts))
            yield record(schema, signed(spans_hash(words.hashes, edges[begins], edges[ends])))

    return run


def _spans(least_words: int, repeated):
    """Hash and place of the spans that may be repeated."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("pieces", pa.int32()), ("hash", pa.int64()), ("check", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, raw in slices(batches, 1):
            words = words_of(raw)
            starts, texts, _ = _pieces(words, _window(least_words))
            begins, ends = _runs(starts, texts, len(words.starts), least_words)
            edges = np.append(starts, len(words.starts))
            hashes = spans_hash(words.hashes, edges[begins], edges[ends])
            held = passes(repeated.value, hashes)
            begins, ends, hashes = begins[held], ends[held], hashes[held]
            check = spans_hash(words.hashes ^ np.uint64(0x5DEECE66D), edges[begins], edges[ends])
            number = begins - np.searchsorted(texts, texts[begins])
            ids = part.column(0).to_numpy(zero_copy_only=False)[texts[begins]]
            yield record(schema, ids, number.astype(np.int32), (ends - begins).astype(np.int32), signed(hashes), (check >> np.uint64(33)).astype(np.int32))

    return run


def _cut(least_words: int):
    """Take the listed pieces out of each text, up to where the next piece begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw, spans = text.as_py(), spans.as_py()
                gone = 0
                if spans:
                    words = words_of([raw])
                    starts, _, sentences = _pieces(words, _window(least_words))
                    covered = np.zeros(len(starts), bool)
                    for span in spans:
                        covered[span["piece"] : span["piece"] + span["pieces"]] = True
                    edges = np.append(words.starts[starts], len(raw))
                    edges[0] = 0
                    raw = b"".join(raw[a:b] for a, b, c in zip(edges[:-1], edges[1:], covered) if not c)
                    gone = len(np.unique(sentences[covered]))
                out.append(raw)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()), pa.array(removed, pa.int32())], ["doc_id", "text", "removed_sentences"])

    return run


def without_repeated_spans(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all text that lies in a repeated span, except where the span occurs first.

    A span is a run of ``least_words`` words or more, from the beginning of a
    sentence or a cut within one to another. Cuts lie at most half as many
    words apart, and copies of a passage are cut alike. So repeated sentences
    go as a whole, and a passage of two and a half times as many words is found
    wherever it stands; where it begins or ends within a sentence, fewer than
    ``least_words / 2`` words on that side may stay. Case and punctuation don't
    matter. "First" goes by doc_id, then by place in the text.

    Returns one row per input row: ``doc_id, text`` and ``removed_sentences``,
    the number of sentences that lost words.
    Null texts stay null, empty ones empty; a text that is repeated throughout
    becomes empty. Rows without doc_id come back as they are. Rows that repeat
    a doc_id count as one document, of which each keeps the same sentences.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    present = texts.where("doc_id is not null and text is not null")
    hashes = present.mapInArrow(_span_hashes(least_words), "hash long")
    repeated = write_table(hashes.groupBy("hash").count().where("count > 1").select("hash"), table_path(spark, "llm_repeated_hashes"))
    spans = present.mapInArrow(_spans(least_words, hash_filter(repeated, "hash")), "doc_id long, piece int, pieces int, hash long, check int")
    spans = write_table(spans, table_path(spark, "llm_spans"))
    first = F.min(F.struct("doc_id", "piece")).alias("first")
    repeated = spans.groupBy("hash", "check").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = write_table(repeated, table_path(spark, "llm_repeated_spans"))
    later = spans.join(repeated, ["hash", "check"]).where("first <> struct(doc_id, piece)")
    cuts = later.groupBy("doc_id").agg(F.collect_set(F.struct("piece", "pieces")).alias("spans"))
    cuts = write_table(cuts, table_path(spark, "llm_span_cuts"))
    return (
        texts.join(cuts, "doc_id", "left").select("doc_id", "text", "spans")
        .mapInArrow(_cut(least_words), "doc_id long, text binary, removed_sentences int")
        .select("doc_id", F.col("text").cast("string").alias("text"), "removed_sentences")
    )
