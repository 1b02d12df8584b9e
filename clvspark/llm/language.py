"""Name the language of each text, and of the parts of mixed ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.text import slices

UNKNOWN = "und"

#: First code points of the ranges that tell scripts apart; 0 is Latin and what precedes Greek.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # Bengali and other Indic scripts
    0x0E00,  # Thai
    0x0E80,  # Lao, Tibetan, Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin, extended, and symbols
    0x3040,  # Japanese kana
    0x3100,  # Han
    0xAC00,  # Hangul syllables
    0xD7B0,  # others
])
_SAME_SCRIPT = {11: 16, 13: 0}

_GRAMS = 1 << 16
_CODES = np.arange(256)
_IN_WORD = (_CODES >= 128) | ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_FOLD = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, np.where(_IN_WORD, _CODES, 0)).astype(np.uint32)


class LanguageModel(NamedTuple):
    """What was learned: log-probabilities of byte triples, and which scripts a language uses."""

    languages: list[str]
    grams: np.ndarray  #: one row per byte triple's bucket, one column per language
    scripts: np.ndarray  #: whether a language (column) uses a script (row)


def _grams(texts: list[bytes | None]):
    """Per text, in one flow: buckets of byte triples, where words begin in it, words' texts and scripts."""
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    data = np.frombuffer(b"\n".join([*(t or b"" for t in texts), b"\n\n"]), np.uint8)
    codes = _FOLD[data]
    codes[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 0x20  # capitals such as É
    at = np.flatnonzero(_IN_WORD[data])
    before, after = np.where(at > 0, codes[at - 1], 0), codes[at + 1]
    buckets = ((before << 16 | codes[at] << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    starts = at[first]
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    script = np.zeros(len(first), np.int64)
    other = np.flatnonzero(data[starts] >= 0xCD)  # lead bytes of letters from Greek on
    lead, second, third = (data[np.minimum(starts[other] + i, len(data) - 1)].astype(np.int64) for i in range(3))
    point = np.where(lead < 0xE0, (lead & 31) << 6 | second & 63, (lead & 15) << 12 | (second & 63) << 6 | third & 63)
    script[other] = np.where(lead < 0xF0, np.searchsorted(SCRIPT_STARTS, point, side="right") - 1, len(SCRIPT_STARTS) - 1)
    for a, b in _SAME_SCRIPT.items():
        script[script == a] = b
    return buckets, first, text, script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    width = _GRAMS + len(SCRIPT_STARTS)
    for part, texts in slices(batches, 1):
        langs = np.array(part.column(0).to_pylist(), object)
        buckets, first, text, script = _grams(texts)
        owner = np.repeat(text, np.diff(first, append=len(buckets)))
        for lang in set(langs):
            mine = langs == lang
            counts = np.bincount(np.concatenate([buckets[mine[owner]], _GRAMS + script[mine[text]]]), minlength=width)
            total[lang] = total.get(lang, 0) + counts
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(counts[used])], ["lang", "gram", "n"])


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least_script: float = 0.001) -> LanguageModel:
    """Learn from all texts with a language; rows where either is null are left out.

    A language uses a script if at least ``least_script`` of its words begin in
    it. The driver receives counts of 65,536 buckets per language.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text")).where("lang is not null and text is not null")
    counts = known.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, codes = np.unique(np.array(counts["lang"].to_pylist(), object).astype(str), return_inverse=True)
    table = np.zeros((_GRAMS + len(SCRIPT_STARTS), len(names)))
    table[counts["gram"].to_numpy(), codes] = counts["n"].to_numpy()
    grams, scripts = table[:_GRAMS] + 0.5, table[_GRAMS:]
    return LanguageModel(
        [str(n) for n in names], np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= np.maximum(least_script * scripts.sum(axis=0), 1)
    )


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that gives the highest total, less ``penalty`` per switch (Viterbi)."""
    totals = scores.sum(axis=0)
    top = int(totals.argmax())
    if scores.shape[1] == 1:
        return np.full(len(scores), top)
    # No stretch in which other languages gain half a penalty: then no switch can pay.
    gain = np.append(0.0, np.cumsum(np.delete(scores, top, axis=1).max(axis=1) - scores[:, top]))
    if (gain - np.minimum.accumulate(gain)).max() <= penalty / 2:
        return np.full(len(scores), top)
    rows = scores.tolist()
    now, switches, sources = rows[0], [], []
    for row in rows[1:]:
        high = max(now)
        sources.append(now.index(high))
        high -= penalty
        switches.append([x < high for x in now])
        now = [s + (high if x < high else x) for s, x in zip(row, now)]
    state = now.index(max(now))
    path = [state]
    for switch, source in zip(reversed(switches), reversed(sources)):
        if switch[state]:
            state = source
        path.append(state)
    return np.array(path[::-1])


def _label(shared, penalty: float):
    span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for part, texts in slices(batches, 1):
            buckets, first, text, script = _grams(texts)
            scores = np.zeros((0, len(model.languages)))
            if len(first) and model.languages:
                scores = np.add.reduceat(model.grams[buckets], first, axis=0, dtype=np.float64)
                fits = model.scripts[script]
                scores[~fits & fits.any(axis=1, keepdims=True)] -= 1e4
            edges = np.searchsorted(text, np.arange(len(texts) + 1))
            langs, shares, spans = [], [], []
            for raw, a, b in zip(texts, edges[:-1], edges[1:]):
                if a == b or not len(scores) or not any(map(str.isalpha, raw.decode("utf-8", "replace"))):
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    spans.append([])
                    continue
                path = best_path(scores[a:b], penalty)
                counts = np.bincount(path)
                langs.append(model.languages[counts.argmax()])
                shares.append(float(counts.max() / (b - a)))
                turns = np.flatnonzero(np.diff(path, prepend=-1))
                spans.append([{"lang": model.languages[path[t]], "words": n} for t, n in zip(turns, np.diff(turns, append=b - a).tolist())])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span)], ["doc_id", "lang_pred", "score", "spans"])

    return run


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every word with a language and every text with the one most words have.

    Scripts rule out languages first; among the others, a word's byte triples
    give each language a score, and a change of language costs ``penalty``, so
    a single odd word doesn't start a span.

    Returns one row per input row: ``doc_id, lang_pred, score`` (the share of
    words in that language) and ``spans``, the languages in order with their
    number of words. A null text, one without a letter, or a model that learned
    nothing gives ``und``, score 0 and no spans. Ties go to the language that
    comes first by name. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_label(shared, penalty), "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: long>>")
