"""Hashes of words and word runs for whole batches of texts; they run inside tasks.

A word is a run of ASCII letters, digits, underscores and non-ASCII
characters other than punctuation and blanks, with A-Z in lower case. In
scripts that put no blanks between words, each character is a word, together
with the marks on it. All hashes have 64 bits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; a longer text is taken alone.
SLICE = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHIFT = np.uint64(32)
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_IN_WORD = (_CODES >= 128) | _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | ((_CODES >= 48) & (_CODES <= 57)) | (_CODES == 95)
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[_UPPER] = _VALUE[97:123]
_powers = {}

_OUTSIDE, _LETTER, _ALONE, _MARK = range(4)
#: Scripts without blanks between words: Thai to Myanmar, Khmer, Tai, Balinese, Javanese, Han, kana, Bopomofo, Yi.
_UNSPACED = (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x2FDF), (0x3005, 0x3007),
    (0x3021, 0x3029), (0x3031, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF), (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF),
)


def _power(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of an odd number modulo 2**64, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
        if count > 8 * SLICE:
            del _powers[base]
    return known[:count]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    out = (hashes ^ (hashes >> _SHIFT)) * _ODD
    out = (out ^ (out >> np.uint64(29))) * _ODD
    return out ^ (out >> _SHIFT)


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span ``values[start:end]``, whatever its position."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_ODD, len(values)), dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """Hashes of all words of some texts, in order."""

    data: np.ndarray  #: bytes of the texts, each followed by a line feed
    text_starts: np.ndarray  #: position in data where each text begins
    starts: np.ndarray  #: position in data where each word begins
    hashes: np.ndarray


@cache
def _kinds() -> np.ndarray:
    """What each code point is to a word."""
    kinds = np.full(0x110000, _LETTER, np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] = _ALONE
    for code in range(128, 0x20000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "PZ" or kind == "Cc" or code in (0x200B, 0x2060, 0xFEFF):
            kinds[code] = _OUTSIDE
        elif kind[0] == "M":
            kinds[code] = _MARK
    return kinds


def _word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are in words, and where a word begins right after another."""
    inside = _IN_WORD[data]
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads):
        return inside, leads
    lead = data[leads].astype(np.int64)
    length = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code, valid = lead & (0x7F >> length), lead < 0xF8
    for i in (1, 2, 3):
        more = length > i
        byte = data[np.minimum(leads + i, len(data) - 1)]
        valid &= ~more | (byte & 0xC0 == 0x80)
        code = np.where(more, code << 6 | byte & 0x3F, code)
    valid &= code < 0x110000
    kinds = np.where(valid, _kinds()[np.where(valid, code, 0)], _LETTER)
    for i in range(4):
        inside[leads[(kinds == _OUTSIDE) & (length > i)] + i] = False
    if not (kinds == _ALONE).any():
        return inside, leads[:0]
    kind = np.full(len(data), _LETTER, np.uint8)
    kind[leads] = kinds
    whole = np.flatnonzero((data & 0xC0 != 0x80) & (kind != _MARK))
    alone = kind[whole] == _ALONE
    begins = whole[alone | np.append(False, alone[:-1])]
    return inside, begins[inside[begins] & (begins > 0) & inside[begins - 1]]


def words_of(texts: list[bytes | None]) -> Words:
    data = np.frombuffer(b"\n".join([*(t or b"" for t in texts), b""]), np.uint8)
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    inside, begins = _word_bytes(data)
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    if len(begins):
        edges = np.sort(np.concatenate([edges, begins, begins]))
    starts, ends = edges[::2], edges[1::2]
    return Words(data, np.cumsum(sizes) - sizes, starts, spans_hash(_VALUE[data], starts, ends))


def group_of(positions: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """The number of the group in which each position lies."""
    return np.searchsorted(group_starts, positions, side="right") - 1


def shingles(hashes: np.ndarray, groups: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a group, and their groups, in order.

    With ``short``, a group of fewer words gives one run of all its words.
    """
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    count = np.diff(first, append=len(groups))
    last = np.repeat(first + count, count)
    at = np.arange(len(hashes))
    keep = (at + size <= last)
    if short:
        keep[first] = True
    at = at[keep]
    return spans_hash(hashes, at, np.minimum(at + size, last[keep])), groups[at]


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = SLICE) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches into parts of about ``most`` bytes of text; each comes with the texts of column ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = size = 0
        for i, more in enumerate([*sizes, most + 1]):
            if i > start and (size + more > most or i == len(sizes)):
                part = batch.slice(start, i - start)
                yield part, part.column(text).to_pylist()
                start, size = i, 0
            size += more


def record(schema: pa.Schema, *columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return hashes.view(np.int64)


def decode(raw: bytes | None) -> str:
    """A text from its UTF-8 bytes; null is the empty text, bad bytes become U+FFFD."""
    return raw.decode("utf-8", "replace") if raw else ""
