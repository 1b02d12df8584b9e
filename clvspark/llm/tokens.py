"""Token ids of whole texts, with every distinct word encoded once per task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa

from clvspark.llm.text import decode

#: Words whose ids a worker keeps; beyond that it starts anew.
MEMO_WORDS = 1_200_000
#: Words that are encoded as one text: every text has a cost of its own, larger than that of a word.
JOINED_WORDS = 256
#: Bytes of text that should be encoded in one call: the more, the fewer words are looked up again.
CALL_BYTES = 1 << 21

_CODES = np.arange(256)
_BLANK = np.isin(_CODES, [10, 32])
_LETTER = (_CODES >= 65) & (_CODES <= 90) | (_CODES >= 97) & (_CODES <= 122)
_MARKS = b",.;:!?"
_MARK = np.isin(_CODES, list(_MARKS))
#: Makes all ASCII blanks spaces, and in the second table also A-Z lower case.
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_LOWER = _SPACES.lower()
#: Tabs, returns and the blanks beyond ASCII, in UTF-8; then such a blank before a space or line feed.
_OTHER_BLANKS = [c.encode() for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_OTHER_BLANK = re.compile(b"(?:" + b"|".join(_OTHER_BLANKS) + rb")[ \n]")
_OTHER_LEADS = sorted({b[:1] for b in _OTHER_BLANKS})


def _closed(word: bytes) -> bool:
    """Whether a word begins with a blank and ends without, so that it keeps its ids between others of the kind."""
    return word[0] in b" \n" and word[-1] > 32 and (word[-1] < 128 or not decode(word[-3:])[-1].isspace())


class Encoder:
    """Encode texts with a ``tokenizers`` file whose words don't reach over blanks.

    A text is cut before each run of spaces and line feeds. Tokenizers that
    split text into words first give the same ids for the parts as for the
    whole, so the ids of a part are looked up when it comes again. Where such
    a run follows another kind of blank, the text is encoded in one piece.
    If the tokenizer parts a word from the comma or full stop behind it, the
    text is cut there too, as bare words come again more often.

    Some tokenizers drop blanks and lower the case. There words are looked up
    in lower case, with a space for any blank.

    Special tokens in a text get their special id, as in a plain call. A text
    with one that could reach over a cut is encoded in one piece.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._memo: dict[bytes, bytes] = {}
        special = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [t.content.lower().encode() for t in special]
        self._wide = [
            t.content.encode() for t in special
            if t.lstrip or t.rstrip or t.single_word or re.search(rf"\s|[A-Za-z][{_MARKS.decode()}]", t.content)
        ]
        one, two, blank = (self._encode(t) for t in (b"a", b" a \n\tA ", b" \t\n"))
        self._bare_words = two == one + one and not blank
        splitter = self._tokenizer.pre_tokenizer
        self._marks_apart = splitter is not None and all(len(splitter.pre_tokenize_str(f"a{mark}")) == 2 for mark in _MARKS.decode())

    def _encode(self, text: bytes) -> bytes:
        return np.array(self._tokenizer.encode(decode(text), add_special_tokens=False).ids, self.dtype).tobytes()

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word and its ids, from texts of many words: where a token begins tells its word."""
        between = b" " if self._bare_words else b""
        alone = [] if between else [w for w in words if not (w[0] in b" \n" and 32 < w[-1] < 128 or _closed(w))]
        closed = [*dict.fromkeys(words).keys() - alone] if alone else words
        groups = [closed[k : k + JOINED_WORDS] for k in range(0, len(closed), JOINED_WORDS)] + [[w] for w in alone]
        texts = [between.join(g) for g in groups]
        for group, text, e in zip(groups, texts, self._tokenizer.encode_batch([decode(t) for t in texts], add_special_tokens=False)):
            ids = np.array(e.ids, self.dtype).tobytes()
            if len(group) == 1:
                yield group[0], ids
                continue
            characters = np.cumsum(np.frombuffer(text + between, np.int8) >= -64)  # other bytes continue a character
            if characters[-1] != len(decode(text + between)):  # bad bytes: their words can't be told apart
                yield from ((w, self._encode(w)) for w in group)
                continue
            ends = characters[np.cumsum([*map(len, group)]) + len(between) * np.arange(1, len(group) + 1) - 1]
            begins = np.fromiter(map(itemgetter(0), e.offsets), np.int64)
            cuts = (np.searchsorted(begins, ends) * self.dtype.itemsize).tolist()
            yield from ((w, ids[a:b]) for w, a, b in zip(group, [0, *cuts], cuts))

    def _words(self, text: bytes) -> bytes | None:
        """The text whose words can be encoded one by one; None if it must stay whole."""
        if any(token in text for token in self._wide):
            return None
        if self._bare_words:
            lower = text.translate(_LOWER)
            return text.translate(_SPACES) if any(token in lower for token in self._special) else lower
        return None if any(lead in text for lead in _OTHER_LEADS) and _OTHER_BLANK.search(text) else text

    def __call__(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """All ids of each text in UTF-8 and the end id; null counts as empty."""
        cut = [self._words(text or b"") for text in texts]
        joined = b"".join(t or b"" for t in cut)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(t or b"") for t in cut], dtype=np.int64)
        blank = _BLANK[data]
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = blank[1:] & ~blank[:-1]
        if self._marks_apart:
            begins[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        begins[ends] = True
        places = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(joined)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [*map(self._memo.get, distinct)]
        new = [w for w, ids in zip(distinct, known) if ids is None]
        if len(self._memo) + len(new) > MEMO_WORDS:
            self._memo.clear()
        fresh = {}
        for start in range(0, len(new), 16384):
            fresh.update(self._encode_words(new[start : start + 16384]))
        self._memo.update(fresh)
        known = [fresh[w] if ids is None else ids for w, ids in zip(distinct, known)]
        # The end id follows as one more word behind each text.
        last = np.searchsorted(places, ends)
        order = pa.array(np.insert(words.indices.to_numpy(), last, len(known)))
        ids = pa.array([*known, self._end], pa.large_binary()).take(order)
        _, offsets, values = ids.buffers()
        stops = np.frombuffer(offsets, np.int64)[last + np.arange(1, len(last) + 1)] // self.dtype.itemsize
        found = np.split(np.frombuffer(values, self.dtype, stops[-1] if len(stops) else 0), stops[:-1])
        return [np.frombuffer(self._encode(text) + self._end, self.dtype) if t is None else f for text, t, f in zip(texts, cut, found)]


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that its memory serves all its tasks."""
    return Encoder(path, end_id)
