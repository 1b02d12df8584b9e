"""Find licence notices in documents: stock phrases, identifier tags and the expressions behind them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.text import record, slices

#: Words of the tags that a licence expression follows.
TAGS = ("spdx license identifier", "license expression", "packagelicensedeclared", "packagelicenseconcluded")

#: Words by which licence texts and notices are known, and the licence they name.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the mit license": "mit",
    "licensed under the apache license": "apache",
    "licensed under the apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl",
    "gnu affero general public license version 3": "agpl-3",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "all rights reserved": "all-rights-reserved",
}

#: What a licence asks of its users, mildest first.
TERMS = ("permissive", "weak copyleft", "copyleft", "restricted")
_FAMILIES = (
    ("mit", "apache", "bsd", "isc", "zlib", "bsl", "ncsa", "python", "psf", "unlicense", "wtfpl", "x11", "0bsd", "cc0", "cc-by"),
    ("lgpl", "mpl", "epl", "cddl", "osl", "artistic"),
    ("gpl", "agpl", "eupl", "cc-by-sa"),
)

# Lower case for A-Z; blanks for all ASCII characters that belong to no word.
_FLAT = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_BEFORE = re.compile(r"[ \t:=\"']*")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_BINDING = {"or": 1, "and": 2, "with": 3}


class Licence(NamedTuple):
    """What an expression, or a part of it, comes to."""

    labels: frozenset[str]
    terms: int  #: place in TERMS of the mildest terms that its user can choose
    text: str


def license_label(identifier: str) -> str:
    """The short name of a licence: without ``-only``, ``-or-later`` and a final ``.0``, Creative Commons without version."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc-") else re.sub(r"(\d)\.0$", r"\1", name)


def _terms(label: str) -> int:
    family = re.sub(r"-\d.*$", "", label)
    return next((i for i, names in enumerate(_FAMILIES) if family in names), len(TERMS) - 1)


def _combine(operator: str, left: Licence, right: Licence) -> Licence:
    text = f"{left.text} {operator.upper()} {right.text}"
    if operator == "with":  # an exception eases copyleft
        return Licence(left.labels, 1 if left.terms == 2 else left.terms, text)
    choose = min if operator == "or" else max
    return Licence(left.labels | right.labels, choose(left.terms, right.terms), text)


def parse_expression(text: str) -> tuple[Licence, int] | None:
    """Evaluate the licence expression at the start of ``text``, and say where it ends; None if there is none.

    ``with`` binds closest, then ``and``, then ``or``; brackets go first. The
    expression ends before the first thing that can't belong to it, so prose
    or a comment's end may follow. A missing closing bracket is taken as read.
    """
    values: list[Licence] = []
    operators: list[str] = []

    def reduce(binding: int) -> None:
        while operators and _BINDING.get(operators[-1], 0) >= binding:
            right, left = values.pop(), values.pop()
            values.append(_combine(operators.pop(), left, right))

    at = end = 0
    operand_next = True
    while token := _TOKEN.match(text, at):
        name = token[1]
        operator = name.lower() in _BINDING
        if operand_next and name == "(":
            operators.append(name)
        elif operand_next and not operator and name != ")":
            name = name.rstrip(".:-")
            label = license_label(name)
            values.append(Licence(frozenset([label]), _terms(label), name))
            operand_next = False
        elif not operand_next and operator:
            reduce(_BINDING[name.lower()])
            operators.append(name.lower())
            operand_next = True
        elif not operand_next and name == ")" and "(" in operators:
            reduce(1)
            operators.pop()
            values[-1] = values[-1]._replace(text=f"({values[-1].text})")
        else:
            break
        at = token.end()
        if not operand_next:
            end = at
    while operators and operand_next:  # the last operator waits for an operand that never came
        operand_next = operators.pop() == "("
    while operators:
        reduce(1)
        if operators:
            operators.pop()
    return (values[0], end) if values else None


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str], ...]):
    """Aho-Corasick automaton over blank-separated words; its values are (kind, label, words) of each phrase."""
    import ahocorasick

    meanings: dict[str, list[tuple[str, str | None, int]]] = {}
    listed = [("phrase", *p) for p in phrases] + [("notice", *p) for p in NOTICES.items()] + [("tag", t, None) for t in TAGS]
    for kind, phrase, label in listed:
        meanings.setdefault(f" {phrase} ", []).append((kind, label, len(phrase.split())))
    automaton = ahocorasick.Automaton()
    for phrase, found in meanings.items():
        automaton.add_word(phrase, found)
    automaton.make_automaton()
    return automaton


def _scan(text: bytes, automaton) -> tuple[int, list[tuple]]:
    """Number of words, and the finds of one text as (kind, labels, word, words, expression, terms)."""
    flat = text.translate(_FLAT)
    words = flat.split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    finds, tags, longest = [], [], {}
    seen = at = 0
    for end, meanings in automaton.iter(line):
        seen, at = seen + line.count(" ", at, end), end
        for kind, label, size in meanings:
            start = seen - size
            longest[start] = max(size, longest.get(start, 0))
            if kind == "tag":
                tags.append((start, size))
            else:
                finds.append((kind, [label], start, size, None, TERMS[_terms(label)]))
    # "Gnu general public license version 3" isn't also a notice without version.
    finds = [f for f in finds if f[0] == "phrase" or f[3] == longest[f[2]]]
    places, passed = _WORD.finditer(flat), 0
    for start, size in tags:
        last = next(islice(places, start + size - 1 - passed, None))
        passed = start + size
        rest = text[last.end() : (text.find(b"\n", last.end()) + 1 or len(text) + 1) - 1].decode("utf-8", "replace")
        lead = _BEFORE.match(rest).end()
        if found := parse_expression(rest[lead:]):
            licence, length = found
            held = len(rest[lead : lead + length].encode().translate(_FLAT).split())
            finds.append(("tag", sorted(licence.labels), start, size + held, licence.text, TERMS[licence.terms]))
    return len(words), sorted(finds, key=lambda f: (f[2], f[3]))


def _covered(finds: list[tuple]) -> int:
    """Words that lie in at least one find; finds come by their first word."""
    total = end = 0
    for _, _, start, size, _, _ in finds:
        total += max(0, start + size - max(start, end))
        end = max(end, start + size)
    return total


_FIND = pa.struct([
    ("kind", pa.string()), ("labels", pa.list_(pa.string())), ("word", pa.int64()), ("words", pa.int32()), ("expression", pa.string()), ("terms", pa.string()),
])
_RESULT = pa.schema([("n_words", pa.int64()), ("finds", pa.list_(_FIND)), ("share", pa.float64())])


def license_notices(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every place in a text that states its licence.

    ``phrases`` maps further phrases, in lower case and with single blanks, to
    labels. A word is a run of ASCII letters, digits and non-ASCII characters;
    A-Z count as a-z.

    Returns one row per input row: ``doc_id`` (type unchanged), ``n_words``,
    ``finds`` in text order and ``share``, the share of the words that lie in
    a find. A find has a ``kind`` (``phrase`` for the given ones, ``notice``
    for known wordings, ``tag`` for an identifier tag with an expression),
    ``labels``, its first ``word`` (from 0), its number of ``words``, the
    ``expression`` behind a tag, and the mildest ``terms`` its user can choose.

    Null and empty texts have no words and no finds, with share 0. Rows that
    repeat an id are kept apart, a null id stays null, other columns are
    ignored, and an empty table gives no rows. Texts are read whole, whatever
    their length.
    """
    given = tuple(phrases.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(given)
        for part, texts in slices(batches, 1):
            found = [_scan(text or b"", automaton) for text in texts]
            names = [field.name for field in _FIND]
            rows = [[dict(zip(names, f)) for f in finds] for _, finds in found]
            out = record(_RESULT, [n for n, _ in found], rows, [_covered(f) / max(n, 1) for n, f in found])
            yield pa.RecordBatch.from_arrays([part.column(0), *out.columns], ["doc_id", *_RESULT.names])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        run,
        f"doc_id {id_type}, n_words long, finds array<struct<kind:string,labels:array<string>,word:long,words:int,expression:string,terms:string>>, share double",
    )
