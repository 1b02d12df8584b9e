import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clvspark.llm import jobs
from clvspark.llm.license_scan import _automaton, _scan, license_notices, parse_expression

PHRASES = {"under the mit license": "mit", "a b a": "aba", "cc by nc": "cc-by-nc"}


def test_given_phrases_equal_a_search_word_by_word():
    pieces = st.sampled_from(["a", "B", "b", "under", "the", "MIT", "license", "cc", "by-nc", "é", "½", " ", " ", "\n", ", ", ".", "İ", "0"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(pieces, max_size=40).map("".join))
    def check(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        wanted = [
            (i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        n_words, finds = _scan(text.encode(), _automaton(tuple(PHRASES.items())))
        assert n_words == len(words)
        assert sorted((f[2], f[1][0]) for f in finds if f[0] == "phrase") == sorted(wanted)

    check()


@pytest.mark.parametrize("text, labels, terms, kept", [
    ("MIT", {"mit"}, 0, "MIT"),
    ("MIT OR GPL-3.0-only AND Apache-2.0 */ int x;", {"mit", "gpl-3", "apache-2"}, 0, "MIT OR GPL-3.0-only AND Apache-2.0"),
    ("(MIT or GPL-3.0-only) and Apache-2.0 or-else", {"mit", "gpl-3", "apache-2"}, 0, "(MIT OR GPL-3.0-only) AND Apache-2.0"),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 1, "GPL-2.0-or-later WITH Classpath-exception-2.0 AND MIT"),
    ("MIT AND (CC-BY-NC-4.0 OR GPL-2.0+", {"mit", "cc-by-nc", "gpl-2"}, 2, "MIT AND CC-BY-NC-4.0 OR GPL-2.0+"),
    ("MIT AND", {"mit"}, 0, "MIT"),
    ("MIT AND (", {"mit"}, 0, "MIT"),
    ("MIT) AND GPL-3.0", {"mit"}, 0, "MIT"),
    ("LicenseRef-own.", {"licenseref-own"}, 3, "LicenseRef-own"),
])
def test_expressions(text, labels, terms, kept):
    licence, end = parse_expression(text)
    assert (licence.labels, licence.terms, licence.text) == (labels, terms, kept)
    assert text[:end].rstrip(".")


def test_no_expression():
    assert [parse_expression(t) for t in ("", "AND MIT", ")", "((", "()", "- x")] == [None] * 6


def test_whole_texts_and_odd_rows(spark):
    long_text = "word " * 300_000 + "Released under the MIT\n  License."
    rows = [
        (1, None, "x"), (2, "", "x"), (3, long_text, None), (4, "½ ²: ...", "x"), (5, "(c) All rights reserved", "x"), (5, "(c) All rights reserved", "x"),
        (None, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\n// SPDX-License-Identifier: ISC\n", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, finds string")
    found = {}
    for row in license_notices(docs, PHRASES).collect():
        found.setdefault(row.doc_id, []).append(row)
    assert [(r.n_words, r.finds, r.share) for i in (1, 2) for r in found[i]] == [(0, [], 0.0)] * 2
    (long_row,) = found[3]
    assert long_row.n_words == 300_005 and [(f.word, f.words) for f in long_row.finds] == [(300_001, 4)]
    assert found[4][0].n_words == 2 and not found[4][0].finds
    assert [r.share for r in found[5]] == [0.75, 0.75]
    tagged = found[None][0]
    assert [(f.labels, f.word, f.words, f.expression, f.terms) for f in tagged.finds] == [
        (["gpl-2", "mit"], 0, 9, "(MIT OR GPL-2.0-only)", "permissive"), (["isc"], 9, 4, "ISC", "permissive"),
    ]
    assert license_notices(docs.limit(0), PHRASES).count() == 0


def test_job_lists_every_licence(spark, data_root):
    table = jobs.document_licenses(spark, f"{data_root}/sf0.001")
    assert table.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = table.collect()
    assert all(0 <= r.score <= 1 and (r.first_word is None) == (r.n_base == 0) for r in rows)
    assert any(r.labels for r in rows)
