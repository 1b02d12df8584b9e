"""Duplicates, leaks and packing on small texts made up for the tests, against brute force."""

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from clvspark.llm.decontamination import contained_items
from clvspark.llm.line_dedup import _open_entries, _with_each, without_repeated_lines
from clvspark.llm.packing import cutting_patterns, pack_documents
from clvspark.llm.simhash_dedup import near_duplicates
from clvspark.llm.span_dedup import without_repeated_spans
from clvspark.llm.text import words_of
from clvspark.llm.tokens import Encoder
from clvspark.llm.token_files import read_token_files, write_token_files
from clvspark.workspace import subfolders, table_root

SCHEMA = "doc_id long, text string, size int, hash string"


def words(seed, count):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(count)]


def table(spark, texts):
    """Documents with two more columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(words(1, 30_000))
    return table(spark, [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, long), (5, long), (None, "no id"), (6, "Tab\t and  blank <|endoftext|> é\r\n x")])


def shingles(text, n):
    w = re.findall(r"\w+", text.lower())
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def numbered(line):
    """The words of a line, each with the number of times it came before."""
    found = re.findall(r"\w+", line.lower())
    return {(w, found[:i].count(w)) for i, w in enumerate(found)}


@pytest.mark.parametrize("first_id", [0, 1 << 61])
def test_lines_match_brute_force(spark, first_id):
    rng = np.random.default_rng(3)
    common = words(2, 40)
    lines = []
    for i in range(400):
        line = list(rng.choice(common, rng.integers(1, 61))) if i < 80 else lines[rng.integers(0, i)].split()
        for _ in range(rng.integers(0, 1 + len(line) // 6) if i >= 80 else 0):
            k = rng.integers(0, len(line))
            line[k : k + 1] = [[], ["zz%d" % i], [line[k], "new"], [line[k], line[k]]][rng.integers(0, 4)]
            line = line or ["left"]
        if i % 9 == 0:
            rng.shuffle(line)
        lines.append(" ".join(line))
    texts = [(first_id + i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(100)]
    seen, want = [], {}
    for i, text in texts:
        kept = []
        for line in text.split("\n"):
            s = numbered(line)
            if not any(len(s & e) >= 0.8 * len(s | e) - 1e-9 for e in seen):
                kept.append(line)
            seen.append(s)
        want[i] = "\n".join(kept)
    out = without_repeated_lines(table(spark, texts))
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert sum(r.removed_lines for r in out.collect()) > 100 and "hash" in out.columns


def test_one_changed_word_does_not_save_a_line(spark):
    texts = []
    for i, size in enumerate((9, 12, 30, 60)):
        line = words(700 + i, size)
        texts += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[: size // 2], "changed", *line[size // 2 + 1 :]]))]
    assert [r.removed_lines for r in without_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()] == [0, 1] * 4


def test_spans_remove_later_copies_only(spark):
    passage = ". ".join(" ".join(words(50 + i, 9)).capitalize() for i in range(7)) + "."
    own = [". ".join(" ".join(words(1000 + 10 * d + i, 8)).capitalize() for i in range(4)) + "." for d in range(4)]
    texts = [(d, f"{own[d]} {passage} {own[d][::-1]}" if d else f"{own[0]}\n{passage}") for d in range(4)]
    out = {r.doc_id: r for r in without_repeated_spans(table(spark, texts)).collect()}
    assert out[0].text == texts[0][1] and out[0].removed_sentences == 0
    for d in (1, 2, 3):
        assert passage not in out[d].text and own[d] in out[d].text and out[d].removed_sentences == 7


@pytest.mark.parametrize("sentence", [7, 17, 1000])
def test_passages_from_the_middle_of_a_sentence_are_found(spark, sentence):
    texts = []
    for copy in range(40):
        passage = words(3000 + copy // 2, 50 + copy // 2)
        passage = [w + "." * (i % sentence == 4) for i, w in enumerate(passage)]
        before, after = words(4000 + copy, 3 + copy), words(5000 + copy, 9)
        texts.append((copy, " ".join([*before, *passage, *after])))
    out = {r.doc_id: r.text for r in without_repeated_spans(table(spark, texts)).collect()}
    for copy in range(0, 40, 2):
        assert out[copy] == texts[copy][1]
        own = 3 + copy + 1 + 9
        assert own <= len(out[copy + 1].split()) <= own + 18


def test_short_whole_sentences_and_the_end_of_a_passage_go(spark):
    passage = [" ".join(words(6000 + i, n)).capitalize() + "." for i, n in enumerate((6, 6, 6, 6, 14, 9, 3))]
    for part in (passage[:4], passage):
        texts = [(d, " ".join(["Own%d begin." % d, *part, "Own%d end." % d])) for d in range(3)]
        out = {r.doc_id: r for r in without_repeated_spans(table(spark, texts)).collect()}
        assert out[0].text == texts[0][1]
        assert [(out[d].text, out[d].removed_sentences) for d in (1, 2)] == [(f"Own{d} begin. Own{d} end.", len(part)) for d in (1, 2)]


def test_leaks_match_brute_force(spark):
    items = [(i, " ".join(words(i, 12 + 5 * i))) for i in range(8)] + [(8, "only three words"), (9, None), (10, "")]
    texts = []
    for i in range(60):
        item = (items[i % 8][1]).split()
        for k in range(i % 4):
            item[(7 * k + i) % len(item)] = "changed"
        texts.append((i, " ".join([*words(500 + i, 300), *item, *words(900 + i, 40)])))
    texts.append((60, "Here are ONLY three, words!"))
    want = set()
    for d, text in texts:
        for i, item in items[:9]:
            own = shingles(item, min(5, len(item.split())))
            if len(own & shingles(text, min(5, len(item.split())))) >= 0.8 * len(own) - 1e-9:
                want.add((d, i))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and (60, 8) in want
    assert contained_items(table(spark, texts), bench.limit(0)).count() == 0


def test_words_end_at_any_punctuation_and_unspaced_characters_count_alone():
    def hashes(text):
        return words_of([text if isinstance(text, bytes) else text.encode()]).hashes.tolist()

    assert hashes("«Qué»\u00a0dit—on… l’été") == hashes("Qué dit on l été") and len(hashes("Qué dit on l été")) == 5
    assert hashes("中文abc。が𠀀x") == hashes("中 文 abc が 𠀀 x") and len(hashes("中文abc")) == 3
    assert hashes("ที่นี่") == hashes("ที่ นี่") and len(hashes("한국어 말")) == 2
    assert hashes("。—") == [] and len(hashes(b"a\xe4 b\xf0\x9f")) == 2


def test_texts_without_blanks_are_found_inside_longer_ones(spark):
    rng = np.random.default_rng(8)
    made_up = ["".join(map(chr, rng.integers(first, last, 80))) for first, last in ((0x4E00, 0x9FFF), (0x3042, 0x3093), (0x0E01, 0x0E2E))]
    texts = [(i, f"{made_up[i - 1][:30]}{made_up[i]}。{made_up[i - 2][:20]}") for i in range(3)]
    bench = spark.createDataFrame(list(enumerate(made_up)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(table(spark, texts), bench).collect()} == {(i, i) for i in range(3)}
    copies = table(spark, [*texts, (9, "前" * 3 + made_up[0] + "後" * 3)])
    assert len({r.doc_id: r.text for r in without_repeated_spans(copies).collect()}[9]) <= 6 + 18


def reference_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum((sum(x >> b & 1 for x in h) * 2 > len(h)) << b for b in range(64))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_simhash_groups_match_brute_force(spark, bits):
    texts = [(0, None), (1, "..."), (2, "")]
    for i in range(90):
        w = words(i % 12, 400)
        for k in np.random.default_rng(i).integers(0, 400, i % 5):
            w[k] = "Other%d" % i
        texts.append((i + 3, " ".join(w)))
    prints = {i: reference_fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    out = near_duplicates(table(spark, texts), max_bits=bits).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in out} == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


def test_near_copies_of_lines_in_documents_with_large_ids(spark):
    words = [f"w{i}" for i in range(80)]
    changed = [*words[:70], "other", *words[71:]]
    docs = spark.createDataFrame([(1 << 61, " ".join(words)), ((1 << 62) + 5, " ".join(changed))], "doc_id long, text string")
    out = without_repeated_lines(docs).collect()
    assert {r.doc_id: r.removed_lines for r in out} == {1 << 61: 0, (1 << 62) + 5: 1}


def test_entries_of_lines_are_shuffled_once(spark, tmp_path, capsys):
    columns = "run long, before long, place int, doc_id long, line int, size int, odd_a long, odd_b long"
    rows = [(run, 0, 0, doc, 1, 20, 0, 0) for run in (1, 2) for doc in (7, 5, 6)] + [(3, 0, 0, 5, 1, 20, 0, 0)]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "entries"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _open_entries(spark.read.parquet(str(tmp_path / "entries")), 0.8)
        assert {(r.run, r.doc_id, r["first"].doc_id) for r in found.collect()} == {(run, doc, 5) for run in (1, 2) for doc in (6, 7)}
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_ids_equal_a_plain_call():
    texts = [
        "a<|endoftext|>b", "x  <|endoftext|>  y", "x <|ENDOFTEXT|> <|endoftext|>Y", "<|startoftext|> hi", "don't  DON'T\tA", " \n", "", None,
        "\u0301a \u0301b E\u0301", "A\u00a0B\x1c c\x85 b", "\u0130stanbul \u0391\u03a3 \u0391\u03a3.", "1234 5,6 \u00bd\u3000\u4e2d",
    ]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        found = Encoder(path, end_id=1)([t if t is None else t.encode() for t in texts])
        assert [f.tolist() for f in found] == [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_many_at_a_time(monkeypatch, name):
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), end_id=1)
    plain, sizes = encode._tokenizer, []

    class Counting:
        def __getattr__(self, name):
            def call(texts, **options):
                sizes.append(len(texts))
                return getattr(plain, name)(texts, **options)

            return call

    monkeypatch.setattr(encode, "_tokenizer", Counting())
    text = " ".join([*words(3, 500), "caf\u00e9s,", "e\u0301a", "12.5", "don't", "\U0001f600\U0001f600"])
    assert encode([text.encode()])[0].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]
    assert sum(sizes) < 50


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_before_marks_are_encoded_once(name):
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), end_id=1)
    texts = [" alpha beta", " alpha, beta.", " alpha. beta!?\u0301 ", "beta,'s alpha;,\u00a0", " \n alpha\n\n", "alpha\t", " caf\u00e9, \u2026, don't."]
    found = encode([t.encode() for t in texts] + [b" bad \xff\xe2\x80 bytes \x80, beta"])  # made up for this test
    texts.append(" bad \ufffd\ufffd bytes \ufffd, beta")
    assert [f.tolist() for f in found] == [[*encode._tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert b" alpha" in encode._memo and not {b" alpha,", b" alpha.", b" beta."} & encode._memo.keys()


def test_token_files_and_pieces_hold_the_tokenizers_ids(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(f"{folder}/{name}")
        ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in odd.collect()}
        start = 0
        for r in read_token_files(write_token_files(odd, f"{folder}/{name}")).orderBy("start").collect():
            assert bytes(r.ids) == ids[r.doc_id].tobytes() and r.start == start and r.n_tokens == len(ids[r.doc_id])
            start += r.n_tokens
        ends = {}
        for r in pack_documents(odd, f"{folder}/{name}", length=512).orderBy("sequence_id", "offset").collect():
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 512 and sum(ends.values()) == start


def test_cutting_plan_places_all_and_wastes_little():
    rng = np.random.default_rng(4)
    widths, demand = np.unique(rng.integers(1, 65, 5000), return_counts=True)
    plan = cutting_patterns(widths, demand, 64)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ widths <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (widths @ demand) / 64 + 1
    assert cutting_patterns(widths[:0], demand[:0], 64) == []


def test_odd_and_empty_tables(spark, odd):
    lines = without_repeated_lines(odd).collect()
    assert len(lines) == 8 and {r.doc_id: r.text for r in lines}[1] is None
    spans = {r.doc_id: r.text for r in without_repeated_spans(odd).collect()}
    assert spans[1] is None and spans[2] == "" and spans[5] == "" and spans[None] == "no id"
    groups = near_duplicates(odd).collect()
    assert {r.doc_id: r.component_id for r in groups} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: None, 6: 6}
    for job in (without_repeated_lines, without_repeated_spans, near_duplicates):
        assert job(odd.limit(0)).count() == 0


def test_near_copies_meet_once_for_each_stretch_that_they_share(spark):
    """Two lines of 30 pairs of neighbours, alike but for the tenth."""
    schema = "run long, before long, place int, doc_id long, line int, size int, odd_a long, odd_b long"
    runs = {doc: [100 * doc if i == 9 else 1000 + i for i in range(30)] for doc in (1, 2)}
    entries = spark.createDataFrame([(run, r[i - 1] if i else 0, i, doc, 0, 75, 0, 0) for doc, r in runs.items() for i, run in enumerate(r)], schema)
    assert [tuple(r)[:4] for r in _with_each(entries, entries, 0.8).collect()] == [(2, 0, 1, 0)] * 2


def test_line_removal_leaves_only_tables_that_its_result_reads(spark):
    root = table_root(spark, "")
    before = {f"{name}{run}" for name in subfolders(spark, root) for run in subfolders(spark, f"{root}{name}")}
    out = without_repeated_lines(table(spark, [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i other")]))
    left = {name for name in subfolders(spark, root) for run in subfolders(spark, f"{root}{name}") if f"{name}{run}" not in before}
    assert left == {"llm_lines", "llm_line_verdicts"}
    assert {r.doc_id: r.removed_lines for r in out.collect()} == {1: 0, 2: 1}
