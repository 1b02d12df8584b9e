"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

The tokens of a line are its words; a word that comes again in the line is
another token. Every line has its tokens in one order, rarest first. Two
similar lines differ in few tokens, so near the start of that order they share
two tokens that are neighbours in both. Lines meet only at such a pair, which
few other lines have even where every word is common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.marks import hash_filter, passes
from clvspark.llm.text import group_of, mix, record, signed, slices, words_of
from clvspark.workspace import Scratch

#: Hashed counters that order tokens by rarity; the order only has to be the same everywhere.
COUNTER_BITS = 18
COUNTERS = 1 << COUNTER_BITS
_COUNTER_SHIFT = np.uint64(64 - COUNTER_BITS)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Set in tokens of words that came before in their line. These stand last in the order: they come together too often.
_AGAIN = np.uint64(1 << 63)

#: Below this similarity, short lines may share no two neighbours.
LEAST_SIMILARITY = 0.7
#: How many times as many earlier lines an unmatched line is compared with in the next turn.
WIDER = 64
#: Lines are compared in so many parts, by run, one after another: only one part is shuffled at a time.
PARTS = 4
#: Words of 64 bits in the filter that decides whose tokens are compared.
ODD_WORDS = 16

_LINE = "doc_id long, line int, size int, odd_a long, odd_b long"


def _order(line: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by line, then by value, as one sort of one number: the line's bits, then the value's upper ones."""
    bits = np.uint64(max(1, int(line.max(initial=0)).bit_length()))
    return np.argsort(line.astype(np.uint64) << (np.uint64(64) - bits) | values >> bits)


def _lines(texts: list[bytes | None]):
    """Tokens of every line that has a word: hashes and first token of each line, lines' text and number."""
    words = words_of(texts)
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.starts)
    order = _order(line, words.hashes)
    hashes, line = words.hashes[order], line[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.arange(len(line))
    earlier = at - np.maximum.accumulate(np.where(new, at, 0))
    tokens = np.where(new, hashes & ~_AGAIN, mix(hashes + earlier.astype(np.uint64) * _ODD) | _AGAIN)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    text_lines = np.searchsorted(breaks, words.text_starts)
    held = line[first]
    text = group_of(held, text_lines)
    return tokens, first, text, held - text_lines[text]


def _identity(tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """128 bits that only lines with the same tokens share."""
    return [signed(np.add.reduceat(mix(tokens ^ np.uint64(salt)), first)) for salt in (1, 2)]


def _ids(part: pa.RecordBatch, text: np.ndarray) -> np.ndarray:
    return part.column(0).to_numpy(zero_copy_only=False)[text]


_MEMBERS = "set_a long, set_b long, doc_id long, line int, counter int, n long"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identity and place of every line; further rows hold how many tokens fell on each counter."""
    schema = pa.schema([
        ("set_a", pa.int64()), ("set_b", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32()), ("counter", pa.int32()), ("n", pa.int64()),
    ])
    total = np.zeros(COUNTERS, np.int64)
    for part, texts in slices(batches, 1):
        tokens, first, text, number = _lines(texts)
        total += np.bincount((tokens >> _COUNTER_SHIFT).astype(np.int64), minlength=COUNTERS)
        if len(tokens):
            none = [pa.nulls(len(first), f.type) for f in list(schema)[4:]]
            yield record(schema, *_identity(tokens, first), _ids(part, text), number.astype(np.int32), *none)
    used = np.flatnonzero(total)
    yield record(schema, *(pa.nulls(len(used), f.type) for f in list(schema)[:4]), used.astype(np.int32), total[used])


#: Bits of an id that name a line's place in the filter; more would overflow, and the filter may let others through.
_ID_BITS = (1 << 31) - 1
_PLACE = f"(doc_id & {_ID_BITS}) * 1000003L + line"


def _place(ids: np.ndarray, number: np.ndarray) -> np.ndarray:
    return (ids.astype(np.int64) & _ID_BITS) * 1_000_003 + number


def _chosen_lines(part: pa.RecordBatch, texts: list[bytes | None], wanted: np.ndarray):
    """Tokens, first token, document and number of those lines only that the filter lets through."""
    count = np.fromiter((0 if t is None else t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    held = np.flatnonzero(passes(wanted, _place(_ids(part, text), number)))
    split = {i: texts[i].split(b"\n") for i in np.unique(text[held]).tolist()}
    tokens, first, at, _ = _lines([split[i][k] for i, k in zip(text[held].tolist(), number[held].tolist())])
    return tokens, first, _ids(part, text[held][at]), number[held][at]


def _prefix_runs(count: np.ndarray, similarity: float) -> np.ndarray:
    """How many pairs of neighbours, rarest first, hold one that each similar line shares.

    Let ``own`` tokens be missing in the similar line and ``other`` be new
    there. In the common order, each shared token before the first shared pair
    is followed by one of these. So at most ``2 * own + other`` tokens of this
    line come before that pair.
    """
    spare = (1 - similarity) * count + 1e-9
    own = np.floor(spare)
    other = np.floor((spare - own) / similarity + 1e-9)
    runs = np.minimum(2 * own + other + 1, count - 1)
    # A line with too few tokens is only similar to one with the same ones.
    return np.where(count < similarity / (1 - similarity) - 1e-9, 0, runs).astype(np.int64)


def _prefixes(similarity: float, rank, wanted):
    """For lines that the filter lets through: the pairs of rare neighbours of which a similar line must share one."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("odd_a", pa.int64()), ("odd_b", pa.int64()), ("runs", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            tokens, first, ids, number = _chosen_lines(part, texts, wanted.value)
            if not len(tokens):
                continue
            count = np.diff(first, append=len(tokens))
            line = np.repeat(np.arange(len(first)), count)
            # The counter's rank takes the place of the hash's upper bits, which only name the counter.
            ranked = rank.value[(tokens >> _COUNTER_SHIFT).astype(np.int64)] << _COUNTER_SHIFT
            rarest = tokens[_order(line, ranked | tokens << np.uint64(COUNTER_BITS) >> np.uint64(COUNTER_BITS))]
            taken = _prefix_runs(count, similarity)
            held = taken > 0
            at = np.flatnonzero(np.arange(len(tokens)) - np.repeat(first, count) < np.repeat(taken, count))
            runs = mix(rarest[at] * _ODD + rarest[np.minimum(at + 1, len(tokens) - 1)])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken[held])), pa.int32()), pa.array(signed(runs)))
            # Each of 128 bits tells whether an odd number of tokens falls on it: lines differ in at least as many tokens as bits.
            bit, half = np.uint64(1) << (tokens & np.uint64(63)), tokens >> np.uint64(6) & np.uint64(1)
            odd = [signed(np.bitwise_xor.reduceat(bit * h, first))[held] for h in (half, half ^ np.uint64(1))]
            yield record(schema, ids[held], number[held].astype(np.int32), count[held].astype(np.int32), *odd, lists)

    return run


def _shared_runs(shared):
    """One row for each pair of neighbours that the filter lets through, with its place in the line's order and the pair before it."""
    schema = pa.schema([
        ("run", pa.int64()), ("before", pa.int64()), ("place", pa.int32()),
        ("doc_id", pa.int64()), ("line", pa.int32()), ("size", pa.int32()), ("odd_a", pa.int64()), ("odd_b", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(5)
            count = lists.value_lengths().to_numpy()
            runs = lists.flatten().to_numpy()
            place = np.arange(len(runs)) - np.repeat(np.cumsum(count) - count, count)
            before = np.where(place > 0, np.roll(runs, 1), 0)
            held = np.flatnonzero(passes(shared.value, runs))
            line = pa.array(np.repeat(np.arange(len(count)), count)[held])
            yield record(schema, runs[held], before[held], place[held].astype(np.int32), *(batch.column(i).take(line) for i in range(5)))

    return run


def _sets(wanted):
    """All tokens of the lines that the filter lets through, and which of ``64 * ODD_WORDS`` bits an odd number of them falls on."""
    schema = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("odd", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, 1):
            tokens, first, ids, number = _chosen_lines(part, texts, wanted.value)
            odd = np.zeros(len(first) * ODD_WORDS, np.uint64)
            word = np.repeat(np.arange(len(first)), np.diff(first, append=len(tokens))) * ODD_WORDS + (tokens >> np.uint64(6)).astype(np.int64) % ODD_WORDS
            np.bitwise_xor.at(odd, word, np.uint64(1) << (tokens & np.uint64(63)))
            odds = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * ODD_WORDS, pa.int32()), pa.array(signed(odd)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(tokens)), pa.int32()), pa.array(signed(tokens)))
            yield record(schema, ids, number.astype(np.int32), odds, lists)

    return run


_ENTRY = ("doc_id", "line", "size", "odd_a", "odd_b", "place")
_PAIR = ("doc_id", "line", "e_doc_id", "e_line")


def _apart(size: Column, e_size: Column, similarity: float) -> Column:
    """In how many tokens two similar lines of these sizes differ at most."""
    return F.floor((1 - similarity) / (1 + similarity) * (size + e_size) + 1e-9)


def _may_match(own: Callable[[str], Column], other: Callable[[str], Column], similarity: float) -> Column:
    """Whether the other line of a run is earlier and passes the length, positional and parity filters."""
    size, e_size, place, e_place = own("size"), other("size"), own("place"), other("place")
    apart = _apart(size, e_size, similarity)
    return (
        ((other("doc_id") < own("doc_id")) | (other("doc_id") == own("doc_id")) & (other("line") < own("line")))
        & (F.least(size, e_size) >= similarity * F.greatest(size, e_size) - 1e-9)
        # Before the first shared run, each shared token is followed by one that differs.
        & (place + e_place <= 3 * apart) & (F.abs(place - e_place) <= apart)
        & (sum(F.bit_count(own(odd).bitwiseXOR(other(odd))) for odd in ("odd_a", "odd_b")) <= apart)
    )


def _meeting(similarity: float) -> Column:
    """Joins entries ``own`` and ``other`` where two lines begin to go together: near copies share many runs in a row."""
    own, other = (lambda c: F.col(f"own.{c}")), (lambda c: F.col(f"other.{c}"))
    begins = (own("before") != other("before")) | (own("place") == 0)
    return (own("run") == other("run")) & begins & _may_match(own, other, similarity)


def _open_entries(entries: DataFrame, similarity: float) -> DataFrame:
    """The entries that meet an earlier line which may be similar, each with the earliest line of its run.

    The window takes plain columns and both sides leave out the same nulls, of
    which there are none. So the entries are shuffled once for the two.
    """
    entries = entries.where(" and ".join(f"{c} is not null" for c in entries.columns))
    in_run = Window.partitionBy("run").orderBy(*_ENTRY)
    firsts = entries.withColumns({f"first_{c}": F.first(c).over(in_run) for c in _ENTRY})
    own = firsts.select(*entries.columns, F.struct(*(F.col(f"first_{c}").alias(c) for c in _ENTRY)).alias("first"))
    return own.alias("own").join(entries.alias("other"), _meeting(similarity), "left_semi")


def _with_first(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a line and the earliest one that has the same run."""
    pairs = entries.where(_may_match(F.col, lambda c: F.col(f"first.{c}"), similarity))
    return pairs.select("doc_id", "line", F.col("first.doc_id").alias("e_doc_id"), F.col("first.line").alias("e_line"), _apart(F.col("size"), F.col("first.size"), similarity).alias("apart"))


def _with_each(entries: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a line and each line of ``earlier`` that it meets."""
    pairs = entries.alias("own").join(earlier.alias("other"), _meeting(similarity))
    return pairs.select(
        "own.doc_id", "own.line", F.col("other.doc_id").alias("e_doc_id"), F.col("other.line").alias("e_line"),
        _apart(F.col("own.size"), F.col("other.size"), similarity).alias("apart"),
    )


def _beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add a column of both lines of each pair, as ``own`` and ``other``."""
    own, other = sets.select("doc_id", "line", F.col(column).alias("own")), sets.select("doc_id", "line", column).toDF("e_doc_id", "e_line", "other")
    return pairs.join(own, ["doc_id", "line"]).join(other, ["e_doc_id", "e_line"])


def _matched(pairs: DataFrame, texts: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``doc_id, line`` of the later line of each pair that is similar."""
    # Only lines of pairs that pass all filters have their tokens fetched.
    both = pairs.select("doc_id", "line").union(pairs.select("e_doc_id", "e_line")).distinct()
    sets = texts.mapInArrow(_sets(hash_filter(both, F.expr(_PLACE))), "doc_id long, line int, odd array<long>, tokens array<long>")
    sets = scratch.write(sets, "llm_line_sets")
    # Long lines pass the short parity filter by chance, and their tokens are many: they meet only if the long filter lets them.
    differ = F.aggregate(F.zip_with("own", "other", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    close = scratch.write(_beside(pairs, sets, "odd").where(differ <= F.col("apart")).select(*_PAIR), "llm_close_lines")
    common = F.size(F.array_intersect("own", "other"))
    match = _beside(close, sets, "tokens").where(common >= similarity * (F.size("own") + F.size("other") - common) - 1e-9)
    match = scratch.write(match.select("doc_id", "line").distinct(), "llm_similar_lines")
    scratch.drop(sets, close)
    return match


def _similar_lines(lines: DataFrame, texts: DataFrame, similarity: float, scratch: Scratch) -> list[DataFrame]:
    """``doc_id, line`` of those lines that are similar to an earlier one, in a table for each turn.

    Most lines meet no earlier line that passes the filters; they are left out
    first. The others are compared with the earliest line of each run that they
    share. Those without a match are compared with a sample of the earlier
    lines if runs are long, then with a sample ``WIDER`` times as large, and at
    last with all.
    So a large family of near copies takes a few comparisons per line, and no
    pair is left out that could decide about a line. The table ``lines`` is
    removed after its last use.
    """
    shared = lines.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    shared = scratch.write(shared, "llm_line_runs")
    largest = shared.agg(F.max("lines")).first()[0] or 1
    entries = lines.mapInArrow(_shared_runs(hash_filter(shared, "run")), f"run long, before long, place int, {_LINE}")
    entries = scratch.write(entries, "llm_line_entries")
    scratch.drop(shared, lines)

    def by_part(step: Callable[..., DataFrame], name: str, *tables: DataFrame) -> list[DataFrame]:
        return [scratch.write(step(*(t.where(F.pmod("run", F.lit(PARTS)) == k) for t in tables), similarity), name) for k in range(PARTS)]

    parts = by_part(_open_entries, "llm_open_lines", entries)
    open_lines = reduce(DataFrame.union, parts)
    found = [_matched(_with_first(open_lines, similarity).distinct(), texts, similarity, scratch)]
    for turn in range(max(0, int(math.log(largest, WIDER)) - 1), -1, -1):
        still_open = scratch.write(open_lines.join(found[-1], ["doc_id", "line"], "left_anti"), "llm_open_lines")
        scratch.drop(*parts)
        parts, open_lines = [still_open], still_open
        earlier = entries.where(F.pmod(F.xxhash64("doc_id", "line"), F.lit(WIDER**turn)) == 0)
        pairs = by_part(_with_each, "llm_line_pairs", open_lines, earlier)
        found.append(_matched(reduce(DataFrame.union, pairs).distinct(), texts, similarity, scratch))
        scratch.drop(*pairs)
    scratch.drop(entries, *parts)
    return found


def without_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each line whose words have a Jaccard similarity of at least ``similarity`` with an earlier line's.

    "Earlier" goes by doc_id, then by place in the text, over all documents; a
    line counts as earlier whether or not it is itself removed. A word that
    comes twice in a line counts twice. Order, case and punctuation don't
    matter; lines without words stay. ``similarity`` is at least
    ``LEAST_SIMILARITY`` and below 1.

    Returns all rows and columns of ``docs`` with the shorter text, and
    ``removed_lines``, which replaces a column of that name. Null texts stay
    null, and a text of repeated lines only becomes empty. Ids are whole
    numbers. Rows without doc_id come back as they are; rows that repeat a
    doc_id count as one document. An empty table gives no rows.
    """
    if not LEAST_SIMILARITY <= similarity < 1:
        raise ValueError(f"similarity must be from {LEAST_SIMILARITY} to below 1, not {similarity}")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id is not null and text is not null")
    scratch = Scratch(spark)
    members = scratch.write(texts.mapInArrow(_members, _MEMBERS), "llm_lines")
    counters = members.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    members = members.where("counter is null").select("set_a", "set_b", "doc_id", "line")
    counts = np.zeros(COUNTERS, np.int64)
    counts[counters.column(0).to_numpy()] = counters.column(1).to_numpy()
    rank = np.empty(COUNTERS, np.uint64)
    rank[np.lexsort((counts, np.arange(COUNTERS) >= COUNTERS // 2))] = np.arange(COUNTERS, dtype=np.uint64)
    rank = spark.sparkContext.broadcast(rank)
    firsts = members.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("set_a", "set_b", "first.*")
    firsts = scratch.write(firsts, "llm_distinct_lines")
    # A few exact copies pass the filter too; they only find what they are copies of.
    lines = texts.mapInArrow(_prefixes(similarity, rank, hash_filter(firsts, F.expr(_PLACE))), f"{_LINE}, runs array<long>")
    lines = scratch.write(lines, "llm_line_prefixes")
    found = _similar_lines(lines, texts, similarity, scratch)
    similar = reduce(DataFrame.union, found).distinct().withColumn("similar", F.lit(True))
    known = (
        firsts.select("set_a", "set_b", "doc_id", "line").join(similar, ["doc_id", "line"], "left")
        .select("set_a", "set_b", F.struct("doc_id", "line").alias("first"), "similar")
    )
    known = scratch.write(known, "llm_line_verdicts")
    scratch.drop(firsts, *found)
    gone = (
        members.join(known, ["set_a", "set_b"])
        .where("similar or first <> struct(doc_id, line)")
        .groupBy(F.col("doc_id").alias("_gone_doc")).agg(F.collect_set("line").alias("_gone_lines"))
    )
    joined = docs.join(gone, F.col(id_col).cast("long") == F.col("_gone_doc"), "left")
    joined = joined.withColumn("_lines", F.when(F.col("_gone_lines").isNotNull(), F.split(text_col, "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone_lines")
    shorter = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumns({
        text_col: F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(shorter),
        "removed_lines": F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_gone_lines")),
    }).drop("_gone_doc", "_gone_lines", "_lines")
