"""A quality classifier that learns from overlapping rules of thumb instead of labels."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish; running text is full of them.
FUNCTION_WORDS = frozenset(
    "the of and to in is that it for was on are as with at by from or an be this not have "
    "le la les de des du et un une en est que qui dans pour sur par au aux ne pas "
    "der die das und ist den von zu mit sich auf für nicht ein eine dem als "
    "el los las y es por con para una su se lo del al no".split()
)
#: Words that insult someone.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown clowns "
    "jerk jerks imbecile fool fools filth filthy vermin bastard crap freak".split()
)


class Facts(NamedTuple):
    """What the rules look at; shares and rates are per word unless said otherwise."""

    words: int
    marks: float  #: words with characters such as * & % $ #
    capitals: float  #: words of two letters or more in capitals only
    repeats: float  #: words equal to the one before
    bars: float  #: words that are only a mark, such as a table's bars
    shouts: float  #: words with an exclamation mark
    common: float  #: function words
    insults: int
    kinds_of_insult: int


#: A rule votes 1 (unfit), 0 (fit) or -1 (no opinion). Rules of a defect overlap on purpose.
Rule = Callable[[Facts], int]


def _above(high: float, low: float, name: str) -> Rule:
    return lambda f: 1 if getattr(f, name) > high else 0 if getattr(f, name) <= low else -1


DEFECTS: dict[str, list[Rule]] = {
    "noise": [
        _above(0.15, 0.02, "marks"),
        _above(0.3, 0.05, "capitals"),
        _above(0.2, 0.03, "repeats"),
        _above(0.15, 0.03, "bars"),
        _above(0.2, 0.05, "shouts"),
        lambda f: -1 if f.words < 30 else 1 if f.common < 0.06 else 0 if f.common > 0.15 else -1,
        lambda f: 1 if f.marks + f.bars + f.shouts + f.repeats > 0.25 else 0 if f.marks + f.bars + f.shouts + f.repeats < 0.1 else -1,
        lambda f: 1 if max(f.capitals, f.repeats, f.marks, f.bars) > 0.4 else 0 if max(f.capitals, f.repeats, f.marks, f.bars) < 0.1 else -1,
    ],
    "abuse": [
        lambda f: 1 if f.insults else 0,
        lambda f: 1 if f.kinds_of_insult > 1 else -1 if f.insults else 0,
        lambda f: 1 if f.insults > 0.002 * f.words else 0,
    ],
}

WORDS, SHAPES = 1 << 16, 1 << 10
#: A shape's share counts this much more than the presence of a word.
SHAPE_SCALE = 30.0
SIZE = WORDS + SHAPES + 1  #: of the scorer; the last weight is the constant
_FLAGS = {name: 1 << (26 + i) for i, name in enumerate(("common", "insult", "marks", "capitals", "bar", "shout"))}
_MEMO_WORDS = 400_000
_RUN = re.compile(r"(.)\1+")
_MARK = re.compile(r"[*&%$#@^~=<>{}\\_+]")


def _kind(c: str) -> str:
    return "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c


_ASCII_KINDS = {i: _kind(chr(i)) for i in range(128)}


def _code(word: str) -> int:
    """A word's bucket, its shape's bucket and what the rules ask about it, in one number."""
    low = word.lower()
    bare = low.strip(".,;:!?\"'()[]*&%$#|-")
    shape = _RUN.sub(r"\1", word.translate(_ASCII_KINDS) if word.isascii() else "".join(map(_kind, word)))
    flags = (
        _FLAGS["common"] * (bare in FUNCTION_WORDS) | _FLAGS["insult"] * (bare in INSULTS) | _FLAGS["marks"] * bool(_MARK.search(word))
        | _FLAGS["capitals"] * (word.isupper() and len(bare) > 1) | _FLAGS["bar"] * (not bare) | _FLAGS["shout"] * ("!" in word)
    )
    return flags | xxhash.xxh32_intdigest(shape) % SHAPES << 16 | xxhash.xxh32_intdigest(bare) % WORDS


class _Memo(dict):
    """Codes of the words seen so far; a new word's is worked out when it is asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = _code(word.decode("utf-8", "replace"))
        return code


_memo = _Memo()


def _codes(text: bytes | None) -> np.ndarray:
    words = text.split() if text else []
    if len(_memo) > _MEMO_WORDS:
        _memo.clear()
    return np.fromiter(map(_memo.__getitem__, words), np.int64, len(words))


def _facts(codes: np.ndarray) -> Facts:
    n = max(1, len(codes))
    share = {name: np.count_nonzero(codes & flag) / n for name, flag in _FLAGS.items()}
    insults = codes[codes & _FLAGS["insult"] > 0]
    repeats = np.count_nonzero(codes[1:] == codes[:-1]) / n
    return Facts(
        len(codes), share["marks"], share["capitals"], repeats, share["bar"], share["shout"], share["common"], len(insults), len(np.unique(insults & WORDS - 1))
    )


def _votes(codes: np.ndarray, defects: dict[str, list[Rule]]) -> list[str]:
    found = _facts(codes)
    return ["".join("-01"[rule(found) + 1] for rule in rules) for rules in defects.values()]


def posteriors(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each pattern of votes means a defect, by expectation-maximisation.

    The true state is hidden and rules err independently given it. From the
    patterns' counts the method estimates in turn each text's state and each
    rule's rates of voting unfit, fit or not at all in either state. It starts
    from the majority, so "defect" stays the state in which rules say unfit.
    """
    said = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    state = ((votes == 1).sum(axis=1) + 0.1) / ((votes >= 0).sum(axis=1) + 1.0)
    for _ in range(200):
        both = np.stack([1 - state, state], axis=1) * counts[:, None]
        rates = np.einsum("ps,prv->srv", both, said) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (both.sum(axis=0) + 1) / (both.sum() + 2)
        chance = np.log(prior) + np.einsum("prv,srv->ps", said, np.log(rates))
        new = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -500, 500)))
        if np.abs(new - state).max() < 1e-6:
            break
        state = new
    return state


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words occur, and how often each shape of word does."""
    words = np.unique(codes & WORDS - 1)
    counts = np.bincount(codes >> 16 & SHAPES - 1, minlength=SHAPES)
    shapes = np.flatnonzero(counts)
    values = np.concatenate([np.ones(len(words)), SHAPE_SCALE * counts[shapes] / max(1, len(codes)), [1.0]])
    return np.concatenate([words, shapes + WORDS, [SIZE - 1]]), values


def _train(epochs: int, rate: float = 1.0, sparse: float = 6.0):
    """Logistic regression on one share of the sample; rare words keep weight 0 (FTRL-proximal)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "target"])
        pull, energy = np.zeros(SIZE), np.zeros(SIZE)
        at_rest = np.full(SIZE, sparse)
        at_rest[WORDS:] = 0.0
        weigh = lambda i: np.where(np.abs(pull[i]) <= at_rest[i], 0.0, (np.sign(pull[i]) * at_rest[i] - pull[i]) * rate / (1 + np.sqrt(energy[i])))
        texts = [_features(np.frombuffer(c, np.int64)) for c in rows["codes"]]
        for _ in range(epochs):
            for (index, values), target in zip(texts, rows["target"]):
                weights = weigh(index)
                slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - target) * values
                grown = energy[index] + slope * slope
                pull[index] += slope - (np.sqrt(grown) - np.sqrt(energy[index])) / rate * weights
                energy[index] = grown
        return pd.DataFrame({"weights": [weigh(np.arange(SIZE)).tobytes()]})

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def _rows(batches: Iterator[pa.RecordBatch], size: int = 1 << 7) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield part, [_codes(t.as_py()) for t in part.column(1)]
    _memo.clear()  # the worker's next task may need the memory


def learn_quality(
    docs: DataFrame, train_rows: int = 16_000, epochs: int = 6, shards: int = 8,
    defects: dict[str, list[Rule]] = DEFECTS, id_col: str = "doc_id", text_col: str = "text",
) -> np.ndarray:
    """Learn the weights of a linear scorer of defects, without labels.

    The rules vote on every text. Their patterns of votes are counted over all
    documents, and an accuracy model per defect turns each pattern into a
    probability. A hashed linear scorer learns these from about ``train_rows``
    documents, chosen by a hash of their id: one model per shard, averaged.
    """
    texts = _texts(docs, id_col, text_col).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, str], int] = {}
        for _, texts in _rows(batches):
            for codes in texts:
                for key in enumerate(_votes(codes, defects)):
                    seen[key] = seen.get(key, 0) + 1
        defect, votes = zip(*seen) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(defect, pa.int32()), pa.array(votes, pa.string()), pa.array(list(seen.values()), pa.int64())], ["defect", "votes", "n"])

    patterns = texts.mapInArrow(count, "defect int, votes string, n long").groupBy("defect", "votes").agg(F.sum("n").alias("n")).orderBy("defect", "votes").collect()
    if not patterns:
        return np.zeros(SIZE)
    chance: dict[tuple[int, str], float] = {}
    for k in range(len(defects)):
        own = [r for r in patterns if r["defect"] == k]
        votes = np.array([["-01".index(v) - 1 for v in r["votes"]] for r in own])
        chance.update(zip(((k, r["votes"]) for r in own), posteriors(votes, np.array([r["n"] for r in own], float)).tolist()))
    total = sum(r["n"] for r in patterns if r["defect"] == 0)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _rows(batches):
            fit = [np.prod([1 - chance[key] for key in enumerate(_votes(codes, defects))]) for codes in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([c.tobytes() for c in texts], pa.binary()), pa.array(1 - np.array(fit))], ["order", "codes", "target"])

    order = F.xxhash64(F.lit("train"), "doc_id")
    if total > train_rows:
        texts = texts.where(F.pmod(order, F.lit(1 << 30)) < int(train_rows / total * (1 << 30)))
    chosen = texts.select(order.alias("doc_id"), "text").mapInArrow(sample, "order long, codes binary, target double")
    shard = F.pmod(F.col("order"), F.lit(shards)).alias("shard")
    models = chosen.groupBy(shard).applyInPandas(_train(epochs), "weights binary").collect()
    return np.mean([np.frombuffer(m["weights"]) for m in models], axis=0) if models else np.zeros(SIZE)


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column | str) -> Column:
    """The chance, from 0 to 1, that a text has no defect; 0 for null and texts without words."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for i, raw in enumerate(texts):
            codes = _codes(raw.as_py())
            if len(codes):
                index, values = _features(codes)
                out[i] = 1 / (1 + np.exp(np.clip(shared.value[index] @ values, -30, 30)))
        return pa.array(out)

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with learned weights.

    Returns one row per input row: ``doc_id, score`` and ``keep`` (a score of
    at least ``threshold``). Null texts and texts without words score 0.
    Repeated rows get the same score; other columns are ignored.
    """
    scored = docs.select(F.col(id_col).cast("long").alias("doc_id"), quality_score(docs.sparkSession, weights, text_col).alias("score"))
    return scored.withColumn("keep", F.col("score") >= threshold)
