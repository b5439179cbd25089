"""Toxicity of documents, with disguised words restored first.

Writers hide words by swapping letters for look-alikes (``1d10t``), spacing them
out (``i d i o t``) or repeating letters (``idioooot``).  Such strings are seen
as the output of a noisy channel: each sign may stand for itself or for letters
it resembles, and a repeated letter may have been typed once or twice.  A Viterbi
search over this lattice finds the likeliest word under a character language
model, whose trigram counts come from all documents.

A document is then scored by the words and word beginnings that labelled toxic
documents share and others lack.  How strongly each of them points to toxicity
is counted on labelled documents; a logistic model turns the strongest signs of
a document into a probability.  For labelled documents the signs leave out what
the document itself added to the counts, so the model isn't fitted to leaks.

Counting uses at most ``MAX_LABELLED`` labelled documents, chosen by a hash of
their id.  All documents are scored, over their whole texts; null and empty
texts get the score of a document without signs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import blocks, returning_memory, texts
from sensorlake.sources.tables import read_named

MAX_LABELLED = 20_000
#: Signs kept at most, those in most toxic documents first.
MAX_SIGNS = 200_000
THRESHOLD = 0.7

#: What a sign may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Cost, in natural log units, of reading a look-alike as a letter and of dropping a repeated letter.
SWAP_COST, REPEAT_COST = 0.5, 0.5

LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODE = np.zeros(256, dtype=np.int64)  # 0: the edge of a word
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)

#: Letters mixed with look-alikes, or a letter three times in a row.
MIXED = re.compile(r"(?<![^\s\"'.,;:?])(?=[^\s]{0,40}[a-z])(?=[a-z]*[0-9@$!|+(€])[a-z0-9@$!|+(€]+(?<=[a-z0-9@$])(?![a-z])")
REPEATED = re.compile(r"(?<![^\W\d_])[a-z]*([a-z])\1\1[a-z]*(?![^\W\d_])")
#: Single letters or signs with one space, dot, dash, star or underscore between them.
SPACED = re.compile(r"(?<![^\s])[a-z0-9@$!|](?:([ .*_-])[a-z0-9@$!|])(?:\1[a-z0-9@$!|])+(?![^\s.,!?])")
WORD = re.compile(r"[^\W\d_]+")

_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[[ord(c) for c in "0123456789@$|+(!"]] = True


class CharacterModel:
    """Natural log probabilities of a letter after two others, or after the edge of a word."""

    def __init__(self, counts: np.ndarray):
        cube = counts.reshape(27, 27, 27) + 0.01
        self.log = np.log(cube / cube.sum(axis=2, keepdims=True)).tolist()

    def restore(self, disguised: str) -> str:
        """The likeliest plain word behind a string of letters and look-alikes."""
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for sign in disguised:
            options = [(c, SWAP_COST) for c in LOOKALIKES.get(sign, "")] + ([(sign, 0.0)] if "a" <= sign <= "z" else [])
            after: dict[tuple[int, int], tuple[float, str]] = {}

            def reach(key: tuple[int, int], cost: float, word: str) -> None:
                if key not in after or cost < after[key][0]:
                    after[key] = cost, word

            for (a, b), (cost, word) in paths.items():
                for letter, extra in options or [("", 0.0)]:
                    code = ord(letter) - 96 if letter else 0
                    if letter:
                        reach((b, code), cost + extra - self.log[a][b][code], word + letter)
                        if b == code:  # typed again
                            reach((a, b), cost + extra + REPEAT_COST, word)
                    else:
                        reach((a, b), cost, word)
            paths = after
        return min((cost - self.log[a][b][0], word) for (a, b), (cost, word) in paths.items())[1]


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters (or word edges) follow one another, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(1)):
                code = np.concatenate((_CODE[block.data], [0]))
                before = np.concatenate(([0], code[:-1]))
                total += np.bincount((np.concatenate(([0], before[:-1])) * (before > 0) * 27 + before) * 27 + code, minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["at", "n"])

    out = np.zeros(27**3)
    for row in texts(docs).mapInArrow(returning_memory(count), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[row["at"]] = row.n
    out[0] = 0
    return out


def restored(text: str, patterns: Iterable[re.Pattern], model: CharacterModel, seen: dict[str, str]) -> list[str]:
    """Words that stand disguised in a lower-case text."""
    found = []
    for pattern in patterns:
        for m in pattern.finditer(text):
            raw = m[0]
            if raw not in seen:
                if len(seen) > 100_000:
                    seen.clear()
                seen[raw] = model.restore(raw)
            found.append(seen[raw])
    return found


def signs_of(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which inflected forms share."""
    return (word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n))


def document_words(column: pa.Array, model: CharacterModel, seen: dict[str, str]) -> Iterator[set[str]]:
    """The distinct words of each text, restored ones included."""
    may = {pattern: np.zeros(len(column), dtype=bool) for pattern in (MIXED, REPEATED, SPACED)}
    for block in blocks(column):
        data = block.data | 32  # same letter in either case
        letter, sign = (data >= 97) & (data <= 122), _SIGNS[block.data]
        single = (letter | sign) & (block.data < 128)
        alone = single[2:-2] & ~single[1:-3] & ~single[3:-1] & single[:-4] & single[4:] if len(data) > 4 else single[:0]
        hints = (
            (MIXED, (sign[1:] & letter[:-1]) | (sign[:-1] & letter[1:])),
            (REPEATED, (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]),
            (SPACED, alone),
        )
        for pattern, hint in hints:
            may[pattern][block.first + np.searchsorted(block.starts, np.flatnonzero(hint), side="right") - 1] = True
    for i, value in enumerate(column):
        text = (value.as_py() or "").lower()
        words = set(WORD.findall(text))
        if patterns := [p for p, rows in may.items() if rows[i]]:
            words.update(restored(text, patterns, model, seen))
        yield words


@dataclass
class ToxicityModel:
    """Signs with the number of toxic and other documents that hold them, and the weights of the final score."""

    characters: CharacterModel
    signs: dict[str, tuple[int, int]]
    toxic: int
    other: int
    weights: np.ndarray

    #: A sign counts as if it had stood in this many more documents with the usual share of toxic ones.
    PRIOR = 2.0

    def odds(self, word: str, label: int | None = None) -> float:
        """Log odds, against the usual ones, that the strongest sign of a word gives; at least 0."""
        usual = (self.toxic + 1) / (self.other + 1)
        share = usual / (1 + usual)
        best = 0.0
        for sign in signs_of(word):
            if counts := self.signs.get(sign):
                t, o = counts[0] - (label == 1), counts[1] - (label == 0)
                best = max(best, log((t + self.PRIOR * share) / (o + self.PRIOR * (1 - share)) / usual))
        return best

    def strongest(self, words: set[str], known: dict[str, float]) -> list[float]:
        """The three highest odds among the words of a document; ``known`` keeps odds between documents."""
        for word in words:
            if word not in known:
                known[word] = self.odds(word)
        return self.top(map(known.get, words))

    def strongest_without(self, words: set[str], label: int) -> list[float]:
        """The same for a document that was counted under ``label``, without its own counts."""
        return self.top(self.odds(word, label) for word in words)

    @staticmethod
    def top(odds: Iterable[float]) -> list[float]:
        return (sorted(filter(None, odds), reverse=True) + [0.0, 0.0, 0.0])[:3]

    def score(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(strongest @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights and bias of a logistic model by Newton's method; with one class only, its smoothed share."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x1.shape[1])
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    for _ in range(steps if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + ridge, x1.T @ (p - y) + ridge @ w * ([1.0] * x.shape[1] + [0.0]))
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled(docs: DataFrame, labels: DataFrame, column: str, learn: Column, most: int) -> DataFrame:
    """doc_id, text and label of at most ``most`` labelled documents; ``learn`` says which may be used.

    An id labelled more than once has its highest label.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & learn)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    return texts(docs).join(F.broadcast(chosen), "doc_id")  # ``most`` rows of two numbers


def fold(divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; 0 for rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % divisor, F.lit(0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """Learns from documents whose ids satisfy ``learn``."""
    characters = CharacterModel(character_counts(docs))
    sample = labelled(docs, labels, "toxic", learn, MAX_LABELLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        seen: dict[str, str] = {}
        for batch in batches:
            for words, label in zip(document_words(batch.column(1), characters, seen), batch.column(2).to_pylist()):
                found[label].update({s for w in words for s in signs_of(w)})
                found[label][""] += 1
        signs = list(found[0].keys() | found[1].keys())
        columns = signs, [found[1][s] for s in signs], [found[0][s] for s in signs]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["sign", "toxic", "other"])

    sums = sample.mapInArrow(returning_memory(count), "sign string, toxic long, other long").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    rows = sums.where("toxic > 1 or sign = ''").orderBy(F.desc(F.col("sign") == ""), F.desc("toxic"), "other", "sign").limit(MAX_SIGNS).collect()
    signs = {r.sign: (r.toxic, r.other) for r in rows}
    toxic, other = signs.pop("", (0, 0))
    model = ToxicityModel(characters, signs, toxic, other, np.zeros(4))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, str] = {}
        for batch in batches:
            labels = batch.column(2).to_pylist()
            rows = [[*model.strongest_without(w, y), float(y)] for w, y in zip(document_words(batch.column(1), characters, seen), labels)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    found = np.array([r["row"] for r in sample.mapInArrow(returning_memory(measure), "row array<double>").collect()]).reshape(-1, 4)
    model.weights = fit_logistic(found[:, :3], found[:, 3])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with a ``toxicity`` column: the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, seen, known = shared.value, {}, {}
        for column in parts:
            rows = []
            for words in document_words(column, model.characters, seen):
                rows.append(model.strongest(words, known))
                if len(known) > 100_000:
                    known.clear()
            yield pa.array(model.score(np.array(rows).reshape(-1, 3)))

    def score_all(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from returning_memory(score)(parts)

    return docs.withColumn("toxicity", F.arrow_udf(score_all, "double")(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the ids is held out from learning."""
    docs, labels = read_named(spark, sf_dir, "documents"), read_named(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels, fold(3) != 1)
    scored = toxicity(texts(docs), model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
