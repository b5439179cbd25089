"""Text quality from random-indexing vectors and a small neural network.

Texts are cut into runs of letters, signs, capitals and digits.  Runs of
capitals or digits count by their length alone, all others by what they say;
where two runs in a row repeat what stood shortly before, they count as repetition.
Every run has a fixed sparse random index vector; its word vector is the sum of
its own index vector and those of its neighbours over all documents, so runs
used alike get similar vectors.  Runs share a table of fixed size by hash, which
bounds the vectors whatever the vocabulary.

A document is the mean of its runs' vectors.  A network with one hidden layer
turns it into a probability; a temperature, fitted on labelled documents that
the network has not seen, sets how sure it may be.  Up to ``MAX_LABELLED``
labelled documents, chosen by a hash of their id, are used for that.  All
documents count towards the vectors and are scored over their whole texts; null
and empty texts are scored as the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import BYTE_VALUES, Block, blocks, mix, prefix_sums, range_hash, texts
from sensorlake.llm.toxicity import fold, labelled
from sensorlake.sources.tables import read_named

MAX_LABELLED = 20_000
SLOTS, DIMENSIONS, NONZERO = 1 << 14, 32, 4
HIDDEN = 24
#: Slot of runs that repeat, with the run after them, one of the last ``REPEAT_WITHIN`` places.
REPEATED, REPEAT_WITHIN = 0, 12
THRESHOLD = 0.3

_KIND = np.full(256, 3, dtype=np.uint8)  # 0 blank, 1 letter, 2 capital, 3 sign, 4 digit
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_VALUES = BYTE_VALUES.copy()
_VALUES[65:91] = BYTE_VALUES[65]
_VALUES[48:58] = BYTE_VALUES[48]

_rng = np.random.default_rng(17)
PLACES = _rng.integers(0, DIMENSIONS, (SLOTS, NONZERO))
SIGNS = _rng.choice([-1.0, 1.0], (SLOTS, NONZERO))


def runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot and document number of every run of a block, in order."""
    kind = _KIND[block.data]
    edge = np.ones(len(kind) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[block.starts] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    kept = kind[start] > 0 if len(kind) else np.zeros(0, bool)
    start, end = start[kept], end[kept]
    slot = (mix(range_hash(prefix_sums(_VALUES[block.data]), start, end)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    doc = np.searchsorted(block.starts, start, side="right") - 1
    again = np.zeros(len(slot), dtype=bool)
    for back in range(1, min(REPEAT_WITHIN, len(slot) - 1)):
        same = slot[back:] == slot[:-back]
        again[back:-1] |= same[:-1] & same[1:] & (doc[back:-1] == doc[: -back - 1])
    return np.where(again, REPEATED, slot), doc


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of unit length for every slot, from the neighbours its runs have in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * DIMENSIONS)
        for batch in batches:
            for block in blocks(batch.column(1)):
                slot, doc = runs(block)
                same = doc[1:] == doc[:-1]
                left, right = slot[:-1][same], slot[1:][same]
                for j in range(NONZERO):
                    for word, other in ((slot, slot), (left, right), (right, left)):
                        total += np.bincount(word * DIMENSIONS + PLACES[other, j], SIGNS[other, j], len(total))
        table = total.reshape(SLOTS, DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), *map(pa.array, table.T.copy())], names=["slot", *names])

    names = [f"v{i}" for i in range(DIMENSIONS)]
    parts = texts(docs).mapInArrow(count, "slot long, " + ", ".join(f"{n} double" for n in names))
    vectors = np.zeros((SLOTS, DIMENSIONS))
    for row in parts.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).collect():
        vectors[row[0]] = row[1:]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text; zero for texts without runs."""
    out = np.zeros((len(column), DIMENSIONS))
    for block in blocks(column, 1 << 19):
        slot, doc = runs(block)
        if len(slot):
            present, first = np.unique(doc, return_index=True)
            n = np.diff(np.append(first, len(doc)))
            out[block.first + present] = np.add.reduceat(vectors[slot], first, axis=0, dtype=np.float64) / n[:, None]
    return out


@dataclass
class Network:
    """Two layers of weights over standardised inputs, with a temperature for its log odds."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Trains on four fifths of the rows and fits the temperature on the rest."""
    rng = np.random.default_rng(5)
    held = np.arange(len(x)) % 5 == 4
    a, b = x[~held], y[~held]
    share = (y.sum() + 1) / (len(y) + 2)
    spread = x.std(axis=0) + 1e-6 if len(x) else np.ones(DIMENSIONS)
    net = Network(x.mean(axis=0) if len(x) else np.zeros(DIMENSIONS), spread, rng.normal(0, 0.2, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), float(np.log(share / (1 - share))))
    if not 0 < b.sum() < len(b):
        return net
    state = {k: [np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))] for k in ("w1", "b1", "w2", "b2")}
    z = (a - net.mean) / net.spread
    step = 0
    for _ in range(rounds if len(z) <= 2048 else -(-rounds * 2048 // len(z)) + 20):
        order = rng.permutation(len(z))
        for at in range(0, len(z), 2048):
            step += 1
            rows = order[at : at + 2048]
            hidden = np.tanh(z[rows] @ net.w1 + net.b1)
            wrong = (1 / (1 + np.exp(-np.clip(hidden @ net.w2 + net.b2, -30, 30))) - b[rows]) / len(rows)
            back = wrong[:, None] * net.w2 * (1 - hidden**2)
            for k, g in (("w1", z[rows].T @ back + decay * net.w1), ("b1", back.sum(axis=0)), ("w2", hidden.T @ wrong + decay * net.w2), ("b2", wrong.sum())):
                m, v = state[k]
                m[...], v[...] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
                setattr(net, k, getattr(net, k) - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
    if held.any():
        odds, truth = net.log_odds(x[held]), y[held]
        options = np.geomspace(0.25, 8, 60)
        net.temperature = float(min(options, key=lambda t: np.logaddexp(0, np.where(truth == 1, -odds, odds) / t).mean()))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[np.ndarray, Network]:
    """Word vectors from all documents and a network from labelled ones whose ids satisfy ``learn``."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column(1), shared.value).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "label", "x"])

    sample = labelled(docs, labels, "quality", learn, MAX_LABELLED).mapInArrow(measure, "doc_id long, label int, x array<double>")
    rows = sorted(sample.collect(), key=lambda r: (mix(np.array([r.doc_id], np.int64).view(np.uint64))[0], r.x))
    return vectors, fit_network(np.array([r.x for r in rows]).reshape(-1, DIMENSIONS), np.array([r.label for r in rows], dtype=float))


def quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """The documents with a ``quality`` column: the probability of being good text."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors, network = shared.value
        for column in parts:
            yield pa.array(network.probability(pooled(column, vectors)))

    return docs.withColumn("quality", F.arrow_udf(score, "double")(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being good text; a fifth of the ids is held out from learning."""
    docs, labels = read_named(spark, sf_dir, "documents"), read_named(spark, sf_dir, "labels")
    scored = quality(texts(docs), *fit_quality(docs, labels, fold(5) != 0))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
