"""Scores text with a logistic mixture of context predictors, bit by bit.

Each byte is predicted as eight binary choices.  For every choice, contexts of
one to six preceding bytes each look up, in one hashed table, how often the bit
was 0 and 1 after them.  A mixer weighs the predictors' log odds; which set of
weights it uses depends on how often the longer contexts have been seen.  The
mixed probability is then refined by a table of what really followed such
predictions.  The sum over all bits is the text's log probability, its end
included.

A prediction depends only on the last six bytes and the next one, so all that
training needs is how often each run of seven bytes occurs.  These counts are
gathered from every training document.  Mixer weights are learned online, run by
run, in each part of the counts and averaged between rounds; a run's own
occurrence is left out of the counts that predict it.

As a baseline every text also gets the log probability of its words under their
frequencies in the training documents.  The most frequent words are looked up in
a table of fixed size, the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import Block, blocks, mix, texts, words_of
from sensorlake.llm.toxicity import fold
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

ORDERS = (1, 2, 3, 4, 6)
TABLE_BITS = 23
#: Slots that are handled at once.
PIECE = 1 << 18
#: Stands before and after a text; it never occurs in UTF-8.
EDGE = 0xFF
PRIOR = 0.3
ROUNDS, RATE = 3, 0.3
GATES, BINS = 20, 33
#: The gate tells apart how often the longest context and the one before it have been seen.
LONGEST_SEEN = np.array([1, 3, 10, 50], dtype=np.float32)
LONG_SEEN = np.array([1, 6, 60], dtype=np.float32)
#: A worker keeps the scores of up to two to this power runs.
KEPT_BITS = 22
FREQUENT_WORDS = 1 << 17
#: Bytes scored at once; each needs about a hundred bytes of memory meanwhile.
SCORED_BYTES = 1 << 19
#: Distinct keys that a task holds before it merges them, and passes them on if most are new.
HELD_KEYS = 1_500_000


def byte_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, with the six bytes before it in one number; and the document of each."""
    n = np.diff(block.starts)
    padded = np.full(len(block.data) + 6 * block.n + 1, EDGE, dtype=np.uint8)
    doc = np.repeat(np.arange(block.n), n)
    padded[np.arange(len(block.data)) + 6 * (doc + 1)] = block.data
    runs = np.zeros(len(padded) - 6, dtype=np.uint64)
    for i in range(7):  # the predicted byte stands lowest
        runs |= padded[i : len(padded) - 6 + i].astype(np.uint64) << np.uint64(8 * (6 - i))
    owner = np.repeat(np.arange(block.n), n + 1)
    return runs[np.arange(len(owner)) + 5 * owner], owner


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their sums."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def counted(docs: DataFrame, what) -> DataFrame:
    """key and n: how often ``what`` (hashes or numbers per block) finds each key in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, held = [], [], 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                k, c = np.unique(what(block), return_counts=True)
                keys.append(k)
                n.append(c)
                held += len(k)
                if held > HELD_KEYS:
                    k, c = summed(np.concatenate(keys), np.concatenate(n))
                    keys, n, held = [k], [c], len(k)
                    if held > HELD_KEYS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(c)], names=["key", "n"])
                        keys, n, held = [], [], 0
        if keys:
            k, c = summed(np.concatenate(keys), np.concatenate(n))
            yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(c)], names=["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def contexts(runs: np.ndarray) -> list[np.ndarray]:
    """A hash of each context of every run."""
    return [mix((runs >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)) * np.uint64(8) + np.uint64(order)) for order in ORDERS]


def slots(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Where the table counts the next bit after a context, given the bits before it (``node``)."""
    return ((context + node * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def bits_of(runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight choices: the bits of the byte before it, with a leading one, and the bit."""
    byte = runs & np.uint64(255)
    for k in range(7, -1, -1):
        yield (byte | np.uint64(256)) >> np.uint64(k + 1), (byte >> np.uint64(k) & np.uint64(1)).astype(np.float32)


@dataclass
class BitModel:
    """Counts of zeros and ones by slot, mixer weights by gate, and the refinement of mixed predictions."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray | None = None

    def inputs(self, context: list[np.ndarray], node: np.ndarray, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The predictors' log odds and the gate; ``without`` leaves one occurrence of that bit out."""
        odds, seen = np.empty((len(ORDERS), len(node)), dtype=np.float32), []
        pairs = self.counts.view(np.uint32).reshape(-1)  # both counts of a slot in one number
        for i, c in enumerate(context):
            pair = pairs[slots(c, node)].view(np.float16).reshape(-1, 2).astype(np.float32)
            zero, one = pair[:, 0], pair[:, 1]  # the longest context hasn't counted runs that occur once
            if without is not None and i < len(context) - 1:
                zero, one = np.maximum(zero - (1 - without), np.float32(0)), np.maximum(one - without, np.float32(0))
            np.log((one + np.float32(PRIOR)) / (zero + np.float32(PRIOR)), out=odds[i])
            seen.append(zero + one)
        gate = np.searchsorted(LONGEST_SEEN, seen[4], side="right") * 4 + np.searchsorted(LONG_SEEN, seen[3], side="right")
        return odds, gate

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ji->j", odds, self.weights[gate]), -12, 12)


class RunScores:
    """A fitted model made ready for scoring: the log odds of every slot, and what the gate asks of it.

    Scores of runs are kept between blocks in a table of fixed size, since most runs of a text occur in others too.
    """

    def __init__(self, model: BitModel):
        self.odds = np.empty(len(model.counts), dtype=np.float16)
        self.seen = np.empty(len(model.counts), dtype=np.uint8)
        for at in range(0, len(model.counts), PIECE):  # in pieces, as the caller's memory holds several tables already
            zero, one = model.counts[at : at + PIECE].astype(np.float32).T
            self.odds[at : at + PIECE] = np.log((one + PRIOR) / (zero + PRIOR))
            seen = zero + one
            self.seen[at : at + PIECE] = np.searchsorted(LONGEST_SEEN, seen, side="right") * 4 + np.searchsorted(LONG_SEEN, seen, side="right")
        self.weights = model.weights.T.astype(np.float32)
        self.refined = model.refined.astype(np.float32)
        self.runs = self.scores = None  # made by the worker that uses them

    def log_probability(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte."""
        context, total = contexts(runs), np.zeros(len(runs))
        for node, bit in bits_of(runs):
            z = np.zeros(len(runs), dtype=np.float32)
            at = [slots(c, node) for c in context]
            gate = (self.seen[at[4]] & 28) + (self.seen[at[3]] & 3)
            for weight, place in zip(self.weights, at):
                z += weight[gate] * self.odds[place]
            z = np.clip(z, -12, 12)
            place = (z + 12) * np.float32((BINS - 1) / 24)
            low = np.minimum(place.astype(np.int64), BINS - 2)
            part = place - low.astype(np.float32)
            z = (z + self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part) / 2
            total -= np.logaddexp(np.float32(0), np.where(bit > 0, -z, z))
        return total / np.log(10)

    def of(self, runs: np.ndarray) -> np.ndarray:
        """``log_probability`` of runs in any order; each new one is worked out once."""
        if self.runs is None:
            self.runs = np.full(1 << KEPT_BITS, 1 << 63, dtype=np.uint64)  # runs are smaller numbers
            self.scores = np.zeros(1 << KEPT_BITS, dtype=np.float32)
        place = (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KEPT_BITS)).astype(np.int64)
        scores = self.scores[place]
        new = np.flatnonzero(self.runs[place] != runs)
        if len(new):
            distinct, which = np.unique(runs[new], return_inverse=True)
            found = np.concatenate([self.log_probability(distinct[i : i + 16384]) for i in range(0, len(distinct), 16384)])
            scores[new] = found[which]
            first = place[new]
            self.scores[first], self.runs[first] = scores[new], runs[new]
        return scores


def fetched(table: DataFrame) -> np.ndarray:
    """Half-precision zeros and ones by slot from a table of slot, zeros and ones, fetched one partition at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, zeros, ones = (c.to_numpy() for c in batch.columns)
            both = np.stack([zeros, ones], axis=1).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([slot.astype(np.int32).tobytes()]), pa.array([both.tobytes()])], names=["slots", "counts"])

    counts = np.zeros((1 << TABLE_BITS, 2), dtype=np.float16)
    for row in table.mapInArrow(pack, "slots binary, counts binary").toLocalIterator():
        counts[np.frombuffer(row.slots, np.int32)] = np.frombuffer(row.counts, np.float16).reshape(-1, 2)
    return counts


def fit_bit_model(runs: DataFrame) -> BitModel:
    """Learns from the counts of seven-byte runs (key, n)."""
    spark = runs.sparkSession

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << TABLE_BITS, dtype=np.float32)  # zeros and ones of each slot side by side
        for batch in batches:
            keys, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().astype(np.float32)
            context, often = contexts(keys), n > 1  # the longest context learns from what it has seen more than once
            for node, bit in bits_of(keys):
                side = bit.astype(np.int64)
                for c in context[:-1]:
                    np.add.at(total, slots(c, node) * 2 + side, n)
                np.add.at(total, slots(context[-1][often], node[often]) * 2 + side[often], n[often])
        total = total.reshape(-1, 2)
        for first in range(0, len(total), PIECE):
            used = first + np.flatnonzero(total[first : first + PIECE].any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(t.astype(np.float64)) for t in total[used].T)], names=["slot", "zeros", "ones"])

    # the same slots come from every part, so parts are few and large
    table = runs.mapInArrow(tally, "slot int, zeros double, ones double").groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    scale = F.greatest(F.greatest("zeros", "ones") / 60_000, F.lit(1.0))  # the largest half-precision number is 65,504
    counts = fetched(table.select("slot", (F.col("zeros") / scale).cast("float").alias("zeros"), (F.col("ones") / scale).cast("float").alias("ones")))
    shared = spark.sparkContext.broadcast(counts)
    model = BitModel(counts, np.full((GATES, len(ORDERS)), 0.3))

    def learn(weights: np.ndarray, rate: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, mass = BitModel(shared.value, weights.copy()), np.zeros(GATES)
            for batch in batches:
                keys, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().astype(np.float64)
                for at in range(0, len(keys), 4096):
                    part, weight = keys[at : at + 4096], n[at : at + 4096]
                    context = contexts(part)
                    for node, bit in bits_of(part):
                        odds, gate = own.inputs(context, node, bit)
                        wrong = (bit - 1 / (1 + np.exp(-own.mixed(odds, gate)))) * weight
                        per_gate = np.bincount(gate, weight, GATES)
                        step = np.stack([np.bincount(gate, wrong * o, GATES) for o in odds], axis=1)
                        own.weights += rate * step / (np.maximum(per_gate, 1) * 10)[:, None]
                        mass += per_gate
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(GATES)), pa.array(mass), pa.array(own.weights.tolist(), pa.list_(pa.float64()))], names=["gate", "mass", "weights"])

        return run

    for k in range(ROUNDS):
        parts = runs.mapInArrow(learn(model.weights, RATE / (k + 1)), "gate long, mass double, weights array<double>")
        sums = [F.sum(F.col("mass") * F.col("weights")[i]).alias(f"w{i}") for i in range(len(ORDERS))]
        for row in parts.groupBy("gate").agg(F.sum("mass").alias("mass"), *sums).collect():
            if row.mass:
                model.weights[row.gate] = np.array(row[2:]) / row.mass
    weights = model.weights

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = BitModel(shared.value, weights), np.zeros((2, GATES * BINS))
        for batch in batches:
            keys, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy().astype(np.float64)
            context = contexts(keys)
            for node, bit in bits_of(keys):
                odds, gate = own.inputs(context, node, bit)
                at = gate * BINS + np.rint((own.mixed(odds, gate) + 12) * ((BINS - 1) / 24)).astype(np.int64)
                total += np.stack([np.bincount(at, n * (1 - bit), GATES * BINS), np.bincount(at, n * bit, GATES * BINS)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GATES * BINS)), pa.array(total[0]), pa.array(total[1])], names=["at", "zeros", "ones"])

    middle = np.tile(np.linspace(-12, 12, BINS), GATES)
    refined = middle.copy()
    for row in runs.mapInArrow(follow, "at long, zeros double, ones double").groupBy("at").agg(F.sum("zeros"), F.sum("ones")).collect():
        one = 1 / (1 + np.exp(-middle[row[0]]))  # a prediction counts as if it had come true 20 times as often as it says
        refined[row[0]] = np.log((row[2] + 20 * one) / (row[1] + 20 * (1 - one)))
    model.refined = refined.reshape(GATES, BINS)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    Null texts count as empty: they hold just the end of a text.  Both inputs have doc_id and text.
    """
    spark = docs.sparkSession

    def stored(name: str, found: DataFrame) -> DataFrame:
        path = work_folder(spark, name)
        found.write.parquet(path)
        return spark.read.parquet(path)

    model = fit_bit_model(stored("byte-runs", counted(training, lambda block: byte_runs(block)[0])))
    words = stored("words", counted(training, lambda block: words_of(block).hash))
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total, below = n_words + ends, float(n_words + ends + distinct + (ends > 0) + 1)
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["key"].to_numpy())
    shared = spark.sparkContext.broadcast((RunScores(model), top["key"].to_numpy()[order], top["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column(1), SCORED_BYTES):
                runs, doc = byte_runs(block)
                each = model.of(runs)
                found = words_of(block)
                word = found.hash.view(np.int64)
                at = np.minimum(np.searchsorted(keys, word), max(len(keys) - 1, 0))
                known = keys[at] == word if len(keys) else np.zeros(len(word), bool)
                base = np.bincount(found.doc[known], np.log10((counts[at[known]] + 1) / below), block.n) + np.log10((ends + 1) / below)
                rare, stops = word[~known], np.concatenate(([0], np.cumsum(np.bincount(found.doc[~known], minlength=block.n))))
                columns = [
                    pa.array(np.arange(row, row + block.n)),
                    batch.column(0).slice(block.first, block.n),
                    pa.array(found.per_doc + 1),
                    pa.array(np.bincount(found.doc[known], minlength=block.n) + (ends > 0)),
                    pa.array(base),
                    pa.array(np.bincount(doc, each, block.n)),
                    pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(rare)),
                ]
                row += block.n
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = stored("scores", docs.mapInArrow(score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"))
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    points = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(below))
    rest = rare.groupBy("row").agg(F.sum(points).alias("points"), F.count("n").alias("known"))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("points", F.lit(0.0))).alias("base_score"),
        "score",
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from those whose id isn't held out (a seventh is)."""
    docs = texts(read_named(spark, sf_dir, "documents"))
    held_out = fold(7) == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
