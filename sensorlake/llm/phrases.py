"""Collocations: phrases of two and three words that occur together far more often than apart.

Phrases are ranked for each language by how often their parts occur without each other; see
``collocations`` for the exact score.  They are grown best first, so that few three-word
phrases are ever counted:

1. A first pass counts words and word pairs by hash.  Only what reaches ``LEAST`` occurrences
   can be or hold a candidate; a second pass counts just that, by its exact text.
2. A pair's count bounds the score of every phrase that grows from it, since a longer phrase
   is no more frequent: a / f(first word) for phrases that begin with it, a / f(last word) for
   phrases that end with it.
3. The frontier takes in all pairs whose bound reaches a threshold.  Phrases that grow from it
   are counted, and with them those that may displace a pair of such a score.  Every score from
   the threshold up is then final.  If a language has too few of them, its threshold falls and
   the frontier grows.

Tasks see counts only through bit fields of a fixed size that name what is worth counting.  A
crowded field lets more through than needed, which costs time but changes no result.

Null texts are empty, a null language is ``und``, and repeated rows count each.  A table
without words gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.textscan import LOWER_ASCII, Block, blocks, mix
from sensorlake.llm.wordhash import range_hashes, word_ranges
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

#: Phrases returned for each language; occurrences that a candidate needs.
MOST, LEAST = 2000, 10
#: A phrase gives way to a longer one that has this percentage of its occurrences.
SHARE = 50
#: Bits in a field of hashes, and text bytes counted at a time.
BITS, BLOCK = 1 << 26, 1 << 22
#: Parts of a language that are ranked on their own before its first phrases are.
SHARES = 100

#: Words end at spaces and tabs; phrases also end at punctuation and line breaks.
ENDS_PHRASE = np.zeros(256, dtype=bool)
ENDS_PHRASE[[*b".,;:!?", *range(10, 14)]] = True
ENDS_WORD = ENDS_PHRASE.copy()
ENDS_WORD[[9, 32]] = True


class Phrases:
    """The words of a block of texts, and the phrases that begin at each of them.

    ``keys[n]`` holds a hash of the language and n words from each word on; ``whole[n]`` tells whether these
    stand in one piece of text.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, langs: list[str]):
        self.data, self.langs = data, langs
        self.start, self.end = word_ranges(data, starts, ENDS_WORD)
        self.doc = np.searchsorted(starts, self.start, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(ENDS_PHRASE[data]), self.start)
        next_too = np.append((piece[1:] == piece[:-1]) & (self.doc[1:] == self.doc[:-1]), False)[: len(piece)]
        of_lang = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
        words = range_hashes(data, self.start, self.end)
        self.keys = {1: mix(words + np.array([of_lang[x] for x in langs], np.uint64)[self.doc])}
        self.whole = {1: np.ones(len(words), dtype=bool)}
        for n in (2, 3):
            self.keys[n] = mix(self.keys[n - 1] + _ahead(words, n - 1))
            self.whole[n] = self.whole[n - 1] & _ahead(next_too, n - 2)
        self.check = words * np.uint64(3) + _ahead(words, 1) * np.uint64(5) + _ahead(words, 2) * np.uint64(7)

    def counted(self, n: int, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The first word of one occurrence of each distinct phrase of n words, and the phrase's occurrences."""
        at = np.flatnonzero(self.whole[n] if keep is None else self.whole[n] & keep)
        at = at[np.argsort(self.keys[n][at])]
        key = self.keys[n][at]
        new = np.append(True, key[1:] != key[:-1])[: len(at)]
        if n == 3:  # pairs and words are told apart by key; the text decides in the end
            check = self.check[at]
            new[1:] |= check[1:] != check[:-1]
        first = np.flatnonzero(new)
        return at[first], np.diff(np.append(first, len(at)))

    def texts(self, at: np.ndarray, n: int) -> pa.Array:
        """The n words from each of ``at`` on, in lower case and joined by single spaces."""
        begin = np.full((len(at), 2 * n - 1), len(self.data))
        end = begin + 1  # a space stands behind the data
        for i in range(n):
            begin[:, 2 * i], end[:, 2 * i] = self.start[at + i], self.end[at + i]
        size = (end - begin).ravel()
        total = np.concatenate(([0], np.cumsum(size)))
        source = np.repeat(begin.ravel() - total[:-1], size) + np.arange(total[-1])
        joined = np.append(LOWER_ASCII[self.data], np.uint8(32))[source]
        offsets = total[:: 2 * n - 1].astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(joined.tobytes())).cast(pa.string())


def _ahead(values: np.ndarray, n: int) -> np.ndarray:
    """values[i + n] at i, and zeros at the end."""
    return np.concatenate((values[n:], np.zeros(min(n, len(values)), values.dtype)))


def _cut(block: Block, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First document, bytes and document starts of a block; a very long text is cut between phrases."""
    at, size = 0, len(block.data)
    while block.n == 1 and size - at > 2 * most:
        ends = np.flatnonzero(ENDS_PHRASE[block.data[at + most : at + 2 * most]])
        if len(ends):
            yield block.first, block.data[at : at + most + ends[0]], np.array([0, most + ends[0]])
            at += most + int(ends[0])
        else:
            break
    yield block.first, block.data[at:], block.starts if at == 0 else np.array([0, size - at])


def _scan(docs: DataFrame, count: Callable[[Phrases], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` finds in each block of texts (lang, text)."""
    most = BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for block in blocks(batch.column(1), most):
                for first, data, starts in _cut(block, most):
                    yield from count(Phrases(data, starts, langs[first : first + block.n]))

    return docs.mapInArrow(run, schema)


def _field(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every ``key``.  Tasks set them, each in parts of its own, so the driver gets BITS / 8 bytes at most."""
    bits, part = BITS, min(BITS, 1 << 18)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = np.unique(batch.column(0).to_numpy().view(np.uint64) & np.uint64(bits - 1)).astype(np.int64)
            cut = np.flatnonzero(np.append(True, at[1:] // part != at[:-1] // part)[: len(at)])
            for one in np.split(at, cut[1:]) if len(at) else ():
                parts.setdefault(int(one[0]) // part, np.zeros(part, bool))[one % part] = True
        packed = [np.packbits(p, bitorder="little").tobytes() for p in parts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array(packed, pa.binary())], names=["part", "bits"])

    dealt = keys.select("key").repartition(F.expr(f"(key & {bits - 1}) div {part}"))
    field = np.zeros((bits // part, part // 8), np.uint8)
    for row in dealt.mapInArrow(set_bits, "part long, bits binary").collect():
        field[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return field.ravel().view(np.uint64)


def _in_field(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (field[(keys >> np.uint64(6)) & np.uint64(len(field) - 1)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


COUNTS = "lang string, words int, phrase string, key long, n long"


def _rows(found: Phrases, n: int, at: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    langs = pa.array(found.langs, pa.string()).take(pa.array(found.doc[at]))
    columns = [langs, pa.array(np.full(len(at), n, np.int32)), found.texts(at, n), pa.array(found.keys[n][at].view(np.int64)), pa.array(times.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "key", "n"])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"), F.min("key").alias("key"))


def _stored(found: DataFrame, name: str) -> DataFrame:
    path = work_folder(found.sparkSession, name)
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def word_and_pair_counts(docs: DataFrame) -> DataFrame:
    """lang, words, phrase, n and key of frequent words and pairs; rows of no words hold each language's word count."""

    def by_key(found: Phrases) -> Iterator[pa.RecordBatch]:
        for n in (1, 2):
            at, times = found.counted(n)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys[n][at].view(np.int64)), pa.array(times.astype(np.int64))], names=["key", "n"])

    spark = docs.sparkSession
    often = _scan(docs, by_key, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    frequent = spark.sparkContext.broadcast(_field(often))

    def by_text(found: Phrases) -> Iterator[pa.RecordBatch]:
        words = np.bincount(found.doc, minlength=len(found.langs))
        zero = np.zeros(len(words), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.langs, pa.string()), pa.array(zero.astype(np.int32)), pa.array([""] * len(words)), pa.array(zero), pa.array(words.astype(np.int64))], names=["lang", "words", "phrase", "key", "n"])
        for n in (1, 2):
            yield _rows(found, n, *found.counted(n, _in_field(frequent.value, found.keys[n])))

    return _stored(_summed(_scan(docs, by_text, COUNTS)).where((F.col("n") >= LEAST) | (F.col("words") == 0)), "phrase-counts")


def _score(a: str, l: str, r: str) -> Column:
    """Exact in decimals of 38 digits."""
    return F.expr(f"cast((cast({a} as decimal(16,0)) * {a} * 1000000) div (cast({l} as decimal(16,0)) * {r}) as long)")


def _first(rows: DataFrame, most: int) -> DataFrame:
    """Each language's first rows by score, occurrences and phrase, with their rank; tasks rank shares of a language first."""
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most).drop("share")


def _parts(counts: DataFrame, words: int, phrase: str, n: str) -> DataFrame:
    return counts.where(F.col("words") == words).select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))


def _scored_pairs(counts: DataFrame) -> DataFrame:
    """Pairs with their score and the bounds of phrases that begin or end with them."""
    pairs = counts.where("words = 2").select("lang", "phrase", "key", F.col("n").alias("a"), F.substring_index("phrase", " ", 1).alias("head"), F.substring_index("phrase", " ", -1).alias("tail"))
    pairs = pairs.join(_parts(counts, 1, "head", "l"), ["lang", "head"]).join(_parts(counts, 1, "tail", "r"), ["lang", "tail"])
    bound = lambda part: F.expr(f"a * 1000000 div {part}")
    return pairs.select("lang", "phrase", "key", "a", "l", "r", _score("a", "l", "r").alias("score"), bound("l").alias("as_head"), bound("r").alias("as_tail"))


def _grown(docs: DataFrame, pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates of three words that grow from the frontier: pairs whose bounds reach ``least``."""
    heads, tails, shown = (pairs.sparkSession.sparkContext.broadcast(_field(pairs.where(F.col(c) >= F.col("least")))) for c in ("as_head", "as_tail", "score"))

    def triples(found: Phrases) -> Iterator[pa.RecordBatch]:
        one, two = found.keys[2], _ahead(found.keys[2], 1)
        # the key of the later pair is that of a phrase of its own, so both fields apply to it as they are
        grows = _in_field(heads.value, one) & _in_field(tails.value, two)
        displaces = _in_field(shown.value, one) | _in_field(shown.value, two)
        yield _rows(found, 3, *found.counted(3, grows | displaces))

    found = _summed(_scan(docs, triples, COUNTS)).where(F.col("n") >= LEAST)
    word = lambda i: F.split("phrase", " ")[i]
    found = found.select("lang", "phrase", F.col("n").alias("a"), word(0).alias("w1"), word(2).alias("w3"), F.concat_ws(" ", word(0), word(1)).alias("w12"), F.concat_ws(" ", word(1), word(2)).alias("w23"))
    found = _stored(found, "three-words")
    for words, part, n in ((1, "w1", "l1"), (2, "w23", "r1"), (2, "w12", "l2"), (1, "w3", "r2")):
        found = found.join(_parts(counts, words, part, n), ["lang", part])
    found = found.withColumn("s1", _score("a", "l1", "r1")).withColumn("s2", _score("a", "l2", "r2"))
    pick = lambda x, y: F.when(F.col("s1") <= F.col("s2"), F.col(x)).otherwise(F.col(y))
    return _stored(found.select("lang", "phrase", "w12", "w23", "a", pick("l1", "l2").alias("l"), pick("r1", "r2").alias("r"), F.least("s1", "s2").alias("score")), "grown-phrases")


def collocations(docs: DataFrame) -> DataFrame:
    """The first ``MOST`` collocations of each language of ``docs`` (lang, text).

    f(phrase) counts all occurrences, overlapping ones too.  A phrase of two or three words with a = f(phrase) of at
    least ``LEAST`` is a candidate.  Cut behind its first or second word into parts with l and r occurrences, it scores
    a * a / (l * r) in millionths, rounded down; its lowest cut counts, the earlier one of equals.  Candidates that
    stand inside a longer candidate with at least half their occurrences are dropped.  Rows come with their rank by
    score, occurrences and phrase, and n, the words of the language.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = word_and_pair_counts(docs)
    pairs = _stored(_scored_pairs(counts), "scored-pairs")
    frontier = 2 * MOST
    while True:
        # a language with fewer pairs than the frontier takes all of them
        least = _first(pairs.select("lang", "phrase", "a", "score"), frontier).groupBy("lang").agg(F.when(F.count("*") < frontier, 0).otherwise(F.min("score")).alias("least"))
        least = _stored(least, "thresholds")
        open_pairs = pairs.join(least, "lang")
        grown = _grown(docs, open_pairs, counts)
        inside = grown.select("lang", F.explode(F.array("w12", "w23")).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        kept = open_pairs.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < SHARE * F.col("a"), F.lit(True)))
        columns = ["lang", "phrase", "a", "l", "r", "score"]
        settled = kept.select(*columns, "least").unionByName(grown.select(*columns).join(least, "lang")).where(F.col("score") >= F.col("least"))
        best = _stored(_first(settled, MOST), "collocations")
        if not best.groupBy("lang", "least").count().join(least, ["lang", "least"], "right").where(f"least > 0 and coalesce(count, 0) < {MOST}").limit(1).count():
            break
        frontier *= 4
    total = counts.where("words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(read_named(spark, sf_dir, "documents"))
