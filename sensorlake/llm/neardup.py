"""Similarity join of documents on the Jaccard index of their word shingles, with signature trees.

Two documents link when their sets of five-word shingles have a Jaccard index of
at least 0.8.  The join finds every link and returns the groups that links form:

1. Documents with equal sets are one from here on.
2. Linked sets share at least one of their rarest fifth of shingles, so only
   those are sent around, by shingle.  Documents that meet under a shingle form
   a meeting; meetings of the same documents count once.
3. Each document carries a bitmap of its shingles.  In a meeting, a tree is built
   whose nodes hold the OR of their documents' bitmaps and the range of their
   sizes.  Walking the tree against itself drops pairs of nodes whose documents
   can't overlap enough, and pairs that are already connected.
4. What is still connected is a small group in nearly all cases.  Its documents
   come together with their whole sets, and the same walk checks pairs exactly.

No step lists all pairs of a group.  Meetings and groups beyond a fixed size are
cut into pieces, and pieces meet in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.textscan import blocks, in_parts, mix, returning_memory, texts, words_of
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

WORDS = 5
#: A link needs 100 * shared >= PERCENT * all.
PERCENT = 80
#: Counters of frequent shingles; documents in a piece of a meeting; shingles in a piece of a group.
COUNTERS, MEETING, GROUP = 1 << 20, 20_000, 4_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts with fewer than five words have one shingle."""
    for block in blocks(column, 1 << 20):
        words = words_of(block)
        h, n = words.hash, len(words.hash)
        joined = np.zeros(max(0, n - WORDS + 1), dtype=np.uint64)
        for i in range(WORDS):
            joined = mix(joined + h[i : i + len(joined)])
        end = np.cumsum(words.per_doc)
        for count, stop in zip(words.per_doc.tolist(), end.tolist()):
            if count >= WORDS:
                yield np.unique(joined[stop - count : stop - WORDS + 1])
            else:
                short = np.uint64(count)
                for x in h[stop - count : stop]:
                    short = mix(np.array([short + x + np.uint64(1)]))[0]
                yield np.array([short] if count else [], dtype=np.uint64)


def set_key(values: np.ndarray) -> int:
    """A 64-bit digest of an array."""
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """For every counter about how many documents hold a shingle that falls on it, where that is unusually many.

    Any order of shingles serves the join, so it is enough to know those that stand out within a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for sets in batched(shingle_sets(batch.column(1)), 500):
                total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        often = np.flatnonzero(total > 8 + 4 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], names=["slot", "n"])

    out = np.zeros(COUNTERS, dtype=np.int64)
    found = docs.mapInArrow(returning_memory(count), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle in a map of a power of two, at least twice as long as the set."""
    size = 64 << max(0, int(2 * len(shingles) - 1).bit_length() - 6)
    bits = np.zeros(size, dtype=np.uint8)
    bits[(shingles % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, length: int) -> np.ndarray:
    """The bitmap of the same set at a shorter length."""
    return np.bitwise_or.reduce(bits.reshape(-1, length), axis=0) if len(bits) > length else bits


def enough(n: int, m: int) -> int:
    """Shingles that sets of ``n`` and ``m`` must share to link."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


class SignatureTree:
    """Groups documents by walking a tree of OR-combined bitmaps against itself.

    ``links`` decides about two documents that their bitmaps don't rule out.
    """

    FAN = 8

    def __init__(self, sizes: list[int], bitmaps: list[np.ndarray], links: Callable[[int, int], bool]):
        self.sizes, self.links = sizes, links
        self.parent = list(range(len(sizes)))
        length = min(map(len, bitmaps))
        # alike documents stand together: those of one size class with alike first bits
        order = sorted(range(len(sizes)), key=lambda i: (sizes[i], bitmaps[i][:1].tobytes()))
        self.bitmaps = bitmaps
        level = []
        for i in order:
            short = folded(bitmaps[i], length)
            level.append((short, sizes[i], sizes[i], sizes[i] - int(np.bitwise_count(short).sum()), (), i))
        while len(level) > 1:
            level = [self._join(level[at : at + self.FAN]) for at in range(0, len(level), self.FAN)]
        self._walk(level[0])

    @staticmethod
    def _join(nodes: list[tuple]) -> tuple:
        """bitmap, least and greatest size, most shingles beyond one for each bit, children, a document below."""
        bits = np.bitwise_or.reduce([n[0] for n in nodes])
        return bits, min(n[1] for n in nodes), max(n[2] for n in nodes), max(n[3] for n in nodes), tuple(nodes), nodes[0][5]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _group(self, node: tuple, known: dict[int, bool]) -> int:
        """The group of all documents below a node, or -1 if they are in several."""
        if not node[4] or known.get(id(node)):
            return self.find(node[5])
        groups = {self._group(child, known) for child in node[4]}
        if len(groups) == 1 and -1 not in groups:
            known[id(node)] = True
            return groups.pop()
        return -1

    def _walk(self, root: tuple) -> None:
        known: dict[int, bool] = {}
        todo = [(root, root)]
        while todo:
            a, b = todo.pop()
            if a is b:
                # pairs within the children come off the stack first and join what they can
                todo += [(x, y) for i, x in enumerate(a[4]) for y in a[4][i + 1 :]] + [(x, x) for x in a[4] if x[4]]
                continue
            if 100 * a[2] < PERCENT * b[1] or 100 * b[2] < PERCENT * a[1]:
                continue
            group = self._group(a, known)
            if group >= 0 and group == self._group(b, known):
                continue
            most = int(np.bitwise_count(a[0] & b[0]).sum()) + min(a[3], b[3])
            if most < enough(a[1], b[1]):
                continue
            if a[4] and (not b[4] or a[2] - a[1] >= b[2] - b[1]):
                todo += [(x, b) for x in a[4]]
            elif b[4]:
                todo += [(a, y) for y in b[4]]
            elif self._may_link(a[5], b[5]) and self.links(a[5], b[5]):
                self.parent[max(self.find(a[5]), self.find(b[5]))] = min(self.find(a[5]), self.find(b[5]))

    def _may_link(self, i: int, j: int) -> bool:
        """False if too many bits of one set are missing from the other."""
        length = min(len(self.bitmaps[i]), len(self.bitmaps[j]))
        x, y = folded(self.bitmaps[i], length), folded(self.bitmaps[j], length)
        n, m = self.sizes[i], self.sizes[j]
        return min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum())) >= enough(n, m)


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of batches sorted by their first column, all rows of a value together."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0][0] != row[0]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """meeting and doc for every set of documents under a common shingle; rows come sorted by shingle and doc."""

    def emit(docs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        pieces = [docs[at : at + MEETING] for at in range(0, len(docs), MEETING)]
        for i, x in enumerate(pieces):
            for y in pieces[i + 1 :] or ([x[:0]] if len(pieces) == 1 else []):
                both = np.concatenate((x, y))
                key = set_key(both)
                if key not in seen:
                    if len(seen) > 1_000_000:  # a meeting that comes up again is dropped later
                        seen.clear()
                    seen.add(key)
                    yield key, both

    seen: set[int] = set()
    shingle, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        shingle = np.concatenate((shingle, batch.column(0).to_numpy()))
        docs = np.concatenate((docs, batch.column(1).to_numpy()))
        cut = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        size = np.diff(cut)  # the last shingle may go on
        found = [x for k in np.flatnonzero(size > 1) for x in emit(docs[cut[k] : cut[k + 1]])]
        yield _meeting_rows(found)
        shingle, docs = shingle[cut[-1] :], docs[cut[-1] :]
    yield _meeting_rows(list(emit(docs)) if len(docs) > 1 else [])


def _meeting_rows(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    keys = np.repeat(np.array([k for k, _ in found], np.int64), [len(d) for _, d in found]) if found else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([d for _, d in found]) if found else keys)], names=["meeting", "doc"])


def possible_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect what bitmaps don't keep apart, within each meeting (meeting, doc, n, bits)."""
    found: list[tuple[int, int]] = []
    for rows in in_groups(batches):
        tree = SignatureTree([r[2] for r in rows], [np.frombuffer(r[3], np.uint64) for r in rows], lambda i, j: True)
        found += [(r[1], rows[g][1]) for i, r in enumerate(rows) if (g := tree.find(i)) != i]
        if len(found) > 10_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect linked documents, within each group (piece, doc, shingles)."""
    for rows in in_groups(batches):
        sets = [np.frombuffer(r[2], np.uint64) for r in rows]

        def links(i: int, j: int) -> bool:
            a, b = (sets[i], sets[j]) if len(sets[i]) < len(sets[j]) else (sets[j], sets[i])
            at = np.searchsorted(b, a)
            at[at == len(b)] = 0
            shared = int((b[at] == a).sum())
            return 100 * shared >= PERCENT * (len(a) + len(b) - shared)

        tree = SignatureTree([len(s) for s in sets], [bitmap(s) for s in sets], links)
        yield _edges([(r[1], rows[g][1]) for i, r in enumerate(rows) if (g := tree.find(i)) != i])


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable by links, the document's own included.

    Null, empty and blank texts have no shingles and link with nothing.  Rows without an id are left out of the
    join and are their own, null, component; of rows with one id, each is judged by its own text.
    """
    spark = docs.sparkSession
    read = texts(docs)
    often = spark.sparkContext.broadcast(frequent_shingles(read))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for s in shingle_sets(batch.column(1)):
                n = len(s)
                prefix = n - -(-PERCENT * n // 100) + 1 if n else 0
                rarest = s[np.argsort(often.value[(s % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:prefix]]
                rows.append((n, set_key(s), bitmap(s).tobytes(), rarest.view(np.int64)))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n", "key", "bits", "rarest"])

    path = work_folder(spark, "shingles")
    read.mapInArrow(returning_memory(describe), "doc long, n int, key long, bits binary, rarest array<long>").write.parquet(path)
    described = spark.read.parquet(path)
    first = described.where("n > 0 and doc is not null").groupBy("key").agg(F.min("doc").alias("doc"))
    sets = described.join(first, ["doc", "key"], "left_semi").dropDuplicates(["doc", "key"])

    # ids of sets are their first documents; rows of one id with different texts are told apart by key
    prefixes = sets.select(F.explode("rarest").alias("shingle"), F.col("key").alias("doc"))
    met = prefixes.repartition("shingle").sortWithinPartitions("shingle", "doc").mapInArrow(meetings, "meeting long, doc long").distinct()
    marked = met.join(sets.select(F.col("key").alias("doc"), "n", "bits"), "doc").select("meeting", "doc", "n", "bits")
    edges = marked.repartition("meeting").sortWithinPartitions("meeting", "doc").mapInArrow(possible_links, "a long, b long")
    groups = connected_components(edges)

    members = groups.join(sets.select(F.col("key").alias("node"), "doc", "n"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / GROUP).cast("int").alias("pieces"))
    members = members.join(sizes, "component").withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    spread = members.select("doc", "node", "component", "piece", "pieces", others.alias("other")).where("pieces = 1 or other != piece")
    spread = spread.select("doc", "node", F.xxhash64("component", F.least("piece", "other"), F.greatest("piece", "other")).alias("piece"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [s if set_key(s) == key else None for s, key in zip(shingle_sets(batch.column(2)), batch.column(1).to_pylist())]
            rows = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([None if s is None else s.tobytes() for s in found], pa.binary())], names=["piece", "doc", "shingles"])
            yield rows.filter(pa.array([s is not None for s in found], pa.bool_()))  # other texts of the same id

    with_text = read.withColumnRenamed("doc_id", "doc").join(spread, "doc").select("piece", F.col("node").alias("doc"), "text")
    whole = with_text.mapInArrow(returning_memory(whole_sets), "piece long, doc long, shingles binary")
    linked = connected_components(whole.repartition("piece").sortWithinPartitions("piece", "doc").mapInArrow(exact_links, "a long, b long"))

    named = linked.join(first.select(F.col("key").alias("node"), "doc"), "node")
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    of_key = first.join(named.join(smallest, "component").select(F.col("node").alias("key"), "component_id"), "key", "left")
    of_key = of_key.select("key", F.coalesce("component_id", "doc").alias("component_id"))
    n = F.col("n").cast("long").alias("n_shingles")
    empty = described.where("n = 0 or doc is null").select(F.col("doc").alias("doc_id"), n, F.col("doc").alias("component_id"))
    return described.where("n > 0 and doc is not null").join(of_key, "key").select(F.col("doc").alias("doc_id"), n, "component_id").unionByName(empty)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_groups(read_named(spark, sf_dir, "documents"))
