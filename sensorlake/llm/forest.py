"""Near copies of documents by an LSH forest over MinHash signatures.

Documents link when their sets of four-word shingles have a Jaccard index of at least 0.8.

1. Documents with equal sets are one from here on.
2. Every set has ``MINIMA`` MinHash values.  Each tree of the forest orders sets by some of
   them.  Sets with a long common prefix are neighbours: prefixes of ``SHALLOW`` values make
   regions, and a region with more than ``CROWD`` sets is split by further values, up to
   ``DEEP``.
3. Neighbours whose signatures agree in ``ALIKE`` values or more are candidates.  Each
   region reports only as many pairs as it takes to connect them.
4. Connected candidates come together with their whole sets, which decide every link.

Two sets at exactly 0.8 miss each other in all trees with a chance of 10**-10 in ordinary
regions, and of 10**-4 in the most crowded ones, where near copies mostly connect through
others.  Crowds that no prefix splits, and large groups of candidates, are cut into pieces
that meet in pairs, so no task holds a whole crowd and no candidate is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.neardup import exact_links
from sensorlake.llm.textscan import IS_BLANK, blocks, mix, texts
from sensorlake.llm.wordhash import range_hashes, word_ranges
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

WORDS = 4
MINIMA, TREES, SHALLOW, DEEP = 128, 32, 3, 6
#: Sets in a region before it is split; sets in a piece of an unsplit crowd; shingles in a piece of a candidate group.
CROWD, PIECE, GROUP = 1_000, 20_000, 4_000_000
#: Agreeing MinHash values of a candidate pair: five standard deviations below 0.8 of them.
ALIKE = 79

_random = np.random.default_rng(128)
FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The MinHash values by which each tree orders sets.
ORDERS = np.array([_random.permutation(MINIMA)[:DEEP] for _ in range(TREES)])


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, for a block of texts at a time."""
    for block in blocks(column):
        start, end = word_ranges(block.data, block.starts, IS_BLANK)
        h = range_hashes(block.data, start, end)
        joined = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            joined = mix(joined + h[i : i + len(joined)])
        cut = np.searchsorted(start, block.starts)
        found = []
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            if b - a >= WORDS:
                found.append(np.unique(joined[a : b - WORDS + 1]))
            else:  # all words of a short text are one shingle
                short = np.full(min(1, b - a), b - a, np.uint64)
                for x in h[a:b]:
                    short = mix(short + x)
                found.append(short)
        yield found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each of the MinHash values of every set; zeros for an empty one."""
    out = np.zeros((len(sets), MINIMA), np.uint16)
    full = np.flatnonzero([len(s) > 0 for s in sets])
    if len(full):
        values = np.concatenate([sets[i] for i in full])
        first = np.concatenate(([0], np.cumsum([len(sets[i]) for i in full])[:-1]))
        for k, factor in enumerate(FACTORS):
            out[full, k] = mix(np.minimum.reduceat(values * factor, first)) >> np.uint64(48)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for sets in shingle_sets(batch.column(1)):
            digests = np.frombuffer(b"".join(_digest(s) for s in sets), np.int64).reshape(-1, 2)
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array([m.tobytes() for m in signatures(sets)], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(sets)), *columns], names=["doc", "n", "k1", "k2", "minima"])
            done += len(sets)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every set (node, minima) and tree, a hash of its prefix at each depth."""
    for batch in batches:
        minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, MINIMA).astype(np.uint64)
        prefix = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), (len(minima), TREES))
        depths = []
        for d in range(DEEP):
            prefix = mix(prefix + minima[:, ORDERS[:, d]])
            depths.append(pa.array(prefix.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), TREES)), *depths[SHALLOW - 1 :]], names=["node", *(f"p{d}" for d in range(SHALLOW, DEEP + 1))])


def _regions(sets: DataFrame) -> DataFrame:
    """region and node: sets that are neighbours in a tree share a region."""
    prefixes = sets.select("node", "minima").mapInArrow(_prefixes, "node long, " + ", ".join(f"p{d} long" for d in range(SHALLOW, DEEP + 1)))
    rest, crowded = prefixes, []
    for d in range(SHALLOW, DEEP):
        crowds = _stored(rest.groupBy(f"p{d}").count().where(F.col("count") > CROWD).select(f"p{d}", F.lit(True).alias(f"split{d}")), "crowded-regions")
        rest = rest.join(crowds.select(f"p{d}"), f"p{d}", "left_semi")
        crowded.append((d, crowds))
    pieces = _stored(rest.groupBy(f"p{DEEP}").count().where(F.col("count") > PIECE).select(f"p{DEEP}", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")), "crowds")
    placed, region = prefixes, F.col(f"p{DEEP}")
    for d, crowds in reversed(crowded):
        placed = placed.join(crowds, f"p{d}", "left")
        region = F.when(F.col(f"split{d}").isNull(), F.col(f"p{d}")).otherwise(region)
    placed = placed.join(pieces, f"p{DEEP}", "left").select(region.alias("region"), "node", F.when(region == F.col(f"p{DEEP}"), F.col("pieces")).alias("pieces"))
    return _in_pieces(placed.fillna(1, ["pieces"]), "region").select(F.col("piece").alias("region"), "node")


def _in_pieces(rows: DataFrame, key: str) -> DataFrame:
    """Deals the nodes of each key to its ``pieces``; every two of them share a ``piece`` of the result."""
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pair = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return rows.where("pieces = 1 or own != other").withColumn("piece", F.when(F.col("pieces") == 1, F.col(key)).otherwise(pair))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """meeting and node for regions of two sets or more (region, node; sorted); the same sets meet once in a task."""
    seen: set[int] = set()
    region, node = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def met(groups: list[np.ndarray]) -> pa.RecordBatch:
        keys, kept = [], []
        for nodes in groups:
            key = int.from_bytes(_digest(nodes)[:8], "little", signed=True)
            if key not in seen:
                if len(seen) > 1_000_000:  # a meeting that comes up again is dropped later
                    seen.clear()
                seen.add(key)
                keys.append(key)
                kept.append(nodes)
        columns = [np.repeat(np.array(keys, np.int64), [len(k) for k in kept]), np.concatenate(kept)] if kept else [np.zeros(0, np.int64)] * 2
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["meeting", "node"])

    for batch in batches:
        region, node = np.concatenate((region, batch.column(0).to_numpy())), np.concatenate((node, batch.column(1).to_numpy()))
        cut = np.flatnonzero(np.append(True, region[1:] != region[:-1])[: len(region)])
        if len(cut):
            several = np.flatnonzero(np.diff(cut) > 1)
            yield met([node[cut[k] : cut[k + 1]] for k in several])
            region, node = region[cut[-1] :], node[cut[-1] :]  # the last region may go on
    yield met([node] if len(node) > 1 else [])


def connecting_pairs(minima: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of alike signatures that connect all signatures which any such pairs connect."""
    found: list[tuple[int, int]] = []
    rest, values = np.arange(len(minima)), minima
    while len(rest):
        todo, rest, values = [int(rest[0])], rest[1:], values[1:]
        while todo and len(rest):
            i = todo.pop()
            near = np.count_nonzero(values == minima[i], axis=1) >= ALIKE
            if near.any():
                todo += rest[near].tolist()
                found += [(i, j) for j in rest[near].tolist()]
                rest, values = rest[~near], values[~near]
    return found


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs within each meeting (meeting, node, minima; sorted)."""
    meeting, node, minima = None, [], []

    def pairs() -> pa.RecordBatch:
        found = connecting_pairs(np.frombuffer(b"".join(minima), np.uint16).reshape(-1, MINIMA))
        return pa.RecordBatch.from_arrays([pa.array([node[p[k]] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != meeting:
                if len(node) > 1:
                    yield pairs()
                meeting, node, minima = row[0], [], []
            node.append(row[1])
            minima.append(row[2])
    yield pairs()


def _stored(found: DataFrame, name: str) -> DataFrame:
    path = work_folder(found.sparkSession, name)
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of each text whose set has the digest k1, k2; other texts of the same id are left out."""
    for batch in batches:
        done = 0
        for sets in shingle_sets(batch.column(4)):
            part = batch.slice(done, len(sets))
            same = [_digest(s) == np.array(k, np.int64).tobytes() for s, k in zip(sets, zip(part.column(2).to_pylist(), part.column(3).to_pylist()))]
            rows = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([s.tobytes() for s in sets], pa.binary())], names=["piece", "doc", "shingles"])
            yield rows.filter(pa.array(same, pa.bool_()))
            done += len(sets)


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable by links, the document's own included) and kept.

    One document of every group is ``kept``: that with the smallest id.  Null, empty and blank texts have no shingles,
    link with nothing and are kept.  Rows without an id are left out of the comparison and kept; their component is
    null.  Of rows with one id, each is judged by its own text.
    """
    read = texts(docs)
    described = _stored(read.mapInArrow(_describe, "doc long, n long, k1 long, k2 long, minima binary"), "signatures")
    compared = described.where("n > 0 and doc is not null")
    sets = compared.groupBy("k1", "k2").agg(F.min("doc").alias("doc"), F.max("n").alias("n"), F.first("minima").alias("minima"))
    sets = _stored(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    met = _regions(sets).repartition("region").sortWithinPartitions("region", "node").mapInArrow(_meetings, "meeting long, node long").distinct()
    signed = met.join(sets.select("node", "minima"), "node").select("meeting", "node", "minima")
    groups = connected_components(signed.repartition("meeting").sortWithinPartitions("meeting", "node").mapInArrow(_candidates, "a long, b long"))

    members = groups.join(sets.drop("minima"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / GROUP).cast("int").alias("pieces"))
    spread = _in_pieces(members.join(sizes, "component"), "component").select("piece", "node", "k1", "k2", F.col("doc").alias("doc_id"))
    whole = read.join(spread, "doc_id").select("piece", "node", "k1", "k2", "text").mapInArrow(_whole_sets, "piece long, doc long, shingles binary").dropDuplicates(["piece", "doc"])
    linked = connected_components(whole.repartition("piece").sortWithinPartitions("piece", "doc").mapInArrow(exact_links, "a long, b long"))

    named = linked.join(sets.select("node", "k1", "k2", "doc"), "node")
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    found = sets.select("k1", "k2", "doc").join(named.join(smallest, "component").select("k1", "k2", "component_id"), ["k1", "k2"], "left")
    found = found.select("k1", "k2", F.coalesce("component_id", "doc").alias("component_id"))
    alone = described.where("n = 0 or doc is null").select("doc", "n", F.col("doc").alias("component_id"))
    every = compared.join(found, ["k1", "k2"]).select("doc", "n", "component_id").unionByName(alone)
    return every.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among the documents."""
    return near_copies(read_named(spark, sf_dir, "documents"))
