"""Prefix trie of conversations: what conversations that begin alike have in common.

Each distinct sequence of first turns (role and text) is a node; the root holds no turn.
``prefix_trie`` reports for every node how many conversations begin with it, how the trie
branches there, and how many bytes its subtree saves if shared beginnings are stored once.

* A beginning is known by a 128-bit key: the XOR of the hashes of its turns, each taken with
  its position.  Long conversations are keyed in chunks whose keys are then chained, so no
  task holds a whole conversation.
* Subtree totals are rolled up in bands of ``HEIGHT`` depths.  The nodes of a band add up at
  its root.  Band roots form a smaller trie, which is rolled up in the same way, and their
  totals then come back to the nodes of the band above.  A node is copied to fewer than
  ``HEIGHT`` ancestors, and the number of rounds grows with the logarithm of the depth.

Turns are taken in order of ``turn``, null first; turns with equal numbers follow by role,
then text.  Null roles and texts count as empty.  Rows without a conv_id are left out.
Repeated rows are turns of their own.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import work_folder

#: Depths in a band.
HEIGHT = 16
#: Turns of one conversation that a task orders at a time: 2**CHUNK_BITS.
CHUNK_BITS = 10

KEY = ["k1", "k2"]


def _stored(found: DataFrame, name: str) -> DataFrame:
    path = work_folder(found.sparkSession, name)
    found.write.parquet(path)
    return found.sparkSession.read.parquet(path)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, pos (from 1), role and text of every turn."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # turns without a number come before all others
    turns = turns.withColumn("chunk", F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-(1 << 62))))
    in_chunk = Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "chunk").count().withColumn("before", F.sum("count").over(earlier)).where("before > 0")
    placed = turns.withColumn("pos", F.row_number().over(in_chunk)).join(before.drop("count"), ["conv_id", "chunk"], "left")
    return placed.select("conv_id", (F.col("pos") + F.coalesce("before", F.lit(0))).alias("pos"), "role", "text")


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The key of every beginning of every conversation, the empty one included, with the bytes of its last text."""
    named = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    hashed = turns.select("conv_id", "pos", F.md5(named).alias("turn"), F.octet_length("text").alias("bytes"))
    hashed = hashed.withColumn("chunk", F.shiftright(F.col("pos") - 1, CHUNK_BITS))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    keyed = _stored(
        hashed.select(
            "conv_id", "chunk", "pos", "bytes",
            F.bit_xor(F.xxhash64("pos", "turn")).over(so_far).alias("k1"),
            F.bit_xor(F.xxhash64("turn", "pos", F.lit(1))).over(so_far).alias("k2"),
        ),
        "turn-keys",
    )
    # only full chunks have another one behind them
    chained = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    full = keyed.where(F.col("pos") % (1 << CHUNK_BITS) == 0)
    before = full.select("conv_id", (F.col("chunk") + 1).alias("chunk"), *(F.bit_xor(k).over(chained).alias(f"before_{k}") for k in KEY))
    whole = keyed.join(before, ["conv_id", "chunk"], "left")
    whole = whole.select("conv_id", "pos", "bytes", *(F.col(k).bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0))).alias(k) for k in KEY))
    zero = F.lit(0).cast("long")
    return _stored(whole.unionByName(ids.select("conv_id", zero.alias("pos"), F.lit(0).alias("bytes"), zero.alias("k1"), zero.alias("k2"))), "prefixes")


def _ancestors(prefixes: DataFrame, nodes: DataFrame, step: int) -> DataFrame:
    """For nodes at depths that ``step`` divides, ``above``: the keys of such ancestors in their band, its root first.

    A band reaches from its root to the roots below it, which belong to it as well.
    """
    band, rest = F.expr(f"pos div {step * HEIGHT}"), F.col("pos") % (step * HEIGHT)
    bands = F.when(F.col("pos") == 0, F.array(band)).when(rest == 0, F.array(band - 1, band)).otherwise(F.array(band))
    rows = prefixes.where(F.col("pos") % step == 0).withColumn("band", F.explode(bands))
    higher = Window.partitionBy("conv_id", "band").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("above", F.collect_list(F.struct(*KEY)).over(higher)).where(F.size("above") > 0)
    # of all conversations through a node, the smallest one speaks for it
    return rows.join(nodes.select("conv_id", F.col("depth").alias("pos")), ["conv_id", "pos"]).select(*KEY, "pos", "above")


def _add_up(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(key.alias("node"), "leaves", "saved").groupBy(F.col("node.k1").alias("k1"), F.col("node.k2").alias("k2")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame, values: DataFrame, placed: DataFrame, step: int, deepest: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of each node at a depth that ``step`` divides."""
    own = F.struct(*KEY)
    root = values.where("k1 = 0 and k2 = 0")
    below = _stored(placed.join(values, KEY), "band-values")
    is_root = F.col("pos") % (step * HEIGHT) == 0
    of_bands = _stored(_add_up(below.withColumn("to", F.when(is_root, own).otherwise(F.col("above")[0])).unionByName(root, allowMissingColumns=True), F.coalesce("to", own)), "band-sums")
    if step * HEIGHT <= deepest:
        higher = _ancestors(prefixes, nodes, step * HEIGHT)
        of_bands = _subtree_totals(prefixes, nodes, of_bands, higher, step * HEIGHT, deepest)
    ended = below.where(is_root).select(*KEY, "above").join(of_bands, KEY)
    inner = below.where(~is_root).select(*KEY, F.concat("above", F.array(own)).alias("above"), "leaves", "saved")
    sent = inner.unionByName(ended).withColumn("to", F.explode(F.slice("above", 2, HEIGHT)))
    return _stored(_add_up(sent, F.col("to")).unionByName(of_bands), "subtree-sums")


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of neighbouring rows with one key, for rows sorted by k1, k2 and conv_id."""
    for batch in batches:
        k1, k2, ids = (batch.column(i).to_numpy() for i in range(3))
        cut = np.flatnonzero(np.concatenate(([True], (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1]))) if len(ids) else [])
        names = [str(i) for i in ids.tolist()]
        lists = [",".join(names[a:b]) for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(names)])]
        yield pa.RecordBatch.from_arrays([pa.array(k1[cut]), pa.array(k2[cut]), pa.array(ids[cut]), pa.array(lists, pa.string())], names=["k1", "k2", "first", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each key, for rows sorted by k1, k2 and first id; one list is in memory at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if key == (k1, k2):
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([] if key is None else [(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["k1", "k2", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For nodes at which conversations end, the digest of these conversations' ids in ascending order."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("pos", *KEY)).alias("last"))
    ends = _stored(last.select("last.k1", "last.k2", "conv_id"), "conversation-ends")
    lists = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(_id_lists, "k1 long, k2 long, first long, ids string")
    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_list_digests, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, pos, role, text; positions count from 1 without gaps).

    ``ids`` (conv_id) names all conversations, if some have no turns.  Returned are conv_id, the smallest
    conversation that begins with the node; depth; parent_conv_id, that of the parent (null for the root); n_convs,
    conversations that begin with the node; n_children; n_leaves, childless nodes in the subtree; saved_tokens, the
    bytes of last texts in the subtree that need not be stored again; and ends_sha256, a digest of the ids of
    conversations that end here.
    """
    ids = (turns if ids is None else ids).select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    prefixes = _prefixes(turns, ids)
    deepest = prefixes.agg(F.max("pos")).first()[0] or 0
    nodes = _stored(prefixes.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.min("pos").alias("depth"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")), "nodes")

    placed = _stored(_ancestors(prefixes, nodes, 1), "ancestors")
    parents = placed.select(*KEY, F.element_at("above", -1).alias("parent")).select(*KEY, F.col("parent.k1").alias("p1"), F.col("parent.k2").alias("p2"))
    children = parents.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    nodes = _stored(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes-with-children")
    values = nodes.select(*KEY, (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = _subtree_totals(prefixes, nodes, values, placed, 1, deepest)

    above = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, KEY).join(parents.join(above, ["p1", "p2"]), KEY, "left").join(_end_digests(prefixes), KEY, "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """``prefix_trie`` of a table of conversations (conv_id, turn, role, text)."""
    return prefix_trie(numbered_turns(conversations))
