"""Removal of passages that repeat earlier text, byte by byte, over a whole corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Sorting every suffix of a corpus would move each byte many times over.  Instead
each string of ``LENGTH`` bytes is filed under its anchor, the 32-byte piece in
it with the smallest hash.  Equal strings have equal anchors, and neighbouring
strings mostly share one, so a run of strings travels as one row of hashes:

1. Each task files its runs, settles those that repeat within the task, and
   sends the others on by anchor.  Runs of equal content, by a 128-bit BLAKE2
   digest of their bytes, are settled there: all but the first are repeats.
2. Runs that share an anchor but not their whole content, as at the edges of a
   copied passage, are compared by text.  The suffixes that begin at the anchors
   are merge-sorted; prefix polynomial hashes and a binary search give the common
   extension of two suffixes in a few steps, and the bytes themselves confirm
   it.  Strings are equal where suffixes agree to the right of the anchor and
   bytes agree to the left of it.
3. An anchor with more than ``GROUP_ROWS`` such runs is not gathered in a task;
   its strings are counted one by one by digest instead.

Rows with one id count as one document: where they differ, positions decide.
Null texts are empty, and rows without an id come before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import BYTE_VALUES, INVERSE, blocks, mix, powers, prefix_sums, range_hash, texts
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

LENGTH, ANCHOR = 100, 32
GROUP_ROWS = 50_000
#: Runs compared together in a task; groups are never cut.
SORT_ROWS = 4_000

_WORD = (1 << 64) - 1
RUN = "anchor long, content long, doc long, at int, n int, offset int, content2 long"
FIELDS = [("anchor", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("offset", pa.int32()), ("content2", pa.int64())]


def digests(data: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The 128-bit digest of each range of bytes, as rows of two numbers."""
    found = b"".join([hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())])
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, half of the content's digest, document number, first string, number of strings, the anchor's distance from it and the digest's other half."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    sums = prefix_sums(BYTE_VALUES[data])
    place = np.arange(len(data) - ANCHOR + 1)
    piece = mix(range_hash(sums, place, place + ANCHOR))
    # the place in the low bits makes the leftmost of equal pieces the smallest
    bits = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least, width, wanted = (piece & ~bits) | place.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    at = (least & bits).astype(np.int64)
    doc = np.searchsorted(starts, place[: len(at)], side="right") - 1
    inside = place[: len(at)] + LENGTH <= starts[doc + 1]
    same = (at[1:] == at[:-1]) & (doc[1:] == doc[:-1]) & inside[1:] & inside[:-1]
    first = np.flatnonzero(inside & np.concatenate(([True], ~same)))
    last = np.flatnonzero(inside & np.concatenate((~same, [True])))
    offset = at[first] - first
    content = digests(data.tobytes(), first, last + LENGTH)
    return piece[at[first]].view(np.int64), content[:, 0], doc[first], first - starts[doc[first]], last - first + 1, offset, content[:, 1]


def filed_runs(docs: DataFrame) -> DataFrame:
    """Runs of strings by anchor; ``offset`` is null for runs that are already known to repeat earlier text."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = []
            for block in blocks(batch.column(1)):
                anchor, content, doc, at, n, offset, content2 = _runs(block.data, block.starts)
                parts.append((anchor, content, ids[block.first + doc], at, n, offset, content2))
            if not parts:
                continue
            anchor, content, doc, at, n, offset, content2 = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((at, doc, content2, content))
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (content2[order[1:]] == content2[order[:-1]])
            # neighbouring repeats become one row
            repeated = np.flatnonzero(again)
            repeated = repeated[np.lexsort((at[repeated], doc[repeated]))]
            begin, end = at[repeated], at[repeated] + n[repeated]
            cut = np.flatnonzero(np.concatenate(([True], (doc[repeated][1:] != doc[repeated][:-1]) | (begin[1:] != end[:-1])))) if len(repeated) else repeated
            close = np.append(cut[1:], len(repeated)) - 1 if len(repeated) else repeated
            settled = anchor[repeated][cut], content[repeated][cut], doc[repeated][cut], begin[cut], end[close] - begin[cut], np.zeros(len(cut), np.int64), content2[repeated][cut]
            columns = [np.concatenate((c[~again], s)) for c, s in zip((anchor, content, doc, at, n, offset, content2), settled)]
            known = np.arange(len(columns[0])) >= (~again).sum()
            arrays = [pa.array(c.astype(t.to_pandas_dtype())) for c, (_, t) in zip(columns[:5], FIELDS)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(columns[5].astype(np.int32), mask=known), pa.array(columns[6])], names=[f for f, _ in FIELDS])

    return docs.mapInArrow(file, RUN)


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor, content and place: repeats, with a null ``offset``, and firsts that share their anchor."""
    last_anchor = last_content = last_content2 = None
    waiting = None  # the first run of the last anchor, while no other content has come up
    for batch in batches:
        known = np.asarray(batch.column(5).is_null())
        if known.any():
            yield batch.filter(pa.array(known))
            batch = batch.filter(pa.array(~known))
        if not batch.num_rows:
            continue
        anchor, content, content2 = (batch.column(i).to_numpy() for i in (0, 1, 6))
        new_anchor, new_content = np.ones(len(anchor), dtype=bool), np.ones(len(anchor), dtype=bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_content[1:] = new_anchor[1:] | (content[1:] != content[:-1]) | (content2[1:] != content2[:-1])
        if anchor[0] == last_anchor:
            new_anchor[0], new_content[0] = False, (content[0], content2[0]) != (last_content, last_content2)
        firsts = np.flatnonzero(new_content)
        shared = np.zeros(len(anchor), dtype=bool)
        shared[firsts] = ~new_anchor[firsts]
        shared[firsts[:-1]] |= ~new_anchor[firsts[1:]]
        if waiting is not None and len(firsts):
            if not new_anchor[firsts[0]]:
                yield waiting
            waiting = None
        if len(firsts) and new_anchor[firsts[-1]]:
            waiting = batch.slice(int(firsts[-1]), 1)
        last_anchor, last_content, last_content2 = anchor[-1], content[-1], content2[-1]
        repeats = batch.filter(pa.array(~new_content))
        yield pa.RecordBatch.from_arrays([*repeats.columns[:5], pa.nulls(repeats.num_rows, pa.int32()), repeats.column(6)], names=repeats.schema.names)
        yield batch.filter(pa.array(shared))


def suffix_order(data: bytes, groups: list[list[tuple[int, int]]]) -> tuple[list[int], list[int]]:
    """Sorts suffixes within their groups; each is (begin, end) in ``data``.

    Returns the suffixes' numbers in order and how many bytes each has in common with the one before it.
    """
    sums = prefix_sums(BYTE_VALUES[np.frombuffer(data, np.uint8)]).tolist()
    back = powers(INVERSE, len(sums)).tolist()

    def common(a: tuple[int, int], b: tuple[int, int]) -> int:
        (i, i_end), (j, j_end) = a, b
        low, high = 0, min(i_end - i, j_end - j)
        while low < high:
            mid = (low + high + 1) // 2
            if ((sums[i + mid] - sums[i]) * back[i] - (sums[j + mid] - sums[j]) * back[j]) & _WORD:
                high = mid - 1
            else:
                low = mid
        while data[i : i + low] != data[j : j + low]:  # a collision of hashes
            low -= 1
        return low

    def compare(x: tuple[int, tuple[int, int]], y: tuple[int, tuple[int, int]]) -> int:
        (i, i_end), (j, j_end) = x[1], y[1]
        n = common(x[1], y[1])
        if i + n == i_end or j + n == j_end:
            return (i_end - i) - (j_end - j)
        return data[i + n] - data[j + n]

    order, shared, number = [], [], 0
    for group in groups:
        ranked = sorted(enumerate(group, number), key=cmp_to_key(compare))  # a merge sort
        order += [k for k, _ in ranked]
        shared += [0, *(common(a[1], b[1]) for a, b in zip(ranked, ranked[1:]))]
        number += len(group)
    return order, shared


def repeated_strings(rows: list[tuple[int, int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """(doc, at, number of strings) for strings that an earlier one equals; rows are whole groups sorted by anchor, doc and place."""
    data = b"".join(r[5] for r in rows)
    begins = np.cumsum([0, *(len(r[5]) for r in rows)])
    n, offset = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    anchors = begins[:-1] + offset
    groups: list[list[tuple[int, int]]] = []
    for k, row in enumerate(rows):
        if not k or row[0] != rows[k - 1][0]:
            groups.append([])
        groups[-1].append((int(anchors[k]), int(begins[k + 1])))
    order, shared = map(np.array, suffix_order(data, groups))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for left in range(LENGTH - ANCHOR + 1):  # bytes of a string before its anchor
        alike = np.empty(len(rows), dtype=np.uint64)
        alike[order] = np.cumsum(shared < LENGTH - left)
        rows_in = np.flatnonzero((left <= offset) & (left > offset - n))
        if len(rows_in) < 2:
            continue
        seen: set[tuple[int, bytes]] = set()
        repeated = np.zeros(len(rows_in), dtype=bool)
        for k, (a, right) in enumerate(zip(anchors[rows_in].tolist(), alike[rows_in].tolist())):
            key = right, data[a - left : a]
            repeated[k] = key in seen
            seen.add(key)
        again = rows_in[repeated]
        found.append((again, offset[again] - left))
    if found:
        which, at = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, which))
        which, at = which[order], at[order]
        cut = np.flatnonzero(np.concatenate(([True], (which[1:] != which[:-1]) | (at[1:] != at[:-1] + 1)))) if len(which) else which
        for a, b in zip(cut, np.append(cut[1:], len(which))):
            yield rows[which[a]][1], rows[which[a]][2] + int(at[a]), int(b - a)


def compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among runs that come with their text, sorted by anchor."""
    held: list[tuple] = []

    def done(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*repeated_strings(rows))) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc", "at", "n"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= SORT_ROWS and row[0] != held[-1][0]:
                yield done(held)
                held = []
            held.append(row)
    if held:
        yield done(held)


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the runs by its digest."""
    for batch in batches:
        for _, doc, at, n, _, text in zip(*(c.to_pylist() for c in batch.columns)):
            place = np.arange(n)
            string, string2 = digests(text, place, place + LENGTH).T
            yield pa.RecordBatch.from_arrays([pa.array(string), pa.array(string2), pa.array(np.full(n, doc)), pa.array((at + place).astype(np.int32))], names=["string", "string2", "doc", "at"])


def repeats(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """doc, at, n: ``n`` strings in a row, the first at byte ``at``, that also start earlier. ``docs`` has doc and text."""
    spark = docs.sparkSession
    stored = work_folder(spark, "repeats")
    filed_runs(docs).repartition("anchor").sortWithinPartitions("anchor", "content", "content2", "doc", "at").mapInArrow(settle, RUN).write.parquet(stored)
    runs = spark.read.parquet(stored)
    shared = runs.where("offset is not null").select("anchor", "doc", "at", "n", "offset")
    text = F.substring(F.col("text").cast("binary"), F.col("at") + 1, F.col("n") + LENGTH - 1).alias("piece")
    compared = docs.join(shared, "doc").select("anchor", "doc", "at", "n", "offset", text)
    large = shared.groupBy("anchor").count().where(F.col("count") > group_rows).select("anchor")
    found = runs.where("offset is null").select("doc", "at", "n")
    if large.isEmpty():
        usual = compared
    else:
        usual = compared.join(large, "anchor", "left_anti")
        strings = compared.join(large, "anchor", "left_semi").select(*compared.columns).mapInArrow(single_strings, "string long, string2 long, doc long, at int")
        first = strings.groupBy("string", "string2").agg(F.min(F.struct("doc", "at")).alias("first"))
        later = strings.join(first, ["string", "string2"]).where(F.struct("doc", "at") != F.col("first"))
        found = found.unionByName(later.select("doc", "at", F.lit(1).alias("n")))
    sorted_runs = usual.select(*compared.columns).repartition("anchor").sortWithinPartitions("anchor", "doc", "at")
    return found.unionByName(sorted_runs.mapInArrow(compare_texts, "doc long, at int, n int"))


def without_repeats(docs: DataFrame, with_text: bool = False, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per document how much repeats earlier text, and a digest of what is left.

    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256; ``with_text`` adds ``kept``, the
    remaining bytes.
    """
    none = -(1 << 63)  # stands for a missing id, before all others
    keyed = texts(docs).select(F.coalesce("doc_id", F.lit(none)).alias("doc"), "text")
    spans = repeats(keyed, group_rows).groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*batch.columns):
                data = text.as_py().encode()
                parts, end, removed, n_spans = [], 0, 0, 0
                spans = sorted((s["at"], s["at"] + s["n"] - 1 + LENGTH) for s in found.as_py() or ())
                for a, b in spans:
                    a, b = min(a, len(data)), min(b, len(data))
                    if a > end or (a == end and not n_spans and a < b):
                        parts.append(data[end:a])
                        n_spans += 1
                    removed += max(0, b - max(a, end))
                    end = max(end, b)
                kept = b"".join([*parts, data[end:]])
                doc_id = doc.as_py()
                row = None if doc_id == none else doc_id, len(data), removed, n_spans, hashlib.sha256(kept).hexdigest()
                rows.append((*row, kept) if with_text else row)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names=names)

    kinds = [pa.int64()] * 4 + [pa.string()] + ([pa.binary()] if with_text else [])
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + (["kept"] if with_text else [])
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return keyed.join(spans, "doc", "left").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's share of passages of 100 bytes or more that stand earlier in the corpus."""
    return without_repeats(read_named(spark, sf_dir, "documents"))
