"""Token ids of a corpus in a compact binary file format, written in document order and read back.

Ids are replaced by their frequency rank over the whole corpus, so the most
common ones become small numbers.  A number takes one to four bytes; its length
less one is a two-bit code, and the codes of four numbers share one control
byte.  Control bytes and data bytes stand apart, so a block is decoded with
table lookups over whole arrays instead of a branch per number.  Every document begins
with a control byte of its own; up to three zeros fill its last one.  So texts are
packed before they are put in order, and blocks are made by joining them.

A folder of token files is a Parquet table whose rows are blocks of whole
documents, which keeps writes atomic and readable on any file system that Spark
reaches.  A file holds consecutive documents, and every block knows how many ids
stand before it in its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import byte_view, in_parts, texts
from sensorlake.llm.tokenizer_files import read_text, tokenizer_path
from sensorlake.llm.wordcache import UNSAFE, CachedEncoder
from sensorlake.session import work_folder
from sensorlake.sources.tables import read_named

BLOCK_IDS = 1 << 18

#: For every control byte the lengths of its four numbers.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)
DATA_BYTES = LENGTHS.sum(axis=1)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = np.ascontiguousarray(values, dtype="<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[: len(values)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    kept = np.arange(4) <= codes[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def pack_each(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of each of several sequences that stand in ``values`` one after the other."""
    whole = -(-lengths // 4) * 4
    first = np.cumsum(whole) - whole
    filled = np.zeros(int(whole.sum()), dtype="<u4")
    filled[np.arange(len(values)) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)] = values
    control, data = pack(filled)
    ends = np.concatenate(([0], np.cumsum(whole // 4)))
    sizes = np.concatenate(([0], np.cumsum(DATA_BYTES[np.frombuffer(control, np.uint8)])))
    made = [(ends, control), (sizes[ends], data)]
    return tuple(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(at.astype(np.int64).tobytes()), pa.py_buffer(raw)]).cast(pa.binary()) for at, raw in made)


def pack_texts(batches: Iterator[pa.RecordBatch], rank_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packs the ids of each document, replaced by their ranks; few documents at once, as packing takes many times their size."""
    for batch in in_parts(batches):
        data, offsets = byte_view(batch.column(1))
        ids, n = np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), "<u4"), np.diff(offsets) // 4
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *pack_each(rank_of[ids], n)], names=["doc_id", "n", "control", "data"])


class LibraryEncoder:
    """The tokenizers library behind a cache of words.

    Words missing from the cache are encoded together as one text.  As each begins with a space, no token
    crosses from one into the next, and the tokens' lengths in bytes tell them apart again.  Only where blanks
    meet at a border is each encoded alone.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.length = np.zeros(1 + max([*vocabulary.values(), *added.values()]), dtype=np.int64)
        for token, i in vocabulary.items():  # byte-level vocabularies write one character for each byte
            self.length[i] = len(token)
        self.cache = CachedEncoder(self._encode_all, added)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_all(self, parts: list[str]) -> list[bytes]:
        if len(parts) > 1 and not UNSAFE.search("".join(parts)):
            return [ids for at in range(0, len(parts), 1000) for ids in self._encode_joined(parts[at : at + 1000])]
        return [self._ids(p).tobytes() for p in parts]

    def _encode_joined(self, parts: list[str]) -> list[bytes]:
        ids = self._ids("".join(parts))
        sizes = np.fromiter(map(len, map(str.encode, parts)), np.int64, len(parts))
        ends = (4 * np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(sizes)) + 4).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, text: str) -> bytes:
        return self.cache.encode(text)


@lru_cache(maxsize=2)
def _loaded(description: str) -> LibraryEncoder:
    return LibraryEncoder(description)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """doc_id and ``ids``: its text's token ids with ``end_id`` appended, as little-endian unsigned 32-bit integers."""
    description = docs.sparkSession.sparkContext.broadcast(read_text(tokenizer_file))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(description.value)
        for batch in in_parts(batches):
            ids = pa.array([encoder.encode(t.as_py()) + end for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id long, ids binary")


def ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Every id that occurs, the most frequent first, ties to the smaller id; as many as the vocabulary has at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in in_parts(batches):
            data, offsets = byte_view(batch.column(0))
            found = np.bincount(np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), "<u4"))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return np.array([r.id for r in sorted(rows, key=lambda r: (-r.n, r.id))], dtype="<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Store the token ids of ``docs`` under ``path`` in ascending doc_id order (null first; ties by their codes).

    ``<path>/blocks`` holds the blocks, ``<path>/ranks`` the ids by frequency rank.
    """
    spark = docs.sparkSession
    stored = work_folder(spark, "token-ids")
    token_ids(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(stored)
    encoded = spark.read.parquet(stored)
    ranked = ids_by_frequency(encoded)
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(ranked)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ranked.max(initial=0)) + 1, dtype="<u4")
    rank_of[ranked] = np.arange(len(ranked))

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        held, size = [], 0

        def block() -> pa.RecordBatch:
            doc_ids, lengths, control, data = zip(*held)
            row = [shard], [before], [doc_ids], [lengths], [b"".join(control)], [b"".join(data)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += row[1]
                if size >= BLOCK_IDS:
                    yield block()
                    held, before, size = [], before + size, 0
        if held:
            yield block()

    names = ["shard", "before", "doc_ids", "lengths", "control", "data"]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    packed = encoded.mapInArrow(lambda batches: pack_texts(batches, rank_of), "doc_id long, n long, control binary, data binary")
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "control", "data")
    ordered.mapInArrow(join_blocks, "shard int, before long, doc_ids array<long>, lengths array<long>, control binary, data binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, measure: Callable[[np.ndarray], object] | None = None, column: str = "ids array<long>") -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and its ids; ``measure`` replaces the ids by what it makes of them."""
    blocks = spark.read.parquet(f"{path}/blocks")
    ranked = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    # one row per file: what its documents hold together
    sizes = blocks.select("shard", F.expr("before + aggregate(lengths, 0L, (a, x) -> a + x)").alias("n")).groupBy("shard").agg(F.max("n").alias("n"))
    starts, total = {}, 0
    for row in sizes.orderBy("shard").collect():
        starts[row.shard], total = total, total + row.n
    measure = measure or (lambda ids: ids.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            for shard, before, doc_ids, lengths, control, data in zip(*(c.to_pylist() for c in batch.columns)):
                lengths = np.array(lengths)
                whole = -(-lengths // 4) * 4
                ids = ranked[unpack(control, data, int(whole.sum()))]
                made = pa.array([measure(ids[a : a + n]) for a, n in zip(np.cumsum(whole) - whole, lengths)])
                first = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(first + starts[shard] + before), pa.array(lengths, pa.int64()), made], names=names)

    names = ["doc_id", "start", "n_tokens", column.split(" ")[0]]
    return blocks.select("shard", "before", "doc_ids", "lengths", "control", "data").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place and checksum as read back from them."""
    path = work_folder(spark, "token-files")
    write_token_files(read_named(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path, checksum, "ids_crc32 long")
