"""Arrow-side helpers shared by the text operators.

Text arrives in tasks as Arrow batches.  ``blocks`` cuts a batch into runs of
whole documents of a bounded size, so that numpy work on bytes keeps a small,
steady memory footprint; a single document longer than the bound forms a block
of its own.  ``words_of`` finds the words of a block and hashes each of them
with prefix polynomial sums, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 21

#: Odd multiplier of the polynomial hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: A fixed random 64-bit value for every byte value.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Space and the control characters from tab to carriage return.
IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[32, *range(9, 14)]] = True


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (long) and ``text``, null texts as empty ones; every other column is dropped."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept between calls up to a few blocks' length."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """P with P[j] - P[i] = sum of values[t] * BASE**t for i <= t < j, modulo 2**64."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range, the same wherever its content stands."""
    return (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]


@dataclass
class Block:
    """Whole documents as one run of bytes; document i of the block is data[starts[i]:starts[i+1]]."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def n(self) -> int:
        return len(self.starts) - 1


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each row begins."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets.astype(np.int64)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Runs of whole documents of about ``size`` bytes at most."""
    if not len(column):
        return
    data, offsets = byte_view(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds what it makes of few documents at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def returning_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, after which a worker gives back the memory that Arrow keeps for later batches.

    Workers wait for their next task beside others, which may need that memory more.
    """

    def all_of(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return all_of


@dataclass
class Words:
    """Words of a block in order: their byte ranges, document numbers and hashes; ``per_doc`` counts them."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray


def words_of(block: Block) -> Words:
    """Words between blanks, with A-Z taken as a-z."""
    blank = IS_BLANK[block.data]
    edge = np.empty(len(blank) + 1, dtype=bool)  # a word may begin or end here
    edge[0] = edge[-1] = True
    np.not_equal(blank[1:], blank[:-1], out=edge[1:-1])
    edge[block.starts] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    word = ~blank[start] if len(blank) else np.zeros(0, bool)
    start, end = start[word], end[word]
    sums = prefix_sums(BYTE_VALUES[LOWER_ASCII[block.data]])
    doc = np.searchsorted(block.starts, start, side="right") - 1
    return Words(start, end, doc, mix(range_hash(sums, start, end) + (end - start).astype(np.uint64)), np.bincount(doc, minlength=block.n))
