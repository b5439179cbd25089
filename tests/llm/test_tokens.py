"""BPE encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import bpe, token_files
from sensorlake.llm.tokenizer_files import read_text, tokenizer_path

FILE = tokenizer_path("byte_bpe_50k.json")


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(11)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "'s", "'ll", "12", ".", "!!", "<|endoftext|>", "\x85", "​", "\x1c", "漢", "😀", "the", "ing", "　", "\r", "-"]
    long = ["a" * 5000, "ab" * 3000, "-" * 4001, " " * 3000 + "x", "thingation" * 600, "", None, "the same", "the same"]
    return long + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_transducer_equals_the_library(library):
    own = bpe.ByteBpe(read_text(FILE))
    for text in odd_texts(3000):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text or "").tolist() == ids
        assert "".join(own.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_few_remembered_words_give_the_same_ids(library):
    own = bpe.ByteBpe(read_text(FILE), kept_words=5)
    for text in odd_texts(300):
        assert own.encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert len(own.cache.words) <= max(5, len(set((text or "").split(" "))))


def test_decoder_replaces_broken_bytes(library):
    own = bpe.ByteBpe(read_text(FILE))
    half = library.encode("漢", add_special_tokens=False).ids[:1]
    assert "".join(own.decode(half)) == "�"


def test_digests_of_documents(documents, library):
    rows = list(enumerate(odd_texts(200)))
    got = {r.doc_id: r for r in bpe.encode_and_decode(documents(rows), FILE, with_text=True).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids) and got[i].decoded == (text or "")
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_numbers_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype("<u4")
        control, data = token_files.pack(values)
        assert len(control) == -(-n // 4) and (token_files.unpack(control, data, n) == values).all()


def test_sequences_are_packed_each_on_its_own():
    sequences = [np.array(x, "<u4") for x in ([], [5], [1, 2, 3, 4], [1 << 20, 0, 300, 7, 9], [])]
    packed = token_files.pack_each(np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for control, data, values in zip(*packed, sequences, strict=True):
        found = token_files.unpack(control.as_py(), data.as_py(), 4 * len(control.as_py()))
        assert len(found) - len(values) in range(4) and (found[: len(values)] == values).all() and not found[len(values) :].any()


def test_few_documents_are_packed_at_once():
    ids = pa.array([np.array([i % 7, 6], "<u4").tobytes() for i in range(2_500)], pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array(range(2_500)), ids], names=["doc_id", "ids"])
    packed = list(token_files.pack_texts([batch], np.arange(7, dtype="<u4")[::-1]))
    assert [p.num_rows for p in packed] == [1_000, 1_000, 500]
    for i, row in enumerate(pa.Table.from_batches(packed).to_pylist()):
        assert row["doc_id"] == i and token_files.unpack(row["control"], row["data"], 4)[:2].tolist() == [6 - i % 7, 0]


def test_token_files_keep_order_and_ids(spark, documents, library, scratch):
    rows = [(int(i) * 7 % 1009, t) for i, t in enumerate(odd_texts(300))]
    token_files.write_token_files(documents(rows, 5), FILE, f"{scratch}/t")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect())
    start = 0
    for row, (i, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i, start, len(ids), ids)
        assert token_files.checksum(np.array(ids)) == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)


def test_no_documents(spark, documents, scratch):
    assert bpe.encode_and_decode(documents([]), FILE).count() == 0
    token_files.write_token_files(documents([]), FILE, f"{scratch}/t")
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0
