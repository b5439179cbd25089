"""Byte-level BPE encoding as a streaming transducer, and incremental decoding.

Merging pairs by rank over a whole text needs the whole text at hand.  Here a
piece is read byte by byte instead.  For every position the last token of the
text so far is found from the tokens before it: of the vocabulary entries that
end there, exactly one may follow its predecessor, because merging the two
alone would leave them as they are.  That test looks only at the pieces on both
sides of the border and the ranks at which they were merged.

No token is longer than the longest merge, so that length is the lookahead: the
paths to the last ``lookahead`` positions hold every possible continuation.
As soon as they meet in one position, all tokens before it are final and are
emitted, and their bytes are forgotten.  Memory therefore does not grow with the
length of a text.

Decoding turns ids back into bytes and feeds them to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.textscan import texts
from sensorlake.llm.tokenizer_files import read_text, tokenizer_path
from sensorlake.llm.wordcache import KEPT_WORDS, CachedEncoder
from sensorlake.sources.tables import read_named

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Bytes held at most, beyond the lookahead, before final tokens are looked for.
FLUSH = 1024
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTransducer:
    """Encodes pieces of bytes with a ranked merge list, in one pass and with bounded lookahead."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.rank = {}
        made: dict[int, tuple[int, int, int]] = {}  # token: rank, left part, right part
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.rank.setdefault(pair, rank)
            made.setdefault(vocabulary[left + right], (rank, *pair))
        self.lookahead = max(map(len, vocabulary), default=1)
        self._right = {i: self._edge(i, made, 2) for i in vocabulary.values()}
        self._left = {i: self._edge(i, made, 1) for i in vocabulary.values()}
        # A state is the longest end of the text so far with which a token begins; the tokens that end
        # here are all ends of it.  States and steps between them are made as texts need them.
        self._ids = vocabulary
        self._begins = {t[:i] for t in vocabulary for i in range(len(t) + 1)}
        self._names = [b""]
        self._states = {b"": 0}
        self._ending: list[tuple[tuple[int, int], ...]] = [()]  # by state: length and id, longest first
        self._step: dict[int, int] = {}
        self._may_follow: dict[int, bool] = {}

    @staticmethod
    def _edge(token: int, made: dict, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is being merged, and the rank that ends each piece."""
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in made:
                return edge
            until, token = made[token][0], made[token][side]

    def may_follow(self, first: int, second: int) -> bool:
        """True if no merge ever crosses the border between the two tokens."""
        key = first << 32 | second
        known = self._may_follow.get(key)
        if known is None:
            rank = self.rank
            # of equal pairs the left one merges first, hence < on the left and <= on the right
            known = not any((k := rank.get((a, b))) is not None and k < a_ends and k <= b_ends for a, a_ends in self._right[first] for b, b_ends in self._left[second])
            if len(self._may_follow) > 2_000_000:
                self._may_follow.clear()
            self._may_follow[key] = known
        return known

    def encode(self, data: bytes) -> Iterator[int]:
        """Token ids of one piece, each as soon as no later byte can change it."""
        step, ending, may_follow, known = self._step.get, self._ending, self.may_follow, self._may_follow.get
        last: list[int] = [-1]  # last[i]: last token of the held bytes up to i; at 0, the token before them
        size: list[int] = [0]
        end = state = 0
        for byte in data:
            end += 1
            if (after := step(state << 8 | byte)) is None:
                after = self._next_state(state, byte)
            state = after
            for length, token in ending[state]:
                if length <= end:
                    previous = last[end - length]
                    if previous < 0 or (may_follow(previous, token) if (ok := known(previous << 32 | token)) is None else ok):
                        break
            last.append(token)
            size.append(length)
            if end >= self.lookahead + FLUSH:
                stable = self._meeting(size, end)
                if stable:
                    yield from self._path(last, size, stable)
                    last, size, end = last[stable:], size[stable:], end - stable
        yield from self._path(last, size, end)

    def _next_state(self, state: int, byte: int) -> int:
        name = self._names[state] + bytes([byte])
        while name not in self._begins:
            name = name[1:]
        if name not in self._states:
            ends = (name[i:] for i in range(len(name)))
            self._ending.append(tuple((len(e), self._ids[e]) for e in ends if e in self._ids))
            self._names.append(name)
            self._states[name] = len(self._names) - 1
        self._step[state << 8 | byte] = self._states[name]
        return self._states[name]

    def _meeting(self, size: list[int], end: int) -> int:
        """The last position that every path to the final ``lookahead`` positions passes."""
        open_ends = set(range(end - self.lookahead + 1, end + 1))
        while len(open_ends) > 1:
            top = max(open_ends)
            open_ends.remove(top)
            open_ends.add(top - size[top])
        return open_ends.pop()

    @staticmethod
    def _path(last: list[int], size: list[int], end: int) -> list[int]:
        path = []
        while end:
            path.append(last[end])
            end -= size[end]
        return path[::-1]


class ByteBpe:
    """A byte-level BPE vocabulary file (JSON) with its own encoder and decoder."""

    def __init__(self, description: str, kept_words: int = KEPT_WORDS):
        spec = json.loads(description)
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        vocabulary = {plain(t): i for t, i in spec["model"]["vocab"].items()}
        self.transducer = MergeTransducer(vocabulary, [(plain(a), plain(b)) for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.bytes_of[i] = token
        self.cache = CachedEncoder(self._encode_all, self.added, kept_words)

    def _encode_all(self, chunks: list[str]) -> list[bytes]:
        return [b"".join(map(self._encode_piece, PIECES.findall(c))) for c in chunks]

    def _encode_piece(self, piece: str) -> bytes:
        known = self.cache.words.get(piece[1:]) if piece[0] == " " else None
        return array("I", self.transducer.encode(piece.encode())).tobytes() if known is None else known

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, the same as merging by rank gives."""
        return np.frombuffer(self.cache.encode(text), dtype="<u4")

    def decode(self, ids: Iterator[int] | list[int]) -> Iterator[str]:
        """Text of a run of ids in parts; bytes that are not UTF-8 become replacement characters."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        size = 1 << 16
        for at in range(0, len(ids), size):
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + size])))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _loaded(description: str, kept_words: int) -> ByteBpe:
    return ByteBpe(description, kept_words)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, with_text: bool = False, kept_words: int = KEPT_WORDS) -> DataFrame:
    """doc_id, n_tokens and the digests of the ids and of the text decoded from them.

    ``with_text`` adds ``ids`` (array of int) and ``decoded``.  Null texts count as empty and have no tokens.
    A worker remembers the ids of ``kept_words`` words, which take about 200 bytes each; fewer take less memory and more time.
    """
    description = docs.sparkSession.sparkContext.broadcast(read_text(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(description.value, kept_words)
        decimal = [str(i) for i in range(len(bpe.bytes_of))]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py()).tolist()
                decoded, parts = hashlib.sha256(), []
                for part in bpe.decode(ids):
                    decoded.update(part.encode())
                    if with_text:
                        parts.append(part)
                row = len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()
                rows.append((*row, ids, "".join(parts)) if with_text else row)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    kinds = [pa.int64(), pa.string(), pa.string()] + ([pa.list_(pa.int32()), pa.string()] if with_text else [])
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + (["ids", "decoded"] if with_text else [])
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>, decoded string" if with_text else "")
    return texts(docs).mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_and_decode(read_named(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
