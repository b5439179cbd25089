"""Secret scan: known credential forms plus strings of high sliding-window entropy.

Three patterns find credentials by their form: an assignment to a name such as
``password`` or ``api_key``, an access key id, and a long hexadecimal string.
Beyond them, every candidate string (20 or more letters, digits or ``+/=_-``)
is judged by the Shannon entropy of a window that slides over it.  The window's
character counts change by one character in and one out, so each step costs the
same whatever the window's length.  Hexadecimal strings have a lower threshold
than mixed ones because their alphabet is smaller.  Candidates that an
allow-list pattern matches are left alone: identifiers in UUID form, plain
words and numbers are no secrets.

Texts are scanned whole and one by one inside tasks; nothing is shuffled.
Null texts count as empty and give no spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.textscan import blocks, texts
from sensorlake.sources.tables import read_named

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_NAMES = (b"passw", b"secret", b"token", b"key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")

WINDOW = 20
#: Bits per character that a window must exceed, by the candidate's character class.
THRESHOLDS = {"hex": 3.0, "mixed": 3.6}
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[A-Za-z_/=+-]+",  # words, paths and rules without a digit
    r"[0-9_/=+-]+",  # numbers, dates and phone numbers
    r"(?:[A-Za-z]+[-_/])+[0-9]+(?:[-_/][A-Za-z0-9]{1,8})*",  # slugs such as part-of-page-12
)

_CANDIDATE_BYTES = np.zeros(256, dtype=bool)
_CANDIDATE_BYTES[[ord(c) for c in "+/=_-"] + [*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def window_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters."""
    size = min(window, len(text))
    if not size:
        return 0.0
    term = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the counts
    for c in text[:size]:
        n = counts.get(c, 0)
        total += term[n + 1] - term[n]
        counts[c] = n + 1
    least = total
    for new, old in zip(text[size:], text):
        if new != old:
            n, m = counts.get(new, 0), counts[old]
            total += term[n + 1] - term[n] + term[m - 1] - term[m]
            counts[new], counts[old] = n + 1, m - 1
            least = min(least, total)
    return math.log2(size) - least / size


def find_spans(text: str, allowed: re.Pattern, thresholds: dict[str, float] = THRESHOLDS, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret in code points, sorted; kinds in the order of ``KINDS``."""
    found = []
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(s < end and start < e for s, _, e in known) or allowed.fullmatch(m[0]):
            continue
        kind = "hex" if re.fullmatch(r"[0-9a-fA-F]+", m[0]) else "mixed"
        if window_entropy(m[0], window) > thresholds[kind]:
            found.append((start, 3, end))
    return sorted(found)


def _may_hold_secret(column: pa.Array) -> np.ndarray:
    """False for rows that can hold no span: no run of 20 candidate bytes and no ':' or '='."""
    may = np.zeros(len(column), dtype=bool)
    for block in blocks(column):
        candidate = _CANDIDATE_BYTES[block.data]
        edge = np.ones(len(candidate) + 1, dtype=bool)  # a run begins or ends here
        np.not_equal(candidate[1:], candidate[:-1], out=edge[1:-1])
        edge[block.starts] = True  # texts stand end to end, but no run goes on from one into the next
        at = np.flatnonzero(edge)
        runs = at[:-1][(np.diff(at) >= 20) & candidate[at[:-1]]]
        assigned = np.flatnonzero((block.data == 58) | (block.data == 61))
        for found in (assigned, runs):
            may[block.first + np.searchsorted(block.starts, found, side="right") - 1] = True
    return may


def secret_spans(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """doc_id and the secrets of its text as an array of (kind, start, end), in code points, end exclusive."""
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            may = _may_hold_secret(column)
            rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(column[i].as_py(), pattern)] if may[i] else [] for i in range(len(column))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    return texts(docs).mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _joined(spans, kinds: tuple[str, ...] | None = None):
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[redacted]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``mark``.

    Texts without secrets, null ones included, stay as they are.  ``n_chars``, where present, follows changed texts.
    """
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    names = docs.columns
    at, count = names.index("text"), names.index("n_chars") if "n_chars" in names else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, arrays = batch.column(at), batch.columns
            changed: dict[int, str] = {}
            for i in np.flatnonzero(_may_hold_secret(column)).tolist():
                text = column[i].as_py()
                parts, end = [], 0
                for s, _, e in find_spans(text, pattern) if text else []:
                    if s >= end:
                        parts += [text[end:s], mark]
                    end = max(end, e)
                if parts:
                    changed[i] = "".join(parts) + text[end:]
            if changed:
                mask = np.zeros(len(column), dtype=bool)
                mask[list(changed)] = True
                arrays[at] = pa.array([changed.get(i) if mask[i] else column[i].as_py() for i in range(len(column))], column.type)
                if count is not None:
                    lengths = batch.column(count).to_pylist()
                    arrays[count] = pa.array([len(changed[i]) if mask[i] else lengths[i] for i in range(len(column))], batch.column(count).type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, their digest, and all spans."""
    spans = secret_spans(read_named(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_joined(F.col("spans"), KINDS[:3]), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )
