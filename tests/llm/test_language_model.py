"""Text scores: word counts against a plain count, and the mixture against its own promises."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sensorlake.llm import language_model as lm
from sensorlake.llm.textscan import blocks, texts


def sentences(n, seed):
    rng = random.Random(seed)
    words = ["Tide", "moon", "and", "the", "river", "été", "stone", "over", "glass"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 40))) + "." for _ in range(n)]


def test_runs_hold_each_byte_with_its_past():
    column = pa.array(["ab", "", None, "é"])
    runs, doc = lm.byte_runs(next(blocks(column)))
    want = []
    for i, text in enumerate(["ab", "", "", "é"]):
        data = b"\xff" * 6 + text.encode() + b"\xff"
        want += [(int.from_bytes(data[k - 6 : k + 1], "big"), i) for k in range(6, len(data))]
    assert list(zip(runs.tolist(), doc.tolist())) == want


def test_scores(documents, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 4)
    train, test = list(enumerate(sentences(300, 1))), [(1000 + i, t) for i, t in enumerate(sentences(40, 2))]
    odd = [(2000, None), (2001, ""), (2002, "moon MOON unseen\x00\t"), (2002, "moon MOON unseen\x00\t"), (None, "x" * 5000)]
    got = lm.score_texts(texts(documents(train + test + odd)), texts(documents(train))).collect()
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = Counter(w for _, t in train for w in cut(t))
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    text = dict(train + test + odd)
    assert len(got) == len(train + test + odd)
    for r in got:
        words = cut(text[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words) + math.log10((len(train) + 1) / (total + distinct + 1))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) + 1, sum(w in counts for w in words) + 1, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held = [r for r in got if r.doc_id in dict(test)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_next_bytes_share_one_probability(spark, documents):
    model = lm.fit_bit_model(lm.counted(texts(documents(list(enumerate(sentences(50, 3))))), lambda b: lm.byte_runs(b)[0]))
    past = int.from_bytes(b"he riv", "big") << 8
    log10 = lm.RunScores(model).log_probability(np.array([past | b for b in range(256)], dtype=np.uint64))
    assert math.isclose((10**log10).sum(), 1, rel_tol=1e-6) and log10.argmax() == ord("e")


def test_nothing_to_learn_from(documents):
    none = texts(documents([]))
    row = lm.score_texts(texts(documents([(1, "a b")])), none).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert lm.score_texts(none, none).count() == 0
