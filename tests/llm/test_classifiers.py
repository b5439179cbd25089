"""Toxicity and quality scores on held-out documents. All documents and insults here are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import quality, toxicity
from sensorlake.llm.textscan import texts

LABELS = "doc_id long, toxic int, quality int"


@pytest.fixture()
def corpus(spark, documents):
    rng = random.Random(31)
    syllables = ["ta", "lo", "ri", "men", "so", "ver", "ka", "ul"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 80))]
        toxic, good = int(rng.random() < 0.25), int(rng.random() < 0.7)
        if toxic:
            words[3:3] = rng.sample(["grobnik", "fumplet", "zwickle"], 2)
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text))
        labels.append((i, toxic, good))
    odd = [(9000, None), (9001, ""), (9002, "gr0bnik g r o b n i k fumpleeeet zw1ckle"), (9002, "x" * 100_000), (None, "talo")]
    return documents(rows + odd), spark.createDataFrame(labels + [(5, None, 1), (None, 1, 1), (7, 2, 2)], LABELS), {i: (t, g) for i, t, g in labels}


def test_toxicity(corpus):
    docs, labels, truth = corpus
    model = toxicity.fit_toxicity(docs, labels, toxicity.fold(3) != 1)
    rows = toxicity.toxicity(docs, model).collect()
    assert len(rows) == 605 and all(0 <= r.toxicity <= 1 for r in rows)
    wrong = [r.doc_id for r in rows if r.doc_id in truth and (r.toxicity >= toxicity.THRESHOLD) != truth[r.doc_id][0]]
    assert len(wrong) <= 6
    assert all(r.toxicity < 0.5 for r in rows if r.doc_id in (9000, 9001, None))
    assert max(r.toxicity for r in rows if r.doc_id == 9002) >= toxicity.THRESHOLD


def test_disguised_words_are_restored():
    words = ["grobnik", "idle", "table", "stone", "later", "moon"] * 30
    codes = np.zeros(27**3)
    for w in words:
        letters = [0, 0, *(ord(c) - 96 for c in w), 0]
        for a, b, c in zip(letters, letters[1:], letters[2:]):
            codes[(a * 27 + b) * 27 + c] += 1
    model = toxicity.CharacterModel(codes)
    found = list(toxicity.document_words(pa.array(["a gr0bn1k", "t a b l e", "laaaater", "m o o n", "stone", None]), model, {}))
    assert "grobnik" in found[0] and "table" in found[1] and "later" in found[2] and "moon" in found[3]
    assert found[4] == {"stone"} and found[5] == set()


def test_quality(corpus):
    docs, labels, truth = corpus
    rows = quality.quality(docs, *quality.fit_quality(docs, labels, toxicity.fold(5) != 0)).collect()
    assert len(rows) == 605 and all(0 <= r.quality <= 1 for r in rows)
    assert sum((r.quality >= quality.THRESHOLD) != truth[r.doc_id][1] for r in rows if r.doc_id in truth) <= 6


def test_nothing_labelled(spark, documents):
    docs, none = documents([(1, "a b"), (2, None)]), spark.createDataFrame([], LABELS)
    assert [r.toxicity < 0.7 for r in toxicity.toxicity(docs, toxicity.fit_toxicity(docs, none, toxicity.fold(3) != 1)).collect()] == [True, True]
    assert quality.quality(texts(documents([])), *quality.fit_quality(docs, none, toxicity.fold(5) != 0)).count() == 0
