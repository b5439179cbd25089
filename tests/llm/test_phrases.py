"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sensorlake.llm import phrases

SCHEMA = "doc_id long, text string, lang string, rank string"


def plain_collocations(rows, most, least):
    counts, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for key, a in counts.items():
        lang, *words = key
        if len(words) > 1 and a >= least:
            cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words)) for l, r in [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])]]
            score, _, l, r = min(cuts)
            found.append((lang, words, a, l, r, score))
    longer = Counter()
    for lang, words, a, *_ in found:
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                longer[(lang, *part)] = max(longer[(lang, *part)], a)
    found = [f for f in found if len(f[1]) == 3 or 2 * longer[(f[0], *f[1])] < f[2]]
    out = []
    for lang in total:
        mine = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[5], -f[2], " ".join(f[1]).encode()))
        out += [(lang, i + 1, " ".join(w), a, l, r, total[lang], score) for i, (_, w, a, l, r, score) in enumerate(mine[:most])]
    return sorted(out)


@pytest.mark.parametrize(("most", "bits", "block"), [(2000, 1 << 26, 1 << 22), (4, 1 << 12, 200), (11, 64, 1 << 22)])
def test_equals_plain_counts(spark, monkeypatch, most, bits, block):
    monkeypatch.setattr(phrases, "MOST", most)
    monkeypatch.setattr(phrases, "LEAST", 4)
    monkeypatch.setattr(phrases, "BITS", bits)
    monkeypatch.setattr(phrases, "BLOCK", block)
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "É", "é", "to\x0be", "x", *(f"w{i}" for i in range(25))]
    fixed = ["new york city", "to be or not", "a a a a", "Ice  cream", "ice\tcream van", "ad hoc"]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randint(0, 40)) for w in (rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary), rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]))]
        rows.append((i, "".join(words), rng.choice(["en", "de", None, "und"]), "x"))
    rows += [(200, None, "en", None), (201, "", "fr", None), (202, " .\n", None, None), rows[0], rows[0], (None, rows[3][1], "en", None)]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, most, 4)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
