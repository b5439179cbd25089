"""Near copies found by the forest against comparing every pair of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sensorlake.llm import forest
from tests.llm.test_neardup import groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


@pytest.mark.parametrize("crowded", [False, True])
def test_equals_every_pair(documents, monkeypatch, crowded):
    if crowded:
        for name, value in (("CROWD", 3), ("PIECE", 6), ("GROUP", 300)):
            monkeypatch.setattr(forest, name, value)
    rng = random.Random(17)
    vocabulary = ["the", "of", "and", "thing", "É", "ón", "a", "To", *(f"w{i}" for i in range(60))]
    rows = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.choice([1, 2, 3, 6, 20])):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 997, " ".join(copy + rng.choices(vocabulary, k=rng.choice([0, 0, 3])))))
    line = "one common line that stands in very many of these documents at once "
    rows += [(1300 + i, line + " ".join(rng.choices(vocabulary, k=rng.randint(0, 9)))) for i in range(20)]
    rows += [(1400, None), (1401, ""), (1402, " \n"), (1403, "two words"), (1404, "Two\twords"), (1405, "a"), (1406, "two words more"), rows[0], rows[3]]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = forest.near_copies(documents(rows, 5)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), want[i], want[i] == i) for i, _ in rows)


def test_odd_tables(documents):
    assert forest.near_copies(documents([])).count() == 0
    text = "these five words stand here twice"
    got = forest.near_copies(documents([(None, text), (2, text), (2, text + " or more"), (1, text)])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 3, 1, True), (2, 3, 1, False), (2, 5, 2, True), (None, 3, None, True)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 63, 1200, dtype=np.uint64)
    a, b = forest.signatures([values[:1000], values[200:]])
    assert abs((a == b).mean() - 800 / 1200) < 0.15


def test_long_words_of_like_structure_stay_apart(documents):
    """Words whose letters alternate by the parity of set bits cancel out in hashes modulo powers of two."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    got = forest.near_copies(documents([(1, word), (2, other)])).collect()
    assert sorted(r.component_id for r in got) == [1, 2]
