"""Groups of similar documents against comparing every pair of shingle sets."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sensorlake.llm import neardup, textscan
from sensorlake.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(70)] + [(2000, 2000 + i) for i in range(1, 90)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = groups({n for e in edges for n in e}, edges)
    assert {n: c for n, c in want.items() if n in got} == got
    assert all(n in got for a, b in edges if a != b for n in (a, b))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("small_pieces", [False, True])
def test_equals_every_pair(documents, monkeypatch, small_pieces):
    if small_pieces:
        monkeypatch.setattr(neardup, "MEETING", 3)
        monkeypatch.setattr(neardup, "GROUP", 300)
    rng = random.Random(13)
    vocabulary = ["the", "of", "and", "thing", "É", "ón", "a", "To", *(f"w{i}" for i in range(60))]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 199, " ".join(copy + rng.choices(vocabulary, k=rng.choice([0, 0, 3])))))
    line = "one common line that stands in very many of these documents at once "
    rows += [(300 + i, line + " ".join(rng.choices(vocabulary, k=rng.randint(0, 9)))) for i in range(20)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "two words"), (404, "Two\twords"), (405, "a"), (406, "two words more"), rows[0], rows[3]]
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = neardup.similar_groups(documents(rows, 5)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), want[i]) for i, _ in rows)


def test_odd_tables(documents):
    assert neardup.similar_groups(documents([])).count() == 0
    text = "these six words stand here twice"
    got = neardup.similar_groups(documents([(None, text), (2, text), (2, text + " or more"), (1, text)])).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1), (2, 2, 1), (2, 4, 2), (None, 2, None)]


def test_a_task_takes_few_documents_at_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(2_500))], names=["doc_id"])
    parts = list(neardup.in_parts([batch, batch.slice(0, 0)]))
    assert [p.num_rows for p in parts] == [1_000, 1_000, 500]
    assert pa.Table.from_batches(parts).column(0).to_pylist() == list(range(2_500))


def test_arrow_memory_is_given_back_after_the_last_batch(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            Pool.released += 1

    monkeypatch.setattr(textscan.pa, "default_memory_pool", Pool)
    rows = textscan.returning_memory(lambda batches: (2 * b for b in batches))(iter([1, 2]))
    assert (next(rows), next(rows), Pool.released) == (2, 4, 0)
    assert next(rows, None) is None and Pool.released == 1
