"""Benchmark passages in documents against comparing every window with every place."""

from __future__ import annotations

import hashlib
import random
import re

from sensorlake.llm import decontaminate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def cut(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    words, hit, found = cut(text), set(), set()
    for item, passage in items:
        w = cut(passage)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_every_window(spark, documents):
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "Σας", "éa", "x1", "Über", "İz", "ab", "K"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 2, 9, 10, 14, 30]))) for i in range(12)] + [(3, text(12)), (50, None), (51, "!?")]
    rows = [(i, text(rng.randint(0, 40)) + (rng.choice(items)[1] or "") + text(3)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "..."), (0, rows[0][1]), (103, items[6][1].upper() * 20)]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(documents(rows), table).collect()
    key = lambda r: tuple(r)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *plain(t, items)) for i, t in rows), key=key)
    kept = decontaminate.without_contaminated(documents(rows), table)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, t in rows if not plain(t, items)[-1])


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in decontaminate.contamination(documents([(1, "a b")]), none).collect()] == [(1, 2, 0)]
    assert decontaminate.contamination(documents([]), none).count() == 0
