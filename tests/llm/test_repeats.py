"""Removed bytes against looking up every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

import pytest

from sensorlake.llm import repeats


def plain(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            s = data[i : i + 100]
            if s in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 2])
def test_equals_looking_up_every_string(documents, group_rows):
    rng = random.Random(21)
    vocabulary = ["the", "of", "and", "thing", "é", "ón", "a"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passages = [text(n) for n in (20, 30, 40, 90)]
    rows = [(i * 3 % 101, text(rng.randint(0, 60)) + "".join(rng.choice(passages)[rng.randint(0, 9) :] + text(rng.randint(0, 9)) for _ in range(rng.randint(0, 3)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "x" * 99), (203, "x" * 100), (204, "x" * 350), (205, "ab" * 200), (206, rows[5][1]), (207, passages[3]), (208, passages[3])]
    got = repeats.without_repeats(documents(rows, 4), group_rows=group_rows).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_odd_tables(documents):
    assert repeats.without_repeats(documents([])).count() == 0
    twice = repeats.without_repeats(documents([(None, "q" * 120), (1, "z" * 50), (1, "z" * 50)]), with_text=True).collect()
    assert sorted((r.doc_id or -1, r.n_removed, len(r.kept)) for r in twice) == [(-1, 119, 1), (1, 0, 50), (1, 0, 50)]


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 1])
@pytest.mark.parametrize("partitions", [1, 2])
def test_texts_with_colliding_hashes_stay(documents, group_rows, partitions):
    """The texts are made up so that their polynomial hashes agree and both have their anchor in the common end."""
    turns = "0110100110010110"
    first, second = ("".join(pair[int(t) ^ turn] for pair in ("5n", "2M", "aH", "Ve") for t in turns) + "zesnjhmspmmocrlefpqziivkewulxgakysed" for turn in (0, 1))
    rows = [(1, first), (2, second), (3, first)]
    got = repeats.without_repeats(documents(rows, partitions), group_rows=group_rows).collect()
    assert sorted(map(tuple, got)) == plain(rows)
