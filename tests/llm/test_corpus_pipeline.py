"""Which documents the stages of the corpus pipeline leave."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_every_group_of_copies_is_left(spark, documents):
    text, other, third = "these six words stand here twice", "quite another text with words of its own", "a third text that only rows without an id hold"
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (3, other), (None, third), (None, third), (4, None), (4, None), (None, "")]
    docs = documents(rows)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.schema == docs.schema
    want = [(1, text), (2, other), (None, third), (4, None), (4, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(want, key=str)
