"""Approximate counts against exact counts, the step model by held-out accuracy, pair summaries against the pairs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import pair_summaries, quality, sketches


def test_approx_distinct_within_two_percent(spark):
    # 40,000 distinct made-up users, each repeated, plus nulls.
    df = spark.range(0, 120_000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.concat(F.lit("u"), (F.col("id") % 40_000).cast("string"))).alias("user")
    )
    exact = df.where(F.col("user").isNotNull()).select("user").distinct().count()
    est = sketches.approx_distinct(df, "user").first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_find_a_hot_key_holding_a_third_of_rows(spark):
    # One made-up user holds a third of the rows; a few hold 1-2%; a long tail holds the rest.
    n = 90_000
    df = spark.range(0, n, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit("warm1"))
        .when(F.col("id") % 70 == 2, F.lit("warm2"))
        .when(F.col("id") % 1000 == 5, F.lit(None))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 5003).cast("string")))
        .alias("user")
    )
    got = {r.key: r.estimated_count for r in sketches.heavy_hitters(df, "user", 0.01, 0.001).collect()}
    exact = Counter(r.user for r in df.collect() if r.user is not None)
    total = sum(exact.values())
    must = {u for u, c in exact.items() if c >= 0.01 * total}
    must_not = {u for u, c in exact.items() if c < 0.009 * total}
    assert must <= set(got)
    assert not set(got) & must_not
    assert all(abs(v - exact[u]) <= 0.001 * total for u, v in got.items())


def test_pair_summaries_on_no_pairs(spark):
    empty_dev = spark.createDataFrame([], schemas.STEP_TRAINER)
    ph = spark.createDataFrame([("a", 1, 1.0, None, 0.0)], schemas.ACCELEROMETER)
    assert tuple(pair_summaries.axis_null_summary(empty_dev, ph).first()) == (0, None, None, None)
    assert pair_summaries.readings_per_user(empty_dev, ph).count() == 0
