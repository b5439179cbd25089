"""The balanced time join forms exactly the pairs of the plain join, also around a made-up hot instant."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import align

from conftest import assert_same_bag


def _feeds(spark):
    # Made-up readings: instant 1000 is hot (40 device x 60 phone readings, repeats included),
    # instant 2000 is ordinary, instant 3000 has no phone reading, and some instants are null.
    device = spark.range(0, 40).select(
        F.lit(1000).cast("long").alias("sensorReadingTime"),
        (F.col("id") % 3).cast("string").alias("serialNumber"),
        (F.col("id") % 7).alias("distanceFromObject"),
    ).unionByName(spark.createDataFrame([(2000, "S", 1), (3000, "S", 2), (None, "S", 3)], schemas.STEP_TRAINER))
    phone = spark.range(0, 60).select(
        (F.col("id") % 5).cast("string").alias("user"),
        F.lit(1000).cast("long").alias("timeStamp"),
        (F.col("id") % 4 / 4.0).alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.lit(1.0).alias("z"),
    ).unionByName(spark.createDataFrame([("u", 2000, 0.0, 0.0, 0.0), ("v", None, 0.0, 0.0, 0.0)], schemas.ACCELEROMETER))
    return device, phone


def test_balanced_pairs_equal_plain_pairs(spark):
    device, phone = _feeds(spark)
    plain = align.training_pairs(device, phone).collect()
    assert len(plain) == 40 * 60 + 1
    for budget in (1, 7, 100, 10**9):
        assert_same_bag(align.balanced_training_pairs(device, phone, budget).collect(), plain)


def test_hot_instant_is_split_into_buckets(spark):
    device, phone = _feeds(spark)
    hot = {r["__t"]: (r["__buckets"], r["__copy_device"]) for r in align.hot_instants(device, phone, 100).collect()}
    assert hot == {1000: (24, True)}


def test_identical_readings_use_all_buckets(spark):
    device = spark.range(0, 300).select(F.lit(5).cast("long").alias("sensorReadingTime"), F.lit("S").alias("serialNumber"), F.lit(1).cast("long").alias("distanceFromObject"))
    phone = spark.range(0, 700).select(F.lit("u").alias("user"), F.lit(5).cast("long").alias("timeStamp"), *[F.lit(0.5).alias(a) for a in "xyz"])
    hot = align.hot_instants(device, phone, 10_000)
    buckets = [r["count"] for r in align._bucketed(phone, "timeStamp", hot, False).groupBy("__bucket").count().collect()]
    assert len(buckets) == 21 and sum(buckets) == 700 and max(buckets) - min(buckets) <= 1
    assert align.balanced_training_pairs(device, phone, 10_000).count() == 300 * 700


def test_signed_zeros_survive_hot_instants(spark):
    device = spark.createDataFrame([(1, "S", i) for i in range(5)], schemas.STEP_TRAINER)
    phone = spark.createDataFrame([("u", 1, x, float("nan"), 0.1) for x in (-0.0, 0.0, -0.0)], schemas.ACCELEROMETER)
    pairs = align.balanced_training_pairs(device, phone, 2).select(F.col("x").cast("string"), F.col("y").cast("string"), "z").collect()
    assert sorted(map(tuple, pairs)) == [("-0.0", "NaN", 0.1)] * 10 + [("0.0", "NaN", 0.1)] * 5
