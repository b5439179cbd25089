"""Sensor alignment: pair device and phone readings taken at the same instant.

``training_pairs`` is the training table as the pipeline defines it: an inner
equi-join on time alone.  Ownership is not checked, so an instant with m device
readings and n phone readings yields m x n rows.  That product is the result,
not an accident, so it cannot be avoided; what the plan avoids is running it in
one task.  The join shuffles both sides on the instant, and adaptive execution
splits a partition that holds a hot instant into several tasks.

``balanced_training_pairs`` produces the same rows but splits every hot
instant by its pair count rather than its input size: adaptive execution
only splits partitions whose input is large, while an instant with 10,000
device and 10,000 phone readings has a small input and a 100-million-row
output.  Every instant whose m x n exceeds ``max_pairs_per_task`` gets k salt
buckets; rows of the smaller side are copied into every bucket, rows of the
larger side are dealt out by a hash of their content, and the join runs on
(instant, bucket).  Identical rows are counted first and dealt to successive
buckets, so they spread as evenly as different ones.  Each pair is formed
exactly once, each bucket holds about ``max_pairs_per_task`` pairs, and how rows
are dealt does not depend on partitioning or retries.

``owner_matched_pairs`` puts the owner into the join key: phone readings are
first tagged with the serials their user owns, then joined to device readings
on (serial, instant), so cross-person pairs are never formed at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.consent import join_spread
from sensorlake.schemas import TRAINING_COLUMNS
from sensorlake.session import work_folder


def training_pairs(device: DataFrame, phone: DataFrame) -> DataFrame:
    """One row per (device reading, phone reading) with sensorReadingTime = timeStamp."""
    d = device.alias("d")
    p = phone.alias("p")
    joined = d.join(p, F.col("d.sensorReadingTime") == F.col("p.timeStamp"), "inner")
    return joined.select(
        F.col("p.user").alias("user"),
        F.col("p.timeStamp").alias("timeStamp"),
        F.col("d.sensorReadingTime").alias("sensorReadingTime"),
        F.col("d.serialNumber").alias("serialNumber"),
        F.col("d.distanceFromObject").alias("distanceFromObject"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
        F.col("p.z").alias("z"),
    )


DEFAULT_MAX_PAIRS_PER_TASK = 5_000_000


def hot_instants(device: DataFrame, phone: DataFrame, max_pairs_per_task: int) -> DataFrame:
    """(instant, buckets, copy_device) for every instant with more than ``max_pairs_per_task`` pairs."""
    dev = (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("__t"))
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    ph = phone.where(F.col("timeStamp").isNotNull()).groupBy(F.col("timeStamp").alias("__t")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    pairs = F.col("__m") * F.col("__n")
    return (
        dev.join(ph, on="__t", how="inner")
        .where(pairs > F.lit(max_pairs_per_task))
        .select(
            "__t",
            F.least(F.ceil(pairs / F.lit(max_pairs_per_task)), F.greatest("__m", "__n")).cast("int").alias("__buckets"),
            (F.col("__m") <= F.col("__n")).alias("__copy_device"),
        )
    )


def _bucketed(rows: DataFrame, time_col: str, hot: DataFrame, copied_when: bool) -> DataFrame:
    """Attach a salt bucket: 0 at ordinary instants; at hot ones every bucket if this side is copied, else one for each row.

    Of c identical rows, bucket number i from their hash on gets every k-th one, k being the instant's buckets.
    Doubles are compared as text meanwhile, which tells -0.0 from 0.0.
    """
    doubles = [name for name, kind in rows.dtypes if kind == "double"]
    at_hot = rows[time_col] == hot["__t"]
    ordinary = rows.join(hot, at_hot, "left_anti").withColumn("__bucket", F.lit(0))
    counted = rows.join(hot, at_hot).withColumns({c: rows[c].cast("string") for c in doubles}).groupBy(*rows.columns, "__buckets", "__copy_device").agg(F.count(F.lit(1)).alias("__copies"))
    copied = F.col("__copy_device") == F.lit(copied_when)
    reached = F.when(copied, F.col("__buckets")).otherwise(F.least("__buckets", "__copies")).cast("int")
    dealt = counted.withColumn("__i", F.explode(F.sequence(F.lit(0), reached - 1)))
    share = F.when(copied, F.col("__copies")).otherwise(F.floor((F.col("__copies") - 1 - F.col("__i")) / F.col("__buckets")) + 1)
    first = F.when(copied, F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.col("__buckets")))
    bucket = F.pmod(first + F.col("__i"), F.col("__buckets")).cast("int").alias("__bucket")
    repeated = dealt.select(*rows.columns, bucket, F.explode(F.sequence(F.lit(1).cast("long"), share)).alias("__copy")).drop("__copy")
    return ordinary.unionByName(repeated.withColumns({c: F.col(c).cast("double") for c in doubles}))


def balanced_training_pairs(device: DataFrame, phone: DataFrame, max_pairs_per_task: int = DEFAULT_MAX_PAIRS_PER_TASK) -> DataFrame:
    """The rows of ``training_pairs``, with hot instants split into buckets of bounded pair counts.

    The hot instants are found first (one small job: counts per instant of each feed) and stored in the session's
    checkpoint folder, so the planner knows their size when it chooses how to look them up.
    """
    spark = device.sparkSession
    path = work_folder(spark, "hot-instants")
    hot_instants(device, phone, max_pairs_per_task).write.parquet(path)
    hot = spark.read.parquet(path)
    d = _bucketed(device, "sensorReadingTime", hot, True).alias("d")
    p = _bucketed(phone, "timeStamp", hot, False).alias("p")
    joined = d.join(
        p,
        (F.col("d.sensorReadingTime") == F.col("p.timeStamp")) & (F.col("d.__bucket") == F.col("p.__bucket")),
        "inner",
    )
    return joined.select(
        F.col("p.user").alias("user"),
        F.col("p.timeStamp").alias("timeStamp"),
        F.col("d.sensorReadingTime").alias("sensorReadingTime"),
        F.col("d.serialNumber").alias("serialNumber"),
        F.col("d.distanceFromObject").alias("distanceFromObject"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
        F.col("p.z").alias("z"),
    )


def owner_matched_pairs(device: DataFrame, phone: DataFrame, owners: DataFrame) -> DataFrame:
    """Pairs at equal instants whose (phone user, device serial) is an owner pair.

    ``owners`` holds distinct (email, serialNumber) pairs, so tagging a phone
    reading with its owner's serials never duplicates a (reading, serial)
    combination.
    """
    owned = owners.select(F.col("email").alias("user"), F.col("serialNumber").alias("__owned_serial"))
    tagged = join_spread(phone, owned, "user").alias("p")
    d = device.alias("d")
    joined = tagged.join(
        d,
        (F.col("__owned_serial") == F.col("d.serialNumber")) & (F.col("p.timeStamp") == F.col("d.sensorReadingTime")),
        "inner",
    )
    return joined.select(
        F.col("p.user").alias("user"),
        F.col("p.timeStamp").alias("timeStamp"),
        F.col("d.sensorReadingTime").alias("sensorReadingTime"),
        F.col("d.serialNumber").alias("serialNumber"),
        F.col("d.distanceFromObject").alias("distanceFromObject"),
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
        F.col("p.z").alias("z"),
    )


def as_training(df: DataFrame) -> DataFrame:
    """Select the training columns in their published order."""
    return df.select(*TRAINING_COLUMNS)
