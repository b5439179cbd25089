"""Summaries of the training table computed without building its pairs.

The training table pairs every device reading with every phone reading of the
same instant, so an instant with m device and n phone readings contributes
m x n rows.  A count or sum over those rows factors through per-instant
aggregates: a phone reading contributes once per device reading at its
instant (m times), a device reading once per phone reading there (n times).

So each feed is first reduced to one row per instant (and user, or serial),
with a partial aggregate on every partition before the shuffle, and the small
per-instant tables are joined.  The m x n rows never exist, a hot instant
shrinks to one row per user before anything moves, and the results equal the
same aggregates over the full training table (sums of doubles may differ in
the last bits, since they are added in another order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.consent import join_spread, owner_pairs
from sensorlake.operators.quality import side_by_side, stack_null_counts
from sensorlake.schemas import TRAINING_COLUMNS

AXES = ("x", "y", "z")


def _sum(c: Column) -> Column:
    return F.sum(c)


def phone_by_instant_user(phone: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(timeStamp, user, n, sum_/cnt_/nul_ per axis): phone readings per instant and user.

    With ``records`` (customer records), ``phone`` holds readings of anyone, and
    each counts once per record with its user's email.  They are counted before
    they meet the records, so a very active user's readings aren't gathered in one task.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in AXES:
        aggs += [
            F.sum(a).alias(f"sum_{a}"),
            F.count(a).alias(f"cnt_{a}"),
            F.count_if(F.col(a).isNull()).alias(f"nul_{a}"),
        ]
    counts = phone.where(F.col("timeStamp").isNotNull()).groupBy("timeStamp", "user").agg(*aggs)
    if records is None:
        return counts
    per_email = records.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("user")).agg(F.count(F.lit(1)).alias("__records"))
    measures = [c for c in counts.columns if c not in ("timeStamp", "user")]
    return join_spread(counts, per_email, "user").select("timeStamp", "user", *[(F.col(c) * F.col("__records")).alias(c) for c in measures])


def device_by_instant(device: DataFrame) -> DataFrame:
    """(timeStamp, m, sum_d, cnt_d): device readings per instant."""
    return (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("timeStamp"))
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.sum(F.col("distanceFromObject").cast("double")).alias("sum_d"),
            F.count("distanceFromObject").alias("cnt_d"),
        )
    )


def _joined(device: DataFrame, phone: DataFrame, records: DataFrame | None) -> DataFrame:
    return phone_by_instant_user(phone, records).join(device_by_instant(device), on="timeStamp", how="inner")


def readings_per_user(device: DataFrame, phone: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(user, total_readings) of the training table over these feeds."""
    return _joined(device, phone, records).groupBy("user").agg(_sum(F.col("n") * F.col("m")).alias("total_readings"))


def sensor_means_per_user(device: DataFrame, phone: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(user, avg_x, avg_y, avg_z, avg_distance) of the training table over these feeds."""
    j = _joined(device, phone, records)
    aggs = []
    for a in AXES:
        aggs.append(
            F.try_divide(_sum(F.col(f"sum_{a}") * F.col("m")), _sum(F.col(f"cnt_{a}") * F.col("m"))).alias(f"avg_{a}")
        )
    aggs.append(
        F.try_divide(_sum(F.col("sum_d") * F.col("n")), _sum(F.col("cnt_d") * F.col("n"))).cast("double").alias("avg_distance")
    )
    return j.groupBy("user").agg(*aggs)


def axis_null_summary(device: DataFrame, phone: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(total_records, null_x, null_y, null_z); the null sums are NULL when there are no pairs."""
    j = _joined(device, phone, records)
    return j.agg(
        F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("total_records"),
        *[_sum(F.col(f"nul_{a}") * F.col("m")).cast("bigint").alias(f"null_{a}") for a in AXES],
    )


def training_rows_per_serial(device: DataFrame, phone: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(serialNumber, training_rows, paired_users) of the training table over these feeds.

    Rows: device readings per (instant, serial) times phone readings per
    instant.  Users: distinct non-null phone users at the serial's instants,
    from the distinct (instant, serial) and (instant, user) pairs.
    """
    dev = (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("timeStamp"), "serialNumber")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    ph = phone_by_instant_user(phone, records).select("timeStamp", "user", "n")
    per_instant = ph.groupBy("timeStamp").agg(F.sum("n").alias("n"))
    rows = dev.join(per_instant, on="timeStamp", how="inner").groupBy("serialNumber").agg(
        _sum(F.col("m") * F.col("n")).alias("training_rows")
    )
    users = (
        dev.select("timeStamp", "serialNumber")
        .join(ph.where(F.col("user").isNotNull()).select("timeStamp", "user"), on="timeStamp", how="inner")
        .select("serialNumber", "user")
        .distinct()
        .groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("paired_users"))
    )
    return rows.join(users, on="serialNumber", how="left").select(
        "serialNumber", "training_rows", F.coalesce("paired_users", F.lit(0)).alias("paired_users")
    )


def cross_user_pairs(device: DataFrame, phone: DataFrame, curated: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """(training_rows, owner_rows, cross_user_rows) of the training table over these feeds.

    Owner rows are counted through the owner pairs, with the owner in the join
    key, so the cross-person pairs are never formed.
    """
    ph = phone_by_instant_user(phone, records).select("timeStamp", "user", "n")
    total = ph.join(device_by_instant(device).select("timeStamp", "m"), on="timeStamp", how="inner").agg(
        F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("training_rows")
    )
    dev = (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("timeStamp"), "serialNumber")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    owners = owner_pairs(curated).select(F.col("email").alias("user"), "serialNumber")
    owned = join_spread(ph, owners, "user").join(dev, on=["timeStamp", "serialNumber"], how="inner")
    owner_rows = owned.agg(F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("owner_rows"))
    return side_by_side(total, owner_rows).withColumn("cross_user_rows", F.col("training_rows") - F.col("owner_rows"))


def training_null_counts(device: DataFrame, phone: DataFrame, name: str = "machine_learning_curated") -> DataFrame:
    """(table_name, total_rows, column_name, null_count) of the training table over these feeds.

    A phone column's nulls count once per device reading at the instant, a
    device column's once per phone reading there; the instants themselves
    are never null in a pair.
    """
    of_phone, of_device = ("user", "x", "y", "z"), ("serialNumber", "distanceFromObject")

    def marked(feed: DataFrame, instant: str, count: str, own: tuple[str, ...]) -> DataFrame:
        ones = {count: F.lit(1)} | {f"null_{c}": F.col(c).isNull().cast("int") for c in own}
        names = ("n", "m", *(f"null_{c}" for c in of_phone + of_device))
        return feed.where(F.col(instant).isNotNull()).select(F.col(instant).alias("timeStamp"), *[ones.get(c, F.lit(0)).alias(c) for c in names])

    # counted together, as a join would hold and sort the instants of both feeds
    stacked = marked(phone, "timeStamp", "n", of_phone).unionByName(marked(device, "sensorReadingTime", "m", of_device))
    j = stacked.groupBy("timeStamp").agg(*[F.sum(c).alias(c) for c in stacked.columns[1:]]).where("n > 0 and m > 0")
    aggs = [F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).alias("__total")]
    for i, c in enumerate(TRAINING_COLUMNS):
        partners = "m" if c in of_phone else "n"
        expr = F.col(f"null_{c}") * F.col(partners) if c in of_phone + of_device else F.lit(0)
        aggs.append(F.coalesce(_sum(expr), F.lit(0)).cast("bigint").alias(f"__n{i}"))
    return stack_null_counts(j.agg(*aggs), name, TRAINING_COLUMNS)


def pair_count(device: DataFrame, phone: DataFrame) -> DataFrame:
    """One row, row_count: the number of training pairs over these feeds (sum over instants of m x n)."""
    ph = phone.where(F.col("timeStamp").isNotNull()).groupBy("timeStamp").agg(F.count(F.lit(1)).alias("n"))
    return ph.join(device_by_instant(device).select("timeStamp", "m"), on="timeStamp", how="inner").agg(
        F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("row_count")
    )


def owner_matched_count(device: DataFrame, phone: DataFrame, owners: DataFrame) -> DataFrame:
    """One row, row_count: owner-matched pairs over these feeds, counted per (instant, owner, serial)."""
    ph = phone_by_instant_user(phone).select("timeStamp", "user", "n")
    dev = (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("timeStamp"), "serialNumber")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    pairs = owners.select(F.col("email").alias("user"), "serialNumber")
    owned = join_spread(ph, pairs, "user").join(dev, on=["timeStamp", "serialNumber"], how="inner")
    return owned.agg(F.coalesce(_sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("row_count"))
