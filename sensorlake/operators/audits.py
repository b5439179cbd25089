"""Audits of the consent pipeline: where rows multiply, leak across people or lack an owner.

Each audit aggregates before it joins: a reading feed is first counted per
key (a partial count on every partition, so a key holding a third of all
readings sends one row per partition), and only those per-key counts meet the
customer side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import count_rows
from sensorlake.operators.consent import customer_unconsented, distinct_keys, join_spread
from sensorlake.operators.pair_summaries import phone_by_instant_user
from sensorlake.schemas import CONSENT


def hot_timestamp_report(device: DataFrame, phone: DataFrame, k: int = 100, records: DataFrame | None = None) -> DataFrame:
    """The k instants producing the most training pairs.

    (timeStamp, device_rows, phone_rows, pairs, phone_users).  Both feeds are
    counted per instant first; the pair count is the product of the two
    counts, so the m x n pairs themselves are never built.  For ``records``
    see ``pair_summaries.phone_by_instant_user``.
    """
    dev = (
        device.where(F.col("sensorReadingTime").isNotNull())
        .groupBy(F.col("sensorReadingTime").alias("timeStamp"))
        .agg(count_rows().alias("device_rows"))
    )
    per_user = phone_by_instant_user(phone, records).select("timeStamp", "user", "n")
    ph = per_user.groupBy("timeStamp").agg(F.sum("n").alias("phone_rows"), F.count("user").alias("phone_users"))
    both = dev.join(ph, on="timeStamp", how="inner").select(
        "timeStamp",
        "device_rows",
        "phone_rows",
        (F.col("device_rows") * F.col("phone_rows")).alias("pairs"),
        "phone_users",
    )
    return both.orderBy(F.desc("pairs"), F.asc("timeStamp")).limit(k)


def pre_consent_readings(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """(user, readings, before_consent) per consenting email with landing readings.

    before_consent counts readings whose instant is earlier than the earliest
    consent instant among the email's trusted records.
    """
    earliest = (
        trusted.where(F.col("email").isNotNull())
        .groupBy(F.col("email").alias("user"))
        .agg(F.min(CONSENT).alias("__earliest"))
    )
    joined = join_spread(readings.select("user", "timeStamp"), earliest, "user")
    return joined.groupBy("user").agg(
        count_rows().alias("readings"),
        F.count_if(F.col("timeStamp").isNotNull() & (F.col("timeStamp") < F.col("__earliest"))).alias(
            "before_consent"
        ),
    )


def customer_email_duplicates(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """(email, records, distinct_serials, landing_readings) for emails on two or more trusted records."""
    dups = (
        trusted.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(count_rows().alias("records"), F.countDistinct("serialNumber").alias("distinct_serials"))
        .where(F.col("records") >= 2)
    )
    per_user = readings.groupBy(F.col("user").alias("email")).agg(count_rows().alias("landing_readings"))
    return dups.join(per_user, on="email", how="left").select(
        "email", "records", "distinct_serials", F.coalesce("landing_readings", F.lit(0)).alias("landing_readings")
    )


def shared_serial_audit(landing: DataFrame, curated: DataFrame, device_trusted: DataFrame) -> DataFrame:
    """Curated serials also registered to a record without consent.

    (serialNumber, curated_emails, unconsented_emails, trusted_readings).
    """
    cur = (
        curated.where(F.col("serialNumber").isNotNull())
        .groupBy("serialNumber")
        .agg(F.countDistinct("email").alias("curated_emails"))
    )
    unc = (
        customer_unconsented(landing)
        .where(F.col("serialNumber").isNotNull())
        .groupBy("serialNumber")
        .agg(F.countDistinct("email").alias("unconsented_emails"))
    )
    shared = cur.join(unc, on="serialNumber", how="inner")
    readings = device_trusted.groupBy("serialNumber").agg(count_rows().alias("trusted_readings"))
    return shared.join(readings, on="serialNumber", how="left").select(
        "serialNumber",
        "curated_emails",
        "unconsented_emails",
        F.coalesce("trusted_readings", F.lit(0)).cast("bigint").alias("trusted_readings"),
    )


def _orphans(feed: str, rows: DataFrame, row_key: str, customers: DataFrame, key: str) -> DataFrame:
    per_key = rows.groupBy(row_key).agg(count_rows().alias("__rows"))
    known = distinct_keys(customers, key, row_key).withColumn("__known", F.lit(True))
    flagged = per_key.join(known, on=row_key, how="left")
    orphan = F.col(row_key).isNotNull() & F.col("__known").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("__rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col(row_key).isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    ).select(F.lit(feed).alias("feed"), "orphan_rows", "orphan_keys", "null_key_rows")


def orphan_readings(customers: DataFrame, phone: DataFrame, device: DataFrame) -> DataFrame:
    """(feed, orphan_rows, orphan_keys, null_key_rows) for readings matching no customer record at all."""
    return _orphans("accelerometer", phone, "user", customers, "email").unionByName(
        _orphans("step_trainer", device, "serialNumber", customers, "serialNumber")
    )
