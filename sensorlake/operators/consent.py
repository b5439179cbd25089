"""Consent gates: which customer records, phone readings and device readings may be used.

The default gates follow the pipeline as it has always run:

* ``customer_trusted`` keeps records with a research-consent instant (zero and
  future instants count as consent).
* ``accelerometer_trusted`` keeps a reading once per consenting record whose
  email equals its user, so a user with two consenting records gets every
  reading twice.
* ``customer_curated`` keeps consenting records with at least one landing
  reading, once per own occurrence.
* ``step_trainer_trusted`` keeps a device reading once per curated record with
  its serial.

Stricter variants keep each reading once (``*_semi``) or also require the
reading to be taken at or after the consent instant.

All comparisons are exact: no trimming or case folding, and a null key matches
nothing.  No gate broadcasts by hint: the customer side can hold millions of
records, so the planner picks the strategy from measured sizes.  The readings of
a user who holds a large share of them are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import CONSENT


def has_consent() -> Column:
    return F.col(CONSENT).isNotNull()


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Records that carry a research-consent instant, all columns unchanged."""
    return customers.where(has_consent())


def customer_unconsented(customers: DataFrame) -> DataFrame:
    """Records without a research-consent instant; the complement of ``customer_trusted``."""
    return customers.where(F.col(CONSENT).isNull())


def join_keys(table: DataFrame, column: str, alias: str) -> DataFrame:
    """The non-null values of one key column, duplicates kept, renamed for a join."""
    return table.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull())


def gate_repeating(rows: DataFrame, row_key: str, keys: DataFrame, key: str, by: str) -> DataFrame:
    """Each row once per key row with an equal key; a key's rows are dealt to several tasks by column ``by``."""
    return join_spread(rows, join_keys(keys, key, row_key), row_key, by).select(*rows.columns)


def gate_once(rows: DataFrame, row_key: str, keys: DataFrame, key: str, by: str) -> DataFrame:
    """Each row at most once (its own multiplicity) if any key row has an equal key; dealt like ``gate_repeating``."""
    return join_spread(rows, join_keys(keys, key, row_key), row_key, by, "left_semi").select(*rows.columns)


def distinct_keys(table: DataFrame, column: str, alias: str) -> DataFrame:
    """The distinct non-null values of a column.

    Duplicate removal is a partial aggregate on each partition before the
    shuffle, so a user with millions of readings sends one row per partition.
    """
    return join_keys(table, column, alias).distinct()


#: Parts into which the rows of every key are dealt where the other side has few rows per key.
SPREAD = 16


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, by: str = "timeStamp", how: str = "inner") -> DataFrame:
    """Join with a table of few rows per key, each key's rows dealt to ``SPREAD`` tasks by a column of theirs.

    Adaptive execution can't split a join that sits between an aggregate and its
    shuffle, nor one of a stream, so the small table is copied into every part instead.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    copied = per_key.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copied, [key, "__part"], how).drop("__part")


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Phone readings once per consenting record whose email equals the reading's user."""
    return gate_repeating(readings, "user", trusted, "email", "timeStamp")


def accelerometer_trusted_semi(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Phone readings of consenting users, each kept once per own occurrence."""
    return gate_once(readings, "user", trusted, "email", "timeStamp")


def accelerometer_trusted_since_consent(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Phone readings taken at or after a consent instant of the user's records, each once.

    "Some record of the user consented at or before t" is the same as "the
    earliest consent of the user is at or before t", so the customer side is
    reduced to one row per email and the gate is an equi-join on a unique key.
    """
    earliest = trusted.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("user")).agg(
        F.min(CONSENT).alias("__earliest_consent")
    )
    kept = join_spread(readings, earliest, "user").where(
        F.col("timeStamp").isNotNull() & (F.col("__earliest_consent") <= F.col("timeStamp"))
    )
    return kept.select(*readings.columns)


def customer_curated(trusted: DataFrame, landing_readings: DataFrame) -> DataFrame:
    """Consenting records whose email is the user of at least one landing reading.

    The readings are reduced to their distinct users first, then the records
    are semi-joined against that set, so the large reading feed never moves
    whole across the network.
    """
    users = distinct_keys(landing_readings, "user", "email")
    return trusted.join(users, on="email", how="left_semi").select(*trusted.columns)


def step_trainer_trusted(device: DataFrame, curated: DataFrame) -> DataFrame:
    """Device readings once per curated record with an equal serial."""
    return gate_repeating(device, "serialNumber", curated, "serialNumber", "sensorReadingTime")


def step_trainer_trusted_semi(device: DataFrame, curated: DataFrame) -> DataFrame:
    """Device readings of curated serials, each kept once per own occurrence."""
    return gate_once(device, "serialNumber", curated, "serialNumber", "sensorReadingTime")


def owner_pairs(curated: DataFrame) -> DataFrame:
    """Distinct (email, serialNumber) pairs of curated records, both non-null."""
    return (
        curated.select("email", "serialNumber")
        .where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull())
        .distinct()
    )
