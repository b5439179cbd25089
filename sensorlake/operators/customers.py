"""One view of each customer: a master record over differently spelled emails, and all data held about them."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import count_rows
from sensorlake.schemas import CONSENT

TEXTS = ("customerName", "phone", "birthDay")


def plain_email(email: Column) -> Column:
    """An email without surrounding spaces and with a-z for A-Z; other letters stay."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)


def customer_master(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per plain email, merged from the customer's distinct records.

    ``customerName``, ``phone`` and ``birthDay`` are the latest ones that aren't null or empty; of equally late ones the
    last in order counts.  ``consented`` is true if all records of the latest registration carry research consent.
    ``regained_readings`` counts phone readings whose user is this customer by the plain email only.
    """
    records = customers.distinct().withColumn("plain", plain_email(F.col("email"))).where("plain != ''")
    latest = [F.max(F.when(F.col(c) != "", F.struct("lastUpdateDate", c)))[c].alias(c) for c in TEXTS]
    merged = records.groupBy("plain").agg(count_rows().alias("records"), *latest, F.array_sort(F.collect_set("serialNumber")).alias("serialNumbers"))
    registrations = records.groupBy("plain", "registrationDate").agg(F.every(F.col(CONSENT).isNotNull()).alias("consented"))
    consented = registrations.groupBy("plain").agg(F.max(F.struct("registrationDate", "consented"))["consented"].alias("consented"))

    # readings are counted per spelling first, so few rows meet the records
    users = readings.where(F.col("user").isNotNull()).groupBy("user").agg(count_rows().alias("n"))
    misspelt = users.join(records.select(F.col("email").alias("user")).distinct(), "user", "left_anti")
    regained = misspelt.groupBy(plain_email(F.col("user")).alias("plain")).agg(F.sum("n").alias("regained"))
    found = merged.join(consented, "plain").join(regained, "plain", "left")
    return found.select(F.col("plain").alias("email"), "records", *TEXTS, "serialNumbers", "consented", F.coalesce("regained", F.lit(0)).alias("regained_readings"))


def personal_data(customers: DataFrame, phone: DataFrame, device: DataFrame) -> DataFrame:
    """Every landing row about a customer, once per own occurrence, with ``email`` and ``source_table``.

    A customer is a non-null email.  Device readings belong to all who have the serial on a record; where several do,
    each gets only those at instants of their own phone readings, as the others may be another person's.
    """
    emails = customers.select("email").where("email is not null").distinct()
    holders = customers.select("email", "serialNumber").where("email is not null and serialNumber is not null").distinct()
    shared = holders.groupBy("serialNumber").agg((count_rows() > 1).alias("shared"))
    held = device.join(holders.join(shared, "serialNumber"), "serialNumber")
    instants = phone.select(F.col("user").alias("email"), F.col("timeStamp").alias("sensorReadingTime")).distinct()
    own = held.where("not shared").unionByName(held.where("shared").join(instants, ["email", "sensorReadingTime"], "left_semi"))
    parts = {
        "customer_landing": customers.where("email is not null"),
        "accelerometer_landing": phone.withColumnRenamed("user", "email").join(emails, "email", "left_semi"),
        "step_trainer_landing": own.drop("shared"),
    }
    found = None
    for name, rows in parts.items():
        rows = rows.withColumn("source_table", F.lit(name))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    columns = dict.fromkeys([*schemas.CUSTOMER_COLUMNS, *schemas.ACCELEROMETER_COLUMNS, *schemas.STEP_TRAINER_COLUMNS])
    return found.select("email", "source_table", *[c for c in columns if c not in ("email", "user")])
