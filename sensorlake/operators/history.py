"""How research consent changes from one registration of an email to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import count_rows
from sensorlake.operators.consent import has_consent, join_spread


def registrations(customers: DataFrame) -> DataFrame:
    """(email, registrationDate, consented, change), one row per email and registration instant."""
    known = customers.where(F.col("email").isNotNull() & F.col("registrationDate").isNotNull())
    each = known.groupBy("email", "registrationDate").agg(F.max(has_consent()).alias("consented"))
    before = F.lag("consented").over(Window.partitionBy("email").orderBy("registrationDate"))
    change = (
        F.when(before.isNull(), "first").when(F.col("consented") & ~before, "granted").when(~F.col("consented") & before, "withdrawn").otherwise("unchanged")
    )
    return each.withColumn("change", change)


def consent_history(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """``registrations`` with admitted_readings: the phone readings from each consenting one up to the next.

    Every reading finds its registration in the sorted instants of its user's
    email, so it is never paired with several of them.
    """
    found = registrations(customers)
    dates = found.groupBy(F.col("email").alias("user")).agg(F.sort_array(F.collect_list("registrationDate")).alias("dates"))
    counts = readings.where(F.col("user").isNotNull() & F.col("timeStamp").isNotNull()).groupBy("user", "timeStamp").agg(count_rows().alias("n"))
    at = F.try_element_at(F.filter("dates", lambda d: d <= F.col("timeStamp")), F.lit(-1))
    admitted = (
        join_spread(counts, dates, "user")
        .groupBy(F.col("user").alias("email"), at.alias("registrationDate"))
        .agg(F.sum("n").alias("n"))
    )
    total = F.when(F.col("consented"), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("admitted_readings")
    return found.join(admitted, ["email", "registrationDate"], "left").select("email", "registrationDate", "consented", "change", total)


def withdrawn_emails(customers: DataFrame) -> DataFrame:
    """Emails (distinct) whose latest registration lacks the research consent that an earlier one had."""
    per_email = registrations(customers).groupBy("email").agg(F.max_by("consented", "registrationDate").alias("latest"), F.max("consented").alias("ever"))
    return per_email.where("ever AND NOT latest").select("email")
