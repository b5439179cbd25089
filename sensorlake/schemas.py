"""Declared shapes of the lakehouse tables.

Every column is nullable.  Instants are epoch milliseconds stored as longs.
The landing scans read JSON against these schemas so that a mistyped value
becomes null instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.LongType()),
    ]
)

# The training table: the phone reading's user and instant, the device
# reading's instant, serial and distance, then the three acceleration axes.
TRAINING = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("sensorReadingTime", T.LongType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

CUSTOMER_COLUMNS = CUSTOMER.fieldNames()
ACCELEROMETER_COLUMNS = ACCELEROMETER.fieldNames()
STEP_TRAINER_COLUMNS = STEP_TRAINER.fieldNames()
TRAINING_COLUMNS = TRAINING.fieldNames()

CONSENT = "shareWithResearchAsOfDate"

# Landing feeds: folder name under landing/, table name, declared schema.
FEEDS = {
    "customer": ("customer_landing", CUSTOMER),
    "accelerometer": ("accelerometer_landing", ACCELEROMETER),
    "step_trainer": ("step_trainer_landing", STEP_TRAINER),
}


# JSON parser options for every landing read: standard JSON objects only (no
# single-quoted strings), while NaN still counts as a number.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, generated from the schema so types never drift."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
