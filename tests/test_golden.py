"""A hand-sized case whose every answer is worked out by hand.

The records are made up for the test: one-letter users, serials S1..S6 and
instants 1000..3000.  They cover an ordinary customer, no consent, consent 0,
consent after the reading, a repeated email, a shared serial, a null key, a
non-consenting customer sharing a device, an exact duplicate reading, a null
measure, case differences, unknown users and a 1 ms near miss.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import quality
from sensorlake.plans.pipeline import ConsentPipeline


def _customer(email, serial, consent):
    return (f"name {email}", email, "555", "2000-01-01", serial, 1, 2, consent, None)


CUSTOMERS = [
    _customer("a", "S1", 100),
    _customer("b", "S2", None),
    _customer("c", "S3", 0),
    _customer("d", "S4", 5000),
    _customer("d", "S5", 5000),
    _customer("e", "S1", 100),
    _customer(None, "S6", 100),
    _customer("f", "S4", None),
]

PHONE = [
    ("a", 1000, 1.0, 0.0, 0.0),
    ("a", 1000, 1.0, 0.0, 0.0),
    ("b", 1000, 9.0, 9.0, 9.0),
    ("d", 2000, None, 1.0, -1.0),
    ("e", 3000, 0.0, 0.0, 1.0),
    ("A", 1000, 9.0, 9.0, 9.0),
    (None, 1000, 9.0, 9.0, 9.0),
    ("z", 1000, 9.0, 9.0, 9.0),
]

DEVICE = [
    (1000, "S1", 10),
    (1000, "S2", 20),
    (1000, "S3", 30),
    (2000, "S4", 40),
    (3000, "S5", 50),
    (2001, "S4", 60),
    (None, "S4", 70),
]


@pytest.fixture(scope="module")
def golden(spark):
    return ConsentPipeline(
        spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER),
        spark.createDataFrame(PHONE, schemas.ACCELEROMETER),
        spark.createDataFrame(DEVICE, schemas.STEP_TRAINER),
    )


def test_training_columns_in_published_order(golden):
    assert golden.machine_learning_curated.columns == schemas.TRAINING_COLUMNS


def test_null_profile_warns_only_for_x(golden):
    rows = quality.null_profile({"t": golden.machine_learning_curated}).collect()
    warned = {r.column_name: (r.null_count, r.total_rows) for r in rows if r.warning}
    assert warned == {"x": (2, 7)}


def test_privacy_audit_passes_and_fails_when_damaged(golden):
    assert quality.privacy_audit(golden.customer_landing, golden.customer_trusted).first().passed
    with_b = golden.customer_trusted.unionByName(golden.customer_landing.where(F.col("email") == "b"))
    assert not quality.privacy_audit(golden.customer_landing, with_b).first().passed
    missing_one = golden.customer_trusted.where(F.col("email").isNull() | (F.col("email") != "a"))
    assert not quality.privacy_audit(golden.customer_landing, missing_one).first().passed


def test_critical_field_check(golden):
    training = {r.column_name: r.status for r in quality.critical_field_check(golden.machine_learning_curated).collect()}
    assert set(training.values()) == {"PASS"}
    landing = {r.column_name: r.status for r in quality.critical_field_check(golden.accelerometer_landing, ["user"]).collect()}
    assert landing == {"user": "WARNING"}


def test_non_empty_check_fails_an_empty_table(golden):
    rows = {r.table_name: r.passed for r in quality.non_empty_check(
        {"full": golden.customer_landing, "empty": golden.customer_landing.where(F.lit(False))}
    ).collect()}
    assert rows == {"full": True, "empty": False}


def test_stricter_variants(golden):
    assert golden.accelerometer_trusted_semi.count() == 4
    assert golden.step_trainer_trusted_semi.count() == 5
    assert golden.training_semi.count() == 4
    assert golden.training_owner_matched.count() == 3
    assert golden.accelerometer_trusted_since_consent.count() == 3


def test_lineage_and_validation_from_rows_and_from_counts_agree(golden):
    from sensorlake.operators import pair_summaries

    rows = tuple(
        quality.lineage_report(
            golden.customer_landing, golden.customer_trusted, golden.customer_curated, golden.machine_learning_curated
        ).first()
    )
    assert rows == (8, 2, 6, 4, 7)
    customers = quality.customer_lineage_counts(golden.customer_landing, golden.customer_trusted, golden.customer_curated)
    training = pair_summaries.pair_count(golden.step_trainer_trusted, golden.accelerometer_trusted)
    counted = quality.lineage_report_from_counts(customers, training.select(F.col("row_count").alias("training_rows")))
    assert tuple(counted.first()) == rows

    validation = quality.data_quality_validation(
        golden.customer_landing, golden.customer_trusted, golden.customer_curated, golden.machine_learning_curated
    ).first()
    assert tuple(validation) == (8, 6, 2, 6, 0, True, 4, 7, 0, 0, 0, 0)
    from_counts = quality.data_quality_validation_from_counts(
        customers, pair_summaries.training_null_counts(golden.step_trainer_trusted, golden.accelerometer_trusted)
    ).first()
    assert tuple(from_counts) == tuple(validation)
