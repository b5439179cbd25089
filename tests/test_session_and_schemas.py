"""Session helpers and schema-derived DDL."""

from __future__ import annotations

from sensorlake import schemas
from sensorlake.session import ADAPTIVE_SETTINGS, case_sensitive, checkpoint_root, tune, work_folder


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/sensorlake/job-") and b.startswith(f"{root}/sensorlake/job-")


def test_case_sensitive_restores_the_setting(spark):
    before = spark.conf.get("spark.sql.caseSensitive")
    with case_sensitive(spark):
        assert spark.conf.get("spark.sql.caseSensitive") == "true"
    assert spark.conf.get("spark.sql.caseSensitive") == before


def test_tune_switches_on_adaptive_features(spark):
    tune(spark)
    for key, value in ADAPTIVE_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_ddl_follows_the_declared_types():
    assert schemas.ddl(schemas.STEP_TRAINER) == (
        "`sensorReadingTime` BIGINT, `serialNumber` STRING, `distanceFromObject` BIGINT"
    )
    assert schemas.TRAINING_COLUMNS == [
        "user", "timeStamp", "sensorReadingTime", "serialNumber", "distanceFromObject", "x", "y", "z",
    ]
    assert set(schemas.FEEDS) == {"customer", "accelerometer", "step_trainer"}
