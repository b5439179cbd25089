"""Parquet tables by path.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``), or a
zone folder holds one table per directory; both are read by path so that
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or folder) by path."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The three landing tables, selected in their declared column order."""

    customer: DataFrame
    accelerometer: DataFrame
    step_trainer: DataFrame


def read_landing(spark: SparkSession, root: str) -> Landing:
    """Load customer_landing, accelerometer_landing and step_trainer_landing from a data folder."""
    return Landing(
        customer=read_named(spark, root, "customer_landing").select(*schemas.CUSTOMER_COLUMNS),
        accelerometer=read_named(spark, root, "accelerometer_landing").select(*schemas.ACCELEROMETER_COLUMNS),
        step_trainer=read_named(spark, root, "step_trainer_landing").select(*schemas.STEP_TRAINER_COLUMNS),
    )
