"""Session settings and the shared work folder.

The caller owns the SparkSession.  ``tune`` only touches runtime SQL settings
that make the joins here safe at scale: adaptive execution re-plans joins from
measured shuffle sizes (a broadcast only when the measured side is small),
coalesces small partitions and splits skewed ones, which matters because one
user or one instant may hold a large share of all readings.  Where every
partition of one side is small, its rows are looked up by hash while the other
side streams past, so a task needn't sort the readings it is given.

Intermediate and output folders for jobs that are not given explicit paths
live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive-execution features the plans rely on; each is a documented Spark SQL
# option.  Other size thresholds (advisory partition size, skew factor and
# threshold) are left to the deployment.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


def tune(spark: SparkSession) -> SparkSession:
    """Switch on the adaptive-execution features the jobs rely on."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When none is set and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a fresh temporary folder is set as the
    checkpoint folder.  On a cluster a missing setting is an error: a
    machine-local folder would not be visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local SparkContext (Spark Connect) only have the setting
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs without explicit paths"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[SparkSession]:
    """Resolve column names case-sensitively while building a DataFrame, then restore the setting.

    Raw JSON may hold keys that differ only in case (``user`` and ``User``);
    inference keeps them as separate columns, which only case-sensitive
    analysis accepts.  DataFrames are analysed when built, so they keep
    working after the setting is restored.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield spark
    finally:
        spark.conf.set(key, before)
