"""Trusted feeds stored by instant, so that they pair without being shuffled again.

Both feeds are catalog tables in equally many buckets of their instants.  Whoever joins them on
time, now or later, reads matching buckets side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import catalog
from sensorlake.operators import align
from sensorlake.plans import zones
from sensorlake.plans.reports import pipeline
from sensorlake.session import work_folder

FEEDS = {"accelerometer_by_instant": "timeStamp", "step_trainer_by_instant": "sensorReadingTime"}


def store_by_instant(phone: DataFrame, device: DataFrame, root: str, buckets: int, database: str = zones.DATABASE) -> None:
    """Store both feeds in buckets, replacing earlier tables; plan for a bucket of each to fit a task."""
    catalog.ensure_database(phone.sparkSession, database, f"{root}/catalog/{database}.db")
    for (name, instant), rows in zip(FEEDS.items(), (phone, device)):
        placed = rows.repartition(buckets, instant)  # as buckets are filled, so each is one file
        placed.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}").bucketBy(buckets, instant).sortBy(instant).saveAsTable(f"{database}.{name}")


def training_from_buckets(spark: SparkSession, data_dir: str, buckets: int | None = None, root: str | None = None) -> DataFrame:
    """The training table from bucketed feeds; by default with as many buckets as shuffle partitions."""
    p = pipeline(spark, data_dir)
    store_by_instant(p.accelerometer_trusted, p.step_trainer_trusted, root or work_folder(spark, "by-instant"), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    phone, device = (catalog.read_table(spark, zones.DATABASE, name) for name in FEEDS)
    return align.training_pairs(device, phone)
