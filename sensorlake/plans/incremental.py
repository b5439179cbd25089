"""Zone tables brought up to date from newly landed files alone.

A refresh reads each landing file once in its life.  All consent rules only ever
admit further rows when more data lands, so every load adds rows to the stored
tables and changes none:

* customers that land late also admit readings that landed before them,
* a customer's first reading makes their earlier records curated,
* new readings pair with stored ones, on both sides.

Each table is a folder with one part per load (``load=<n>``).  The ledger of
loaded files is written last and makes a load count: readers see the parts of
loads that the ledger holds, and a load that was stopped is made again from its
beginning, over what it left behind.  One load may run at a time.

Under the root of the layout, ``loads/files`` holds the ledger and
``loads/phone_users`` the users with readings so far; all other tables are where
the full refresh has them.  A root belongs to one way of refreshing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions import count_rows
from sensorlake.operators import align, consent
from sensorlake.plans.zones import ZoneLayout
from sensorlake.session import tune
from sensorlake.sinks.files import write_parquet
from sensorlake.sources.json_files import feed_folder, read_feed

LEDGER = T.StructType([T.StructField("path", T.StringType()), T.StructField("ingest_date", T.StringType())])
USERS = T.StructType([T.StructField("user", T.StringType())])

TABLES = {
    "customer_trusted": schemas.CUSTOMER,
    "accelerometer_trusted": schemas.ACCELEROMETER,
    "customer_curated": schemas.CUSTOMER,
    "step_trainer_trusted": schemas.STEP_TRAINER,
    "machine_learning_curated": schemas.TRAINING,
}


class LoadedZones:
    """The stored tables of one root, by load."""

    def __init__(self, spark: SparkSession, layout: ZoneLayout):
        self.spark, self.layout = spark, layout
        root = layout.root.rstrip("/")
        self.stores = {name: (layout.table_paths()[name], schema) for name, schema in TABLES.items()}
        self.stores |= {feed: (layout.typed(feed), schema) for feed, (_, schema) in schemas.FEEDS.items()}
        self.stores |= {"phone_users": (f"{root}/loads/phone_users", USERS), "files": (f"{root}/loads/files", LEDGER)}

    def prepare(self) -> None:
        """Give every table an empty first part, unless it has one."""
        for path, schema in self.stores.values():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/load=0")

    def parts(self, name: str) -> DataFrame:
        """All stored rows of a table with their ``load``, those of unfinished loads included."""
        path, schema = self.stores[name]
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.IntegerType())])).parquet(path)

    def write(self, name: str, load: int, rows: DataFrame) -> None:
        write_parquet(rows, f"{self.stores[name][0]}/load={load}")

    def last_load(self) -> int:
        return self.parts("files").agg(F.max("load")).first()[0] or 0

    def table(self, name: str) -> DataFrame:
        """The rows of a table as of the last finished load."""
        return self.parts(name).where(F.col("load") <= self.last_load()).drop("load")


def unloaded_files(zones: LoadedZones, feed: str, until: str | None = None) -> DataFrame:
    """path and ingest_date of landing files of a feed that no load holds yet, up to an ingest date if one is given."""
    folder = feed_folder(zones.layout.landing, feed)
    listed = zones.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = listed.select("path", F.regexp_extract("path", "/ingest_date=([^/]+)/", 1).alias("ingest_date"))
    if until is not None:
        files = files.where(F.col("ingest_date") <= until)
    return files.join(zones.parts("files"), "path", "left_anti")


def _parse(zones: LoadedZones, feed: str, paths: list[str]) -> DataFrame:
    if not paths:
        return zones.spark.createDataFrame([], schemas.FEEDS[feed][1])
    return read_feed(zones.spark, zones.layout.landing, feed, [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths])


def load_new_files(spark: SparkSession, layout: ZoneLayout, until: str | None = None) -> int | None:
    """Add all landing files that were not loaded yet to the zone tables; the number of the load, None without such files.

    ``until`` leaves files with a later ingest date (YYYY-MM-DD) to later loads.  The names of the new files pass
    through the driver; their rows don't.
    """
    tune(spark)
    zones = LoadedZones(spark, layout)
    zones.prepare()
    found = {feed: unloaded_files(zones, feed, until).collect() for feed in schemas.FEEDS}
    if not any(found.values()):
        return None
    load = zones.last_load() + 1

    def old(name: str) -> DataFrame:
        return zones.parts(name).where(F.col("load") < load).drop("load")

    def new(name: str) -> DataFrame:
        return zones.parts(name).where(F.col("load") == load).drop("load")

    def whole(name: str) -> DataFrame:
        return zones.parts(name).where(F.col("load") <= load).drop("load")

    for feed, files in found.items():
        zones.write(feed, load, _parse(zones, feed, [f["path"] for f in files]))
    zones.write("customer_trusted", load, consent.customer_trusted(new("customer")))

    phone = consent.accelerometer_trusted(new("accelerometer"), whole("customer_trusted"))
    admitted = consent.accelerometer_trusted(old("accelerometer"), new("customer_trusted"))
    zones.write("accelerometer_trusted", load, phone.unionByName(admitted))

    users = consent.distinct_keys(new("accelerometer"), "user", "user")
    zones.write("phone_users", load, users.join(old("phone_users"), "user", "left_anti"))
    curated = consent.customer_curated(new("customer_trusted"), whole("phone_users"))
    awaited = consent.customer_curated(old("customer_trusted"), new("phone_users"))
    zones.write("customer_curated", load, curated.unionByName(awaited))

    device = consent.step_trainer_trusted(new("step_trainer"), whole("customer_curated"))
    admitted = consent.step_trainer_trusted(old("step_trainer"), new("customer_curated"))
    zones.write("step_trainer_trusted", load, device.unionByName(admitted))

    pairs = align.balanced_training_pairs(new("step_trainer_trusted"), whole("accelerometer_trusted"))
    completed = align.balanced_training_pairs(old("step_trainer_trusted"), new("accelerometer_trusted"))
    zones.write("machine_learning_curated", load, pairs.unionByName(completed))

    files = [tuple(f) for rows in found.values() for f in rows]
    zones.write("files", load, spark.createDataFrame(files, LEDGER).coalesce(1))
    return load


def load_history(spark: SparkSession, layout: ZoneLayout) -> DataFrame:
    """(load, last_ingest_date, table_name, row_count): the rows of each zone table after each load."""
    zones = LoadedZones(spark, layout)
    loads = zones.parts("files").groupBy("load").agg(F.max("ingest_date").alias("last_ingest_date"))
    counts = None
    for name in TABLES:
        added = zones.parts(name).groupBy("load").agg(count_rows().alias("added")).withColumn("table_name", F.lit(name))
        counts = added if counts is None else counts.unionByName(added)
    so_far = Window.partitionBy("table_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    every = loads.withColumn("table_name", F.explode(F.array(*map(F.lit, TABLES)))).join(counts, ["load", "table_name"], "left")
    return every.select("load", "last_ingest_date", "table_name", F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("row_count"))
