"""Stored zones: landing JSON in, trusted and curated Parquet, CSV and catalog tables out.

One root locates every zone::

    <root>/landing/<feed>/ingest_date=<day>/[retry/]<file>.json   raw feeds (input)
    <root>/landing_typed/<feed>                                    the feeds parsed once, Parquet
    <root>/trusted/{customer,accelerometer,step_trainer}           Parquet
    <root>/curated/{customer,machine_learning}                     Parquet
    <root>/curated/machine_learning_csv                            CSV copy with header
    <root>/curated/summaries/<name>                                training summaries, Parquet

Every write replaces its table completely, so running a job twice, or again
after a run that stopped part-way, leaves exactly the tables of one clean run.
Each stage writes its tables and the next stage reads them back from storage:
the lineage is cut at every zone, so a lost executor recomputes at most one
stage, and no derived table is recomputed for several consumers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake import catalog, schemas
from sensorlake.functions import count_rows
from sensorlake.operators import align, analytics, consent
from sensorlake.sinks.files import read_csv, write_csv, write_parquet
from sensorlake.sources.json_files import read_feed
from sensorlake.session import tune

log = logging.getLogger("sensorlake")

DATABASE = "lakehouse"


@dataclass(frozen=True)
class ZoneLayout:
    root: str
    landing_root: str | None = None

    @property
    def landing(self) -> str:
        """The raw feeds: ``landing_root`` when given, else ``<root>/landing``."""
        return self.landing_root or f"{self.root.rstrip('/')}/landing"

    def typed(self, feed: str) -> str:
        """The feed parsed against its declared schema, stored as Parquet."""
        return f"{self.root.rstrip('/')}/landing_typed/{feed}"

    def trusted(self, entity: str) -> str:
        return f"{self.root.rstrip('/')}/trusted/{entity}"

    def curated(self, entity: str) -> str:
        return f"{self.root.rstrip('/')}/curated/{entity}"

    @property
    def training(self) -> str:
        return self.curated("machine_learning")

    @property
    def training_csv(self) -> str:
        return self.curated("machine_learning_csv")

    def summary(self, name: str) -> str:
        return self.curated(f"summaries/{name}")

    def table_paths(self) -> dict[str, str]:
        """Location of each produced table by name."""
        return {
            "customer_trusted": self.trusted("customer"),
            "accelerometer_trusted": self.trusted("accelerometer"),
            "customer_curated": self.curated("customer"),
            "step_trainer_trusted": self.trusted("step_trainer"),
            "machine_learning_curated": self.training,
        }


def report(message: str, *args) -> None:
    """Print a job's progress line (row counts, previews) and log it."""
    text = message % args if args else message
    print(text, flush=True)
    log.info(text)


def _preview(df: DataFrame, name: str, n: int = 5) -> None:
    for row in df.take(n):
        report("%s preview: %s", name, row.asDict())


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action on the frame (no extra pass)."""
    obs = Observation(name)
    return df.observe(obs, count_rows().alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of every table, 0 for empty ones."""
    frames = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    counts = stacked.groupBy("table_name").agg(count_rows().alias("row_count"))
    names = stacked.sparkSession.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counts, on="table_name", how="left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# P1: landing ----------------------------------------------------------------


def landing_zone_load(spark: SparkSession, landing_root: str, preview: int = 5) -> DataFrame:
    """Scan the three feeds with declared schemas, expose them as session views and count them.

    Returns (table_name, row_count) for customer_landing, accelerometer_landing
    and step_trainer_landing.
    """
    tables = {}
    for feed, (table, _) in schemas.FEEDS.items():
        df = read_feed(spark, landing_root, feed)
        df.createOrReplaceTempView(table)
        if preview:
            _preview(df, table, preview)
        tables[table] = df
    return count_tables(tables)


def landing_to_parquet(spark: SparkSession, layout: ZoneLayout) -> DataFrame:
    """Parse each raw feed once against its declared schema and store it as Parquet.

    JSON parsing is the costliest step of a refresh; every later stage reads
    these typed tables instead (vectorized, with column pruning and pushed
    filters).  Returns (table_name, row_count), counted while writing.
    """
    sizes = []
    for feed, (table, _) in schemas.FEEDS.items():
        rows, obs = _counted(read_feed(spark, layout.landing, feed), table)
        write_parquet(rows, layout.typed(feed))
        sizes.append((table, _rows(obs)))
        spark.read.parquet(layout.typed(feed)).createOrReplaceTempView(table)
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def register_landing_tables(spark: SparkSession, layout: ZoneLayout, database: str = DATABASE) -> DataFrame:
    """Declare the raw feeds as typed external JSON tables and count them by name.

    Each table reads every file under its feed folder, nested folders
    included, against the declared schema.  Returns (table_name, row_count).
    """
    ensure_db = f"{layout.root}/catalog/{database}.db"
    catalog.ensure_database(spark, database, ensure_db)
    tables = {}
    for feed, (table, schema) in schemas.FEEDS.items():
        catalog.register_external(
            spark,
            database,
            table,
            schema,
            f"{layout.landing}/{feed}",
            fmt="json",
            replace=True,
            options={"recursiveFileLookup": "true"} | schemas.JSON_OPTIONS,
            properties={"classification": "json", "zone": "landing"},
        )
        tables[table] = catalog.read_table(spark, database, table)
    return count_tables(tables)


# P2: trusted zone -------------------------------------------------------------


def trusted_zone_build(
    spark: SparkSession, customers: DataFrame, phone: DataFrame, device: DataFrame, layout: ZoneLayout
) -> DataFrame:
    """Build and store customer_trusted, accelerometer_trusted, customer_curated and step_trainer_trusted.

    Each table is written once and the next gate reads the stored copy.
    Progress lines print row counts observed while writing; the returned
    (table_name, row_count) counts the stored tables, which stays exact even
    when lost executors make Spark rerun part of a write.
    """
    tune(spark)
    trusted, obs = _counted(consent.customer_trusted(customers), "customer_trusted")
    write_parquet(trusted, layout.trusted("customer"))
    report("customer_trusted: %d rows", _rows(obs))
    stored_trusted = spark.read.parquet(layout.trusted("customer"))

    phone_trusted, obs = _counted(consent.accelerometer_trusted(phone, stored_trusted), "accelerometer_trusted")
    write_parquet(phone_trusted, layout.trusted("accelerometer"))
    report("accelerometer_trusted: %d rows", _rows(obs))

    curated, obs = _counted(consent.customer_curated(stored_trusted, phone), "customer_curated")
    write_parquet(curated, layout.curated("customer"))
    report("customer_curated: %d rows", _rows(obs))
    stored_curated = spark.read.parquet(layout.curated("customer"))

    device_trusted, obs = _counted(consent.step_trainer_trusted(device, stored_curated), "step_trainer_trusted")
    write_parquet(device_trusted, layout.trusted("step_trainer"))
    report("step_trainer_trusted: %d rows", _rows(obs))
    paths = {k: v for k, v in layout.table_paths().items() if k != "machine_learning_curated"}
    return count_tables({name: spark.read.parquet(path) for name, path in paths.items()})


# P3: curated zone -------------------------------------------------------------


def curated_zone_build(
    spark: SparkSession,
    layout: ZoneLayout,
    preview: int = 5,
    max_pairs_per_task: int | None = align.DEFAULT_MAX_PAIRS_PER_TASK,
    csv: bool = True,
) -> DataFrame:
    """Pair the stored trusted feeds by instant; publish the training table as Parquet and, unless ``csv`` is false, as CSV.

    The pairs are built with hot instants split by pair count (see
    ``align.balanced_training_pairs``), since this is where the full m x n
    table is materialized; ``max_pairs_per_task=None`` uses the plain join.
    Returns the stored training table.
    """
    tune(spark)
    device = spark.read.parquet(layout.trusted("step_trainer"))
    phone = spark.read.parquet(layout.trusted("accelerometer"))
    if max_pairs_per_task:
        pairs = align.balanced_training_pairs(device, phone, max_pairs_per_task)
    else:
        pairs = align.training_pairs(device, phone)
    training, obs = _counted(pairs, "machine_learning_curated")
    write_parquet(training, layout.training)
    report("machine_learning_curated: %d rows", _rows(obs))
    stored = spark.read.parquet(layout.training)
    if csv:
        write_csv(stored, layout.training_csv)
    if preview:
        _preview(stored, "machine_learning_curated", preview)
    return stored


def training_summaries(spark: SparkSession, layout: ZoneLayout) -> dict[str, DataFrame]:
    """readings_per_user, sensor_means_per_user and axis_null_summary over the stored training table."""
    stored = spark.read.parquet(layout.training)
    return {
        "readings_per_user": analytics.readings_per_user(stored),
        "sensor_means_per_user": analytics.sensor_means_per_user(stored),
        "axis_null_summary": analytics.axis_null_summary(stored),
    }


# P5: the whole refresh ------------------------------------------------------------


def stored_table_counts(spark: SparkSession, layout: ZoneLayout) -> DataFrame:
    """(table_name, row_count) of the five produced tables, read from storage."""
    return count_tables({name: spark.read.parquet(path) for name, path in layout.table_paths().items()})


def full_refresh(spark: SparkSession, layout: ZoneLayout, summaries_out: dict | None = None) -> DataFrame:
    """Raw landing JSON to every zone table, the CSV copy and the three stored training summaries.

    Idempotent: every table is replaced completely, so a second run, or a run
    after one that stopped part-way, stores exactly the tables of one clean
    run.  Returns (table_name, row_count) of the stored tables.
    """
    tune(spark)
    for row in landing_to_parquet(spark, layout).collect():
        report("%s: %d rows", row["table_name"], row["row_count"])
    customers = spark.read.parquet(layout.typed("customer"))
    phone = spark.read.parquet(layout.typed("accelerometer"))
    device = spark.read.parquet(layout.typed("step_trainer"))
    trusted_zone_build(spark, customers, phone, device, layout)
    curated_zone_build(spark, layout, preview=0)
    summaries = {}
    for name, df in training_summaries(spark, layout).items():
        write_parquet(df, layout.summary(name))
        summaries[name] = spark.read.parquet(layout.summary(name))
        _preview(summaries[name], name)
    if summaries_out is not None:
        summaries_out.update(summaries)
    return stored_table_counts(spark, layout)


# P4: catalog promotions ------------------------------------------------------------


def _promote(
    spark: SparkSession, scanned: DataFrame, gated_from, name: str, location: str, database: str
) -> DataFrame:
    rows_in = Observation(f"{name}_in")
    rows_out = Observation(f"{name}_out")
    source = scanned.observe(rows_in, count_rows().alias("rows"))
    result = gated_from(source).observe(rows_out, count_rows().alias("rows"))
    catalog.save_table(result, database, name, location)
    report("%s: %d rows in, %d rows out", name, _rows(rows_in), _rows(rows_out))
    return catalog.read_table(spark, database, name)


def customer_landing_to_trusted(spark: SparkSession, layout: ZoneLayout, database: str = DATABASE) -> DataFrame:
    """Promote consenting customer records from landing JSON to the catalog table customer_trusted."""
    tune(spark)
    catalog.ensure_database(spark, database, f"{layout.root}/catalog/{database}.db")
    scanned = read_feed(spark, layout.landing, "customer")
    return _promote(spark, scanned, consent.customer_trusted, "customer_trusted", layout.trusted("customer"), database)


def accelerometer_landing_to_trusted(
    spark: SparkSession, layout: ZoneLayout, database: str = DATABASE
) -> DataFrame:
    """Promote phone readings whose user is a consenting record's email (customers read from the catalog)."""
    tune(spark)
    trusted = catalog.read_table(spark, database, "customer_trusted")
    scanned = read_feed(spark, layout.landing, "accelerometer")
    return _promote(
        spark,
        scanned,
        lambda rows: consent.accelerometer_trusted(rows, trusted),
        "accelerometer_trusted",
        layout.trusted("accelerometer"),
        database,
    )


def customer_trusted_to_curated(spark: SparkSession, layout: ZoneLayout, database: str = DATABASE) -> DataFrame:
    """Register customer_curated: catalog trusted records with at least one landing phone reading."""
    tune(spark)
    trusted = catalog.read_table(spark, database, "customer_trusted")
    phone = read_feed(spark, layout.landing, "accelerometer")
    return _promote(
        spark,
        trusted,
        lambda rows: consent.customer_curated(rows, phone),
        "customer_curated",
        layout.curated("customer"),
        database,
    )


def step_trainer_landing_to_trusted(
    spark: SparkSession, layout: ZoneLayout, database: str = DATABASE
) -> DataFrame:
    """Promote device readings whose serial belongs to a curated record (curated read from the catalog)."""
    tune(spark)
    curated = catalog.read_table(spark, database, "customer_curated")
    scanned = read_feed(spark, layout.landing, "step_trainer")
    return _promote(
        spark,
        scanned,
        lambda rows: consent.step_trainer_trusted(rows, curated),
        "step_trainer_trusted",
        layout.trusted("step_trainer"),
        database,
    )


# Sink round trips over given tables -------------------------------------------------


def parquet_round_trip(df: DataFrame, path: str, times: int = 2) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` in overwrite mode ``times`` times, then read it back."""
    for _ in range(times):
        write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` (training columns) as CSV with a header, replacing earlier copies, and read it back."""
    write_csv(df.select(*schemas.TRAINING_COLUMNS), path)
    return read_csv(df.sparkSession, path, schemas.TRAINING)
