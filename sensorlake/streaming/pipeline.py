"""Continuous promotion of arriving landing data.

Every query keeps its progress in a checkpoint folder and writes to a file
sink, whose commit log makes each micro-batch land exactly once: a query that
is stopped, even mid-batch, and restarted from the same checkpoint neither
loses nor repeats rows.

* The consent gates are stateless: each arriving batch is joined with the
  customer tables read in full as batch DataFrames (a stream-static join), so
  rows count however late they arrive.  The static side of such a join is
  evaluated again for every micro-batch: the customer table is a cheap
  filtered scan and stays live (a consent recorded after the stream started
  applies to later batches), while the curated serials, which are derived
  from the whole phone feed, are computed once when the stream starts and
  checkpointed to the shared checkpoint folder.
* The training stream joins the two gated streams on the instant.  Each side
  keeps the rows it has seen in the join state so that a reading pairs with a
  partner that arrives later, whichever side is first.  The state lives in the
  RocksDB state store (local disk, snapshotted into the checkpoint), keyed and
  partitioned by instant, so each micro-batch only looks up the instants it
  brings.  By default nothing is evicted and the result equals the batch join
  whatever the arrival order: a single reading stamped weeks ahead of its
  neighbours would otherwise move an event-time watermark far enough to drop
  on-time rows.  Passing ``lateness`` adds event-time watermarks on both sides,
  which evicts state older than the latest instant seen minus ``lateness`` and
  ignores rows arriving later than that; use it when the feeds' lateness is
  known to be bounded.
* The per-user counts read the training sink as a stream and keep running
  counts in the aggregation state.  Each micro-batch appends only the users
  whose counts changed to a change log (one folder per batch, replaced if the
  batch is retried), so a batch costs what it changed, not the number of
  users; ``current_counts`` reads the latest count of every user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.operators import align, analytics, consent

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_arrivals(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


#: Each batch adds its changes to the checkpoint, not all files of the state again.  No disk is set aside in advance:
#: RocksDB would take 4 MB for each of the stores, of which a join has four in every partition.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
}


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of new checkpoints in RocksDB, unless the session already names a state store.

    The provider is fixed when a checkpoint is created.  Settings that the session has are kept.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider, None) in (None, "", ROCKSDB_PROVIDER):
        spark.conf.set(provider, ROCKSDB_PROVIDER)
        for key, value in ROCKSDB_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)


def append(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    """Start appending ``df`` to a Parquet table, each batch exactly once."""
    return (
        df.writeStream.queryName(name)
        .format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def curated_serials(curated: DataFrame) -> DataFrame:
    """The curated records' serials (repeats kept, for multiplicity), computed once and checkpointed."""
    return consent.join_keys(curated, "serialNumber", "serialNumber").checkpoint(eager=True)


def customer_trusted_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append arriving customer records that carry research consent to the trusted sink."""
    arrivals = read_arrivals(spark, source_dir, schemas.CUSTOMER, files_per_batch)
    return append(consent.customer_trusted(arrivals), sink_dir, checkpoint_dir, "customer_trusted_stream")


def accelerometer_trusted_stream(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Gate arriving phone readings against the consenting records of ``customers`` (a batch table)."""
    arrivals = read_arrivals(spark, source_dir, schemas.ACCELEROMETER, files_per_batch)
    gated = consent.accelerometer_trusted(arrivals, consent.customer_trusted(customers))
    return append(gated, sink_dir, checkpoint_dir, "accelerometer_trusted_stream")


def step_trainer_trusted_stream(
    spark: SparkSession,
    source_dir: str,
    curated: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Gate arriving device readings against the serials of curated records (a batch table)."""
    arrivals = read_arrivals(spark, source_dir, schemas.STEP_TRAINER, files_per_batch)
    gated = consent.step_trainer_trusted(arrivals, curated_serials(curated))
    return append(gated, sink_dir, checkpoint_dir, "step_trainer_trusted_stream")


def event_time(instant: str) -> Column:
    """Timestamp of an instant in milliseconds; null for instants that no timestamp can hold, which then pair with nothing."""
    return F.when(F.col(instant).between(-9_000_000_000_000_000, 9_000_000_000_000_000), F.timestamp_millis(instant))


def training_stream(
    spark: SparkSession,
    phone_dir: str,
    device_dir: str,
    customers: DataFrame,
    curated: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Pair gated phone and device readings with equal instants as both feeds arrive.

    """
    use_rocksdb(spark)
    phone = read_arrivals(spark, phone_dir, schemas.ACCELEROMETER, files_per_batch)
    device = read_arrivals(spark, device_dir, schemas.STEP_TRAINER, files_per_batch)
    phone_key, device_key = "timeStamp", "sensorReadingTime"
    if lateness:
        phone = phone.withColumn("__event", event_time(phone_key)).withWatermark("__event", lateness)
        device = device.withColumn("__event", event_time(device_key)).withWatermark("__event", lateness)
        phone_key = device_key = "__event"
    phone = consent.accelerometer_trusted(phone, consent.customer_trusted(customers))
    device = consent.step_trainer_trusted(device, curated_serials(curated))
    p = phone.alias("p")
    d = device.alias("d")
    pairs = d.join(p, F.col(f"d.{device_key}") == F.col(f"p.{phone_key}"), "inner").select(
        *[F.col(f"{'p' if c in schemas.ACCELEROMETER_COLUMNS else 'd'}.{c}").alias(c) for c in schemas.TRAINING_COLUMNS]
    )
    return append(align.as_training(pairs), sink_dir, checkpoint_dir, "training_stream")


def readings_per_user_stream(
    spark: SparkSession, training_dir: str, result_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep (user, total_readings) over a growing training table up to date in ``result_dir``.

    ``result_dir`` holds a change log of (user, total_readings) per batch; read
    the current table with ``current_counts``.
    """
    rows = read_arrivals(spark, training_dir, schemas.TRAINING, files_per_batch)
    counts = analytics.readings_per_user(rows)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    return (
        counts.writeStream.queryName("readings_per_user_stream")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .start()
    )


def current_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """(user, total_readings): the latest count of every user in a change log written by ``readings_per_user_stream``."""
    log = spark.read.parquet(result_dir)
    return log.groupBy("user").agg(F.max_by("total_readings", "batch_id").alias("total_readings"))


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
