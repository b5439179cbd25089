"""Streaming gates and the streaming training join equal their batch results, across arrivals and restarts.

Readings and customers here are made up for the test.  Arrivals are Parquet
files appended to a source folder between micro-batches.
"""

from __future__ import annotations

import os

from sensorlake import schemas
from sensorlake.plans.pipeline import ConsentPipeline
from sensorlake.streaming import pipeline as S

import pytest
from conftest import assert_same_bag

CUSTOMERS = [
    ("n", "a", None, None, "S1", 1, 2, 100, None),
    ("n", "a", None, None, "S2", 1, 2, 100, None),
    ("n", "b", None, None, "S3", 1, 2, None, None),
    ("n", "c", None, None, "S4", 1, 2, 0, None),
]
PHONE_BATCHES = [
    [("a", 1000, 1.0, 0.0, 0.0), ("a", 1000, 1.0, 0.0, 0.0), ("b", 1000, 9.0, 9.0, 9.0)],
    [("c", 5000, 0.5, None, 1.0), ("a", 10**12, 0.0, 0.0, 0.0)],
    [("a", 2000, 0.0, 1.0, 0.0), ("c", 0, 0.0, 0.0, 0.0)],  # late readings, one with a faulty clock
]
DEVICE_BATCHES = [
    [(2000, "S1", 10), (5000, "S4", 20)],  # arrives before its phone partners
    [(1000, "S2", 30), (1000, "S3", 40)],
    [(10**12, "S1", 50), (0, "S4", 60)],
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _batch_pipeline(spark):
    return ConsentPipeline(
        spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER),
        spark.createDataFrame([r for b in PHONE_BATCHES for r in b], schemas.ACCELEROMETER),
        spark.createDataFrame([r for b in DEVICE_BATCHES for r in b], schemas.STEP_TRAINER),
    )


def test_accelerometer_gate_stream_with_restart(spark, scratch):
    customers = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER)
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    _land(spark, PHONE_BATCHES[0], schemas.ACCELEROMETER, source)
    q = S.accelerometer_trusted_stream(spark, source, customers, sink, ckpt)
    q.processAllAvailable()
    _land(spark, PHONE_BATCHES[1], schemas.ACCELEROMETER, source)
    q.stop()
    q = S.accelerometer_trusted_stream(spark, source, customers, sink, ckpt)
    _land(spark, PHONE_BATCHES[2], schemas.ACCELEROMETER, source)
    S.drain(q)
    assert_same_bag(spark.read.parquet(sink).collect(), _batch_pipeline(spark).accelerometer_trusted.collect())


def test_customer_and_device_gate_streams(spark, scratch):
    p = _batch_pipeline(spark)
    src, sink, ckpt = (os.path.join(scratch, d) for d in ("c_src", "c_sink", "c_ckpt"))
    _land(spark, CUSTOMERS[:2], schemas.CUSTOMER, src)
    q = S.customer_trusted_stream(spark, src, sink, ckpt)
    q.processAllAvailable()
    _land(spark, CUSTOMERS[2:], schemas.CUSTOMER, src)
    S.drain(q)
    assert_same_bag(spark.read.parquet(sink).collect(), p.customer_trusted.collect())

    src, sink, ckpt = (os.path.join(scratch, d) for d in ("d_src", "d_sink", "d_ckpt"))
    _land(spark, DEVICE_BATCHES[0], schemas.STEP_TRAINER, src)
    q = S.step_trainer_trusted_stream(spark, src, p.customer_curated, sink, ckpt)
    q.processAllAvailable()
    for b in DEVICE_BATCHES[1:]:
        _land(spark, b, schemas.STEP_TRAINER, src)
    S.drain(q)
    assert_same_bag(spark.read.parquet(sink).collect(), p.step_trainer_trusted.collect())


def test_training_stream_restarted_from_its_checkpoint(spark, scratch):
    p = _batch_pipeline(spark)
    phone_src, device_src = os.path.join(scratch, "phone"), os.path.join(scratch, "device")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def start():
        return S.training_stream(spark, phone_src, device_src, p.customer_landing, p.customer_curated, sink, ckpt)

    _land(spark, PHONE_BATCHES[0], schemas.ACCELEROMETER, phone_src)
    _land(spark, DEVICE_BATCHES[0], schemas.STEP_TRAINER, device_src)
    q = start()
    q.processAllAvailable()
    for phone, device in zip(PHONE_BATCHES[1:], DEVICE_BATCHES[1:]):
        q.stop()
        _land(spark, phone, schemas.ACCELEROMETER, phone_src)
        _land(spark, device, schemas.STEP_TRAINER, device_src)
        q = start()
        q.processAllAvailable()
    q.stop()
    assert_same_bag(spark.read.parquet(sink).collect(), p.machine_learning_curated.collect())


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_an_instant_beyond_all_calendars_does_not_stop_the_training_stream(spark, scratch, lateness):
    p = _batch_pipeline(spark)
    phone_src, device_src, sink, ckpt = (os.path.join(scratch, d) for d in ("phone", "device", "sink", "ckpt"))
    _land(spark, [("a", 2000, 0.0, 1.0, 0.0), ("a", 1 << 62, 0.0, 0.0, 0.0)], schemas.ACCELEROMETER, phone_src)
    _land(spark, [(2000, "S1", 10), (1 << 62, "S1", 10)], schemas.STEP_TRAINER, device_src)
    S.drain(S.training_stream(spark, phone_src, device_src, p.customer_landing, p.customer_curated, sink, ckpt, lateness))
    assert {r.timeStamp for r in spark.read.parquet(sink).collect()} == ({2000} if lateness else {2000, 1 << 62})


def test_state_checkpoints_hold_changes_only(spark):
    keys = ["spark.sql.streaming.stateStore.providerClass", *S.ROCKSDB_SETTINGS]
    before = {key: spark.conf.get(key, None) for key in keys}
    try:
        for key in keys:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.compression", "lz4")
        S.use_rocksdb(spark)
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled") == "true"
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.compression") == "lz4"  # the session's own choice
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_state_stores_set_no_disk_aside(spark):
    keys = ["spark.sql.streaming.stateStore.providerClass", *S.ROCKSDB_SETTINGS]
    before = {key: spark.conf.get(key, None) for key in keys}
    try:
        for key in keys:
            spark.conf.unset(key)
        S.use_rocksdb(spark)
        assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate") == "false"
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
