"""Loading landing files bit by bit gives the tables of one full refresh of the same files."""

from __future__ import annotations

import json
import os
import random

from sensorlake.plans import incremental, zones

from conftest import as_bag


def _land(root, feed, day, name, rows):
    folder = f"{root}/landing/{feed}/ingest_date={day}"
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r) for r in rows))


def _customer(email, serial, consent=True):
    return {"email": email, "serialNumber": serial, "customerName": email} | ({"shareWithResearchAsOfDate": 5} if consent else {})


def _month(root, month, rng):
    """Made-up readings of five people, two of whom register in the second month only."""
    people = [(f"p{i}@x", f"s{i}") for i in range(5)]
    if month < 3:
        registered = people[:3] if month == 1 else people[2:]
        _land(root, "customer", f"2025-0{month}-03", "a [1].json", [_customer(e, s, e != "p1@x") for e, s in registered])
    phone = [{"user": rng.choice(people)[0], "timeStamp": rng.randint(1, 30), "x": 0.5, "y": rng.random(), "z": -0.0} for _ in range(40)]
    device = [{"serialNumber": rng.choice(people)[1], "sensorReadingTime": rng.randint(1, 30), "distanceFromObject": 7} for _ in range(40)]
    if month == 1:
        phone = [r for r in phone if r["user"] != "p2@x"]  # this person's records are curated later
    _land(root, "accelerometer", f"2025-0{month}-04", "retry/b.json", phone + phone[:2])
    if month != 2:
        _land(root, "step_trainer", f"2025-0{month}-05", "c.json", device)


def _stored(spark, layout, name):
    return as_bag(incremental.LoadedZones(spark, layout).table(name).collect())


def test_each_load_equals_a_full_refresh(spark, scratch):
    rng = random.Random(8)
    step = zones.ZoneLayout(f"{scratch}/by_load", f"{scratch}/landing")
    counts = {}
    for month in (1, 2, 3):
        _month(scratch, month, rng)
        if month == 3:  # what a load that was stopped half-way leaves behind doesn't count
            stray = incremental.LoadedZones(spark, step)
            stray.write("customer_trusted", 3, stray.parts("customer_trusted").drop("load"))
            stray.write("machine_learning_curated", 3, stray.parts("machine_learning_curated").drop("load"))
            assert _stored(spark, step, "customer_trusted") == whole["customer_trusted"]
        assert incremental.load_new_files(spark, step) == month
        full = zones.ZoneLayout(f"{scratch}/full{month}", f"{scratch}/landing")
        zones.full_refresh(spark, full)
        whole = {name: as_bag(spark.read.parquet(path).collect()) for name, path in full.table_paths().items()}
        for name, rows in whole.items():
            assert _stored(spark, step, name) == rows, (month, name)
            counts[month, name] = len(rows)
    assert all(counts[3, name] for name in whole)
    assert incremental.load_new_files(spark, step) is None
    history = incremental.load_history(spark, step).collect()
    assert {(r.load, r.table_name): r.row_count for r in history} == counts


def test_later_dates_wait(spark, scratch):
    rng = random.Random(9)
    for month in (1, 2):
        _month(scratch, month, rng)
    layout = zones.ZoneLayout(f"{scratch}/zones", f"{scratch}/landing")
    assert incremental.load_new_files(spark, layout, until="2025-01-31") == 1
    assert incremental.load_new_files(spark, layout, until="2025-01-31") is None
    assert incremental.load_new_files(spark, layout) == 2
    assert [r[0] for r in incremental.load_history(spark, layout).select("last_ingest_date").distinct().orderBy("last_ingest_date").collect()] == ["2025-01-05", "2025-02-04"]
