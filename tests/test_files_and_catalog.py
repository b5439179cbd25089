"""Raw JSON-lines files, line classification, CSV / Parquet round trips, catalog tables and the stored zones.

All records and lines here are made up for the test, including the malformed,
truncated and oddly typed ones.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from sensorlake import catalog, schemas
from sensorlake.plans import zones
from sensorlake.sinks.files import read_csv, write_csv
from sensorlake.sources import json_lines
from sensorlake.sources.json_files import read_feed

from conftest import assert_same_bag

CUSTOMER_LINES = [
    '{"customerName":"Ann","email":"a@x.org","serialNumber":"S1","registrationDate":1,"shareWithResearchAsOfDate":100}',
    '  {"customerName": "Bob ", "email": "b@x.org", "serialNumber": "S2", "shareWithResearchAsOfDate": "false"} \t',
    "",
    '{"customerName":"Cy","email":"c@x.org","phone":5551234,"shareWithResearchAsOfDate":0,"appVersion":"1.2"}',
    '{"customerName":"D\\u00e9","Email":"d@x.org","shareWithResearchAsOfDate":5.0}',
    '{"customerName":"Eve","email":"e@x.org","shareWithResearchAsOfDate":7} {"email":"f@x.org"}',
    '{"customerName":"Trunc","email":"t@x',
    "   ",
]
PHONE_LINES = [
    '{"user":"a@x.org","timeStamp":1000,"x":0.5,"y":NaN,"z":-1}',
    '{"user":"a@x.org","timeStamp":1000,"x":0.5,"y":NaN,"z":-1}',
    '{"user":"c@x.org","timeStamp":2000,"x":1,"y":"1.5"}',
]
PHONE_RETRY_LINES = ['{"user":"a@x.org","timeStamp":3000,"x":0.0,"y":0.0,"z":0.0}']
DEVICE_LINES = [
    '{"sensorReadingTime":1000,"serialNumber":"S1","distanceFromObject":12}',
    '{"sensorReadingTime":3000,"serialNumber":"S1","distanceFromObject":-1}',
    '{"sensorReadingTime":2000,"serialNumber":"S9"}',
]


def write_landing(root: str) -> str:
    landing = os.path.join(root, "landing")
    files = {
        "customer/ingest_date=2025-01-01/part-0.json": CUSTOMER_LINES,
        "accelerometer/ingest_date=2025-01-01/part-0.json": PHONE_LINES,
        "accelerometer/ingest_date=2025-01-02/retry/part-1.json": PHONE_RETRY_LINES,
        "step_trainer/ingest_date=2025-01-01/part-0.json": DEVICE_LINES,
    }
    for rel, lines in files.items():
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
    return landing


def test_declared_scan_of_customer_lines(spark, scratch):
    landing = write_landing(scratch)
    got = read_feed(spark, landing, "customer")
    assert got.columns == schemas.CUSTOMER_COLUMNS
    expected = [
        ("Ann", "a@x.org", None, None, "S1", 1, None, 100, None),
        ("Bob ", "b@x.org", None, None, "S2", None, None, None, None),
        ("Cy", "c@x.org", "5551234", None, None, None, None, 0, None),
        ("Dé", None, None, None, None, None, None, None, None),
        ("Eve", "e@x.org", None, None, None, None, None, 7, None),
        (None,) * 9,
    ]
    assert_same_bag(got.collect(), expected)


def test_declared_scan_reads_nested_folders_and_nan(spark, scratch):
    landing = write_landing(scratch)
    rows = read_feed(spark, landing, "accelerometer").collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.y is not None and math.isnan(r.y)) == 2
    assert [r for r in rows if r.user == "c@x.org"][0].y is None


def _lines_df(spark):
    rows = []
    for feed, lines in (("customer", CUSTOMER_LINES), ("accelerometer", PHONE_LINES)):
        for i, line in enumerate(lines, start=1):
            rows.append((f"landing/{feed}/ingest_date=2025-01-01/part-0.json", i, line))
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_line_classification(spark):
    got = {(r.feed, r.line_no): r.status for r in json_lines.classify_lines(_lines_df(spark)).collect()}
    assert got[("customer", 1)] == "accepted"
    assert got[("customer", 2)] == "accepted"
    assert got[("customer", 3)] == "blank"
    assert got[("customer", 6)] == "extra_content"
    assert got[("customer", 7)] == "malformed"
    assert got[("customer", 8)] == "blank"
    assert got[("accelerometer", 1)] == "accepted"


def test_schema_drift(spark):
    got = {(r.feed, r.json_key): (r.lines, r.declared, r.type_mismatch_lines) for r in json_lines.schema_drift_report(_lines_df(spark)).collect()}
    assert got[("customer", "shareWithResearchAsOfDate")] == (5, True, 2)
    assert got[("customer", "phone")] == (1, True, 1)
    assert got[("customer", "appVersion")] == (1, False, 0)
    assert got[("customer", "Email")] == (1, False, 0)
    assert got[("accelerometer", "y")] == (3, True, 1)


def test_csv_round_trip_keeps_nulls_spaces_and_nan(spark, scratch):
    rows = [
        (" a ", 1, 2, "", 5, float("nan"), 0.1 + 0.2, None),
        (None, None, None, "S 1", None, 1e-300, -0.0, 3.0),
    ]
    df = spark.createDataFrame(rows, schemas.TRAINING)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schemas.TRAINING)
    assert_same_bag(back.collect(), rows)


def test_parquet_round_trip_replaces(spark, scratch):
    df = spark.createDataFrame([("x" * 1000, "é ")] * 3, "a string, b string")
    path = os.path.join(scratch, "pq")
    back = zones.parquet_round_trip(df, path, times=2)
    assert_same_bag(back.collect(), df.collect())


def test_catalog_sink_overwrites_and_append_widens(spark, scratch):
    catalog.ensure_database(spark, "lakehouse_test", os.path.join(scratch, "db"))
    df = spark.createDataFrame([("a", 1), ("a", 1)], "user string, timeStamp long")
    for _ in range(2):
        catalog.save_table(df, "lakehouse_test", "t", os.path.join(scratch, "t"))
    assert catalog.read_table(spark, "lakehouse_test", "t").count() == 2
    wider = spark.createDataFrame([("b", 2, 0.5)], "user string, timeStamp long, x double")
    catalog.append_widening(wider, "lakehouse_test", "t")
    back = catalog.read_table(spark, "lakehouse_test", "t")
    assert back.columns == ["user", "timeStamp", "x"]
    assert_same_bag(back.collect(), [("a", 1, None), ("a", 1, None), ("b", 2, 0.5)])


def test_register_external_and_sql(spark, scratch):
    path = os.path.join(scratch, "cust")
    spark.createDataFrame([("n", "a", None, None, "S1", 1, 2, 3, None)], schemas.CUSTOMER).write.parquet(path)
    catalog.ensure_database(spark, "lakehouse_test", os.path.join(scratch, "db"))
    catalog.register_external(spark, "lakehouse_test", "cust", schemas.CUSTOMER, path, replace=True)
    assert catalog.read_table(spark, "lakehouse_test", "cust").count() == 1
    assert catalog.read_table(spark, "lakehouse_test", "cust").schema == schemas.CUSTOMER
    got = catalog.answer_sql(spark, {"v": catalog.read_table(spark, "lakehouse_test", "cust")}, "SELECT count(*) AS n FROM v")
    assert got.first().n == 1


def test_declared_scan_of_an_empty_feed_folder_has_no_rows(spark, scratch):
    folder = os.path.join(scratch, "landing", "customer", "ingest_date=2025-01-01")
    os.makedirs(folder)
    got = read_feed(spark, os.path.join(scratch, "landing"), "customer")
    assert got.columns == schemas.CUSTOMER_COLUMNS
    assert got.count() == 0


def test_single_quoted_lines_are_not_json(spark, scratch):
    # Made-up pseudo-JSON with single quotes, next to a proper object.
    lines = ["{'email': 'q@x.org', 'shareWithResearchAsOfDate': 1}", '{"email": "r@x.org", "shareWithResearchAsOfDate": 2}']
    path = os.path.join(scratch, "landing", "customer", "ingest_date=2025-01-01", "part-0.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    rows = read_feed(spark, os.path.join(scratch, "landing"), "customer").collect()
    assert sorted((r.email, r.shareWithResearchAsOfDate) for r in rows if r.email) == [("r@x.org", 2)]
    assert sum(1 for r in rows if all(v is None for v in r)) == 1
    df = spark.createDataFrame([(f"landing/customer/d/{i}.json", i, line) for i, line in enumerate(lines)], "path string, line_no int, line string")
    assert [r.status for r in json_lines.classify_lines(df).orderBy("line_no").collect()] == ["malformed", "accepted"]


def test_csv_round_trip_keeps_any_text(spark, scratch):
    texts = ["two\nlines", "a\r\nb", "\\N", "\\\\N", "\\n", "\\\\\nend\\", '"quoted", \\"so\\"', "", " ", "'", ",", None, '"', '\\"']
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long")
    path = os.path.join(scratch, "texts")
    write_csv(df, path)
    assert [r.text for r in read_csv(spark, path, df.schema).orderBy("n").collect()] == texts


def test_lines_with_more_than_one_object_are_told_apart(spark):
    from sensorlake.sources.json_lines import line_status

    # Made-up lines, some with an ending that closes a bracket of its own.
    want = {'{"a":1}': "accepted", ' {"a":{"b":[1]}} ': "accepted", '{"a":1}]}': "extra_content", '{"a":1} ] garbage }': "extra_content", '{"a":1},': "extra_content"}
    want |= {'{"a":1}{"b":2}': "extra_content", '{"a":1},{"end":"1"}': "extra_content", '{"a":1': "malformed", " ": "blank", "{}": "accepted"}
    rows = spark.createDataFrame([(k,) for k in want], "line string")
    assert {r.line: r.status for r in rows.select("line", line_status(F.col("line")).alias("status")).collect()} == want


def test_sensor_feeds_take_values_of_the_declared_type_only(spark, scratch):
    """The lines are made up for the test."""
    lines = {
        "accelerometer": [
            '{"user": {"a": 1}, "timeStamp": 1, "x": "NaN", "y": NaN, "z": "Infinity"}',
            '{"user": "{\\"a\\": 1}", "timeStamp": "2", "x": "1.5", "y": -0.0, "z": 1e3}',
            '{"user": ["u"], "z": 2} {"user": "second"}',
            '{"user": 12.50, "x": true, "y": {"NaN": 1}}',
            "[1]",
            " ",
        ],
        "step_trainer": ['{"serialNumber": [], "sensorReadingTime": 5}', '{"serialNumber": "[x]"}'],
        "customer": ['{"email": {"a":1}}'],
    }
    for feed, rows in lines.items():
        os.makedirs(f"{scratch}/{feed}/ingest_date=2025-01-01")
        with open(f"{scratch}/{feed}/ingest_date=2025-01-01/part.json", "w", encoding="utf-8") as f:
            f.write("\n".join(rows))
    phone = [tuple(map(str, r)) for r in read_feed(spark, scratch, "accelerometer").collect()]
    assert phone == [
        ("None", "1", "None", "nan", "None"),
        ('{"a": 1}', "None", "None", "-0.0", "1000.0"),
        ("None", "None", "None", "None", "2.0"),
        ("12.50", "None", "None", "None", "None"),
        ("None",) * 5,
    ]
    assert [r.serialNumber for r in read_feed(spark, scratch, "step_trainer").collect()] == [None, "[x]"]
    assert [r.email for r in read_feed(spark, scratch, "customer").collect()] == ['{"a":1}']
