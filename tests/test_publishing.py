"""Publishing jobs: pseudonyms, single-day partitions, catalog declarations, and lateness of landed files."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import math
import re

from sensorlake import catalog

HOUR = 3_600_000


def test_a_second_declaration_changes_nothing(spark, scratch):
    for name in ("one", "two"):
        spark.createDataFrame([(name,)], "value string").write.parquet(f"{scratch}/{name}")
    catalog.ensure_database(spark, "publishing_test", f"{scratch}/db")
    schema = spark.read.parquet(f"{scratch}/one").schema
    catalog.register_external(spark, "publishing_test", "declared", schema, f"{scratch}/one", replace=True)
    catalog.register_external(spark, "publishing_test", "declared", schema, f"{scratch}/two")
    assert [r.value for r in spark.table("publishing_test.declared").collect()] == ["one"]
