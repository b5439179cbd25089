"""Movement windows, clock offsets and daily summaries against SQL, planted signals and exact ranks."""

from __future__ import annotations

import bisect
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from sensorlake.plans import report_sql as S
from sensorlake.plans import reports as R

from conftest import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movement_features_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = R.movement_features(spark, data)
    assert found.where("main_frequency <= 0 or main_frequency > 10").count() == 0
    assert found.where("main_frequency is not null").count() > 0
    assert_matches_sql(found.drop("main_frequency"), data, S.MOVEMENT_FEATURES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_active_users_are_close_to_exact_counts(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {(d, n): u for d, n, u in duck(data).execute(S.ACTIVE_USERS_SQL).fetchall()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {(r.day, r.range_days): r.active_users for r in R.active_users_report(spark, data).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_quantiles_have_the_right_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    values = defaultdict(list)
    sql = S.CONSENT_CHAIN + """SELECT "user", date_trunc('month', date '1970-01-01' + (timeStamp // 86400000)::INT)::DATE, x, y, z FROM accelerometer_trusted_semi WHERE timeStamp IS NOT NULL"""
    for user, month, *axes in duck(data).execute(sql).fetchall():
        for axis, value in zip("xyz", axes):
            if value is not None and value == value:
                values[user, month, axis].append(value)
    found = {(r.user, r.month, r.axis): r for r in R.monthly_movement_profile(spark, data).collect()}
    assert found.keys() == values.keys()
    for key, row in found.items():
        have = sorted(values[key])
        assert row.readings == len(have)
        for q, got in ((0.05, row.p05), (0.5, row.median), (0.95, row.p95)):
            assert got in have
            assert bisect.bisect_left(have, got) <= (q + 0.02) * len(have) and bisect.bisect_right(have, got) >= (q - 0.02) * len(have)
