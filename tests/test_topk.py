"""Top-k and preview jobs: exact rows, the right cut (ties may go either way), sub-bags of their input."""

from __future__ import annotations

from collections import Counter

import pytest

from sensorlake.plans import report_sql as S
from sensorlake.plans import reports as R

from conftest import duck

INSTANT_STATS_SQL = S.CONSENT_CHAIN + """
SELECT d.t, d.m, p.n, d.m * p.n AS pairs, p.users
FROM (SELECT sensorReadingTime AS t, count(*) AS m FROM step_trainer_trusted
      WHERE sensorReadingTime IS NOT NULL GROUP BY 1) d
JOIN (SELECT timeStamp AS t, count(*) AS n, count(DISTINCT "user") AS users FROM accelerometer_trusted
      WHERE timeStamp IS NOT NULL GROUP BY 1) p ON p.t = d.t
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hot_timestamp_report_is_a_correct_top_k(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stats = {r[0]: tuple(r[1:]) for r in duck(data_dir).execute(INSTANT_STATS_SQL).fetchall()}
    got = R.hot_timestamp_report(spark, data_dir, k=25).collect()
    assert len(got) == min(25, len(stats))
    for r in got:
        assert (r.device_rows, r.phone_rows, r.pairs, r.phone_users) == stats[r.timeStamp]
    cut = min(r.pairs for r in got)
    returned = {r.timeStamp for r in got}
    assert all(v[2] <= cut for t, v in stats.items() if t not in returned)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_users_is_a_correct_top_k(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = dict(duck(data_dir).execute(S.READINGS_PER_USER_SQL).fetchall())
    got = R.top_users_by_readings(spark, data_dir).collect()
    assert len(got) == min(20, len(counts))
    assert all(counts[r.user] == r.total_readings for r in got)
    cut = min(r.total_readings for r in got)
    returned = {r.user for r in got}
    assert all(c <= cut for u, c in counts.items() if u not in returned)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_preview_is_a_sub_bag_of_the_training_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training = Counter(duck(data_dir).execute(S.TRAINING_SQL).fetchall())
    got = Counter(tuple(r) for r in R.table_preview(spark, data_dir).collect())
    assert sum(got.values()) == min(10, sum(training.values()))
    # NaN never equals itself, so compare rows with NaN axes through their text form
    text = Counter(repr(r) for r in training.elements())
    assert all(text[repr(row)] >= n for row, n in got.items())
