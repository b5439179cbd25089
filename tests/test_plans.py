"""Physical plans: filters reach the scans, scans read only needed columns, no Python and no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import pair_summaries
from sensorlake.plans import reports as R


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    R.customer_trusted,
    R.accelerometer_trusted,
    R.customer_curated,
    R.step_trainer_trusted,
    R.machine_learning_curated,
    R.training_owner_matched,
    R.accelerometer_trusted_since_consent,
    R.readings_per_user,
    R.sensor_means_per_user,
    R.hot_timestamp_report,
    R.null_profile,
    R.data_quality_validation,
    R.privacy_audit,
    R.lineage_report,
    R.orphan_readings,
    R.cross_user_pairs,
    R.consent_variant_counts,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairing_of_all_rows(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, f"{node} in plan of {job.__name__}"


def _scan_blocks(plan: str):
    return re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?ReadSchema: ([^\n]*)", plan)


def test_consent_filter_is_pushed_into_the_customer_scan(spark, sf001):
    plan = plan_of(R.customer_trusted(spark, sf001))
    assert "PushedFilters: [IsNotNull(shareWithResearchAsOfDate)]" in plan


def test_readings_per_user_reads_only_the_join_columns(spark, sf001):
    plan = plan_of(R.readings_per_user(spark, sf001))
    schemas_read = _scan_blocks(plan)
    assert schemas_read, plan
    for read in schemas_read:
        cols = set(re.findall(r"(\w+):", read))
        # only keys and the consent instant; no names, phones, axes or distances
        assert cols <= {"user", "timeStamp", "email", "shareWithResearchAsOfDate", "serialNumber", "sensorReadingTime"}, read


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(R.readings_per_user(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_hot_instants_are_looked_up_without_moving_the_feeds(spark, sf001):
    from sensorlake.operators import align

    p = R.pipeline(spark, sf001)
    plan = plan_of(align.balanced_training_pairs(p.step_trainer_trusted, p.accelerometer_trusted))
    lookups = re.findall(r"(\w+Join) LeftAnti", plan)
    assert lookups and set(lookups) == {"BroadcastHashJoin"}, lookups  # by their measured size, without a hint


@pytest.mark.parametrize("job", [R.table_row_counts, R.non_empty_check, R.consent_variant_counts, R.table_preview], ids=lambda f: f.__name__)
def test_building_a_report_runs_nothing(spark, sf001, job):
    group = f"building {job.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        R.read_landing(spark, sf001)
        schemas = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))  # the tables' footers are read in jobs
        job(spark, sf001)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 2 * schemas
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_bucketed_feeds_pair_without_an_exchange(spark, sf001):
    from sensorlake.plans.buckets import training_from_buckets

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(training_from_buckets(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        R.accelerometer_trusted,
        R.accelerometer_trusted_semi,
        R.step_trainer_trusted,
        R.training_owner_matched,
        R.exercise_sessions,
        R.near_miss_pairs,
        R.movement_features,
        R.balance_progress_report,
        R.critical_field_check,
        R.promotion_counts,
        R.consent_variant_counts,
    ],
    ids=lambda f: f.__name__,
)
def test_no_feed_is_joined_by_user_or_serial_alone(spark, sf001, job):
    keys = re.findall(r"Left keys \[\d+\]: \[([^\]]*)\]", plan_of(job(spark, sf001)))
    assert keys and not [k for k in keys if re.fullmatch(r"(user|serialNumber)#\d+", k)], keys


def test_readings_of_one_user_are_dealt_to_several_tasks(spark):
    from sensorlake.operators import consent

    readings = spark.range(1000).selectExpr("'a' AS user", "id AS timeStamp")
    records = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "email string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for gate, times in ((consent.accelerometer_trusted, 2), (consent.accelerometer_trusted_semi, 1)):
            tasks = gate(readings, records).groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in tasks) == 1000 * times and len(tasks) > 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def final_plan(df) -> str:
    """The plan as adaptive execution left it after a run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [R.accelerometer_trusted, R.accelerometer_trusted_semi], ids=lambda j: j.__name__)
def test_gates_sort_no_readings(spark, sf001, job):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = final_plan(job(spark, sf001))
    finally:
        spark.conf.set(key, before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_null_counts_of_pairs_join_nothing(spark, sf001):
    phone, device = (spark.read.parquet(f"{sf001}/{name}_landing.parquet") for name in ("accelerometer", "step_trainer"))
    assert "Join" not in plan_of(pair_summaries.training_null_counts(device, phone))
