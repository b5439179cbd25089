"""Laws of the consent gates and the alignment, over random small tables with many repeated and null keys."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake import schemas
from sensorlake.plans.pipeline import ConsentPipeline

KEYS = st.sampled_from(["a", "b", "c", "A", None])
SERIALS = st.sampled_from(["S1", "S2", "S3", None])
TIMES = st.sampled_from([1000, 1001, 2000, None])
CONSENT = st.sampled_from([None, 0, 1500, 10**13])

customers = st.lists(
    st.tuples(st.just("n"), KEYS, st.just("p"), st.just("b"), SERIALS, st.just(1), st.just(2), CONSENT, st.none()),
    max_size=8,
)
phone = st.lists(st.tuples(KEYS, TIMES, st.sampled_from([0.5, None]), st.just(1.0), st.just(-1.0)), max_size=10)
device = st.lists(st.tuples(TIMES, SERIALS, st.sampled_from([10, -1, None])), max_size=10)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(customers, phone, device)
def test_gate_laws(spark, c, p, d):
    pipe = ConsentPipeline(
        spark.createDataFrame(c, schemas.CUSTOMER),
        spark.createDataFrame(p, schemas.ACCELEROMETER),
        spark.createDataFrame(d, schemas.STEP_TRAINER),
    )
    # customer_trusted and customer_unconsented partition the input.
    assert _bag(pipe.customer_trusted) + _bag(pipe.customer_unconsented) == Counter(c)

    # accelerometer_trusted repeats each reading once per consenting record of its user.
    trusted_emails = Counter(r[1] for r in c if r[7] is not None and r[1] is not None)
    assert pipe.accelerometer_trusted.count() == sum(trusted_emails[r[0]] for r in p if r[0] is not None)

    # customer_curated is a sub-bag of customer_trusted.
    curated = _bag(pipe.customer_curated)
    assert not curated - _bag(pipe.customer_trusted)

    # the semi variants are sub-bags of their landing tables.
    assert not _bag(pipe.accelerometer_trusted_semi) - Counter(p)
    assert not _bag(pipe.step_trainer_trusted_semi) - Counter(d)

    # the training table has sum over instants of m x n rows.
    dev = Counter(r[0] for r in pipe.step_trainer_trusted.collect() if r[0] is not None)
    ph = Counter(r[1] for r in pipe.accelerometer_trusted.collect() if r[1] is not None)
    assert pipe.machine_learning_curated.count() == sum(dev[t] * ph[t] for t in dev)


@SETTINGS
@given(customers, phone, device)
def test_repartitioning_changes_nothing(spark, c, p, d):
    base = ConsentPipeline(
        spark.createDataFrame(c, schemas.CUSTOMER),
        spark.createDataFrame(p, schemas.ACCELEROMETER),
        spark.createDataFrame(d, schemas.STEP_TRAINER),
    )
    shuffled = ConsentPipeline(
        base.customer_landing.repartition(3),
        base.accelerometer_landing.repartition(5),
        base.step_trainer_landing.repartition(2),
    )
    assert _bag(base.machine_learning_curated) == _bag(shuffled.machine_learning_curated)
    assert _bag(base.training_owner_matched) == _bag(shuffled.training_owner_matched)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), SERIALS, st.sampled_from([1, 2])), max_size=25),
    st.lists(st.tuples(KEYS, st.sampled_from([1, 2, 3, None]), st.sampled_from([0.5, None]), st.just(1.0), st.just(0.0)), max_size=25),
    st.sampled_from([1, 2, 3, 7]),
)
def test_balanced_join_equals_plain_join(spark, d, p, budget):
    from sensorlake.operators import align

    device = spark.createDataFrame(d, schemas.STEP_TRAINER)
    phone = spark.createDataFrame(p, schemas.ACCELEROMETER)
    assert _bag(align.balanced_training_pairs(device, phone, budget)) == _bag(align.training_pairs(device, phone))
