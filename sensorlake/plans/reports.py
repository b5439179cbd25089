"""Report jobs over the landing tables of a data folder.

Each function takes a session and a folder holding ``customer_landing``,
``accelerometer_landing`` and ``step_trainer_landing`` as Parquet, and returns
a lazy DataFrame: the caller decides whether to show, collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import align, analytics, audits, clocks, consent, customers, history, movement, pair_summaries, quality, sessions, sketches, step_model, summaries
from sensorlake.plans.pipeline import ConsentPipeline
from sensorlake.session import tune, work_folder
from sensorlake.sinks.files import write_parquet
from sensorlake.sources.tables import read_landing


def pipeline(spark: SparkSession, data_dir: str) -> ConsentPipeline:
    """The consent pipeline over the landing tables stored in ``data_dir``."""
    tune(spark)
    return ConsentPipeline.from_landing(read_landing(spark, data_dir))


# Zone tables as queries ---------------------------------------------------


def customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that carry a research-consent instant."""
    return pipeline(spark, data_dir).customer_trusted


def customer_unconsented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records without research consent, for privacy audits."""
    return pipeline(spark, data_dir).customer_unconsented


def accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone readings once per consenting record whose email equals the user."""
    return pipeline(spark, data_dir).accelerometer_trusted


def customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consenting records with at least one landing phone reading."""
    return pipeline(spark, data_dir).customer_curated


def step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device readings once per curated record with the same serial."""
    return pipeline(spark, data_dir).step_trainer_trusted


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: device and phone readings paired by equal instant."""
    return pipeline(spark, data_dir).machine_learning_curated


def accelerometer_trusted_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone readings of consenting users, not multiplied by repeated records."""
    return pipeline(spark, data_dir).accelerometer_trusted_semi


def step_trainer_trusted_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device readings of curated serials, not multiplied by repeated records."""
    return pipeline(spark, data_dir).step_trainer_trusted_semi


def accelerometer_trusted_since_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone readings taken at or after the user's research consent, each once."""
    return pipeline(spark, data_dir).accelerometer_trusted_since_consent


def training_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs over the non-multiplying trusted feeds."""
    return pipeline(spark, data_dir).training_semi


def training_owner_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs only between a device and its curated owner's phone."""
    return pipeline(spark, data_dir).training_owner_matched


# Summaries of the training table -------------------------------------------
#
# These are computed from per-instant counts of the two trusted feeds (see
# ``pair_summaries``): the same numbers as aggregating the training rows,
# without building the m x n pairs of each instant.


def readings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per user."""
    p = pipeline(spark, data_dir)
    return pair_summaries.readings_per_user(p.step_trainer_trusted, p.accelerometer_landing, p.customer_trusted)


def sensor_means_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean acceleration axes and device distance per user over the training table."""
    p = pipeline(spark, data_dir)
    return pair_summaries.sensor_means_per_user(p.step_trainer_trusted, p.accelerometer_landing, p.customer_trusted)


def axis_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training row count and nulls per acceleration axis."""
    p = pipeline(spark, data_dir)
    return pair_summaries.axis_null_summary(p.step_trainer_trusted, p.accelerometer_landing, p.customer_trusted)


def top_users_by_readings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k users with most training rows."""
    return analytics.top_users_by_readings(readings_per_user(spark, data_dir), k)


def table_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of training rows for inspection."""
    p = pipeline(spark, data_dir)
    return analytics.table_preview(align.training_pairs(p.step_trainer_trusted, p.accelerometer_trusted), n)


def training_rows_per_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and distinct paired phone users per device serial."""
    p = pipeline(spark, data_dir)
    return pair_summaries.training_rows_per_serial(p.step_trainer_trusted, p.accelerometer_landing, p.customer_trusted)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with landing phone readings."""
    return analytics.distinct_users(pipeline(spark, data_dir).accelerometer_landing)


# Quality reports -------------------------------------------------------------


def _zone_counts(p: ConsentPipeline) -> DataFrame:
    """(table_name, row_count) of the eight tables; the training table counted from per-instant counts."""
    training = pair_summaries.pair_count(p.step_trainer_trusted, p.accelerometer_trusted)
    return quality.table_row_counts(p.feeds()).unionByName(
        training.select(F.lit("machine_learning_curated").alias("table_name"), "row_count")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the eight landing, trusted and curated tables."""
    return _zone_counts(pipeline(spark, data_dir))


def non_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail every zone table that holds no rows."""
    counts = _zone_counts(pipeline(spark, data_dir))
    return counts.select(
        "table_name", F.col("row_count").alias("total_rows"), (F.col("row_count") > 0).alias("passed")
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the phone-reading landing table, in one pass."""
    return quality.column_null_counts(pipeline(spark, data_dir).accelerometer_landing)


def consent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records in total, with and without research consent."""
    return quality.consent_breakdown(pipeline(spark, data_dir).customer_landing)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and percentages of every landing column, warning above ten percent."""
    p = pipeline(spark, data_dir)
    return quality.null_profile(
        {
            "customer_landing": p.customer_landing,
            "accelerometer_landing": p.accelerometer_landing,
            "step_trainer_landing": p.step_trainer_landing,
        }
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness and null profile of the trusted customer table and the training table."""
    p = pipeline(spark, data_dir)
    return quality.data_quality_report_from_counts(
        {
            "customer_trusted": quality.null_counts(p.customer_trusted, "customer_trusted"),
            "machine_learning_curated": pair_summaries.training_null_counts(p.step_trainer_trusted, p.accelerometer_trusted),
        }
    )


def privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the trusted customer table holds exactly the consenting landing records."""
    p = pipeline(spark, data_dir)
    return quality.privacy_audit(p.customer_landing, p.customer_trusted)


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts from landing to curated, records removed, and training rows."""
    p = pipeline(spark, data_dir)
    training = pair_summaries.pair_count(p.step_trainer_trusted, p.accelerometer_trusted)
    return quality.lineage_report_from_counts(
        quality.customer_lineage_counts(p.customer_landing, p.customer_trusted, p.customer_curated),
        training.select(F.col("row_count").alias("training_rows")),
    )


def critical_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the training table's identity and time fields."""
    p = pipeline(spark, data_dir)
    return quality.critical_field_check_from_counts(
        pair_summaries.training_null_counts(p.step_trainer_trusted, p.accelerometer_trusted)
    )


def promotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each landing-to-trusted promotion."""
    p = pipeline(spark, data_dir)
    return quality.promotion_counts(
        {
            "customer": (p.customer_landing, p.customer_trusted),
            "accelerometer": (p.accelerometer_landing, p.accelerometer_trusted),
            "step_trainer": (p.step_trainer_landing, p.step_trainer_trusted),
        }
    )


def data_quality_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consent-filter verdict, lineage counts and critical-field nulls in one row."""
    p = pipeline(spark, data_dir)
    return quality.data_quality_validation_from_counts(
        quality.customer_lineage_counts(p.customer_landing, p.customer_trusted, p.customer_curated),
        pair_summaries.training_null_counts(p.step_trainer_trusted, p.accelerometer_trusted),
    )


# Audits ----------------------------------------------------------------------


def hot_timestamp_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The instants that produce the most training pairs."""
    p = pipeline(spark, data_dir)
    return audits.hot_timestamp_report(p.step_trainer_trusted, p.accelerometer_landing, k, p.customer_trusted)


def consent_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the default consent joins and their stricter variants.

    The three pairings are counted from per-instant counts of their feeds, so
    no pair is built.
    """
    p = pipeline(spark, data_dir)
    pairings = {
        "curated_zone_build": pair_summaries.pair_count(p.step_trainer_trusted, p.accelerometer_trusted),
        "training_semi": pair_summaries.pair_count(p.step_trainer_trusted_semi, p.accelerometer_trusted_semi),
        "training_owner_matched": pair_summaries.owner_matched_count(
            p.step_trainer_trusted_semi, p.accelerometer_landing, consent.owner_pairs(p.customer_curated)
        ),
    }
    counts = quality.table_row_counts(p.feed_variants())
    for name, df in pairings.items():
        counts = counts.unionByName(df.select(F.lit(name).alias("table_name"), "row_count"))
    return counts.select(F.col("table_name").alias("variant"), "row_count")


def cross_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that pair a device with someone other than its curated owner."""
    p = pipeline(spark, data_dir)
    return pair_summaries.cross_user_pairs(p.step_trainer_trusted, p.accelerometer_landing, p.customer_curated, p.customer_trusted)


def pre_consent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consenting user, readings taken before the earliest consent instant."""
    p = pipeline(spark, data_dir)
    return audits.pre_consent_readings(p.accelerometer_landing, p.customer_trusted)


def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by several consenting records, the cause of multiplied readings."""
    p = pipeline(spark, data_dir)
    return audits.customer_email_duplicates(p.customer_trusted, p.accelerometer_landing)


def shared_serial_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated serials also registered to a record without consent."""
    p = pipeline(spark, data_dir)
    return audits.shared_serial_audit(p.customer_landing, p.customer_curated, p.step_trainer_trusted)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose key matches no customer record, per sensor feed."""
    p = pipeline(spark, data_dir)
    return audits.orphan_readings(p.customer_landing, p.accelerometer_landing, p.step_trainer_landing)


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per email and registration, how research consent changed and how many phone readings it admits."""
    p = pipeline(spark, data_dir)
    return history.consent_history(p.customer_landing, p.accelerometer_landing)


# Sessions and clocks -----------------------------------------------------------


def exercise_sessions(spark: SparkSession, data_dir: str, gap_ms: int = sessions.GAP_MS) -> DataFrame:
    """Each consenting user's exercise sessions with their phone and device readings."""
    p = pipeline(spark, data_dir)
    return sessions.exercise_sessions(p.accelerometer_trusted_semi, p.step_trainer_landing, consent.owner_pairs(p.customer_curated), gap_ms)


def near_miss_pairs(spark: SparkSession, data_dir: str, max_offset_ms: int = sessions.MAX_OFFSET_MS) -> DataFrame:
    """Per device, readings that miss their owner's phone reading by a few milliseconds."""
    p = pipeline(spark, data_dir)
    return sessions.near_miss_pairs(p.accelerometer_landing, p.step_trainer_landing, consent.owner_pairs(p.customer_curated), max_offset_ms)


def faulty_clock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, phone readings stamped 0 or in seconds, and the training pairs that they may have lost."""
    p = pipeline(spark, data_dir)
    return sessions.faulty_clock_readings(p.accelerometer_landing, p.step_trainer_landing, consent.owner_pairs(p.customer_curated))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, how far its clock is off and the training pairs that the correction regains."""
    p = pipeline(spark, data_dir)
    return clocks.device_clock_offsets(p.step_trainer_trusted_semi, p.accelerometer_trusted_semi, consent.owner_pairs(p.customer_curated))


def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consenting user's movement in overlapping ten-second windows, with the distances that their devices measured."""
    p = pipeline(spark, data_dir)
    return movement.movement_features(p.accelerometer_trusted_semi, p.step_trainer_trusted_semi, consent.owner_pairs(p.customer_curated))


def balance_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each consenting user stands more steadily from one exercise session to the next."""
    return sessions.balance_progress(pipeline(spark, data_dir).accelerometer_trusted_semi)


# Customers -------------------------------------------------------------------------


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer over all spellings of their email, and the phone readings that this regains."""
    p = pipeline(spark, data_dir)
    return customers.customer_master(p.customer_landing, p.accelerometer_landing)


def personal_data_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stores all data held about each customer, in order of email.

    One customer's data lies side by side, so reading it with a filter on ``email`` skips all other files.
    """
    p = pipeline(spark, data_dir)
    path = path or work_folder(spark, "personal-data")
    found = customers.personal_data(p.customer_landing, p.accelerometer_landing, p.step_trainer_landing)
    # instants split the data of very active customers
    write_parquet(found.repartitionByRange("email", "source_table", "timeStamp", "sensorReadingTime").sortWithinPartitions("email"), path)
    return spark.read.parquet(path)


# Daily summaries ------------------------------------------------------------------


def _kept(found: DataFrame, name: str) -> DataFrame:
    """Summaries stored in the work folder and read back, so that readings are read once."""
    path = work_folder(found.sparkSession, name)
    write_parquet(found, path)
    return found.sparkSession.read.parquet(path)


def active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users per day, week and four weeks, each up to a day with readings."""
    return summaries.active_users(_kept(summaries.daily_users(pipeline(spark, data_dir).accelerometer_landing), "daily_users"))


def monthly_movement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme acceleration of each consenting user per month and axis."""
    return summaries.monthly_movement(_kept(summaries.daily_movement(pipeline(spark, data_dir).accelerometer_trusted_semi), "daily_movement"))


# Approximate counts and the step model ----------------------------------------


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct phone users in the landing feed."""
    est = sketches.approx_distinct(pipeline(spark, data_dir).accelerometer_landing, "user")
    return est.select(F.col("estimated_distinct").alias("estimated_users"))


def approx_top_users(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Users holding at least ``support`` of the landing readings, with approximate counts."""
    hitters = sketches.heavy_hitters(pipeline(spark, data_dir).accelerometer_landing, "user", support, error)
    return hitters.select(F.col("key").alias("user"), F.col("estimated_count").alias("estimated_readings"))


def step_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well steps are detected for people whose readings took no part in training, by single readings and by windows."""
    return step_model.evaluate_on_unseen_people(training_owner_matched(spark, data_dir), movement_features(spark, data_dir))


def step_detector_training(
    spark: SparkSession, data_dir: str, near_cm: int = 100, model_path: str | None = None
) -> DataFrame:
    """Train and store the step detector on the training table; train and held-out metrics."""
    path = model_path or f"{work_folder(spark, 'step_detector')}/model"
    _, metrics = step_model.train_step_detector(pipeline(spark, data_dir).machine_learning_curated, path, near_cm)
    return metrics
