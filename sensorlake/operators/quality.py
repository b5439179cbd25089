"""Data-quality reports, returned as small DataFrames with verdict columns.

A failed check never stops a run: callers read the ``passed`` / ``warning`` /
``status`` columns and decide.  Each report computes all of a table's counts in
one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import count_rows, is_null_count, percent
from sensorlake.operators.consent import has_consent
from sensorlake.schemas import CONSENT

WARN_ABOVE_PCT = 10.0


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(table: DataFrame, name: str) -> DataFrame:
    """One row (table_name, row_count)."""
    return table.agg(count_rows().alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    return _union([row_count(df, name) for name, df in tables.items()])


def column_null_counts(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One wide row: per column, the number of null rows (0 on empty input)."""
    cols = list(columns) if columns is not None else table.columns
    return table.agg(*[is_null_count(c).alias(c) for c in cols])


def consent_breakdown(customers: DataFrame) -> DataFrame:
    """(total, with_consent, without_consent) over customer records."""
    return customers.agg(
        count_rows().alias("total"),
        F.count_if(has_consent()).alias("with_consent"),
        F.count_if(F.col(CONSENT).isNull()).alias("without_consent"),
    )


def non_empty_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, total_rows, passed): a table fails exactly when it holds no rows."""
    return _union(
        [
            df.agg(count_rows().alias("total_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("total_rows"),
                (F.col("total_rows") > 0).alias("passed"),
            )
            for name, df in tables.items()
        ]
    )


def stack_null_counts(wide: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Turn one wide row (``__total`` and ``__n0``, ``__n1``, ...) into (table_name, total_rows, column_name, null_count)."""
    stack = "stack({}, {}) as (column_name, null_count)".format(
        len(columns), ", ".join(f"'{c}', __n{i}" for i, c in enumerate(columns))
    )
    return wide.selectExpr(f"'{name}' as table_name", "CAST(__total AS BIGINT) as total_rows", stack)


def null_counts(table: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, total_rows, column_name, null_count) in one pass over the table."""
    cols = list(columns) if columns is not None else table.columns
    wide = table.agg(count_rows().alias("__total"), *[is_null_count(c).alias(f"__n{i}") for i, c in enumerate(cols)])
    return stack_null_counts(wide, name, cols)


def null_profile(tables: Mapping[str, DataFrame], threshold_pct: float = WARN_ABOVE_PCT) -> DataFrame:
    """(table_name, column_name, total_rows, null_count, null_pct, warning) per table column.

    null_pct is 100 x null_count / total_rows, unrounded; warning is strictly
    above the threshold.  A table with no rows contributes no rows.
    """
    frames = []
    for name, df in tables.items():
        long = null_counts(df, name).where(F.col("total_rows") > 0)
        frames.append(
            long.select(
                "table_name",
                "column_name",
                "total_rows",
                "null_count",
                percent(F.col("null_count"), F.col("total_rows")).alias("null_pct"),
            ).withColumn("warning", F.col("null_pct") > F.lit(threshold_pct))
        )
    return _union(frames)


def data_quality_report(tables: Mapping[str, DataFrame], threshold_pct: float = WARN_ABOVE_PCT) -> DataFrame:
    """Emptiness verdict plus a null profile per table.

    (table_name, total_rows, passed, column_name, null_count, null_pct, warning):
    one row per column of a non-empty table; an empty table gives one row whose
    column fields are null.
    """
    return data_quality_report_from_counts({name: null_counts(df, name) for name, df in tables.items()}, threshold_pct)


def data_quality_report_from_counts(
    counts: Mapping[str, DataFrame], threshold_pct: float = WARN_ABOVE_PCT
) -> DataFrame:
    """``data_quality_report`` from per-column null counts as ``null_counts`` returns them."""
    frames = []
    for long in counts.values():
        nonempty = long.where(F.col("total_rows") > 0).select(
            "table_name",
            "total_rows",
            F.lit(True).alias("passed"),
            "column_name",
            "null_count",
            percent(F.col("null_count"), F.col("total_rows")).alias("null_pct"),
        ).withColumn("warning", F.col("null_pct") > F.lit(threshold_pct))
        empty = long.where(F.col("total_rows") == 0).select("table_name", "total_rows").distinct().select(
            "table_name",
            "total_rows",
            F.lit(False).alias("passed"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("bigint").alias("null_count"),
            F.lit(None).cast("double").alias("null_pct"),
            F.lit(None).cast("boolean").alias("warning"),
        )
        frames += [nonempty, empty]
    return _union(frames)


def tagged_union(parts: Mapping[str, DataFrame], flags: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Stack narrow projections of several tables, each row tagged with its table.

    ``flags[tag]`` maps flag names to boolean columns (or expressions) for that
    table; flags a table lacks are false.  One aggregate over the result then
    counts every table at once: a single pass, no join between the tables.
    """
    names = sorted({f for fs in flags.values() for f in fs})
    frames = []
    for tag, df in parts.items():
        own = flags.get(tag, {})
        cols = [F.lit(tag).alias("__src")]
        for f in names:
            expr = own.get(f)
            cols.append((F.lit(False) if expr is None else expr).alias(f))
        frames.append(df.select(*cols))
    return _union(frames)


def _count_of(tag: str, flag: str | None = None):
    cond = F.col("__src") == F.lit(tag)
    if flag is not None:
        cond = cond & F.col(flag)
    return F.count_if(cond)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place one-row results with distinct columns next to each other, without joining them.

    Each frame is widened with nulls to all columns and stacked; one
    aggregate then takes every column's only non-null value.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    stacked = []
    for frame in frames:
        own = set(frame.columns)
        stacked.append(
            frame.select(*[(F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])
        )
    return _union(stacked).agg(*[F.max(f.name).alias(f.name) for f in fields])


def customer_lineage_counts(landing: DataFrame, trusted: DataFrame, curated: DataFrame) -> DataFrame:
    """One row: landing_total, landing_without_consent, trusted_total, trusted_unconsented, curated_rows."""
    no_consent = F.col(CONSENT).isNull()
    stacked = tagged_union(
        {"landing": landing, "trusted": trusted, "curated": curated},
        {"landing": {"unconsented": no_consent}, "trusted": {"unconsented": no_consent}},
    )
    return stacked.agg(
        _count_of("landing").alias("landing_total"),
        _count_of("landing", "unconsented").alias("landing_without_consent"),
        _count_of("trusted").alias("trusted_total"),
        _count_of("trusted", "unconsented").alias("trusted_unconsented"),
        _count_of("curated").alias("curated_rows"),
    )


def lineage_report_from_counts(customers: DataFrame, training_rows: DataFrame) -> DataFrame:
    """``lineage_report`` from ``customer_lineage_counts`` and a one-row ``training_rows`` frame."""
    return side_by_side(customers, training_rows).select(
        F.col("landing_total").alias("landing_rows"),
        F.col("landing_without_consent").alias("unconsented_rows"),
        F.col("trusted_total").alias("trusted_rows"),
        "curated_rows",
        "training_rows",
    )


def data_quality_validation_from_counts(customers: DataFrame, training_nulls: DataFrame) -> DataFrame:
    """``data_quality_validation`` from ``customer_lineage_counts`` and training null counts.

    ``training_nulls`` is (table_name, total_rows, column_name, null_count) as
    ``null_counts`` returns it for the training table.
    """
    training = training_nulls.agg(
        F.coalesce(F.max("total_rows"), F.lit(0)).cast("bigint").alias("training_rows"),
        *[
            F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("null_count"))), F.lit(0)).cast("bigint").alias(f"null_{c}")
            for c in CRITICAL_FIELDS
        ],
    )
    both = side_by_side(customers, training)
    return both.select(
        "landing_total",
        (F.col("landing_total") - F.col("landing_without_consent")).alias("landing_with_consent"),
        "landing_without_consent",
        "trusted_total",
        "trusted_unconsented",
        (
            (F.col("trusted_unconsented") == 0)
            & (F.col("trusted_total") == F.col("landing_total") - F.col("landing_without_consent"))
        ).alias("privacy_passed"),
        "curated_rows",
        "training_rows",
        *[f"null_{c}" for c in CRITICAL_FIELDS],
    )


def privacy_audit(landing: DataFrame, trusted: DataFrame) -> DataFrame:
    """Does the trusted table hold exactly the consenting landing records (by count)?

    (landing_total, with_consent, without_consent, trusted_total,
    trusted_unconsented, passed); passed needs no unconsented trusted record and
    as many trusted records as consenting landing records.
    """
    no_consent = F.col(CONSENT).isNull()
    stacked = tagged_union(
        {"landing": landing, "trusted": trusted},
        {"landing": {"unconsented": no_consent}, "trusted": {"unconsented": no_consent}},
    )
    counts = stacked.agg(
        _count_of("landing").alias("landing_total"),
        (_count_of("landing") - _count_of("landing", "unconsented")).alias("with_consent"),
        _count_of("landing", "unconsented").alias("without_consent"),
        _count_of("trusted").alias("trusted_total"),
        _count_of("trusted", "unconsented").alias("trusted_unconsented"),
    )
    return counts.withColumn(
        "passed", (F.col("trusted_unconsented") == 0) & (F.col("trusted_total") == F.col("with_consent"))
    )


def lineage_report(landing: DataFrame, trusted: DataFrame, curated: DataFrame, training: DataFrame) -> DataFrame:
    """(landing_rows, unconsented_rows, trusted_rows, curated_rows, training_rows); no verdict."""
    stacked = tagged_union(
        {"landing": landing, "trusted": trusted, "curated": curated, "training": training},
        {"landing": {"unconsented": F.col(CONSENT).isNull()}},
    )
    return stacked.agg(
        _count_of("landing").alias("landing_rows"),
        _count_of("landing", "unconsented").alias("unconsented_rows"),
        _count_of("trusted").alias("trusted_rows"),
        _count_of("curated").alias("curated_rows"),
        _count_of("training").alias("training_rows"),
    )


CRITICAL_FIELDS = ("user", "timeStamp", "sensorReadingTime", "serialNumber")


def critical_field_check(table: DataFrame, columns: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """(column_name, null_count, status): PASS for no nulls, else WARNING."""
    return critical_field_check_from_counts(null_counts(table, "t", columns), columns)


def critical_field_check_from_counts(counts: DataFrame, columns: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """``critical_field_check`` from per-column null counts as ``null_counts`` returns them."""
    return counts.where(F.col("column_name").isin(*columns)).select(
        "column_name",
        "null_count",
        F.when(F.col("null_count") == 0, F.lit("PASS")).otherwise(F.lit("WARNING")).alias("status"),
    )


def promotion_counts(steps: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(entity, rows_in, rows_out) per promotion step; rows out may exceed rows in."""
    parts = {}
    for entity, (before, after) in steps.items():
        parts[f"{entity}:in"] = before
        parts[f"{entity}:out"] = after
    stacked = tagged_union(parts, {})
    wide = stacked.agg(*[_count_of(tag).alias(tag) for tag in parts])
    stack = "stack({}, {}) as (entity, rows_in, rows_out)".format(
        len(steps), ", ".join(f"'{e}', `{e}:in`, `{e}:out`" for e in steps)
    )
    return wide.selectExpr(stack)


def data_quality_validation(
    landing: DataFrame, trusted: DataFrame, curated: DataFrame, training: DataFrame
) -> DataFrame:
    """Consent-filter verdict, customer lineage and critical-field nulls in one report row."""
    no_consent = F.col(CONSENT).isNull()
    stacked = tagged_union(
        {"landing": landing, "trusted": trusted, "curated": curated, "training": training},
        {
            "landing": {"unconsented": no_consent},
            "trusted": {"unconsented": no_consent},
            "training": {f"null_{c}": F.col(c).isNull() for c in CRITICAL_FIELDS},
        },
    )
    counts = stacked.agg(
        _count_of("landing").alias("landing_total"),
        (_count_of("landing") - _count_of("landing", "unconsented")).alias("landing_with_consent"),
        _count_of("landing", "unconsented").alias("landing_without_consent"),
        _count_of("trusted").alias("trusted_total"),
        _count_of("trusted", "unconsented").alias("trusted_unconsented"),
        _count_of("curated").alias("curated_rows"),
        _count_of("training").alias("training_rows"),
        *[_count_of("training", f"null_{c}").alias(f"null_{c}") for c in CRITICAL_FIELDS],
    )
    return counts.select(
        "landing_total",
        "landing_with_consent",
        "landing_without_consent",
        "trusted_total",
        "trusted_unconsented",
        (
            (F.col("trusted_unconsented") == 0) & (F.col("trusted_total") == F.col("landing_with_consent"))
        ).alias("privacy_passed"),
        "curated_rows",
        "training_rows",
        *[f"null_{c}" for c in CRITICAL_FIELDS],
    )
