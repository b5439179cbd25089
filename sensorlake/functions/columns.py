"""Counting and percentage expressions.

These stay inside whole-stage code generation; none evaluates Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_rows() -> Column:
    """Number of rows, repeats and all-null rows included."""
    return F.count(F.lit(1))


def is_null_count(column: str) -> Column:
    """Rows where the column is null (NaN is not null); 0 on empty input."""
    return F.count_if(F.col(column).isNull())


def null_sum(column: str) -> Column:
    """Conditional sum of nulls, as SQL's SUM(CASE ...) gives it: NULL on empty input."""
    return F.sum(F.when(F.col(column).isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """100 x part / total as a double, NULL when total is 0 (never a division error)."""
    return F.try_divide(F.lit(100) * part, total).cast("double")
