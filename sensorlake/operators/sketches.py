"""Approximate counting: distinct users and heavy users without exact per-key counts.

``approx_distinct`` uses Spark's HyperLogLog++ aggregate: each partition keeps
a fixed-size register array, and only those arrays are merged.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity`` counters
per partition (built with pandas on Arrow batches inside the task), then sums
the summaries by key.  A key's summed counter undercounts its true count by at
most N / (capacity + 1) and never overcounts, so with capacity >= 2 / error
every key holding at least ``support`` of the rows is reported, no key under
``support - error`` is, and every estimate is within ``error`` x N.  Raw rows
never cross the network, and a key holding a third of all rows costs one
counter per partition.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, relative_sd: float = 0.005) -> DataFrame:
    """One row, estimated_distinct: HyperLogLog++ estimate of the distinct non-null values."""
    return df.agg(F.approx_count_distinct(column, rsd=relative_sd).cast("double").alias("estimated_distinct"))


def _misra_gries(column: str, capacity: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf[column].dropna().value_counts()
            total += int(counts.sum())
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        keys = [str(k) for k in counters.index] + [None]
        values = [int(v) for v in counters.to_numpy()] + [total]
        yield pd.DataFrame({"key": keys, "counter": values, "is_total": [False] * len(counters) + [True]})

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """(key, estimated_count) for every key that may hold at least ``support`` of the non-null rows."""
    capacity = int(math.ceil(2.0 / error))
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries(column, capacity), "key string, counter long, is_total boolean"
    )
    merged = summaries.groupBy("key", "is_total").agg(F.sum("counter").alias("counter"))
    total = merged.where(F.col("is_total")).agg(F.sum("counter")).first()[0] or 0
    threshold = support * total - total / (capacity + 1)
    return merged.where(~F.col("is_total") & (F.col("counter") >= F.lit(threshold)) & (F.col("counter") > 0)).select(
        F.col("key"), F.col("counter").cast("double").alias("estimated_count")
    )
