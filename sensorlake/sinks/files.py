"""Parquet and CSV sinks that replace a table's files, so a rerun gives the same result.

Overwrites go through Spark's file commit protocol: task output stays in a
``_temporary`` folder until the job commits, so an interrupted write leaves no
half-written table visible to readers, and the next overwrite replaces the
folder completely.

CSV is written so that it reads back unchanged: nulls are written as ``\\N``,
an empty string as a quoted empty field (Spark's default), surrounding spaces
are kept, NaN is written as ``NaN`` and doubles in their shortest exact form.
Within texts a backslash is doubled and line breaks are written as ``\\n`` and
``\\r``, so every row stays on one line, large files can be read in parts, and no
text equals the null mark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_NULL = "\\N"

# Reader and writer options that make a CSV copy read back exactly.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "escapeQuotes": "true",
    "escape": '"',
}


def _encoded(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _decoded(text: Column) -> Column:
    """Parts between doubled backslashes hold no backslash but those of line breaks."""
    line_breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), line_breaks), "\\")


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else df[f.name] for f in df.schema])


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV copy at ``path`` with ``df``, one header row per file."""
    _texts(df, _encoded).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV copy written by ``write_csv`` back with its declared types."""
    return _texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), _decoded)
