"""Raw JSON-lines landing files.

Landing data arrives as JSON-lines files under ``<landing>/<feed>/ingest_date=<day>/``,
sometimes in a nested ``retry/`` folder.  The scans here use Spark's JSON
source directly, so reading is split across files and tasks:

* against a declared schema (the default for every pipeline): a column takes
  the value of the exactly spelled key when it fits the type, otherwise null;
  undeclared keys are dropped; a malformed line becomes one all-null row; a
  blank line yields nothing; only the first object on a line counts;
* sensor feeds more strictly: a string such as "NaN" is no number, and an object
  or array is no text (customer records keep these as JSON text);
* with inferred columns and types, for exploration;
* with or without descending into nested folders.

Folder names never add columns: partition discovery is switched off by
``recursiveFileLookup``; without it, Spark reads only the files directly
inside each listed folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schemas import FEEDS, JSON_OPTIONS
from sensorlake.sources.json_lines import first_object


def feed_folder(landing_root: str, feed: str) -> str:
    return f"{landing_root.rstrip('/')}/{feed}"


def read_json_declared(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, recursive: bool = True
) -> DataFrame:
    """JSON lines read against a declared schema; nested folders included when ``recursive``."""
    reader = spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def read_json_inferred(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """JSON lines with columns and types discovered from the data (columns sorted by name)."""
    reader = spark.read.options(**JSON_OPTIONS).option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def _of_declared_type(field: T.StructField) -> Column:
    """A column of the parsed ``row``, null where the JSON value in ``value`` is of another type that the parser lets pass.

    Only NaN, infinities and texts that look like an object, array or number can be such values, so few lines are parsed again.
    """
    found = F.col(f"row.{field.name}")
    json_type = F.schema_of_variant(F.element_at(first_object(F.col("value")), F.lit(field.name)))
    if isinstance(field.dataType, T.DoubleType):
        return F.when(F.isnan(found) | (F.abs(found) == float("inf")), F.when(json_type != "STRING", found)).otherwise(found)
    if isinstance(field.dataType, T.StringType):
        number = found.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$")  # numbers keep the digits with which they were written
        written = F.regexp_extract("value", rf'"{field.name}"\s*:\s*([-+.0-9eE]+)', 1)
        right = F.when(json_type == "STRING", found).when(number, written)
        return F.when(found.startswith("{") | found.startswith("[") | number, right).otherwise(found)
    return found


def typed_values(lines: DataFrame, schema: T.StructType, *keep: str) -> DataFrame:
    """JSON lines in ``value`` as columns of exactly the declared types, next to columns to ``keep``; blank lines yield nothing."""
    parsed = lines.where(F.col("value").rlike(r"\S")).select(*keep, "value", F.from_json("value", schema, JSON_OPTIONS).alias("row"))
    return parsed.select(*keep, *[_of_declared_type(f).alias(f.name) for f in schema.fields])


def read_sensor_files(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """JSON lines of a sensor feed, nested folders included, with values of exactly the declared types."""
    lines = spark.read.option("recursiveFileLookup", "true").text(paths if isinstance(paths, str) else list(paths))
    return typed_values(lines, schema)


def read_feed(spark: SparkSession, landing_root: str, feed: str, paths: Sequence[str] | None = None) -> DataFrame:
    """One landing feed (customer, accelerometer or step_trainer) against its declared schema, or only some of its files."""
    _, schema = FEEDS[feed]
    read = read_json_declared if feed == "customer" else read_sensor_files
    return read(spark, paths or feed_folder(landing_root, feed), schema)


def ingest_folders_glob(landing_root: str, feed: str) -> str:
    """Glob naming a feed's ``ingest_date=<day>`` folders."""
    return f"{feed_folder(landing_root, feed)}/ingest_date=*"


def scan_counts(spark: SparkSession, folders: str, recursive: bool) -> DataFrame:
    """(file_count, row_count) of the JSON-lines files a scan of ``folders`` reads.

    With ``recursive`` false only files directly inside the folders are read;
    with it true, files in nested folders too.  row_count counts lines holding
    a non-white-space character, malformed ones included.  Files are listed by
    Spark's binary-file source with the content column pruned, and lines are
    counted by the text source; both run distributed.
    """
    files_path = folders
    flag = "true" if recursive else "false"
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", flag)
    text = spark.read.format("text").option("recursiveFileLookup", flag)
    files = (
        listing.option("pathGlobFilter", "*.json")
        .load(files_path)
        .select(F.lit(1).alias("__file"), F.lit(0).alias("__line"))
    )
    lines = (
        text.option("pathGlobFilter", "*.json")
        .load(files_path)
        .select(F.lit(0).alias("__file"), F.col("value").rlike(r"\S").cast("int").alias("__line"))
    )
    return files.unionByName(lines).agg(
        F.coalesce(F.sum("__file"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.sum("__line"), F.lit(0)).cast("bigint").alias("row_count"),
    )
