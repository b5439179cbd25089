"""Catalog tables: register stored zone tables by database and name, read them by name.

The session's own catalog is used (Hive support is not required).  Tables are
external: their files live at a given location, so dropping or replacing a
catalog entry never deletes another run's data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schemas import ddl


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{where}")


def save_table(
    df: DataFrame,
    database: str,
    name: str,
    location: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet at ``location`` and create or replace its catalog entry in one step."""
    writer = df.write.mode(mode).format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{database}.{name}")


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table by database and table name."""
    return spark.table(f"{database}.{name}")


def register_external(
    spark: SparkSession,
    database: str,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
    replace: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Declare a typed table over files that already exist; keeps an existing entry unless ``replace``.

    The column list comes from the StructType, so catalog types never drift
    from the types the jobs write.
    """
    full = f"{database}.{name}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_q(full)}")
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' = '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(full)} ({ddl(schema)}) USING {fmt}{opts} LOCATION '{location}'{props}"
    )


def append_widening(df: DataFrame, database: str, name: str) -> None:
    """Append ``df`` to a table, first adding any columns the table lacks.

    Columns are matched by name; columns of the table that ``df`` lacks are
    appended as nulls, so neither side's columns are dropped.
    """
    spark = df.sparkSession
    full = f"{database}.{name}"
    table_fields = {f.name: f for f in spark.table(full).schema.fields}
    new = [f for f in df.schema.fields if f.name not in table_fields]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in new)
        spark.sql(f"ALTER TABLE {_q(full)} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(full)
    target = spark.table(full).schema
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.mode("append").format("parquet").saveAsTable(full)


def answer_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as session views and answer SQL over them."""
    for view, df in views.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)
