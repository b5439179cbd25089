"""Raw JSON lines as rows: classification, quarantine, typed parsing and key drift.

The input is a table of raw lines with columns ``path``, ``line_no`` and
``line``, where ``path`` looks like ``landing/<feed>/ingest_date=<day>/<file>.json``.
Everything runs in the JVM with Spark's own JSON parser (the same one the
file scans use), so a line is judged exactly as a scan would read it:

* blank: no non-white-space character; neither accepted nor quarantined;
* malformed: does not start with one complete JSON object;
* extra_content: a complete object followed by more characters;
* accepted: exactly one object, surrounding white space ignored.

A line's first object is parsed into ``map<string, variant>``: keys keep their
exact spelling and each value keeps its JSON type (string, integer, decimal,
double including NaN, boolean, null, object, array), which is what the key
drift report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import FEEDS, JSON_OPTIONS

BLANK, ACCEPTED, MALFORMED, EXTRA = "blank", "accepted", "malformed", "extra_content"


def feed_of(path: Column) -> Column:
    """The folder name after ``landing/`` in a landing file path."""
    return F.regexp_extract(path, r"(?:^|/)landing/([^/]+)/", 1)


def first_object(line: Column) -> Column:
    """The line's first JSON object as map<string, variant>; null unless the line starts with one."""
    return F.from_json(line, "map<string,variant>", JSON_OPTIONS)


def line_status(line: Column) -> Column:
    """blank / accepted / malformed / extra_content for one raw line.

    A complete first object followed by anything else is found by parsing the
    line inside an array that ends with a marker of its own: exactly two
    elements, the marker last, mean that the line held one object only.  The
    marker is a hash of the line, so the line can't contain it.
    """
    mark = F.xxhash64(line, F.lit("end of line")).cast("string")
    as_map = F.from_json(line, "map<string,string>", JSON_OPTIONS)
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>", JSON_OPTIONS)
    ended = F.coalesce(F.get(as_array, F.lit(1))["end"] == mark, F.lit(False))
    single = as_array.isNotNull() & (F.size(as_array) == 2) & ended
    return (
        F.when(~line.rlike(r"\S"), F.lit(BLANK))
        .when(as_map.isNull(), F.lit(MALFORMED))
        .when(single, F.lit(ACCEPTED))
        .otherwise(F.lit(EXTRA))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, feed, status, line) for every raw line."""
    return lines.select(
        "path", "line_no", feed_of(F.col("path")).alias("feed"), line_status(F.col("line")).alias("status"), "line"
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """(path, line_no, feed, reason, line) for malformed and extra-content lines."""
    return classified.where(F.col("status").isin(MALFORMED, EXTRA)).select(
        "path", "line_no", "feed", F.col("status").alias("reason"), "line"
    )


def typed_rows(classified: DataFrame, feed: str, statuses: tuple[str, ...] = (ACCEPTED,)) -> DataFrame:
    """Lines of one feed with the given statuses, parsed against the feed's declared schema."""
    _, schema = FEEDS[feed]
    parsed = classified.where((F.col("feed") == feed) & F.col("status").isin(*statuses)).select(
        F.from_json("line", schema, JSON_OPTIONS).alias("r")
    )
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in schema.fieldNames()])


def _declared_types() -> Column:
    """Map from 'feed:key' to the declared type name, for every declared column."""
    pairs = []
    for feed, (_, schema) in FEEDS.items():
        for f in schema.fields:
            pairs += [F.lit(f"{feed}:{f.name}"), F.lit(f.dataType.simpleString())]
    return F.create_map(*pairs)


def _fits(declared: Column, json_type: Column) -> Column:
    """Does a JSON value of ``json_type`` (from schema_of_variant) fit the declared type?"""
    return (
        F.when(declared == "bigint", json_type == "BIGINT")
        .when(declared == "double", json_type.isin("BIGINT", "DOUBLE", "FLOAT") | json_type.startswith("DECIMAL"))
        .when(declared == "string", json_type == "STRING")
        .otherwise(F.lit(True))
    )


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """(feed, json_key, lines, declared, type_mismatch_lines) over lines starting with a complete object.

    Each considered line contributes each of its distinct keys once.  A key is
    declared when a declared column has exactly its spelling; a mismatch is a
    non-null value that does not fit the declared type.
    """
    considered = lines.select(
        feed_of(F.col("path")).alias("feed"), first_object(F.col("line")).alias("m")
    ).where(F.col("m").isNotNull())
    keyed = considered.select(
        "feed", "m", F.explode(F.array_distinct(F.map_keys("m"))).alias("json_key")
    )
    declared_type = F.element_at(_declared_types(), F.concat(F.col("feed"), F.lit(":"), F.col("json_key")))
    value = F.element_at(F.col("m"), F.col("json_key"))
    non_null = value.isNotNull() & ~F.is_variant_null(value)
    mismatch = declared_type.isNotNull() & non_null & ~_fits(declared_type, F.schema_of_variant(value))
    flagged = keyed.select("feed", "json_key", declared_type.isNotNull().alias("declared"), mismatch.alias("mismatch"))
    return flagged.groupBy("feed", "json_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("declared").alias("declared"),
        F.count_if("mismatch").alias("type_mismatch_lines"),
    )
