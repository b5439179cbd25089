"""Benchmark decontamination: documents that repeat passages of benchmark items.

An item is cut into windows of ten consecutive words; a shorter item is one
window.  A window can only occur where all its words do, so it is enough to
look at places that hold its rarest one: that word is the prefix a set join
needs at full overlap.  Rarity is counted over the documents themselves.
Each word of a document is looked up among these prefix words; where one
matches, its place in the window tells where the window would begin, places
too near the start or end of the document are dropped, and the rest is compared
word by word.

Only window tables are broadcast, in portions of a fixed number of windows, so
a benchmark of any size can be checked.  Documents aren't moved between tasks,
only what was found in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.textscan import texts
from sensorlake.sources.tables import read_named

WINDOW_WORDS = 10
#: Windows in one broadcast table; a window takes about 200 bytes.
BROADCAST_WINDOWS = 200_000

#: What stands between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """Words of a text in their original case; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """item_id, window (lower-case words) and its number, for every window of every item that has words."""
    lowered = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), words(lowered).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    return cut.select("item_id", "w", starts.alias("at")).select("item_id", F.slice("w", F.col("at"), size).alias("window"))


def _portions(spark: SparkSession, windows: DataFrame) -> list[DataFrame]:
    """The windows in tables small enough to broadcast."""
    n = -(-windows.count() // BROADCAST_WINDOWS)
    return [windows.where(F.pmod(F.xxhash64("window"), F.lit(n)) == i) if n > 1 else windows for i in range(n)]


def with_prefix_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word over all documents (``prefix``) and that word's place in it (``place``)."""
    each = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = each.select(F.lower("word").alias("prefix")).distinct()
    occurring = docs.select(F.explode(words("text")).alias("word")).select(F.lower("word").alias("prefix"))
    seen = occurring.join(F.broadcast(vocabulary), "prefix", "left_semi").groupBy("prefix").count()
    ranked = each.withColumn("prefix", F.lower("word")).join(seen, "prefix", "left")
    first = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "prefix", "place")).alias("rarest")
    return ranked.groupBy("window").agg(first).select("window", "rarest.prefix", "rarest.place")


def occurrences(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text_key, item_id, start and length (in words) of every window of an item that occurs in a document."""
    spark = docs.sparkSession
    windows = item_windows(items, size)
    read = texts(docs)
    found = []
    for portion in _portions(spark, windows.select("window").distinct()):
        prefixed = with_prefix_word(portion, read)
        spread = read.select("doc_id", "text", words("text").alias("w")).select("doc_id", "text", "w", F.posexplode("w").alias("at", "word"))
        start = F.col("at") - F.col("place")
        fits = (start >= 0) & (start + F.size("window") <= F.size("w"))
        same = F.translate(F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")), " "), UPPER, LOWER) == F.array_join("window", " ")
        hits = spread.join(F.broadcast(prefixed), (F.lower("word") == F.col("prefix")) & fits & same)
        found.append(hits.select("doc_id", F.xxhash64("text").alias("text_key"), start.alias("start"), "window").distinct())
    empty = spark.createDataFrame([], "doc_id long, text_key long, start int, window array<string>")
    every = empty
    for part in found:
        every = every.unionByName(part)
    return every.join(windows.distinct(), "window").select("doc_id", "text_key", "item_id", "start", F.size("window").alias("length"))


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, how many stand inside an occurring window, and the items these windows are from.

    Repeated rows of a document each get the same result.  Items without an id mark words but aren't listed.
    """
    hits = occurrences(docs, items, size)
    key = "doc_id", "text_key"
    spans = hits.groupBy(*key, "start").agg(F.max("length").alias("length"), F.collect_set("item_id").alias("items"))
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(end - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    per_doc = spans.withColumn("new", new).groupBy(*key).agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    read = texts(docs).select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words("text")).cast("long").alias("n_words"))
    found = per_doc.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "n_hit", "items")
    joined = read.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any item, all columns as they were."""
    hits = occurrences(docs, items, size).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_key"))
    return docs.join(hits, same, "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and how much of them does."""
    return contamination(read_named(spark, sf_dir, "documents"), read_named(spark, sf_dir, "benchmark"))
