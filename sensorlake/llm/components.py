"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for edges (a, b) of long ids.

    Every node is tied to the smallest of its neighbours, then every tie's smaller end to that one's own
    smallest, in turns until nothing changes.  Paths halve with each round, no row holds more than one edge, and
    each round is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession

    def stored(found: DataFrame) -> DataFrame:
        path = work_folder(spark, "components")
        found.write.parquet(path)
        return spark.read.parquet(path)

    ties = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = ties.unionByName(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # larger neighbours move to the smallest neighbour of the node between them
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = larger.distinct()
        # smaller neighbours move likewise
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(smallest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = stored(moved.where("a != b").distinct())
        changed = after.exceptAll(ties).limit(1).count() or ties.exceptAll(after).limit(1).count()
        ties = after
        if not changed:
            break
    roots = ties.select(F.col("b").alias("node")).distinct().join(ties.select(F.col("a").alias("node")), "node", "left_anti")
    return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
