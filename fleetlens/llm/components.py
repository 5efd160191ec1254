"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import new_dir, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every id in ``links(a, b)``, as ``id, component_id``.

    Alternates two steps until every id is linked with its smallest one alone:
    each node hands its larger neighbours to its smallest one, then its smaller
    neighbours too. Paths shrink by about half each time, so a few rounds do.
    Both steps are an aggregate and a join on single ids; each round's links are
    stored and never leave the executors. So are the smallest neighbours, since Spark
    splits an id with very many links only then. Ids without links are absent.
    """
    folder, step = new_dir(links.sparkSession, "components"), 0
    current = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    while _unfinished(current):
        step += 1
        both = current.union(current.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), f"{folder}/{step}-lowest")
        large = stored(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), f"{folder}/{step}-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b != low").select("b", "low")
        current = stored(small.union(lowest).toDF("a", "b").distinct(), f"{folder}/{step}")
    roots = current.select("b", "b").distinct()
    return current.union(roots).toDF("id", "component_id")


def _unfinished(links: DataFrame) -> bool:
    """Whether some id has two smaller neighbours, or neighbours on both sides."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
