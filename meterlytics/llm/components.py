"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, ``root`` being the smallest node it can reach.

    ``links`` has two columns, a and b.  Each round points the larger
    neighbours of a node at its smallest one, then the smaller neighbours
    too, until every component is a star; the number of rounds grows with
    the logarithm of a component's size.  Only links are shuffled, minima are
    combined before the shuffle, and each round is a table in the work folder.
    """
    spark = links.sparkSession
    links = stored(spark, _descending(links), "links")
    seen = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(spark, _descending(large), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(spark, _descending(small), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _descending(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
