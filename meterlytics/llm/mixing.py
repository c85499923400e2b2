"""Mixing of document sources to target weights in whole blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.common import WORD, others, quoted, stored
from meterlytics.sources.tables import read_table

SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _named(source: Column) -> Column:
    """A text for every source, null included, in the order of code points with null last."""
    return F.when(source.isNull(), F.lit("~")).otherwise(F.concat(F.lit(" "), source))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Target words for every source, given (source, size).

    Sources in code-point order take the weights in turn and share
    the words of all sources.  A target ends at ``max_repeats`` times its
    source's size, and the others share the excess by weight.  Sources reach
    their ends in the order of end over weight; the first that doesn't reach
    it fixes the words per weight of all that follow.
    """
    turn = F.row_number().over(Window.orderBy("source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ends = (sizes.withColumn("weight", F.get(cycle, turn % len(weights)))
            .withColumn("end", F.col("size") * F.lit(float(max_repeats))))
    everything = Window.partitionBy()
    reached = Window.orderBy(F.col("end") / F.col("weight"), "source")
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(everything) - F.coalesce(F.sum("end").over(before), F.lit(0.0))
    rate = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (ends.withColumn("rate", rate)
            .withColumn("rate", F.min(F.when(F.col("end") > F.col("rate") * F.col("weight"), F.struct(
                F.col("end") / F.col("weight"), "rate"))).over(everything)["rate"])
            .withColumn("target", F.least("end", F.coalesce(F.col("rate") * F.col("weight"), "end")))
            .select("source", "size", "target"))


def block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Blocks for every source in every shard of the mix, by the highest quotients.

    The quotient of a source's n-th block is its target over 2n - 1
    (Sainte-Laguë).  The first shard takes the blocks of the highest quotients,
    the second the next ones, and so on, so each shard has the sources in their
    right shares, rounded to whole blocks.  After any number of blocks, a source
    has its share of them give or take what half a block per source can shift.
    Only blocks in that range compete; all below are won.
    """
    everything = Window.partitionBy()
    shares = (targets.where("target > 0")
              .withColumn("share", F.col("target") / F.sum("target").over(everything))
              .withColumn("slack", F.count("*").over(everything) / 2)
              .withColumn("blocks", F.greatest(F.lit(1), F.round(F.sum("target").over(everything) / block_words))
                          .cast("bigint"))
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
              .withColumn("given", F.floor(F.col("blocks") * F.col("shard") / shards)))
    bounded = (shares
               .withColumn("won", F.greatest(F.lit(0), F.floor(
                   F.col("share") * (F.col("given") - F.col("slack")) - 0.5)))
               .withColumn("most", F.ceil(F.col("share") * (F.col("given") + F.col("slack")) + 0.5) + 1)
               .withColumn("open", F.col("given") - F.sum("won").over(Window.partitionBy("shard"))))
    rivals = bounded.withColumn("n", F.explode(F.sequence(F.col("won") + 1, F.col("most"))))
    by_quotient = Window.partitionBy("shard").orderBy(
        (F.col("target") / (2 * F.col("n") - 1)).desc(), "source", "n")
    until = (rivals.withColumn("place", F.row_number().over(by_quotient))
             .groupBy("source", "shard")
             .agg((F.first("won") + F.count_if(F.col("place") <= F.col("open"))).alias("until")))
    earlier = F.lag("until", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return until.withColumn("quota", F.col("until") - earlier)


def with_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
             block_words: int = 100, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with what the mix takes of each: size, source_size, target and mix_shards.

    ``mix_shards`` lists the shards of the mix that hold a copy of the
    document, at most ``max_repeats``; its length is the number of copies.

    A source's documents stand in a seeded random order.  Its quota of blocks
    is taken from the start of that line, and again from the start when the line
    ends; a document goes with the block in which its middle lies.  So a source's
    words differ from its quota by part of one document.  A line is cut into
    slices, as one source may hold a large part of all rows, and only sums per
    slice are gathered.

    Null and empty texts have size 0 and are in no copy that counts words.  A
    null source is a source.  Repeated rows count one by one.  Columns of
    ``docs`` with the names of the results are replaced.
    """
    made = ("size", "source_size", "target", "mix_shards")
    draw = F.xxhash64(F.lit(seed), F.col(quoted(id_col)))
    sized = docs.select(
        *[F.col(quoted(c)) for c in others(docs, *made)],
        word_count(F.col(quoted(text))).alias("size"), _named(F.col(quoted(source))).alias("__source"),
        F.pmod(draw, F.lit(SLICES)).alias("__slice"), draw.alias("__draw"))

    slices = stored(docs.sparkSession, sized.groupBy(F.col("__source").alias("source"), "__slice").agg(
        F.sum("size").alias("words")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("size"))
    targets = source_targets(sizes, weights, max_repeats)
    ends = block_quotas(targets, block_words, shards).groupBy("source").agg(
        F.transform(F.array_sort(F.collect_list("until")), lambda n: n * block_words).alias("ends"))
    plan = targets.withColumnRenamed("size", "source_size").join(ends, "source", "left")
    earlier = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(plan, "source")
              .select(F.col("source").alias("__source"), "__slice", "start", "source_size", "target", "ends"))

    line = Window.partitionBy("__source", "__slice").orderBy("__draw", quoted(id_col), "size").rowsBetween(
        Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(line), F.lit(0)) + F.col("size") / 2
    placed = sized.join(starts, ["__source", "__slice"]).withColumn("__middle", middle)
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda n: F.col("__middle") + n * F.col("source_size"))
    taken = F.transform(F.filter(copies, lambda at: at < F.element_at("ends", -1)),
                        lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    return placed.select(*[F.col(quoted(c)) for c in others(docs, *made)], "size", "source_size", "target",
                         F.coalesce(taken, F.array().cast("array<int>")).alias("mix_shards"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy that it takes."""
    return (with_mix(docs, **options).withColumn("__copy", F.explode("mix_shards"))
            .select(*map(quoted, docs.columns)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the stored documents' sources takes of each document."""
    docs = with_mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("mix_shards")).alias("taken"), "mix_shards")
