"""Placement of documents in storage shards by a hierarchical weighted hash tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.common import others, quoted
from meterlytics.sources.tables import read_table

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(shards: int, planned: int = 16, racks: int = 2, per_rack: int = 2) -> Tree:
    """Equal shards in regions of ``racks`` racks with ``per_rack`` shards each.

    Shards beyond the ``planned`` ones join as a region of their own, one by
    one.  No region that exists gets another weight then, so such a shard
    takes documents from all others and no document moves between those.
    """
    tree: Tree = {}
    for shard in range(shards):
        region = shard // (racks * per_rack)
        if shard >= planned:
            region = -(-planned // (racks * per_rack)) + shard - planned
        rack = shard // per_rack % racks
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _children(node: dict) -> Column:
    """(name, weight) of the children that have weight."""
    return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(_weight(child)).alias("weight"))
                     for name, child in node.items() if _weight(child) > 0])


def _chosen(children: Column, *path: Column) -> Column:
    """The child with the lowest exponential draw, so chosen in proportion to its weight.

    A child's draw depends on the keys, its path in the tree and its own
    weight only: a change of one child's weight moves rows to or from that
    child and none between the others.
    """
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*path, child["name"]), 11)
        return F.struct((-F.log((bits + 1) / F.lit(float(1 << 53))) / child["weight"]).alias("draw"),
                        child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def _by_name(nodes: dict, value) -> Column:
    return F.create_map(*[x for name, node in nodes.items() if _weight(node) > 0
                          for x in (F.lit(name), value(node))])


def with_shard(docs: DataFrame, tree: Tree, keys: list[str], prefix: str = "") -> DataFrame:
    """``docs`` with columns region, rack and shard, found by descending the tree one level at a time.

    ``prefix`` goes before the three names; columns that have them are
    replaced.  Null keys are keys like any other, so such rows share a shard.
    Shards and subtrees without weight get no rows.
    """
    names = [prefix + x for x in ("region", "rack", "shard")]
    region, rack = (F.col(x) for x in names[:2])
    path = [F.col(quoted(k)) for k in keys]
    racks = _by_name(tree, _children)
    shards = _by_name(tree, lambda node: _by_name(node, _children))
    return (docs.withColumn(names[0], _chosen(_children(tree), *path))
            .withColumn(names[1], _chosen(racks[region], *path, region))
            .withColumn(names[2], _chosen(shards[region][rack], *path, region, rack)))


def with_slot(docs: DataFrame, keys: list[str], shard: str = "shard", slices: int = 1024) -> DataFrame:
    """``docs`` numbered from 0 without gaps within each shard, in the column ``slot``.

    A shard may hold a large part of all rows, so it is cut into ``slices``
    by a hash of the keys.  Rows are numbered within their slice, and a slice
    starts where the ones before it end.  Rows that agree in all keys may swap
    their numbers.
    """
    columns = [F.col(quoted(k)) for k in keys]
    sliced = docs.select(*map(quoted, others(docs, "slot")),
                         F.pmod(F.xxhash64(F.lit("slot"), *columns), F.lit(slices)).alias("__slice"))
    before = Window.partitionBy(shard).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(shard, "__slice").agg(F.count("*").alias("__rows"))
              .select(shard, "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy(shard, "__slice").orderBy(*columns)
    return (sliced.join(starts, [shard, "__slice"])
            .withColumn("slot", F.col("__start") + F.row_number().over(within) - 1)
            .select(*map(quoted, others(docs, "slot")), "slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every stored document, and its shard if one more is added.

    A document's id and the number of shards decide its place, so copies of
    one text may lie in different shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    docs = with_shard(docs, even_tree(shards, shards), ["doc_id"])
    docs = with_slot(docs, ["doc_id", "text_crc32", "size"])
    docs = with_shard(docs, even_tree(shards + 1, shards), ["doc_id"], prefix="grown_")
    return docs.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard",
                       "region", "rack")
