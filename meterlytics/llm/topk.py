"""Exact top-k search by inner product in a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.common import quoted, stored
from meterlytics.sources.tables import read_table

#: Vectors in a block of the index, and queries that one task searches for in it.
BLOCK_ROWS = QUERY_ROWS = 8192

#: Integer types by size, each with its largest value.
INTEGERS = {"tinyint": 2**7 - 1, "smallint": 2**15 - 1, "int": 2**31 - 1, "bigint": 2**63 - 1}


def quantised(vectors: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with every component as floor(scale * x).

    Rows without an id, without a vector or with a null, infinite or NaN
    component take no part.  Rows that repeat an id count once, with the
    smallest vector.
    """
    x = F.transform(quoted(vector), lambda c: c.cast("double"))
    return (vectors.select(F.col(quoted(id_col)).cast("bigint").alias("id"), x.alias("x"))
            .where(F.col("id").isNotNull() & F.forall("x", lambda c: F.coalesce(
                ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))))
            .groupBy("id").agg(F.min("x").alias("x"))
            .select("id", F.transform("x", lambda c: F.floor(c * scale)).alias("v")))


def _rows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors as rows."""
    table = table.combine_chunks().sort_by("id")
    vectors = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), vectors.reshape(-1, width).astype(np.int64)


class SlicedIndex:
    """A block of vectors as one bitmap over its rows for every bit of every attribute."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        self.low = int(vectors.min(initial=0))
        shifted = (vectors - self.low).astype(np.uint64)
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        padded = np.zeros((vectors.shape[1], -(-self.rows // 64) * 64), np.uint64)
        padded[:, :self.rows] = shifted.T
        self.slices = np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=1,
                                            bitorder="little").view(np.uint64) for b in range(self.bits)], axis=1)
        self.all = np.packbits(np.arange(padded.shape[1]) < self.rows, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices, lowest first, of a sum that orders the rows as their inner product with ``query``.

        Each set bit of a weight adds the attribute's slices, shifted; a
        negative weight adds their complement.  Full adders turn three bitmaps of
        one place into a sum there and a carry in the next.
        """
        columns: list[list[np.ndarray]] = []
        for bit in range(int(np.abs(query).max(initial=0)).bit_length()):
            chosen = np.flatnonzero((np.abs(query) >> bit) & 1)
            flip = np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None]
            for b in range(self.bits):
                while len(columns) <= bit + b:
                    columns.append([])
                columns[bit + b].append(self.slices[chosen, b] ^ flip)
        out, place = [], 0
        while place < len(columns):
            maps = np.concatenate(columns[place]) if columns[place] else self.all[None] & np.uint64(0)
            while len(maps) > 1:
                third = max(1, len(maps) // 3)
                a, b = maps[:third], maps[third:2 * third]
                c = maps[2 * third:3 * third] if len(maps) > 2 else np.zeros_like(a)
                odd = a ^ b
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1].append((a & b) | (odd & c))
                maps = np.concatenate((odd ^ c, maps[3 * third:]))
            out.append(maps[0])
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the k best rows, equal ones by row; ``without`` lists rows left out."""
        sure, open_rows = np.zeros_like(self.all), self.all.copy()
        for row in without:
            open_rows[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for bitmap in reversed(self.sums(query)):
            higher = sure | (open_rows & bitmap)
            found = int(np.bitwise_count(higher).sum())
            if found > k:
                open_rows &= bitmap
            else:
                sure, open_rows = higher, open_rows & ~bitmap
                if found == k:
                    break
        rows, ties = _set_bits(sure), _set_bits(open_rows)
        rows = np.concatenate((rows, ties[:max(0, k - len(rows))]))
        scores = self.vectors[rows] @ query
        order = np.lexsort((rows, -scores))
        return rows[order], scores[order]


def _set_bits(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best vectors for each query by integer inner product.

    Vectors and queries are dealt into blocks of bounded size, and each block of
    queries meets each block of vectors in one group.  So a block of the index is
    shuffled once for every ``QUERY_ROWS`` queries, in the smallest integer type
    that holds all components.  A group gives its own k best rows for a query; the
    best of those are the answer.  A query never finds its own id.  Equal scores
    go by smaller id.  With fewer than k others, all are returned; shorter vectors
    count as ended by zeros.
    """
    spark = vectors.sparkSession
    found = stored(spark, quantised(vectors, id_col, vector, scale), "vectors")
    asked = stored(spark, quantised(queries, id_col, vector, scale), "queries")
    sizes = [x.agg(F.count("*"), F.max(F.size("v")), F.max(F.greatest(-F.array_min("v"), F.array_max("v")))).first()
             for x in (found, asked)]
    blocks, parts = (max(1, -(-n // rows)) for (n, _, _), rows in zip(sizes, (BLOCK_ROWS, QUERY_ROWS)))
    width, largest = (max(1, *(x[i] or 0 for x in sizes)) for i in (1, 2))
    kind = next(name for name, most in INTEGERS.items() if largest <= most)

    def grouped(rows: DataFrame, count: int, step: int, others: int, other_step: int):
        """Rows in ``count`` blocks, each in one group with every block of the other side; a group is a task."""
        filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("v")))
        groups = F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda other: (
            F.pmod(F.xxhash64("id"), F.lit(count)) * step + other * other_step).cast("int"))
        return (rows.select("id", filled.cast(f"array<{kind}>").alias("v"), F.explode(groups).alias("group"))
                .repartitionById(blocks * parts, "group").groupBy("group"))

    def search(index: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, rows = _rows(index, width)
        sliced, out = SlicedIndex(rows), []
        for query_id, query in zip(*_rows(wanted, width)):
            own = np.searchsorted(ids, query_id)
            best, scores = sliced.top(query, k, [own] if own < len(ids) and ids[own] == query_id else [])
            out.append((np.full(len(best), query_id), ids[best], scores))
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*out)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = grouped(found, blocks, parts, parts, 1).cogroup(grouped(asked, parts, 1, blocks, parts)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, one_in: int = 20) -> DataFrame:
    """The 20 best matches among all stored embeddings for every one whose id is divisible by ``one_in``."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.where(F.col("vec_id") % one_in == 0))
