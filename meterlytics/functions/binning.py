"""Band tables and band assignment for completeness and coverage reports.

Bands are given by explicit edges.  ``closed='right'`` makes (lo, hi] bands,
``'left'`` makes [lo, hi) bands and ``'histogram'`` makes [lo, hi) bands
whose last one also takes hi.  Values outside every band get a null index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def equal_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Edges of ``bins`` equal bins over [lo, hi]."""
    return [lo + (hi - lo) * i / bins for i in range(bins + 1)]


def band_index(value, edges: Sequence[float], closed: str = "right") -> Column:
    """1-based index of the band holding ``value``, null when outside all."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    last = len(edges) - 2
    for i in range(len(edges) - 1):
        lo, hi = F.lit(edges[i]), F.lit(edges[i + 1])
        if closed == "right":
            cond = (v > lo) & (v <= hi)
        elif closed == "left":
            cond = (v >= lo) & (v < hi)
        elif closed == "histogram":
            cond = (v >= lo) & ((v < hi) | (F.lit(i == last) & (v == hi)))
        else:
            raise ValueError(f"unknown closure {closed!r}")
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr


def band_table(spark: SparkSession, edges: Sequence[float],
               edge_type: T.DataType = T.DoubleType()) -> DataFrame:
    """One row per band: ``band`` (1-based), ``lo`` and ``hi``."""
    rows = [(i + 1, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    schema = T.StructType([
        T.StructField("band", T.IntegerType(), False),
        T.StructField("lo", edge_type, False),
        T.StructField("hi", edge_type, False),
    ])
    if isinstance(edge_type, T.IntegerType):
        rows = [(b, int(lo), int(hi)) for b, lo, hi in rows]
    else:
        rows = [(b, float(lo), float(hi)) for b, lo, hi in rows]
    return spark.createDataFrame(rows, schema)
