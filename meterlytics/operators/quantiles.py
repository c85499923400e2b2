"""Exact and approximate quantiles that never buffer a group's raw rows.

Exact quantiles interpolate linearly between order statistics (the usual
'linear' definition).  Per-meter quantiles are computed from per-value
counts: readings are quantised (kWh to 0.001, W to whole numbers or a few
decimals), so one meter's distinct values are few even when it holds a
large share of all rows; the count step aggregates partially before any
shuffle and the quantile step holds one entry per distinct value.
Fleet-wide quantiles use :func:`ranked_quantiles`, which spreads the
distinct values over buckets so no task holds them all.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from meterlytics.functions.values import present
from meterlytics.session import work_dir


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                 where: Column | None = None) -> DataFrame:
    """Rows per (group, value) over non-null, non-NaN values."""
    cond = present(value) if where is None else present(value) & where
    return (df.where(cond)
            .groupBy(*by, F.col(value).cast("double").alias("_v"))
            .agg(F.count("*").alias("_n")))


def exact_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                   where: Column | None = None, name: str = "bound") -> DataFrame:
    """The q quantile per group, or one row over the whole table when ``by`` is empty.

    Per group, the quantile is taken from the group's value counts, so a
    task holds one group's distinct values.  Over the whole table the
    distributed :func:`ranked_quantiles` is used instead.
    """
    if not by:
        return ranked_quantiles(df, value, [q], where=where).select(F.col("value").alias(name))
    vc = value_counts(df, value, by, where)
    return vc.groupBy(*by).agg(F.percentile("_v", F.lit(q), F.col("_n")).alias(name))


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                    where: Column | None = None) -> DataFrame:
    """Many quantiles at once: one row per (group, p) with ``p`` and ``value``."""
    if not by:
        return ranked_quantiles(df, value, qs, where=where)
    vc = value_counts(df, value, by, where)
    arr = F.array(*[F.lit(float(q)) for q in qs])
    wide = vc.groupBy(*by).agg(F.percentile("_v", arr, F.col("_n")).alias("_vals"))
    return wide.select(
        *by,
        F.posexplode(F.arrays_zip(arr.alias("p"), F.col("_vals").alias("value"))).alias("_i", "_z"),
    ).select(*by, F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def approx_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                    where: Column | None = None, accuracy: int = 100000,
                    name: str = "bound") -> DataFrame:
    """Approximate q quantile from a mergeable sketch (relative rank error 1/accuracy).

    Memory per group is bounded by the accuracy, not by the data, so this is
    the choice for fleet-wide continuous measures.  The result is always one
    of the input values.
    """
    cond = present(value) if where is None else present(value) & where
    return (df.where(cond).groupBy(*by)
            .agg(F.percentile_approx(F.col(value).cast("double"), F.lit(q), F.lit(accuracy)).alias(name)))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                     accuracy: int = 100000) -> DataFrame:
    """Approximate quantile curve: one row per ``p`` with ``value``."""
    arr = F.array(*[F.lit(float(q)) for q in qs])
    wide = (df.where(present(value))
            .agg(F.percentile_approx(F.col(value).cast("double"), arr, F.lit(accuracy)).alias("_vals")))
    return (wide.select(F.posexplode(F.arrays_zip(arr.alias("p"), F.col("_vals").alias("value"))))
            .select(F.col("col.p").alias("p"), F.col("col.value").alias("value")))


def ranked_quantiles(df: DataFrame, value: str, qs: Sequence[float], where: Column | None = None,
                     buckets: int = 256, accuracy: int = 10000) -> DataFrame:
    """Exact fleet-wide quantiles with no task holding more than a bounded set of values.

    1. Rows collapse to per-value counts (partial aggregation), which are
       stored in the work folder, so the readings are scanned once.
    2. A sketch of the distinct values, taken while they are written, gives
       ``buckets`` - 1 split points (bounded numbers, the only thing read by
       the driver), and each value gets its bucket by binary search over them.
    3. Bucket totals (one row per bucket) give each bucket the number of
       rows before it; a running count within each bucket gives every value
       its range of ranks.
    4. The two order statistics around (n - 1) * q are found by an equi-join
       on the bucket and interpolated linearly.

    Returns one row per q with ``p`` and ``value`` (null without values).
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "value_counts"), "counts")
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    written = Observation()
    value_counts(df, value, where=where).observe(
        written, F.percentile_approx("_v", probs, F.lit(accuracy)).alias("points")).write.parquet(path)
    vc = spark.read.parquet(path)
    splits = sorted(set(written.get.get("points") or []))
    if splits:
        edges = [float("-inf")] + splits + [float("inf")]
        binned = Bucketizer(splits=edges, inputCol="_v", outputCol="_b").transform(vc)
        binned = binned.withColumn("_b", F.col("_b").cast("int"))
    else:
        binned = vc.withColumn("_b", F.lit(0))

    totals = binned.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    before_bucket = F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_b", "_bn", F.coalesce(before_bucket, F.lit(0)).alias("_off"))

    targets = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "_qi int, p double")
    n = totals.agg(F.sum("_bn")).scalar()
    pos = (n - 1) * F.col("p")
    ranks = (targets.where(n > 0)
             .select("_qi", pos.alias("_pos"),
                     F.explode(F.array(F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint"))).alias("_r")))
    rank_bucket = ranks.join(F.broadcast(offsets),
                             (F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bn")))

    within = F.sum("_n").over(Window.partitionBy("_b").orderBy("_v")
                              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (binned.join(F.broadcast(offsets.select("_b", "_off")), "_b")
              .withColumn("_start", F.col("_off") + F.coalesce(within, F.lit(0)))
              .select("_b", "_v", "_start", (F.col("_start") + F.col("_n")).alias("_end")))
    hits = (ranked.join(rank_bucket.select("_qi", "_pos", "_r", "_b"), "_b")
            .where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end"))))
    lower, upper = F.floor(F.col("_pos")), F.ceil(F.col("_pos"))
    picked = hits.groupBy("_qi").agg(
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_r") == lower, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_r") == upper, F.col("_v"))).alias("_hi"))
    interp = F.when(upper == lower, F.col("_lo")).otherwise(
        (upper - F.col("_pos")) * F.col("_lo") + (F.col("_pos") - lower) * F.col("_hi"))
    return (targets.join(picked.select("_qi", interp.alias("value")), "_qi", "left")
            .select("p", "value"))
