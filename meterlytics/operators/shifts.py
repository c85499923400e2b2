"""The day on which a meter's consumption changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_shifts(days: DataFrame, least_days: int = 7, key: str = "id", day: str = "day", level: str = "level") -> DataFrame:
    """Per meter, the split of its days into two spans that its two mean levels describe best.

    ``days`` has one level per meter and day.  Each span has at least
    ``least_days`` days, so meters with fewer than twice as many are left out.
    ``explained`` is the part of the squared deviations that the split takes
    away, null if all levels are equal.  Of equally good days the earliest wins.

    A split takes away s² · n / (k · (n - k)), where s is the sum of the first k
    deviations from the mean of all n days, so one pass in date order weighs all
    of them.  A window holds one row for each day of one meter.
    """
    meter = Window.partitionBy(key)
    earlier = meter.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    n, k, s, mean = (F.col(c) for c in ("_n", "_k", "_s", "_mean"))
    off = F.col(level) - mean
    splits = (days.select(key, day, level, F.count("*").over(meter).alias("_n"), F.avg(level).over(meter).alias("_mean"))
              .where(n >= 2 * least_days)
              .select("*", F.count("*").over(earlier).alias("_k"), F.sum(off).over(earlier).alias("_s"),
                      F.sum(off * off).over(meter).alias("_spread"))
              .where(k.between(least_days, n - least_days))
              .withColumn("_gain", s * s * n / (k * (n - k)))
              .withColumn("_most", F.max("_gain").over(meter)))
    # Equal levels differ from their mean by rounding only.
    flat = F.col("_spread") <= n * F.pow(mean * 1e-12, F.lit(2))
    best = splits.where(flat | (F.col("_most") - F.col("_gain") <= F.col("_spread") * 1e-9)).groupBy(key).agg(F.min(F.struct(
        F.col(day).alias("change_day"), k.alias("days_before"), (n - k).alias("days_after"),
        (mean + s / k).alias("level_before"), (mean - s / (n - k)).alias("level_after"),
        F.when(~flat, F.col("_most") / F.col("_spread")).alias("explained"))).alias("_best"))
    return best.select(key, "_best.*")
