"""Time ranges, distinct counts and summary statistics of reading tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.values import nan_to_null, present
from meterlytics.operators.quantiles import exact_quantile, ranked_quantiles


def time_range(df: DataFrame, by: Sequence[str] = (), time: str = "datetime") -> DataFrame:
    """First and last instant and row count, overall or per key."""
    return df.groupBy(*by).agg(F.min(time).alias("first_datetime"),
                               F.max(time).alias("last_datetime"),
                               F.count("*").alias("readings"))


def common_time_range(a: DataFrame, b: DataFrame, time: str = "datetime") -> DataFrame:
    """One row: the later of two first instants and the earlier of two last ones.

    Both are null when either side has no rows.
    """
    ra = a.agg(F.min(time).alias("_a0"), F.max(time).alias("_a1"))
    rb = b.agg(F.struct(F.min(time).alias("lo"), F.max(time).alias("hi"))).scalar()
    b0, b1 = rb.getField("lo"), rb.getField("hi")
    ok = F.col("_a0").isNotNull() & b0.isNotNull()
    return ra.select(F.when(ok, F.greatest(F.col("_a0"), b0)).alias("start_datetime"),
                     F.when(ok, F.least(F.col("_a1"), b1)).alias("end_datetime"))


def distinct_count(df: DataFrame, key: str, source: str) -> DataFrame:
    """One row: exact distinct keys and rows of a table."""
    return df.agg(F.lit(source).alias("source"),
                  F.count_distinct(key).alias("meters"),
                  F.count("*").alias("rows"))


def describe_values(df: DataFrame, value: str, source: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of non-null, non-NaN values.

    Moments come from one partial aggregate; quartiles from per-value counts.
    """
    v = nan_to_null(value).cast("double")
    moments = df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                     F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                     F.max(v).alias("max"))
    quart = ranked_quantiles(df, value, [0.25, 0.5, 0.75]).agg(F.struct(
        *[F.max(F.when(F.col("p") == q, F.col("value"))).alias(n)
          for q, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])).scalar()
    return moments.select(
        F.lit(source).alias("source"), "n", "mean", "std", "min",
        *[quart.getField(n).alias(n) for n in ("q25", "q50", "q75")], "max")


def positive_stats(df: DataFrame, value: str, source: str) -> DataFrame:
    """Count, median and mean of values > 0 (null and NaN excluded)."""
    pos = present(value) & (F.col(value) > 0)
    v = F.when(pos, F.col(value).cast("double"))
    moments = df.agg(F.count(v).alias("positives"), F.avg(v).alias("mean"))
    med = exact_quantile(df, value, 0.5, where=F.col(value) > 0, name="median").scalar()
    return moments.select(F.lit(source).alias("source"), F.col("positives").cast("bigint"),
                          med.alias("median"), "mean")
