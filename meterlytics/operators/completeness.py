"""Daily record counts, completeness bands and coverage of household meters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.functions import time as tfn
from meterlytics.functions.binning import band_index, band_table
from meterlytics.functions.values import above, present


def daily_record_counts(df: DataFrame, value: str = "value", key: str = "id",
                        time: str = "datetime", tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Non-null, non-NaN values per meter and local day; days without rows are absent.

    A day whose rows are all missing gives 0.  Partial aggregation collapses
    each task's rows per (meter, day) before the shuffle.
    """
    return (df.withColumn("day", tfn.local_date(time, tz))
            .groupBy(key, "day")
            .agg(F.count_if(present(value)).alias("value")))


def record_count_frequencies(daily: DataFrame, count: str = "value") -> DataFrame:
    """Meter-days per distinct daily count."""
    return (daily.groupBy(F.col(count).alias("records"))
            .agg(F.count("*").alias("meter_days")))


def banded_counts(spark, values: DataFrame, col: str, edges: Sequence[float], closed: str,
                  count_name: str, edge_type: T.DataType = T.DoubleType(), times: str | None = None) -> DataFrame:
    """Rows per band of ``col`` with every band present (0 when empty).

    ``times`` names a column with the number of equal rows that a row stands for.
    """
    rows = F.col(times) if times else F.lit(1)
    counts = (values.select(band_index(col, edges, closed).alias("band"), rows.alias("_rows"))
              .where(F.col("band").isNotNull())
              .groupBy("band").agg(F.sum("_rows").alias(count_name)))
    bands = band_table(spark, edges, edge_type)
    return (F.broadcast(bands).join(counts, "band", "left")
            .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")))


def completeness_bands(daily: DataFrame, edges: Sequence[int] = (0, 72, 76, 81, 86, 91, 96),
                       count: str = "value", times: str | None = None) -> DataFrame:
    """Meter-days per right-closed band of daily count, with shares, highest first.

    Counts outside every band (such as days with more than 96 records) are
    left out of the share's denominator too.  The frequencies of daily counts
    serve as well as the counts, with ``times`` naming their meter-days.
    """
    spark = daily.sparkSession
    banded = banded_counts(spark, daily, count, edges, "right", "meter_days", T.IntegerType(), times)
    total = banded.agg(F.sum("meter_days")).scalar()
    return (banded
            .select("lo", "hi", "meter_days",
                    F.try_divide(F.col("meter_days") * F.lit(100.0), total).alias("share_pct"))
            .orderBy(F.desc("lo")))


def record_count_histogram(daily: DataFrame, lo: float = 0.0, hi: float = 96.0, bins: int = 10,
                           count: str = "value", times: str | None = None) -> DataFrame:
    """Equal bins over [lo, hi], each [a, b) except the last, which is closed; ``times`` as in completeness_bands."""
    from meterlytics.functions.binning import equal_edges
    spark = daily.sparkSession
    edges = equal_edges(lo, hi, bins)
    banded = banded_counts(spark, daily, count, edges, "histogram", "meter_days", times=times)
    return banded.select(F.col("band").alias("bin"), "lo", "hi", "meter_days")


def days_per_meter(daily: DataFrame, more_than: int = 91, count: str = "value",
                   key: str = "id") -> DataFrame:
    """Per meter: days with a daily count and days whose count is > more_than."""
    return daily.groupBy(key).agg(F.count("*").alias("days"),
                                  F.count_if(F.col(count) > F.lit(more_than)).alias("complete_days"))


def _coverage(days: DataFrame, edges: Sequence[int], closed: str) -> DataFrame:
    spark = days.sparkSession
    all_ = banded_counts(spark, days, "days", edges, closed, "meters_all", T.IntegerType())
    comp = banded_counts(spark, days.where(F.col("complete_days") > 0), "complete_days", edges,
                         closed, "meters_complete", T.IntegerType())
    both = all_.join(comp.select("band", "meters_complete"), "band")
    return _with_shares(both)


def _with_shares(both: DataFrame) -> DataFrame:
    totals = both.agg(F.struct(F.sum("meters_all").alias("a"),
                               F.sum("meters_complete").alias("c"))).scalar()
    return both.select(
        "lo", "hi", "meters_all", "meters_complete",
        F.try_divide(F.col("meters_all") * F.lit(100.0), totals.getField("a")).alias("pct_all"),
        F.try_divide(F.col("meters_complete") * F.lit(100.0), totals.getField("c")).alias("pct_complete"))


def coverage_bands(days: DataFrame, width: int = 60, last: int = 690) -> DataFrame:
    """Meters per right-closed band of observed and complete days, highest first.

    Edges are the multiples of ``width`` below the largest day count M,
    then ``last``.  The band table is derived from M inside the plan (a
    one-row aggregate), and each meter's band follows by integer arithmetic,
    so there is no range join and nothing is read back to the driver.
    """
    m = days.agg(F.max("days").alias("_m"))
    k_count = F.ceil(F.col("_m") / F.lit(float(width))).cast("int")
    bands = (m.select(F.explode(F.sequence(F.lit(0), k_count - 1)).alias("band"), k_count.alias("_k"))
             .select("band",
                     (F.col("band") * width).cast("int").alias("lo"),
                     F.when(F.col("band") == F.col("_k") - 1, F.lit(last))
                     .otherwise((F.col("band") + 1) * width).cast("int").alias("hi")))

    def counted(values: DataFrame, col: str, name: str) -> DataFrame:
        v = F.col(col)
        idx = F.least(F.ceil(v / F.lit(float(width))).cast("int") - 1, F.col("_k") - 1)
        assigned = values.withColumn("_k", m.select(k_count).scalar()).select(
            F.when((v > 0), idx).alias("band"), v.alias("_v"))
        inside = assigned.join(F.broadcast(bands), "band").where(
            (F.col("_v") > F.col("lo")) & (F.col("_v") <= F.col("hi")))
        return inside.groupBy("band").agg(F.count("*").alias(name))

    all_ = counted(days, "days", "meters_all")
    comp_ = counted(days.where(F.col("complete_days") > 0), "complete_days", "meters_complete")
    both = (bands.join(all_, "band", "left").join(comp_, "band", "left")
            .select("lo", "hi",
                    F.coalesce("meters_all", F.lit(0)).cast("bigint").alias("meters_all"),
                    F.coalesce("meters_complete", F.lit(0)).cast("bigint").alias("meters_complete")))
    return _with_shares(both).orderBy(F.desc("lo"))


def coverage_years(days: DataFrame, edges: Sequence[int] = (0, 365, 730)) -> DataFrame:
    """Meters per left-closed band of observed and complete days, highest first."""
    return _coverage(days, list(edges), "left").orderBy(F.desc("lo"))


def keep_complete_days(df: DataFrame, more_than: int = 91, value: str = "value",
                       key: str = "id", time: str = "datetime",
                       tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Readings of meter-days with more than ``more_than`` values, with ``records_of_day``.

    Daily counts are aggregated (partially, before the shuffle) and joined
    back on (meter, day); no window buffers a whole meter-day.
    """
    keyed = df.withColumn("_day", tfn.local_date(time, tz))
    counts = (keyed.groupBy(key, "_day").agg(F.count_if(present(value)).alias("records_of_day"))
              .where(F.col("records_of_day") > F.lit(more_than)))
    return keyed.join(counts, [key, "_day"], "inner").select(*df.columns, "records_of_day")


def yearly_coverage(df: DataFrame, per_day: int = 1440, key: str = "id", time: str = "datetime",
                    tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Per meter and local year: first and last instant, rows and equivalent days."""
    return (df.withColumn("year", tfn.local_year(time, tz))
            .groupBy(key, "year")
            .agg(F.min(time).alias("first_datetime"), F.max(time).alias("last_datetime"),
                 F.count("*").alias("readings"))
            .withColumn("equivalent_days", F.col("readings") / F.lit(float(per_day))))


def meter_quality_summary(df: DataFrame, cap: float = 1.13, more_than: int = 91,
                          value: str = "value", key: str = "id", time: str = "datetime",
                          tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """One data-quality line per meter.

    Rows first collapse to distinct (meter, instant, value) with a row count
    (null and NaN stay separate values), which also gives the repeats; both
    summaries below are partial aggregates of that table.
    """
    v = F.col(value)
    pairs = df.groupBy(key, time, value).agg(F.count("*").alias("_n"))
    n = F.col("_n")
    per_meter = pairs.groupBy(key).agg(
        F.sum(n).alias("readings"),
        F.count("*").alias("_pairs"),
        F.sum(F.when(~present(value), n).otherwise(0)).alias("missing"),
        F.sum(F.when(present(value) & (v == 0), n).otherwise(0)).alias("zeros"),
        F.sum(F.when(present(value) & (v < 0), n).otherwise(0)).alias("negatives"),
        F.sum(F.when(above(value, cap), n).otherwise(0)).alias("above_cap"),
        F.min(time).alias("first_datetime"), F.max(time).alias("last_datetime"))
    per_day = (pairs.withColumn("_day", tfn.local_date(time, tz))
               .groupBy(key, "_day").agg(F.sum(F.when(present(value), n).otherwise(0)).alias("_c"))
               .groupBy(key).agg(F.count("*").alias("days"),
                                 F.count_if(F.col("_c") > F.lit(more_than)).alias("complete_days")))
    return per_meter.join(per_day, key).select(
        key, F.col("readings").cast("bigint"),
        (F.col("readings") - F.col("_pairs")).cast("bigint").alias("repeated"),
        F.col("missing").cast("bigint"), F.col("zeros").cast("bigint"),
        F.col("negatives").cast("bigint"), F.col("above_cap").cast("bigint"),
        F.col("days").cast("bigint"), F.col("complete_days").cast("bigint"),
        "first_datetime", "last_datetime")
