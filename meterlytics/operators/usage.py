"""Water-heater usage per day: ON intervals, energy, single and heavy use days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators.resample import spread


def daily_usage(grid: DataFrame, key: str = "id", bucket: str = "minute_start",
                power: str = "power", flag: str = "reconstructed",
                tz: str = tfn.DEFAULT_TZ, year: int | None = None) -> DataFrame:
    """Per meter and local day of a gap-free grid: records, total power, filled rows, ON intervals.

    An ON interval starts at a row with power > 0 whose previous grid row of
    the same meter and day is not > 0; the day's first row counts when it is
    > 0.  A filled zero therefore splits a run, and a run across midnight
    counts on both days.  The window is partitioned by (meter, day), so no
    task holds more than one meter-day of grid rows.
    """
    g = grid.withColumn("day", tfn.local_date(bucket, tz))
    if year is not None:
        g = g.where(F.year("day") == F.lit(year))
    w = Window.partitionBy(key, "day").orderBy(bucket)
    on = F.col(power) > 0
    prev_on = F.coalesce(F.lag(on).over(w), F.lit(False))
    g = spread(g, key, "day").withColumn("_start", on & ~prev_on)
    return g.groupBy(key, "day").agg(
        F.count("*").alias("records"),
        F.sum(power).alias("total_power"),
        F.count_if(F.col(flag)).alias("filled"),
        F.count_if(F.col("_start")).alias("on_intervals"))


def on_duration_stats(minutes: DataFrame, key: str = "id", bucket: str = "minute_start",
                      power: str = "power") -> DataFrame:
    """Per meter: number and length statistics of its runs of consecutive minutes with power > 0.

    ``minutes`` needs the observed minutes only, as a missing one ends a run.
    Runs are found within each day, so no task sorts a whole series; then the
    few runs that touch midnight are joined across it.
    """
    on = minutes.where(F.col(power) > 0).select(key, bucket, F.floor(F.col(bucket) / tfn.DAY).alias("_day"))
    place = F.row_number().over(Window.partitionBy(key, "_day").orderBy(bucket))
    pieces = (spread(on, key, "_day").withColumn("_run", F.col(bucket) - place * 60).groupBy(key, "_day", "_run")
              .agg(F.min(bucket).alias("_from"), (F.max(bucket) + 60).alias("_to")))
    series = Window.partitionBy(key).orderBy("_from")
    starts = F.coalesce(F.lag("_to").over(series) != F.col("_from"), F.lit(True)).cast("int")
    runs = (pieces.withColumn("_starts", starts).withColumn("_n", F.sum("_starts").over(series))
            .groupBy(key, "_n").agg(((F.max("_to") - F.min("_from")) / 60).cast("bigint").alias("_minutes")))
    lengths = runs.groupBy(key, "_minutes").agg(F.count("*").alias("_times"))
    quartiles = F.percentile("_minutes", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_times"))
    summary = runs.groupBy(key).agg(F.count("*").alias("intervals"), F.avg("_minutes").alias("mean_min"),
                                    F.stddev_samp("_minutes").alias("std_min"), F.min("_minutes").alias("min_min"),
                                    F.max("_minutes").alias("max_min"))
    return (minutes.select(key).distinct().join(summary, key, "left")
            .join(lengths.groupBy(key).agg(quartiles.alias("_q")), key, "left")
            .select(key, F.coalesce("intervals", F.lit(0)).cast("bigint").alias("intervals"), "mean_min", "std_min",
                    "min_min", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25_min", "q50_min", "q75_min"))],
                    "max_min"))


def single_use_days(usage: DataFrame, min_total: float = 100000, max_filled: int = 144) -> DataFrame:
    """Days with exactly one ON interval, total > min_total and filled < max_filled."""
    return usage.where((F.col("on_intervals") == 1) & (F.col("total_power") > F.lit(min_total))
                       & (F.col("filled") < F.lit(max_filled)))


def heavy_use_days(usage: DataFrame, more_than: int = 10, min_total: float | None = 159052,
                   max_filled: int = 144) -> DataFrame:
    """Days with more than ``more_than`` ON intervals and an above-average total.

    ``min_total=None`` computes the threshold as the mean total over days
    with any use, a scalar subquery evaluated once.
    """
    cond = (F.col("on_intervals") > F.lit(more_than)) & (F.col("filled") < F.lit(max_filled))
    if min_total is not None:
        return usage.where(cond & (F.col("total_power") > F.lit(float(min_total))))
    mean = usage.where(F.col("total_power") > 0).agg(F.avg("total_power")).scalar()
    return usage.where(cond & (F.col("total_power") > mean))


def daily_energy(grid: DataFrame, key: str = "id", bucket: str = "minute_start",
                 power: str = "power", step_seconds: int = 60,
                 tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Wh per meter and local day: sum of power times the step in hours."""
    return (grid.withColumn("day", tfn.local_date(bucket, tz))
            .groupBy(key, "day")
            .agg((F.sum(power) * F.lit(step_seconds / 3600.0)).alias("energy_wh"),
                 F.count("*").alias("minutes")))
