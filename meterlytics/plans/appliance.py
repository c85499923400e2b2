"""Disaggregated appliance sub-meter (about one reading a minute) jobs.

The path: per-meter outlier zeroing, a one-minute maximum grid with zero
fill, hourly means, then profiles per appliance type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators import filters
from meterlytics.operators import gaps
from meterlytics.operators import outliers
from meterlytics.operators import resample
from meterlytics.operators.cohorts import with_appliance_info
from meterlytics.plans import common

# The two labels under which water heaters are listed; the first is merged
# into the second for type profiles.
WATER_HEATER_LABELS = {"electric water heating appliance": "electric water heater"}
ZERO_Q = 0.99


def listed_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appliance list with each meter once (repeated listings are copies)."""
    return common.appliance_meters(spark, data_dir).dropDuplicates(["meter_id"])


def appliance_outlier_zeroing(spark: SparkSession, data_dir: str, q: float = ZERO_Q) -> DataFrame:
    """Values above the meter's q quantile of positive values set to 0; every row kept."""
    return outliers.zero_meter_outliers(common.appliances(spark, data_dir), q, "apower", "meter_id")


def appliance_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, a gap-free one-minute series of maximum power, empty minutes 0."""
    zeroed = appliance_outlier_zeroing(spark, data_dir)
    return resample.resample_max_fill(zeroed, "1 minute", "apower", "meter_id",
                                      bucket="minute_start")


def appliance_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of each meter's zero-filled one-minute series."""
    grid = appliance_minute_grid(spark, data_dir)
    return resample.downsample(grid, "1 hour", "apower", "meter_id", "minute_start", "hour_start")


def appliance_readings_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of listed meters with their appliance type; unlisted meters dropped.

    The appliance list is small and grows only with the number of meters,
    so the planner may broadcast it under its size threshold.
    """
    return with_appliance_info(common.appliances(spark, data_dir),
                               common.appliance_meters(spark, data_dir))


def appliance_meter_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed meter: type, gaps over one minute, mean gap, span and rows."""
    return gaps.meter_gap_stats(common.appliances(spark, data_dir),
                                common.appliance_meters(spark, data_dir))


def appliance_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appliance type: meters and mean gap count, mean gap and mean span."""
    return gaps.gap_stats_by_label(appliance_meter_gap_stats(spark, data_dir))


def appliance_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly power per appliance type and local hour, with each type's peak."""
    hourly = appliance_hourly_means(spark, data_dir)
    meters = filters.relabel(listed_meters(spark, data_dir), "appl_type", WATER_HEATER_LABELS)
    typed = hourly.join(meters, "meter_id", "inner")
    prof = (typed.groupBy("appl_type", tfn.local_hour("hour_start").alias("hour"))
            .agg(F.avg("apower").alias("mean_w")))
    return prof.withColumn("peak_w", F.max("mean_w").over(Window.partitionBy("appl_type")))


def appliance_type_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wh per day per appliance type (sum of its hourly means), ranked, with the total."""
    prof = appliance_type_profiles(spark, data_dir)
    daily = prof.groupBy("appl_type").agg(F.sum("mean_w").alias("daily_wh"))
    total = daily.agg(F.sum("daily_wh")).scalar()
    return daily.withColumn("total_wh", total).orderBy(F.desc("daily_wh"), F.asc("appl_type"))


def water_heater_meter_hourly(spark: SparkSession, data_dir: str,
                              appl_type: str = "electric water heating appliance") -> DataFrame:
    """Each meter's mean power by local hour of day, for meters of one type."""
    hourly = appliance_hourly_means(spark, data_dir)
    meters = listed_meters(spark, data_dir).where(F.col("appl_type") == F.lit(appl_type))
    chosen = hourly.join(meters.select("meter_id"), "meter_id", "left_semi")
    return (chosen.groupBy("meter_id", tfn.local_hour("hour_start").alias("hour"))
            .agg(F.avg("apower").alias("mean_w"), F.count("*").alias("hours")))


def iso_time_rewrite(readings: DataFrame) -> DataFrame:
    """Text instants like '2019-08-01 03:00:00Z' rewritten as epoch seconds (null if junk)."""
    return readings.select(tfn.iso_to_epoch("datetime").alias("datetime"), "meter_id", "apower")
