"""Demand of household meters: tail of the readings, peaks per day, coincidence per department, forecasts and level shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null
from meterlytics.operators import filters
from meterlytics.operators.forecast import day_ahead_forecast
from meterlytics.operators.quantiles import exact_quantiles
from meterlytics.operators.resample import bucket_aggregate
from meterlytics.operators.shifts import level_shifts
from meterlytics.plans import common
from meterlytics.plans.household import DROP_ABOVE_KWH

TAIL = (0.8, 0.9, 0.95, 0.975, 0.98, 0.985, 0.99, 0.995, 1.0)


def metered_slots(spark: SparkSession, data_dir: str, since: dt.date | None = None) -> DataFrame:
    """Mean kWh of every meter and 15-minute slot that has a reading of at most 2.186 kWh.

    These are the slots of the refilled grid that aren't reconstructed, found
    without building the grid.  ``since`` leaves out earlier local dates.
    """
    readings = common.household(spark, data_dir)
    if since is not None:
        readings = readings.where(F.col("datetime") >= tfn.first_instant(since))
    kept = filters.drop_above(readings, DROP_ABOVE_KWH)
    slots = bucket_aggregate(kept, "id", "datetime", "15 minutes", {"kwh": F.avg(nan_to_null("value"))}, "slot_start")
    return slots.where(F.col("kwh").isNotNull())


def household_tail_quantiles(spark: SparkSession, data_dir: str, qs: tuple[float, ...] = TAIL) -> DataFrame:
    """Exact upper quantiles of positive consumption, from which a cap for outliers is chosen."""
    return exact_quantiles(common.household(spark, data_dir), "value", qs, where=F.col("value") > 0)


def meter_day_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and local day: peak and mean demand in W, and how far the peak stands out."""
    watts = F.col("kwh") * 4000
    days = metered_slots(spark, data_dir).groupBy("id", tfn.local_date("slot_start").alias("day")).agg(
        F.count("*").alias("slots"), F.max(watts).alias("peak_w"), F.avg(watts).alias("mean_w"))
    return days.withColumn("peak_to_mean", F.when(F.col("mean_w") > 0, F.col("peak_w") / F.col("mean_w")))


def department_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and local month: the highest demand at one time against the sum of the meters' own peaks."""
    place = common.attributes(spark, data_dir).select(F.col("customer_id").alias("id"), "department")
    demand = (metered_slots(spark, data_dir).withColumn("kw", F.col("kwh") * 4).join(place, "id", "left")
              .withColumn("month", tfn.month_label("slot_start")))
    together = (demand.groupBy("department", "month", "slot_start").agg(F.sum("kw").alias("kw"))
                .groupBy("department", "month")
                .agg(F.max(F.struct("kw", "slot_start")).alias("top")))
    alone = (demand.groupBy("department", "month", "id").agg(F.max("kw").alias("kw"))
             .groupBy("department", "month").agg(F.count("*").alias("meters"), F.sum("kw").alias("sum_of_peaks_kw")))
    both = alone.alias("a").join(together.alias("t"), F.col("a.department").eqNullSafe(F.col("t.department"))
                                 & (F.col("a.month") == F.col("t.month")))
    return both.select("a.department", "a.month", "meters", F.col("top.kw").alias("coincident_kw"),
                       F.col("top.slot_start").alias("peak_slot"), "sum_of_peaks_kw",
                       F.when(F.col("sum_of_peaks_kw") > 0, F.col("top.kw") / F.col("sum_of_peaks_kw"))
                       .alias("coincidence"))


def household_day_ahead_forecast(spark: SparkSession, data_dir: str, days: int = 28, lookback: int = 28) -> DataFrame:
    """Every metered slot of the last ``days`` local dates beside what was forecast the evening before."""
    latest = common.household(spark, data_dir).agg(F.max("datetime")).first()[0]
    first = tfn.date_of(latest or 0) - dt.timedelta(days=days - 1)
    slots = metered_slots(spark, data_dir, since=first - dt.timedelta(days=lookback))
    return day_ahead_forecast(slots, first, lookback).select(
        "id", "slot_start", F.col("kwh").alias("actual_kwh"), F.col("forecast").alias("forecast_kwh"))


def household_level_shifts(spark: SparkSession, data_dir: str, more_than: int = 91) -> DataFrame:
    """Per meter, the day on which its consumption changed most against the fleet's.

    Finds faulty meters, theft and homes that fell vacant.  A day counts if more
    than ``more_than`` of its 96 slots were metered.  Its level is its mean over
    the mean of all meters that day, so seasons and holidays cancel out.
    """
    days = (metered_slots(spark, data_dir).groupBy("id", tfn.local_date("slot_start").alias("day"))
            .agg(F.count("*").alias("slots"), F.avg("kwh").alias("kwh")).where(F.col("slots") > more_than))
    fleet = days.groupBy("day").agg(F.avg("kwh").alias("fleet_kwh")).where(F.col("fleet_kwh") > 0)
    # The fleet has one row per date.
    levels = days.join(F.broadcast(fleet), "day").select("id", "day", (F.col("kwh") / F.col("fleet_kwh")).alias("level"))
    return level_shifts(levels)
