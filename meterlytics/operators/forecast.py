"""Forecasts of meter series from what was metered on earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn


def _median(values: Column) -> Column:
    """Median of an array without nulls; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    lower, upper = (F.get(ordered, F.floor(x / 2).cast("int")) for x in (size - 1, size))
    return F.when(size > 0, (lower + upper) / 2)


def day_ahead_forecast(slots: DataFrame, first_day: dt.date, lookback: int = 28, key: str = "id",
                       time: str = "slot_start", value: str = "kwh") -> DataFrame:
    """Metered values from the local date ``first_day`` on, each with a forecast made before its day began.

    The forecast for a slot is the median of what its meter used in the same
    local hour on the ``lookback`` days before.  A median suits the long tail
    of household consumption, and all slots of an hour together smooth single
    appliances.  A meter without readings in that time gets the mean of all
    meters in that hour, and 0 if there is none either, so no forecast is null.

    ``slots`` has one value per meter and slot.  A day's hours are collected
    first, so a window holds one row per day of one meter and one hour.
    """
    days = slots.select(key, time, value, F.unix_date(tfn.local_date(time)).alias("_day"), tfn.local_hour(time).alias("_hour"))
    hours = days.groupBy(key, "_day", "_hour").agg(
        F.collect_list(F.struct(time, value)).alias("_slots"), F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    before = Window.orderBy("_day").rangeBetween(-lookback, -1)
    own = hours.withColumn("_past", F.flatten(F.collect_list(F.col(f"_slots.{value}")).over(before.partitionBy(key, "_hour"))))

    fleet = hours.groupBy("_day", "_hour").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    earlier = before.partitionBy("_hour")
    fleet = fleet.select("_day", "_hour", (F.sum("_sum").over(earlier) / F.sum("_n").over(earlier)).alias("_fleet"))
    # One row per hour of the span, so small whatever the number of meters.
    known = own.where(F.col("_day") >= F.unix_date(F.lit(first_day))).join(F.broadcast(fleet), ["_day", "_hour"])
    return (known.withColumn("forecast", F.coalesce(_median(F.col("_past")), "_fleet", F.lit(0.0)))
            .select(key, F.inline("_slots"), "forecast"))
