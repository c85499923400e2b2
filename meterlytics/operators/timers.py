"""Days on which a heater's timer is in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.ids import stripped


def date_or(text: str, open_end: str) -> Column:
    """Text like 2019-08-01 as a date; anything else, also an impossible date, leaves the range open."""
    day = stripped(text)
    return F.coalesce(F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date")), F.lit(open_end).cast("date"))


def timed_ranges(links: DataFrame, key: str = "id", valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """(key, first, last): the date ranges, both ends included, in which a heater has at least one link.

    Links that overlap or repeat are merged, so a day lies in one range at
    most.  Links that end before they begin cover nothing.
    """
    ranges = (links.select(key, date_or(valid_from, "0001-01-01").alias("first"), date_or(valid_to, "9999-12-31").alias("last"))
              .where("first <= last"))
    by_start = Window.partitionBy(key).orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    return (starts.withColumn("_range", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range"))


def with_timed(days: DataFrame, links: DataFrame, key: str = "id", day: str = "day") -> DataFrame:
    """``days`` with ``timed``, true where a link of the heater covers the date."""
    ranges = timed_ranges(links, key).withColumnRenamed(key, "_key")
    covered = (F.col(key) == F.col("_key")) & F.col(day).between(F.col("first"), F.col("last"))
    return days.join(ranges, covered, "left").select(*days.columns, F.col("_key").isNotNull().alias("timed"))
