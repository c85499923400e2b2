"""Estimates of single appliances' power from the total power of their home."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn


def estimate_from_total(slots: DataFrame, groups: int = 5, least: int = 8, step: float = 4.0, key: str = "meter_id",
                        time: str = "slot_start", total: str = "total_w", power: str = "actual_w") -> DataFrame:
    """``slots`` with ``estimated_w``, what an appliance usually draws at such a total on other days.

    Local dates are dealt into ``groups``, and an estimate comes from the other
    groups only, so no appliance reading has a part in the estimates of its own
    date.  It is the median of the meter's power in slots whose home drew about
    as much; the square roots of such totals lie in one interval of ``step``.
    With fewer than ``least`` such slots it is the median of all the meter's
    slots, and for a meter with no other dates the fleet's share of the total.
    No estimate is null.
    """
    own = slots.withColumn("_level", F.floor(F.sqrt(F.greatest(F.col(total), F.lit(0.0))) / step)).withColumn(
        "_group", F.pmod(F.unix_date(tfn.local_date(time)), F.lit(groups)))
    rest = F.filter(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: g != F.col("_group"))
    taught = own.select(key, "_level", total, power, F.explode(rest).alias("_group"))
    at_level = (taught.groupBy(key, "_group", "_level").agg(F.median(power).alias("_at_level"), F.count("*").alias("_n"))
                .where(F.col("_n") >= least).drop("_n"))
    usual = taught.groupBy(key, "_group").agg(F.median(power).alias("_usual"))
    share = taught.groupBy("_group").agg(F.sum(power).alias("_part"), F.sum(total).alias("_whole")).where("_whole > 0")
    # One row per group of dates, whatever the size of the fleet.
    known = (own.join(at_level, [key, "_group", "_level"], "left").join(usual, [key, "_group"], "left")
             .join(F.broadcast(share), "_group", "left"))
    estimate = F.coalesce("_at_level", "_usual", F.col(total) * F.col("_part") / F.col("_whole"), F.lit(0.0))
    return known.select(*slots.columns, estimate.alias("estimated_w"))
