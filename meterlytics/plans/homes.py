"""Appliances beside the total consumption of the homes that they are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null
from meterlytics.operators.disaggregation import estimate_from_total
from meterlytics.operators.resample import bucket_aggregate
from meterlytics.plans import common
from meterlytics.plans.appliance import appliance_hourly_means
from meterlytics.sources.tables import read_table


def home_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, meter_id): the home of each linked appliance meter, once."""
    return read_table(spark, data_dir, "customer_meter_links").select("customer_id", "meter_id").distinct()


def home_power(spark: SparkSession, data_dir: str, step: str, start: str) -> DataFrame:
    """(customer_id, start, total_w): each home's mean power in every bucket that has a total."""
    totals = bucket_aggregate(read_table(spark, data_dir, "appliance_home_totals"), "customer_id", "datetime", step,
                              {"total_w": F.avg(nan_to_null("aenergy")) * 4}, start)
    return totals.where(F.col("total_w").isNotNull())


def metered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power of each linked appliance meter and of its home, for hours that both have.

    Energy in 15 minutes times 4 is power.  Repeated links count once.
    """
    return (appliance_hourly_means(spark, data_dir).join(home_links(spark, data_dir), "meter_id")
            .join(home_power(spark, data_dir, "1 hour", "hour_start"), ["customer_id", "hour_start"])
            .select("customer_id", "meter_id", "hour_start", tfn.local_hour("hour_start").cast("int").alias("hour"),
                    "apower", "total_w"))


def appliance_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appliance meter and local hour of day: its power as a share of the home's."""
    means = metered_hours(spark, data_dir).groupBy("meter_id", "hour", "customer_id").agg(
        F.count("*").alias("hours"), F.avg("apower").alias("appliance_w"), F.avg("total_w").alias("total_w"))
    return means.withColumn("share_pct", F.when(F.col("total_w") > 0, F.col("appliance_w") * 100 / F.col("total_w")))


def home_total_beside_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home and local hour of day: total power, the sum of its appliance meters, and the rest."""
    hours = metered_hours(spark, data_dir).groupBy("customer_id", "hour_start", "hour").agg(
        F.first("total_w").alias("total_w"), F.sum("apower").alias("appliances_w"))
    means = hours.groupBy("customer_id", "hour").agg(
        F.count("*").alias("hours"), F.avg("total_w").alias("total_w"), F.avg("appliances_w").alias("appliances_w"))
    return means.withColumn("unmetered_w", F.col("total_w") - F.col("appliances_w"))


def home_load_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each appliance drew in every 15 minutes beside an estimate from its home's total power.

    The estimates show how well homes without appliance meters could be split.
    """
    drawn = bucket_aggregate(common.appliances(spark, data_dir), "meter_id", "datetime", "15 minutes",
                             {"actual_w": F.avg(nan_to_null("apower"))}, "slot_start").where(F.col("actual_w").isNotNull())
    slots = (drawn.join(home_links(spark, data_dir), "meter_id")
             .join(home_power(spark, data_dir, "15 minutes", "slot_start"), ["customer_id", "slot_start"])
             .select("meter_id", "slot_start", "customer_id", "total_w", "actual_w"))
    return estimate_from_total(slots)
