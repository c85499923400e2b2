"""Load-shape clustering of household meter-days.

Each meter-day becomes a 96-slot vector of its 15-minute means divided by
their total, so days cluster by shape rather than size.
Vectors are built per (meter, day) — a bounded group of at most 96 bucket
aggregates — and clustered with Spark ML's distributed k-means.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import present
from meterlytics.plans import common
from meterlytics.session import work_dir

SLOTS = 96


def day_slots(readings: DataFrame, value: str = "value", key: str = "id", time: str = "datetime",
              tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Per meter-day with readings: observed consumption ``daily_kwh`` and the mean of each observed slot."""
    slot = tfn.local_hour(time, tz) * 4 + F.floor(tfn.local_minute(time, tz) / 15)
    slots = (readings.where(present(value))
             .groupBy(key, tfn.local_date(time, tz).alias("day"), slot.cast("int").alias("slot"))
             .agg(F.avg(F.col(value).cast("double")).alias("kwh")))
    return slots.groupBy(key, "day").agg(
        F.sum("kwh").alias("daily_kwh"), F.map_from_entries(F.collect_list(F.struct("slot", "kwh"))).alias("slots"))


def day_shapes(days: DataFrame, key: str = "id") -> DataFrame:
    """The 96 slots of each day as shares of its total; null for days without a positive total.

    A missing slot gets the fleet's mean for that slot, scaled by the day's
    observed consumption over the fleet's in the same slots.  So a day with few
    readings lies near the average shape instead of showing zeros.
    """
    typical = days.select(F.explode("slots").alias("slot", "kwh")).groupBy("slot").agg(F.avg("kwh").alias("kwh"))
    mean = {r.slot: r.kwh for r in typical.collect()}
    fleet = F.array(*[F.lit(float(mean.get(s, 0.0))) for s in range(SLOTS)])
    usual = F.aggregate(F.map_keys("slots"), F.lit(0.0), lambda total, s: total + F.get(fleet, s))
    level = F.coalesce(F.try_divide(F.col("daily_kwh"), usual), F.lit(0.0))
    filled = days.withColumn("_level", level).withColumn("_filled", F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda s: F.coalesce(F.col("slots")[s], F.get(fleet, s) * F.col("_level"))))
    total = F.aggregate("_filled", F.lit(0.0), lambda a, b: a + b)
    shape = F.transform("_filled", lambda x: x / F.col("_total"))
    return (filled.withColumn("_total", total)
            .select(key, "day", "daily_kwh",
                    F.when((F.col("daily_kwh") > 0) & (F.col("_total") > 0), shape).alias("shape")))


def cluster_day_shapes(shapes: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30,
                       key: str = "id") -> DataFrame:
    """Assign each shape to one of k k-means clusters, with its peak slot; days without a shape get nulls."""
    features = shapes.where(F.col("shape").isNotNull()).withColumn("features", array_to_vector("shape"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    peak = F.array_position(F.col("shape"), F.array_max("shape")) - 1
    grouped = model.transform(features).select(key, "day", F.col("cluster").cast("int"), "daily_kwh",
                                               peak.cast("int").alias("peak_slot"))
    none = F.lit(None).cast("int")
    return grouped.unionByName(shapes.where(F.col("shape").isNull()).select(
        key, "day", none.alias("cluster"), "daily_kwh", none.alias("peak_slot")))


def load_shape_clustering(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster household meter-days by the shape of their daily load curve.

    k-means passes over its input many times, so days and shapes are first
    written to the shared work folder: each pass then reads a table instead of
    aggregating the readings again, and a lost executor only costs a re-read.
    """
    folder = work_dir(spark, "load_shapes")
    days, shapes = os.path.join(folder, "days"), os.path.join(folder, "shapes")
    day_slots(common.household(spark, data_dir)).write.parquet(days)
    day_shapes(spark.read.parquet(days)).write.parquet(shapes)
    return cluster_day_shapes(spark.read.parquet(shapes), k, seed)
