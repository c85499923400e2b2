"""Reduced and re-partitioned copies of the household readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.plans import common
from meterlytics.session import work_dir
from meterlytics.sources.files import write_monthly


def sample_meters(readings: DataFrame, n: int = 1000, seed: int = 0, key: str = "id") -> DataFrame:
    """All readings of exactly min(n, distinct ids) ids drawn by a seeded hash.

    Ids are ranked by a hash of (seed, id), so a seed always draws the same
    set, whatever the row order or partitioning.  Only distinct ids are
    sorted, and the sort keeps just n per task before merging.  The chosen
    ids are at most n rows, so they are broadcast to the semi join.
    """
    ids = readings.select(key).distinct()
    chosen = (ids.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n))
    return readings.join(F.broadcast(chosen), key, "left_semi")


def meter_sample_extract(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0,
                         out_dir: str | None = None) -> DataFrame:
    """A seeded sample of meters with all their readings, stored one folder per local month."""
    rows = sample_meters(common.household(spark, data_dir), n, seed).withColumn(
        "month", tfn.month_label("datetime"))
    if out_dir is None:
        return rows
    write_monthly(rows, out_dir)
    return spark.read.parquet(out_dir).select("datetime", "id", "value", "month")


def meter_sample_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sample extract into a fresh work folder and read it back."""
    return meter_sample_extract(spark, data_dir, out_dir=work_dir(spark, "meter_sample"))


def household_monthly_partition_write(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Household readings stored partitioned by local month and read back.

    ``mode='ignore'`` skips an existing target; ``'overwrite'`` replaces it.
    A monthly selection on the stored table reads only its own folder.
    """
    target = out_dir or work_dir(spark, "household_by_month")
    rows = common.household(spark, data_dir).withColumn("month", tfn.month_label("datetime"))
    write_monthly(rows, target, mode=mode)
    return spark.read.parquet(target).select("datetime", "id", "value", "month")
