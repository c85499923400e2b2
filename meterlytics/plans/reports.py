"""Batch validation reports on household readings and their post-processing.

``validation_reports`` is the batch job: it caps readings at 1.13 kWh and
writes the daily record counts (Parquet and CSV), the 15-minute fleet
profile and the weekday profile (CSV, three decimals).  The readings are
scanned once: one grouping-sets aggregate yields the counts and sums of
all three reports (per meter-day, per weekday, per 15-minute bucket), is
stored as ``report_partials``, and each report is derived from it.

``postprocess_counts`` reads the stored daily counts back and writes the
completeness tables.  Run it as::

    python -m meterlytics.plans.reports INPUT_READINGS OUTPUT_DIR
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators import completeness as comp
from meterlytics.operators import filters
from meterlytics.operators import profiles
from meterlytics.plans import common
from meterlytics.plans.household import CAP_KWH, COMPLETE_MORE_THAN
from meterlytics.session import build_session, work_dir
from meterlytics.sources.files import write_parquet, write_report_csv


# grouping_id values of the three report levels, with the grouping columns
# (id, day, weekday, slot_start): a bit is set for each column rolled away.
_DAILY, _WEEKDAY, _BUCKET = 0b0011, 0b1101, 0b1110


def report_partials(readings: DataFrame, cap: float = CAP_KWH) -> DataFrame:
    """Counts and sums of capped readings per (meter, local day), per local weekday and per
    15-minute bucket, from one scan and one shuffle (grouping sets)."""
    capped = filters.cap_values(readings, cap)
    keyed = capped.select(
        "id", tfn.local_date("datetime").alias("day"), tfn.local_weekday("datetime").alias("weekday"),
        tfn.bucket_start("datetime", 900).alias("slot_start"), F.col("value").cast("double").alias("v"))
    return (keyed.groupingSets([["id", "day"], ["weekday"], ["slot_start"]],
                               "id", "day", "weekday", "slot_start")
            .agg(F.count("v").alias("n"), F.sum("v").alias("s"), F.grouping_id().alias("level")))


def validation_reports(spark: SparkSession, readings: DataFrame, out_dir: str,
                       cap: float = CAP_KWH) -> DataFrame:
    """Write the three capped reports and return the 15-minute profile.

    The readings are scanned once: the partial counts and sums of all three
    reports are stored first, in a folder per report, and every report is
    derived from its own folder.
    """
    partials_path = os.path.join(out_dir, "report_partials")
    made = report_partials(readings, cap)
    write_parquet(made, partials_path, partition_by=["level"])
    partials = spark.read.schema(made.schema).parquet(partials_path)
    level = F.col("level")
    daily = partials.where(level == _DAILY).select("id", "day", F.col("n").alias("value"))
    write_parquet(daily, os.path.join(out_dir, "daily_counts_parquet"))
    write_report_csv(daily.select("id", F.date_format("day", "yyyy-MM-dd").alias("datetime"), "value"),
                     os.path.join(out_dir, "daily_counts_csv"))
    weekday = (partials.where(level == _WEEKDAY)
               .select(F.col("weekday").cast("int").alias("weekday"),
                       (F.col("s") / F.col("n")).alias("value")))
    write_report_csv(weekday.orderBy("weekday"), os.path.join(out_dir, "consumption_weekday_mean"),
                     single_file=True)
    series = (partials.where(level == _BUCKET)
              .select("slot_start", (F.col("s") / F.col("n")).alias("mean_value")))
    profile = profiles.slot_profile(series)
    write_report_csv(profile.select("hour", "minute", "mean_value").orderBy("hour", "minute"),
                     os.path.join(out_dir, "consumption_15min_mean"), single_file=True,
                     header=["datetime", "datetime", "value"])
    return profile


def household_validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch reports into a fresh work folder; return the 15-minute profile."""
    return validation_reports(spark, common.household(spark, data_dir),
                              work_dir(spark, "validation_reports"))


def postprocess_counts(spark: SparkSession, counts_path: str, out_dir: str,
                       more_than: int = COMPLETE_MORE_THAN) -> DataFrame:
    """Completeness tables from stored daily counts; returns the completeness bands.

    Histogram and bands come from the stored frequencies, which have one row per distinct count.
    """
    daily = spark.read.parquet(counts_path)
    write_parquet(comp.record_count_frequencies(daily), os.path.join(out_dir, "frequencies"))
    frequencies = spark.read.parquet(os.path.join(out_dir, "frequencies"))
    write_parquet(comp.record_count_histogram(frequencies, count="records", times="meter_days"),
                  os.path.join(out_dir, "histogram"))
    days = comp.days_per_meter(daily, more_than)
    write_parquet(days, os.path.join(out_dir, "days_per_meter"))
    stored_days = spark.read.parquet(os.path.join(out_dir, "days_per_meter"))
    write_parquet(comp.coverage_bands(stored_days), os.path.join(out_dir, "coverage_bands"))
    write_parquet(comp.coverage_years(stored_days), os.path.join(out_dir, "coverage_years"))
    return comp.completeness_bands(frequencies, count="records", times="meter_days")


def completeness_postprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store capped daily counts, then post-process them into completeness tables."""
    base = work_dir(spark, "completeness")
    capped = filters.cap_values(common.household(spark, data_dir), CAP_KWH)
    counts_path = os.path.join(base, "daily_counts")
    write_parquet(comp.daily_record_counts(capped), counts_path)
    return postprocess_counts(spark, counts_path, os.path.join(base, "tables"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Household reading validation reports")
    parser.add_argument("readings", help="Parquet table of household readings")
    parser.add_argument("out_dir", help="folder for the reports")
    args = parser.parse_args(argv)
    spark = build_session()
    validation_reports(spark, spark.read.parquet(args.readings), args.out_dir)
    postprocess_counts(spark, os.path.join(args.out_dir, "daily_counts_parquet"),
                       os.path.join(args.out_dir, "completeness"))


if __name__ == "__main__":
    main()
