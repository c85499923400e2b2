"""Household total consumption (15-minute kWh readings) jobs.

Household readings are the largest table.  Every job here aggregates
partially before its first shuffle, keeps predicates on the stored
columns so they reach the Parquet scan, and never uses a window over a
meter's whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators import completeness as comp
from meterlytics.operators import contracts
from meterlytics.operators import filters
from meterlytics.operators import outliers
from meterlytics.operators import profiles
from meterlytics.operators import resample
from meterlytics.plans import common

CAP_KWH = 1.13
DROP_ABOVE_KWH = 2.186
COMPLETE_MORE_THAN = 91


def local_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its local date, calendar parts, weekday and slot label."""
    df = common.household(spark, data_dir)
    parts = tfn.calendar_parts("datetime")
    return df.select("datetime", "id", *[c.alias(n) for n, c in parts.items()])


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null, non-NaN readings per meter and local day."""
    return comp.daily_record_counts(common.household(spark, data_dir))


def capped_daily_counts(readings: DataFrame, cap: float = CAP_KWH) -> DataFrame:
    """Daily counts of readings kept by the cap (the batch report's counts)."""
    return comp.daily_record_counts(filters.cap_values(readings, cap))


def record_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-days per daily record count."""
    return comp.record_count_frequencies(daily_record_counts(spark, data_dir))


def record_count_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal bins of daily record counts over 0..96, the last closed."""
    return comp.record_count_histogram(daily_record_counts(spark, data_dir), 0.0, 96.0, bins)


def days_per_meter(spark: SparkSession, data_dir: str,
                   more_than: int = COMPLETE_MORE_THAN) -> DataFrame:
    """Days with capped readings and days more than 95% complete, per meter."""
    return comp.days_per_meter(capped_daily_counts(common.household(spark, data_dir)), more_than)


def meter_coverage_bands(spark: SparkSession, data_dir: str, width: int = 60,
                         last: int = 690) -> DataFrame:
    """Meters per 60-day band of observed and of complete days."""
    return comp.coverage_bands(days_per_meter(spark, data_dir), width, last)


def meter_coverage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters with under one year and with one to two years of data."""
    return comp.coverage_years(days_per_meter(spark, data_dir))


def complete_day_readings(spark: SparkSession, data_dir: str,
                          more_than: int = COMPLETE_MORE_THAN) -> DataFrame:
    """Readings of meter-days with more than 91 of 96 records."""
    return comp.keep_complete_days(common.household(spark, data_dir), more_than)


def fleet_profile_complete_days(spark: SparkSession, data_dir: str,
                                more_than: int = COMPLETE_MORE_THAN) -> DataFrame:
    """Two-level 15-minute profile of capped readings on complete meter-days."""
    capped = filters.cap_values(common.household(spark, data_dir), CAP_KWH)
    complete = comp.keep_complete_days(capped, more_than)
    return profiles.quarter_hour_profile(complete)


def meter_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality line per household meter."""
    return comp.meter_quality_summary(common.household(spark, data_dir), CAP_KWH,
                                      COMPLETE_MORE_THAN)


def quarter_hour_profile(spark: SparkSession, data_dir: str, cap: float = CAP_KWH) -> DataFrame:
    """The batch report's two-level 15-minute fleet profile of capped readings."""
    capped = filters.cap_values(common.household(spark, data_dir), cap)
    return profiles.quarter_hour_profile(capped)


def fleet_quarter_hour_series(spark: SparkSession, data_dir: str, cap: float = CAP_KWH) -> DataFrame:
    """Fleet mean per epoch-aligned 15-minute bucket of capped readings."""
    capped = filters.cap_values(common.household(spark, data_dir), cap)
    return resample.fleet_series(capped, "value", "15 minutes")


def weekday_profile(spark: SparkSession, data_dir: str, cap: float = CAP_KWH) -> DataFrame:
    """Pooled mean of capped readings per local weekday, Monday = 0."""
    capped = filters.cap_values(common.household(spark, data_dir), cap)
    return profiles.weekday_profile(capped)


def meter_quarter_hour_profiles(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Each meter's pooled mean per local hour and minute."""
    return profiles.meter_profile(common.household(spark, data_dir), ids=ids)


def meter_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last instant and rows per meter, plus a whole-table row (id null)."""
    df = common.household(spark, data_dir)
    return (df.rollup("id").agg(F.min("datetime").alias("first_datetime"),
                                F.max("datetime").alias("last_datetime"),
                                F.count("*").alias("readings")))


def global_positive_quantile_trim(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Readings up to the exact fleet-wide q quantile of positive values."""
    return outliers.trim_global_quantile(common.household(spark, data_dir), q)


def approx_global_quantile_trim(spark: SparkSession, data_dir: str, q: float = 0.99,
                                accuracy: int = 10000) -> DataFrame:
    """Readings up to a sketch-based fleet-wide q quantile of positive values."""
    return outliers.trim_global_quantile(common.household(spark, data_dir), q, exact=False,
                                         accuracy=accuracy)


def approx_distinct_meters_per_day(spark: SparkSession, data_dir: str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct meters per local day from mergeable HLL sketches.

    Sketches of days can be merged into weeks or months without rescanning.
    On a day with few meters a sketch is exact unless two ids fall together
    in it; the larger estimate of two sketches with different hashes avoids that.
    """
    df = common.household(spark, data_dir)
    ids = [F.col("id"), F.xxhash64("id", F.lit("second sketch"))]
    return (df.groupBy(tfn.local_date("datetime").alias("day"))
            .agg(F.greatest(*[F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_config_k)) for x in ids])
                 .cast("double").alias("meters_estimate"),
                 F.count("*").alias("readings")))


def household_refill_quarter_hour(spark: SparkSession, data_dir: str,
                                  drop_above: float = DROP_ABOVE_KWH, times: str | None = None) -> DataFrame:
    """Gap-free 15-minute grid per meter after removing values above 2.186 kWh.

    With ``times`` a row stands for a run of equal slots, and that column holds their number.
    """
    kept = filters.drop_above(common.household(spark, data_dir), drop_above)
    grid = resample.resample_mean_fill(kept, "15 minutes", ["value"], bucket="slot_start", times=times)
    return grid.select("id", "slot_start", "value", "reconstructed", *([times] if times else []))


def household_impute_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled grid slots replaced by the meter's local monthly mean (zeros included).

    Means are taken from runs of slots, which expand only afterwards.
    """
    runs = household_refill_quarter_hour(spark, data_dir, times="slots")
    month = tfn.month_start("slot_start")
    imputed = resample.impute_group_mean(runs, "value", ["id", month], flag="reconstructed", times="slots")
    return resample.expand_runs(imputed, "15 minutes", "slot_start", "slots").select(
        "id", "slot_start", "value", "reconstructed", "imputed")


def contracted_power_check(spark: SparkSession, data_dir: str,
                           kw_per_unit: float = 0.25) -> DataFrame:
    """Share of readings over contracted power, raw and capped."""
    return contracts.contracted_power_check(common.household(spark, data_dir),
                                            common.attributes(spark, data_dir), kw_per_unit, CAP_KWH)


def contract_overuse_by_department(spark: SparkSession, data_dir: str,
                                   kw_per_unit: float = 0.25) -> DataFrame:
    """Share of readings over contracted power per department."""
    return contracts.contract_overuse_by_department(common.household(spark, data_dir),
                                                    common.attributes(spark, data_dir), kw_per_unit)


def monthly_consumption_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly consumption per meter, capital against rest and overall, raw and capped."""
    attrs = common.attributes(spark, data_dir)
    totals = contracts.monthly_totals_raw_and_capped(common.household(spark, data_dir), CAP_KWH)
    return contracts.monthly_mean_by_area(totals, attrs, by=["variant"],
                                          variants=["raw", "trimmed"])


def department_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly consumption per meter for each department."""
    readings = common.household(spark, data_dir)
    return contracts.department_monthly_consumption(contracts.monthly_totals(readings),
                                                    common.attributes(spark, data_dir))
