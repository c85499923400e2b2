"""Water-heater sub-meter (about one reading a minute) jobs.

The heater series are cleaned with a per-heater 99th-percentile trim and
put on a gap-free one-minute grid ("refilled"); usage, energy, profiles and
comparisons with the owners' household totals start from that grid.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null
from meterlytics.operators import completeness as comp
from meterlytics.operators import filters
from meterlytics.operators import gaps
from meterlytics.operators import outliers
from meterlytics.operators import profiles
from meterlytics.operators import resample
from meterlytics.operators import stats
from meterlytics.operators import timers
from meterlytics.operators import usage
from meterlytics.operators.cohorts import drop_sparse_meters, keep_cohort, record_counts
from meterlytics.operators.quantiles import approx_quantiles, exact_quantiles
from meterlytics.plans import common
from meterlytics.plans.household import DROP_ABOVE_KWH
from meterlytics.session import work_dir
from meterlytics.sources.files import write_monthly, write_parquet

TRIM_Q = 0.99
PROBABILITIES = [round(0.5 + i / 1000, 3) for i in range(501)]


def calendar_slice(spark: SparkSession, data_dir: str, id: int | None = None,
                   year: int | None = None, month: int | None = None,
                   day: int | None = None) -> DataFrame:
    """Heater readings of an optional heater and any mix of local year, month and day."""
    return filters.filter_calendar(common.heaters(spark, data_dir), id, year, month, day)


def first_rows(df: DataFrame, offset: int = 0, n: int = 1440, key: str = "id",
               time: str = "datetime", order=None, chunk_seconds: int = tfn.HOUR) -> DataFrame:
    """Rows offset+1 .. offset+n of every key in time order, with their ``position``.

    Only the earliest hourly chunks of each key that can hold those rows are
    ranked: per-chunk row counts (a small table) give each chunk the number
    of rows before it, and chunks starting at or beyond offset+n are skipped
    before any row is shuffled.  A key with most of the rows therefore ships
    about offset+n rows plus one chunk to the ranking window.
    """
    order = order or [F.asc(time)]
    keyed = df.withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk_seconds)))
    counts = keyed.groupBy(key, "_chunk").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_chunk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    needed = (counts.withColumn("_before", F.coalesce(before, F.lit(0)))
              .where(F.col("_before") < F.lit(offset + n)).select(key, "_chunk"))
    head = keyed.join(needed, [key, "_chunk"], "left_semi").drop("_chunk")
    w = Window.partitionBy(key).orderBy(*order)
    ranked = head.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.where((F.col("position") > offset) & (F.col("position") <= offset + n))


def first_day_slices(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 1440) -> DataFrame:
    """Rows offset+1 .. offset+n of every heater in time order, with their position.

    Ties on the instant are ordered by power, then voltage, nulls last.
    """
    df = common.heaters(spark, data_dir)
    order = [F.asc("datetime"), F.asc_nulls_last("power"), F.asc_nulls_last("voltage")]
    return first_rows(df, offset, n, order=order).select(
        "id", "position", "datetime", "power", "voltage")


def fullest_heater_days(spark: SparkSession, data_dir: str, month: int = 8, k: int = 5) -> DataFrame:
    """The k heater-days of a local month with the most rows."""
    df = filters.filter_calendar(common.heaters(spark, data_dir), month=month)
    counts = (df.groupBy("id", tfn.local_date("datetime").alias("day"))
              .agg(F.count("*").alias("records")))
    top = counts.orderBy(F.desc("records"), F.asc("id"), F.asc("day")).limit(k)
    w = Window.orderBy(F.desc("records"), F.asc("id"), F.asc("day"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "day", "records")


def owner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household readings of heater owners (ids found in the heater table)."""
    return keep_cohort(common.household(spark, data_dir), common.heaters(spark, data_dir).select("id"), few=True)


def heater_total_common_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range covered by both raw heater readings and the owners' household readings."""
    return stats.common_time_range(common.heaters(spark, data_dir), owner_totals(spark, data_dir))


def time_window_filter(spark: SparkSession, data_dir: str, start: int | None = None,
                       end: int | None = None) -> DataFrame:
    """Heater readings inside a closed instant range, by default the common range."""
    df = common.heaters(spark, data_dir)
    if start is not None and end is not None:
        return filters.filter_time_range(df, start, end)
    return filters.filter_range_frame(df, heater_total_common_range(spark, data_dir))


def heater_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heater and local year: first and last reading, rows and equivalent days."""
    return comp.yearly_coverage(common.heaters(spark, data_dir), per_day=1440)


def heater_meter_quantile_trim(spark: SparkSession, data_dir: str, q: float = TRIM_Q) -> DataFrame:
    """Heater rows strictly below the heater's own q quantile, with the bound."""
    return outliers.trim_meter_quantile(common.heaters(spark, data_dir), q, "power", "id")


def refill(readings: DataFrame, q: float = TRIM_Q, times: str | None = None) -> DataFrame:
    """Per-heater trim, then a gap-free one-minute grid of mean power and voltage.

    ``reconstructed`` is true when the minute has no kept row or no voltage;
    missing measures become 0.  With ``times`` a row stands for a run of equal
    minutes, and that column holds their number.
    """
    kept = outliers.trim_meter_quantile(readings, q, "power", "id").drop("bound")
    grid = resample.resample_mean_fill(kept, "1 minute", ["power", "voltage"],
                                       bucket="minute_start", times=times)
    return grid.select("id", "minute_start", "power", "voltage", "reconstructed", *([times] if times else []))


def heater_refill(spark: SparkSession, data_dir: str, q: float = TRIM_Q, times: str | None = None) -> DataFrame:
    """Trimmed heater readings on a gap-free one-minute grid, filled minutes flagged."""
    return refill(common.heaters(spark, data_dir), q, times)


def heater_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heater and local day: grid rows, total power, filled rows and ON intervals."""
    return usage.daily_usage(heater_refill(spark, data_dir))


def heater_single_use_days(spark: SparkSession, data_dir: str, min_total: float = 100000,
                           max_filled: int = 144) -> DataFrame:
    """Heater days with one ON interval, substantial use and few filled minutes."""
    return usage.single_use_days(heater_daily_usage(spark, data_dir), min_total, max_filled)


def heater_heavy_use_days(spark: SparkSession, data_dir: str, more_than: int = 10,
                          min_total: float | None = 159052, max_filled: int = 144) -> DataFrame:
    """Heater days with many ON intervals and above-average consumption."""
    return usage.heavy_use_days(heater_daily_usage(spark, data_dir), more_than, min_total,
                                max_filled)


def heater_on_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heater: how many times it was on, and how long, in minutes of the refilled series."""
    kept = outliers.trim_meter_quantile(common.heaters(spark, data_dir), TRIM_Q, "power", "id")
    minutes = resample.bucket_aggregate(kept, "id", "datetime", "1 minute",
                                        {"power": F.avg(nan_to_null("power"))}, "minute_start", by_day=True)
    return usage.on_duration_stats(minutes)


def heater_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wh per heater and local day from the refilled series."""
    return usage.daily_energy(heater_refill(spark, data_dir))


def heater_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean refilled power for each local minute of the day."""
    return profiles.minute_profile(heater_refill(spark, data_dir))


def timed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and summed power of every heater, local date and hour of the refilled series; ``timed`` if a timer is in force.

    Minutes are summed before timers are looked up.
    """
    hours = heater_refill(spark, data_dir).groupBy(
        "id", tfn.local_date("minute_start").alias("day"), tfn.local_hour("minute_start").alias("hour")).agg(
        F.count("*").alias("minutes"), F.sum("power").alias("total_w"))
    return timers.with_timed(hours, common.timer_links(spark, data_dir))


def heater_profile_by_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly refilled power on days with a timer in force and on days without."""
    return timed_hours(spark, data_dir).groupBy("timed", "hour").agg(
        F.sum("minutes").alias("minutes"), F.count_distinct("id").alias("heaters"),
        (F.sum("total_w") / F.sum("minutes")).alias("mean_w"))


def heater_peak_shift_potential(spark: SparkSession, data_dir: str, peak_from: int = 17, peak_to: int = 23) -> DataFrame:
    """Per heater: energy, the part used in the evening peak, and what of that a timer could move to the night.

    The peak runs from local hour ``peak_from`` up to ``peak_to``.  Where a timer
    is in force already, nothing is movable.
    """
    kwh = F.col("total_w") / 60000
    peak = F.col("hour").between(peak_from, peak_to - 1)
    heaters = timed_hours(spark, data_dir).groupBy("id").agg(
        F.sum(kwh).alias("total_kwh"), F.sum(F.when(peak, kwh).otherwise(0.0)).alias("peak_kwh"),
        F.sum(F.when(peak & ~F.col("timed"), kwh).otherwise(0.0)).alias("movable_kwh"))
    return heaters.withColumn("movable_pct", F.when(F.col("total_kwh") > 0, F.col("movable_kwh") * 100 / F.col("total_kwh")))


def heater_impute_nominal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled minutes replaced by the heater's mean positive power of that local day."""
    runs = heater_refill(spark, data_dir, times="minutes")
    day = tfn.local_date("minute_start")
    imputed = resample.impute_group_mean(runs, "power", ["id", day], positive_only=True, times="minutes")
    return resample.expand_runs(imputed, "1 minute", "minute_start", "minutes").select(
        "id", "minute_start", "power", "reconstructed", "imputed")


def reconstructed_context_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid minutes that are filled or next to a filled minute, with observed and filled views."""
    grid = heater_refill(spark, data_dir)
    return gaps.mark_reconstructed_context(grid, "id", "minute_start", 60).select(
        "id", "minute_start", "power", "reconstructed", "near_filled", "observed", "filled_view")


def heater_reading_gaps(spark: SparkSession, data_dir: str, longer_than: int = 60,
                        shorter_than: int | None = None) -> DataFrame:
    """Gaps between consecutive heater readings longer than a limit."""
    return gaps.find_gaps(common.heaters(spark, data_dir), longer_than, shorter_than)


def heater_mean_gap_summary(spark: SparkSession, data_dir: str, longer_than: int = 60) -> DataFrame:
    """Largest, smallest and average per-heater mean gap."""
    per_id = (gaps.find_gaps(common.heaters(spark, data_dir), longer_than)
              .groupBy("id").agg(F.avg("gap_s").alias("_mean")))
    return per_id.agg(F.max("_mean").cast("double").alias("max_mean_gap_s"),
                      F.min("_mean").cast("double").alias("min_mean_gap_s"),
                      F.avg("_mean").cast("double").alias("avg_mean_gap_s"))


def heater_bounded_gap_summary(spark: SparkSession, data_dir: str, longer_than: int = 60,
                               shorter_than: int = 300 * 86400) -> DataFrame:
    """Count, largest, smallest and average of all heater gaps between two bounds."""
    g = gaps.find_gaps(common.heaters(spark, data_dir), longer_than, shorter_than)
    return g.agg(F.count("*").alias("gaps"),
                 F.max("gap_s").cast("double").alias("max_gap_s"),
                 F.min("gap_s").cast("double").alias("min_gap_s"),
                 F.avg("gap_s").cast("double").alias("avg_gap_s"))


def top_reading_outliers(spark: SparkSession, data_dir: str, q: float = 0.99999,
                         k: int = 15) -> DataFrame:
    """The k largest heater readings above an extreme fleet-wide quantile."""
    top = outliers.top_outliers(common.heaters(spark, data_dir), q, k, "power", "id", "datetime")
    return top.select("rank", "datetime", "id", "power", "voltage")


def quantile_curve(spark: SparkSession, data_dir: str, positive_only: bool = False) -> DataFrame:
    """Exact quantiles of heater power for p = 0.500, 0.501, ..., 1.000."""
    where = (F.col("power") > 0) if positive_only else None
    return exact_quantiles(common.heaters(spark, data_dir), "power", PROBABILITIES, where=where)


def approx_quantile_curve(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantile curve of heater power for p = 0.500 ... 1.000.

    Each value is an input value with rank error at most 1/accuracy; the
    curve is made non-decreasing and p = 1 is the exact maximum.
    """
    df = common.heaters(spark, data_dir)
    curve = approx_quantiles(df, "power", PROBABILITIES, accuracy)
    w = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    mx = df.agg(F.max(F.when(~F.isnan("power"), F.col("power")))).scalar()
    curve = curve.withColumn("value", F.when(F.col("p") >= 1.0, mx).otherwise(F.col("value")))
    return curve.select("p", F.max("value").over(w).alias("value"))


def dedupe_sparse_filter(readings: DataFrame, min_records: int = 1440) -> tuple[DataFrame, DataFrame]:
    """Repeated rows removed, then heaters with fewer than ``min_records`` rows removed.

    Returns the kept readings and the per-heater record counts.
    """
    unique = filters.dedupe_rows(readings)
    return drop_sparse_meters(unique, min_records), record_counts(unique)


def heater_reading_dedupe_sparse_filter(spark: SparkSession, data_dir: str,
                                        min_records: int = 1440,
                                        out_dir: str | None = None) -> DataFrame:
    """Deduplicated heater readings of heaters with at least a day of records.

    With ``out_dir`` the readings and the per-heater counts are stored and
    the stored readings are returned.
    """
    kept, counts = dedupe_sparse_filter(common.heaters(spark, data_dir), min_records)
    if out_dir is None:
        return kept
    write_parquet(counts, os.path.join(out_dir, "record_counts"))
    write_parquet(kept, os.path.join(out_dir, "readings"))
    return spark.read.parquet(os.path.join(out_dir, "readings"))


def heater_reading_dedupe_sparse_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedupe and sparse filter, storing its outputs in a fresh work folder."""
    return heater_reading_dedupe_sparse_filter(
        spark, data_dir, out_dir=work_dir(spark, "heater_dedupe"))


def heater_owner_totals_extract(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Owners' household readings with their local month; stored one folder per month."""
    rows = owner_totals(spark, data_dir).withColumn("month", tfn.month_label("datetime"))
    if out_dir is None:
        return rows
    write_monthly(rows, out_dir)
    return spark.read.parquet(out_dir).select("datetime", "id", "value", "month")


def heater_owner_totals_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the owners' extract into a fresh work folder and read it back."""
    return heater_owner_totals_extract(spark, data_dir, out_dir=work_dir(spark, "owner_totals"))


def _two_level(series_rows: DataFrame, value: str, time: str) -> DataFrame:
    return profiles.slot_profile(resample.fleet_series(series_rows, value, "15 minutes", time),
                                 with_std=False)


def heater_raw_vs_refilled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-level 15-minute heater profile before cleaning and after trim and refill."""
    raw = _two_level(common.heaters(spark, data_dir), "power", "datetime")
    filled = _two_level(heater_refill(spark, data_dir), "power", "minute_start")
    return profiles.side_by_side(raw, filled, "raw_w", "refilled_w")


def heater_total_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heater against household power profiles over their common range, with the share."""
    bounds = heater_total_common_range(spark, data_dir)
    grid = filters.filter_range_frame(heater_refill(spark, data_dir), bounds, time="minute_start")
    totals = filters.drop_above(owner_totals(spark, data_dir), DROP_ABOVE_KWH)
    totals = filters.filter_range_frame(totals, bounds).withColumn(
        "watts", F.col("value").cast("double") * F.lit(4000.0))
    heater_profile = _two_level(grid, "power", "minute_start")
    total_profile = _two_level(totals, "watts", "datetime")
    both = profiles.side_by_side(heater_profile, total_profile, "heater_w", "total_w")
    return both.withColumn("share_pct", F.try_divide(F.col("heater_w") * F.lit(100.0),
                                                     F.col("total_w")))


def heater_share_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over 15-minute slots of the heater's share of household power, raw and refilled.

    The raw variant compares the heater readings as they are (null power
    skipped) with the owners' household power; the refilled variant uses
    the trimmed one-minute grid.  Both use the common time range and the
    same household totals, and average the per-slot ratios, each slot
    weighing the same.  ``slots`` counts the slots with a defined share.
    """
    bounds = heater_total_common_range(spark, data_dir)
    totals = filters.drop_above(owner_totals(spark, data_dir), DROP_ABOVE_KWH)
    totals = filters.filter_range_frame(totals, bounds).withColumn(
        "watts", F.col("value").cast("double") * F.lit(4000.0))
    total_profile = _two_level(totals, "watts", "datetime")
    raw = filters.filter_range_frame(common.heaters(spark, data_dir), bounds)
    grid = filters.filter_range_frame(heater_refill(spark, data_dir), bounds, time="minute_start")
    out = []
    for variant, rows, time in (("raw", raw, "datetime"), ("refilled", grid, "minute_start")):
        both = profiles.side_by_side(_two_level(rows, "power", time), total_profile, "heater_w", "total_w")
        share = F.try_divide(F.col("heater_w") * F.lit(100.0), F.col("total_w"))
        out.append(both.agg(F.lit(variant).alias("variant"), F.avg(share).alias("mean_share_pct"),
                            F.count(share).alias("slots")))
    return out[0].unionByName(out[1])


def heater_share_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: heater energy as a share of household energy where both were recorded.

    Each owner keeps the 15-minute slots that start within the later of the
    two series' first instants and the earlier of their last ones.  Filled
    slots and minutes are zero, so only observed ones are summed and no grid
    is built.
    """
    trimmed = outliers.trim_meter_quantile(common.heaters(spark, data_dir), TRIM_Q, "power", "id")
    minutes = resample.bucket_aggregate(trimmed, "id", "datetime", "1 minute",
                                        {"power": F.avg(nan_to_null("power"))}, "minute_start", by_day=True)
    kept = filters.drop_above(common.household(spark, data_dir), DROP_ABOVE_KWH)
    slots = resample.bucket_aggregate(keep_cohort(kept, trimmed.select("id"), few=True), "id", "datetime",
                                      "15 minutes", {"value": F.avg(nan_to_null("value"))}, "slot_start", by_day=True)
    h_slots = (minutes.withColumn("slot_start", tfn.bucket_start("minute_start", 900))
               .groupBy("id", "slot_start").agg(F.sum("power").alias("_p"), F.min("minute_start").alias("_first"),
                                                F.max("minute_start").alias("_last")))
    h_bounds = h_slots.groupBy("id").agg(F.min("_first").alias("_h0"), F.max("_last").alias("_h1"))
    t_bounds = slots.groupBy("id").agg(F.min("slot_start").alias("_t0"), F.max("slot_start").alias("_t1"))
    rng = (h_bounds.join(t_bounds, "id")
           .select("id", F.greatest("_h0", "_t0").alias("_lo"), F.least("_h1", "_t1").alias("_hi"))
           .where(F.col("_lo") <= F.col("_hi")))
    rng = F.broadcast(rng)
    inside = F.col("slot_start").between(F.col("_lo"), F.col("_hi"))
    h_sum = (h_slots.join(rng, "id").where(inside).groupBy("id")
             .agg((F.sum("_p") / F.lit(60.0 * 1000.0)).alias("heater_kwh")))
    t_sum = slots.join(rng, "id").where(inside).groupBy("id").agg(F.sum("value").alias("household_kwh"))
    out = rng.select("id").join(h_sum, "id", "left").join(t_sum, "id", "left")
    out = out.select("id", F.coalesce("heater_kwh", F.lit(0.0)).alias("heater_kwh"),
                     F.coalesce("household_kwh", F.lit(0.0)).alias("household_kwh"))
    return out.withColumn("share_pct", F.try_divide(F.col("heater_kwh") * F.lit(100.0),
                                                    F.col("household_kwh")))


def heater_cohort(spark: SparkSession, data_dir: str, q: float = TRIM_Q) -> DataFrame:
    """Ids keeping at least one row after the per-heater trim."""
    return heater_meter_quantile_trim(spark, data_dir, q).select("id").distinct()
