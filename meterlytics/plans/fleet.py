"""Jobs across the three reading subsets: ids, counts, summaries and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.values import at_most, not_above
from meterlytics.operators import outliers
from meterlytics.operators import profiles
from meterlytics.operators import stats
from meterlytics.plans import common
from meterlytics.plans.heater import heater_daily_usage
from meterlytics.plans.household import CAP_KWH, DROP_ABOVE_KWH

MEASURES = [("household_readings", "value"), ("heater_readings", "power"),
            ("appliance_readings", "apower")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return {"household_readings": common.household, "heater_readings": common.heaters,
            "appliance_readings": common.appliances}[name](spark, data_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_meter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct meters and rows of each reading table."""
    return _union([
        stats.distinct_count(common.household(spark, data_dir), "id", "household_readings"),
        stats.distinct_count(common.heaters(spark, data_dir), "id", "heater_readings"),
        stats.distinct_count(common.appliances(spark, data_dir), "meter_id", "appliance_readings"),
    ])


def value_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each table's measure."""
    return _union([stats.describe_values(_table(spark, data_dir, t), m, t) for t, m in MEASURES])


def positive_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean of positive values per measure, and of positive heater daily totals."""
    rows = [stats.positive_stats(_table(spark, data_dir, t), m, t) for t, m in MEASURES]
    rows.append(stats.positive_stats(heater_daily_usage(spark, data_dir), "total_power",
                                     "heater_daily_total"))
    return _union(rows)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean of each raw measure by local hour of day."""
    return _union([profiles.hourly_profile(_table(spark, data_dir, t), m)
                   .select(F.lit(t).alias("source"), "hour", "mean_value", "readings")
                   for t, m in MEASURES])


def _rule_rows(counts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(col).alias("rows_after"))
                     for rule, col in rules])
    return (counts.select("_before", F.explode(rows).alias("r"))
            .select("r.rule", F.col("_before").cast("bigint").alias("rows_before"),
                    F.col("r.rows_after").cast("bigint").alias("rows_after"))
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))


def cleaning_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning rule.

    Each table is counted once, with one conditional count per rule; the
    per-heater bound is one row per heater joined to the readings.
    """
    house = common.household(spark, data_dir)
    heat = common.heaters(spark, data_dir)
    house_counts = house.agg(
        F.count("*").alias("_before"),
        F.count_if(at_most("value", CAP_KWH)).alias("_cap"),
        F.count_if(not_above("value", DROP_ABOVE_KWH)).alias("_drop"))
    bounds = outliers.meter_bounds(heat, 0.99, "power", "id")
    heat_counts = heat.join(bounds, "id", "left").agg(
        F.count("*").alias("_before"),
        F.count_if(F.col("power") < F.col("bound")).alias("_q99"),
        F.count_if(F.col("power") < F.lit(2000)).alias("_below"))
    return _union([
        _rule_rows(house_counts, [("household_cap_1.13", "_cap"),
                                  ("household_drop_above_2.186", "_drop")]),
        _rule_rows(heat_counts, [("heater_meter_q99", "_q99"), ("heater_below_2000", "_below")]),
    ])


def subset_id_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of the household, heater and timer data with flags per subset."""
    sources = [("in_household", common.household(spark, data_dir)),
               ("in_heater", common.heaters(spark, data_dir)),
               ("in_timer", common.timer_links(spark, data_dir))]
    flags = [name for name, _ in sources]
    parts = []
    for name, df in sources:
        ids = df.select("id").distinct()
        parts.append(ids.select("id", *[F.lit(f == name).alias(f) for f in flags]))
    return _union(parts).groupBy("id").agg(*[F.bool_or(f).alias(f) for f in flags])
