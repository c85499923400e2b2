"""Demand against contracted power and monthly consumption by area.

The contract check compares a reading's implied demand, value *
``kw_per_unit`` in kW, with the contracted power in W / 1000.  The
historical analysis divided kWh per 15 minutes by 4 (``kw_per_unit=0.25``),
which understates demand 16-fold; ``kw_per_unit=4.0`` is the physically
right conversion.  Both are supported and tested.

Readings are first collapsed to (meter, value) counts, a partial aggregate
that shrinks even a meter holding a third of all rows to its distinct
values, and only then joined to one attribute row per customer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import at_most, present


def _over(value: str, kw_per_unit: float) -> F.Column:
    return (present(value) & F.col("min_power").isNotNull()
            & (F.col(value).cast("double") * F.lit(kw_per_unit) > F.col("min_power") / F.lit(1000.0)))


def contracted_power_check(readings: DataFrame, attrs: DataFrame, kw_per_unit: float = 0.25,
                           cap: float = 1.13, value: str = "value", key: str = "id") -> DataFrame:
    """Readings over contract, on raw and on capped readings; two rows."""
    vc = readings.groupBy(key, value).agg(F.count("*").alias("_n"))
    joined = vc.join(attrs.select(F.col("customer_id").alias(key), "min_power"), key, "left")
    over = _over(value, kw_per_unit)
    capped = at_most(value, cap)
    n = F.col("_n")
    sums = joined.agg(
        F.sum(n).alias("raw_readings"),
        F.sum(F.when(over, n).otherwise(0)).alias("raw_over"),
        F.sum(F.when(capped, n).otherwise(0)).alias("trim_readings"),
        F.sum(F.when(capped & over, n).otherwise(0)).alias("trim_over"))
    rows = F.array(
        F.struct(F.lit("raw").alias("variant"), F.col("raw_readings").alias("readings"),
                 F.col("raw_over").alias("over_readings")),
        F.struct(F.lit("trimmed").alias("variant"), F.col("trim_readings").alias("readings"),
                 F.col("trim_over").alias("over_readings")))
    out = sums.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        "variant",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("over_readings", F.lit(0)).cast("bigint").alias("over_readings"),
    ).withColumn("over_pct", F.try_divide(F.col("over_readings") * F.lit(100.0), F.col("readings")))


def contract_overuse_by_department(readings: DataFrame, attrs: DataFrame,
                                   kw_per_unit: float = 0.25, value: str = "value",
                                   key: str = "id") -> DataFrame:
    """Readings and over-contract readings per department (null for unknown ids)."""
    vc = readings.groupBy(key, value).agg(F.count("*").alias("_n"))
    joined = vc.join(attrs.select(F.col("customer_id").alias(key), "min_power", "department"),
                     key, "left")
    n = F.col("_n")
    return (joined.groupBy("department")
            .agg(F.sum(n).cast("bigint").alias("readings"),
                 F.sum(F.when(_over(value, kw_per_unit), n).otherwise(0)).cast("bigint")
                 .alias("over_readings"))
            .withColumn("over_pct", F.try_divide(F.col("over_readings") * F.lit(100.0),
                                                 F.col("readings"))))


def monthly_totals(readings: DataFrame, value: str = "value", key: str = "id",
                   time: str = "datetime", tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Energy per meter and local year and month; a month of missing values totals 0."""
    local = tfn.local_date(time, tz)
    v = F.when(present(value), F.col(value).cast("double"))
    return (readings.groupBy(key, F.year(local).alias("year"), F.month(local).alias("month"))
            .agg(F.coalesce(F.sum(v), F.lit(0.0)).alias("total")))


def monthly_totals_raw_and_capped(readings: DataFrame, cap: float = 1.13, value: str = "value",
                                  key: str = "id", time: str = "datetime",
                                  tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Monthly totals of all readings and of capped readings, told apart by ``variant``.

    One aggregate over one scan carries both sums; each month then gives a
    row ``raw`` and, if it has capped readings, a row ``trimmed``.
    """
    local = tfn.local_date(time, tz)
    v = F.when(present(value), F.col(value).cast("double"))
    capped = at_most(value, cap)
    both = (readings.groupBy(key, F.year(local).alias("year"), F.month(local).alias("month"))
            .agg(F.coalesce(F.sum(v), F.lit(0.0)).alias("_all"),
                 F.coalesce(F.sum(F.when(capped, v)), F.lit(0.0)).alias("_capped"),
                 F.count_if(capped).alias("_rows")))
    variants = F.array(F.struct(F.lit("raw").alias("variant"), F.col("_all").alias("total")),
                       F.struct(F.lit("trimmed").alias("variant"), F.col("_capped").alias("total")))
    return (both.select(key, "year", "month", "_rows", F.inline(variants))
            .where((F.col("variant") == "raw") | (F.col("_rows") > 0)).drop("_rows"))


def monthly_mean_by_area(totals: DataFrame, attrs: DataFrame, key: str = "id",
                         by: list[str] | None = None, variants: list[str] | None = None) -> DataFrame:
    """Mean monthly total and meter-months, capital against the rest, plus the weighted whole.

    Unknown ids count as the rest.  'all' recombines the two group means
    weighted by meter-months, which equals the plain mean of all totals.
    ``by`` adds grouping columns (such as a variant) whose values are listed
    in ``variants`` so every group appears even when empty.
    """
    by = by or []
    joined = totals.join(attrs.select(F.col("customer_id").alias(key), "is_capital"), key, "left")
    area = F.when(F.coalesce(F.col("is_capital"), F.lit(False)), "capital").otherwise("rest")
    groups = joined.groupBy(*by, area.alias("area")).agg(
        F.count("*").alias("meter_months"), F.sum("total").alias("_sum"))
    spark = totals.sparkSession
    if by:
        names = spark.createDataFrame([(v, a) for v in variants for a in ("capital", "rest")],
                                      f"{by[0]} string, area string")
    else:
        names = spark.createDataFrame([("capital",), ("rest",)], "area string")
    cells = names.join(groups, [*by, "area"], "left").select(
        *by, "area", F.coalesce("meter_months", F.lit(0)).cast("bigint").alias("meter_months"),
        F.coalesce("_sum", F.lit(0.0)).alias("_sum"))
    per_area = cells.groupBy(*by, "area").agg(F.sum("meter_months").alias("meter_months"),
                                             F.sum("_sum").alias("_sum"))
    whole = cells.groupBy(*by).agg(F.sum("meter_months").alias("meter_months"),
                                   F.sum("_sum").alias("_sum")).withColumn("area", F.lit("all"))
    both = per_area.unionByName(whole)
    return both.select(*by, "area", F.col("meter_months").cast("bigint"),
                       F.try_divide(F.col("_sum"), F.col("meter_months")).alias("mean_total"))


def department_monthly_consumption(totals: DataFrame, attrs: DataFrame,
                                   key: str = "id") -> DataFrame:
    """Meter-months and mean monthly total per department (null for unknown ids)."""
    joined = totals.join(attrs.select(F.col("customer_id").alias(key), "department"), key, "left")
    return joined.groupBy("department").agg(F.count("*").alias("meter_months"),
                                           F.avg("total").alias("mean_total"))
