"""Customer extract cleaning, per-id attributes, link membership and area counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.ids import normalize_id, optional_int, optional_number, stripped


def clean_customers(raw: DataFrame, max_power: float = 40000) -> DataFrame:
    """Eight typed fields of the raw extract, under a contracted-power cap.

    A row is kept when power is null, empty after trimming or a number below
    ``max_power``.  Repeated rows and repeated ids stay.  The id is the
    number written in the text, so spaces and leading zeros do not matter.
    """
    power_text = stripped("power")
    power = optional_number("power")
    keep = power_text.isNull() | (power_text == "") | (power < F.lit(float(max_power)))
    return raw.where(keep).select(
        normalize_id("customer_id").alias("customer_id"),
        F.col("tension"),
        F.col("tariff"),
        power.alias("power"),
        optional_int("department").alias("department"),
        optional_int("section").alias("section"),
        optional_int("segment").alias("segment"),
        optional_int("zone").alias("zone"),
    )


def customer_attributes(customers: DataFrame, capital: int = 1) -> DataFrame:
    """One row per customer id, so joins to readings never multiply rows.

    ``min_power`` decides contract checks (a reading exceeds some contract
    of its id exactly when it exceeds the smallest), ``max_power`` is the
    contract reported, ``department`` is the smallest non-null code and
    ``is_capital`` tells whether any row of the id lies in the capital.
    """
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("power").alias("min_power"),
                 F.max("power").alias("max_power"),
                 F.min("department").alias("department"),
                 F.coalesce(F.bool_or(F.col("department") == F.lit(capital)), F.lit(False))
                 .alias("is_capital")))


def normalized_id_report(raw: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """Raw rows and distinct spellings per id number (null is one group)."""
    return (raw.select(normalize_id(id_col).alias("customer_id"), F.col(id_col).alias("_text"))
            .groupBy("customer_id")
            .agg(F.count("*").alias("records"), F.count_distinct("_text").alias("spellings")))


def split_by_membership(links: DataFrame, ids: DataFrame, key: str = "id",
                        id_col: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """Link rows whose key is, and is not, one of ``ids``; repeats stay.

    Semi and anti joins against the id set, so a repeated id in the set
    never multiplies link rows and every link lands on exactly one side.
    """
    known = ids.select(F.col(id_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return links.join(known, key, "left_semi"), links.join(known, key, "left_anti")


def membership_counts(links: DataFrame, ids: DataFrame, key: str = "id",
                      id_col: str = "customer_id") -> DataFrame:
    """Rows and distinct keys inside and outside an id set, both sides present."""
    known = (ids.select(F.col(id_col).alias(key)).where(F.col(key).isNotNull())
             .distinct().withColumn("_in", F.lit(True)))
    flagged = (links.join(known, key, "left")
               .select(F.col(key), F.coalesce("_in", F.lit(False)).alias("matched")))
    counts = flagged.groupBy("matched").agg(
        F.count("*").alias("links"), F.count_distinct(key).alias("distinct_ids"))
    spark = links.sparkSession
    sides = spark.createDataFrame([(True,), (False,)], "matched boolean")
    return (sides.join(counts, "matched", "left")
            .select("matched",
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


def customers_per_area(customers: DataFrame) -> DataFrame:
    """Distinct customers per department, section and segment as three levels.

    One rollup pass; the grand total is dropped, and a group whose grouped
    codes include a null is left out only at the levels that group by it.
    """
    rolled = (customers.rollup("department", "section", "segment")
              .agg(F.count_distinct("customer_id").alias("customers"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1))
    out = rolled.withColumn("level", level).where(F.col("level").isNotNull())
    keep = (F.col("department").isNotNull()
            & ((F.col("level") < 2) | F.col("section").isNotNull())
            & ((F.col("level") < 3) | F.col("segment").isNotNull()))
    return out.where(keep).select(
        F.col("level").cast("int"), "department", "section", "segment",
        F.col("customers").cast("bigint"))
