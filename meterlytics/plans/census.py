"""Census section jobs: centroids and the heater-owner customer map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import areas
from meterlytics.plans import common
from meterlytics.plans.heater import heater_cohort
from meterlytics.sources.files import read_census_areas


def census_area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and area-weighted centroid of every census section."""
    return areas.area_centroids(common.census_sections(spark, data_dir))


def census_area_customer_map(spark: SparkSession, data_dir: str, department: int = 1) -> DataFrame:
    """Heater-owning customers per census section of one department, with centroids."""
    cohort = heater_cohort(spark, data_dir)
    owners = common.customers(spark, data_dir).join(
        cohort.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi")
    return areas.area_customer_counts(common.census_sections(spark, data_dir), owners, department)


def census_sections_read(spark: SparkSession, path: str, department: int | None = None) -> DataFrame:
    """Census sections from JSON lines, optionally for one department."""
    return read_census_areas(spark, path, department, fmt="json")
