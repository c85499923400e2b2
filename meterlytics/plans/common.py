"""Table loaders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators.customers import clean_customers, customer_attributes
from meterlytics.sources.tables import read_table


def household(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "household_readings")


def heaters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heater_readings")


def appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appliance_readings")


def appliance_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appliance_meters")


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def timer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timer_links")


def census_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_sections")


def customers(spark: SparkSession, data_dir: str, max_power: float = 40000) -> DataFrame:
    """The cleaned customer table (eight typed fields under the power cap)."""
    return clean_customers(customer_records(spark, data_dir), max_power)


def attributes(spark: SparkSession, data_dir: str, max_power: float = 40000) -> DataFrame:
    """One attribute row per cleaned customer id."""
    return customer_attributes(customers(spark, data_dir, max_power))
