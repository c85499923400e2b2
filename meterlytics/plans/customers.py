"""Customer extract jobs: cleaning, id normalisation, link splits and area counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import customers as cust
from meterlytics.operators.cohorts import with_customer_info
from meterlytics.plans import common
from meterlytics.session import work_dir
from meterlytics.sources.files import write_parquet, write_report_csv


def normalized_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and distinct spellings per customer id number."""
    return cust.normalized_id_report(common.customer_records(spark, data_dir))


def prepare_customers(spark: SparkSession, data_dir: str, out_dir: str,
                      max_power: float = 40000) -> dict[str, str]:
    """Write the cleaned customers and the timer links of known and unknown customers."""
    customers = common.customers(spark, data_dir, max_power)
    known, unknown = cust.split_by_membership(common.timer_links(spark, data_dir), customers)
    paths = {name: os.path.join(out_dir, name)
             for name in ("customers", "timer_links_known", "timer_links_unknown")}
    write_report_csv(customers, paths["customers"], decimals=1)
    write_parquet(known, paths["timer_links_known"])
    write_parquet(unknown, paths["timer_links_unknown"])
    return paths


def customer_preparation(spark: SparkSession, data_dir: str, max_power: float = 40000,
                         out_dir: str | None = None) -> DataFrame:
    """The cleaned customer table; with ``out_dir`` also stores it and the link splits."""
    if out_dir is not None:
        prepare_customers(spark, data_dir, out_dir, max_power)
    return common.customers(spark, data_dir, max_power)


def customer_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation with its side outputs in a fresh work folder."""
    return customer_preparation(spark, data_dir, out_dir=work_dir(spark, "customer_preparation"))


def timer_link_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timer link rows and distinct ids among, and outside, the cleaned customers."""
    return cust.membership_counts(common.timer_links(spark, data_dir),
                                  common.customers(spark, data_dir))


def customers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per department, section and segment, as three levels."""
    return cust.customers_per_area(common.customers(spark, data_dir))


def readings_with_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household readings with contracted power and department, unknown ids kept with nulls.

    Every matching cleaned customer row gives one output row, as in a left
    outer join.  Adaptive execution splits the partition of a hot meter id.
    """
    return with_customer_info(common.household(spark, data_dir), common.customers(spark, data_dir))
