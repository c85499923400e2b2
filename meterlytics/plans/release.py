"""The publishable data set: eight tables cut to rows whose links hold, with a manifest.

    python -m meterlytics.plans.release DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators.customers import clean_customers, split_by_membership
from meterlytics.operators.filters import dedupe_rows
from meterlytics.plans.heater import dedupe_sparse_filter
from meterlytics.session import build_session, work_dir
from meterlytics.sources.files import write_monthly, write_parquet
from meterlytics.sources.tables import read_table

#: Released tables with the column that identifies their customer, or their meter where they have none.
TABLES = {
    "household_readings": "id", "heater_readings": "id", "appliance_readings": "meter_id",
    "appliance_home_totals": "customer_id", "appliance_meters": "meter_id", "customer_records": "customer_id",
    "timer_links": "id", "customer_meter_links": "customer_id",
}


def release_data_set(spark: SparkSession, data_dir: str, out_dir: str, max_power: float = 40000) -> DataFrame:
    """Write the released tables, the rejected links and the manifest to ``out_dir``; return the manifest.

    Readings lose repeated rows, and heaters with less than a day of records
    go.  Customers are cleaned and kept if one of their series is released;
    links are kept if their customer is.  Other links are stored under
    ``rejected_timer_links`` and ``rejected_customer_meter_links``.  Household
    readings get one folder per local month.  Each table is built from those
    already written, so nothing is computed twice and what the manifest counts
    is what lies there.
    """
    raw = {name: read_table(spark, data_dir, name) for name in TABLES}
    path = {name: os.path.join(out_dir, name) for name in TABLES}

    def released(name: str) -> DataFrame:
        return spark.read.parquet(path[name])

    household = dedupe_rows(raw["household_readings"])
    write_monthly(household.withColumn("month", tfn.month_label("datetime")), path["household_readings"])
    write_parquet(dedupe_sparse_filter(raw["heater_readings"])[0], path["heater_readings"])
    for name in ("appliance_readings", "appliance_home_totals", "appliance_meters"):
        write_parquet(dedupe_rows(raw[name]), path[name])

    series = [released(name).select(F.col(TABLES[name]).alias("customer_id")).distinct()
              for name in ("household_readings", "heater_readings", "appliance_home_totals")]
    metered = series[0].unionByName(series[1]).unionByName(series[2])
    customers = clean_customers(raw["customer_records"], max_power).distinct()
    write_parquet(customers.join(metered, "customer_id", "left_semi"), path["customer_records"])
    for name in ("timer_links", "customer_meter_links"):
        links = split_by_membership(dedupe_rows(raw[name]), released("customer_records"), key=TABLES[name])
        for part, target in zip(links, (path[name], os.path.join(out_dir, f"rejected_{name}"))):
            write_parquet(part, target)

    manifest = None
    for name, key in TABLES.items():
        counts = released(name).agg(F.count("*").alias("rows_out"), F.count_distinct(key).alias("ids"))
        line = counts.select(F.lit(name).alias("table_name"), raw[name].agg(F.count("*")).scalar().alias("rows_in"),
                             "rows_out", "ids")
        manifest = line if manifest is None else manifest.unionByName(line)
    write_parquet(manifest.coalesce(1), os.path.join(out_dir, "manifest"))
    return spark.read.parquet(os.path.join(out_dir, "manifest"))


def data_set_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the data set into a fresh work folder and return its manifest."""
    return release_data_set(spark, data_dir, work_dir(spark, "data_set"))


if __name__ == "__main__":
    release_data_set(build_session(), *sys.argv[1:3]).show(truncate=False)
