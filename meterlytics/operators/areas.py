"""Census areas: centroids and customer counts per section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.geometry import area_and_centroid


def area_centroids(areas: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Area and area-weighted centroid of every section, holes subtracted."""
    parts = area_and_centroid(geometry)
    return areas.select("department", "section", parts["area"].alias("area"),
                        parts["centroid_x"].alias("centroid_x"),
                        parts["centroid_y"].alias("centroid_y"))


def area_customer_counts(areas: DataFrame, customers: DataFrame, department: int = 1) -> DataFrame:
    """Distinct customers per section of one department, joined to names and centroids.

    Sections without customers drop out, and so do customers in sections the
    census lacks.  The census table is fixed in size (a few hundred
    sections), so it is broadcast.
    """
    counts = (customers.where(F.col("department").isNotNull() & F.col("section").isNotNull())
              .groupBy("department", "section")
              .agg(F.count_distinct("customer_id").alias("customers")))
    parts = area_and_centroid("geometry")
    sections = (areas.where(F.col("department") == F.lit(department))
                .select("department", "section", "department_name",
                        parts["centroid_x"].alias("centroid_x"),
                        parts["centroid_y"].alias("centroid_y")))
    return (counts.join(F.broadcast(sections), ["department", "section"], "inner")
            .select("department", "section", "department_name",
                    F.col("customers").cast("bigint"), "centroid_x", "centroid_y"))
