"""Cohorts, attribute joins and set operations on reading tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_cohort(df: DataFrame, ids: DataFrame, key: str = "id", id_col: str | None = None,
                few: bool = False) -> DataFrame:
    """Rows whose key is in an id set.

    ``ids`` may be a whole reading table: it is reduced to its distinct ids
    before the join, so the planner can broadcast them if they are few.  The
    planner can't foresee how few the ids of a reading table are; ``few`` tells
    it, and then rows stay where they are instead of being gathered by key.
    """
    col = id_col or ids.columns[0]
    distinct = ids.select(F.col(col).alias(key)).distinct()
    return df.join(F.broadcast(distinct) if few else distinct, key, "left_semi")


def drop_cohort(df: DataFrame, ids: DataFrame, key: str = "id", id_col: str | None = None) -> DataFrame:
    """Rows whose key is not in an id set."""
    col = id_col or ids.columns[0]
    return df.join(ids.select(F.col(col).alias(key)).distinct(), key, "left_anti")


def with_customer_info(df: DataFrame, customers: DataFrame, key: str = "id",
                       cols: Sequence[str] = ("power", "department")) -> DataFrame:
    """Adds customer columns; unknown customers get nulls (a left outer join).

    Every matching customer row gives one output row.  Adaptive execution
    splits the partition of a hot key; the planner broadcasts the customer
    side only under its size threshold.
    """
    right = customers.select(F.col("customer_id").alias(key), *cols).where(F.col(key).isNotNull())
    return df.join(right, key, "left").select(*df.columns, *cols)


def with_appliance_info(df: DataFrame, meters: DataFrame, key: str = "meter_id",
                        label: str = "appl_type") -> DataFrame:
    """Adds the appliance type; readings of unlisted meters are dropped.

    A meter listed several times gives one match.
    """
    listed = meters.select(key, label).dropDuplicates([key])
    return df.join(listed, key, "inner").select(*df.columns, label)


def drop_sparse_meters(df: DataFrame, min_records: int = 1440, key: str = "id") -> DataFrame:
    """Removes every row of a meter with fewer than ``min_records`` rows."""
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    keep = counts.where(F.col("_n") >= F.lit(min_records)).select(key)
    return df.join(keep, key, "left_semi").select(*df.columns)


def record_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows per meter."""
    return df.groupBy(key).agg(F.count("*").alias("records"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of some columns (ids, types, code and name pairs)."""
    return df.select(*cols).distinct()


def concat_readings(*dfs: DataFrame) -> DataFrame:
    """Appends parts with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_cohorts(*ids: DataFrame, key: str = "id") -> DataFrame:
    """Distinct ids found in any of the inputs."""
    return reduce(lambda a, b: a.union(b), [i.select(F.col(i.columns[0]).alias(key)) for i in ids]).distinct()


def common_meters(a: DataFrame, b: DataFrame, key: str = "id") -> DataFrame:
    """Ids found in both inputs."""
    return a.select(key).intersect(b.select(key))


def rename_columns(df: DataFrame, names: Sequence[str] | dict[str, str], drop: Sequence[str] = ()) -> DataFrame:
    """Replaces the header (a list of names) or renames some columns (a mapping), then drops some."""
    out = df.toDF(*names) if isinstance(names, (list, tuple)) else df.withColumnsRenamed(dict(names))
    return out.drop(*drop) if drop else out


def sort_readings(df: DataFrame, key: str = "id", time: str = "datetime") -> DataFrame:
    """Readings ordered by meter and time (a range-partitioned global sort)."""
    return df.orderBy(key, time)
