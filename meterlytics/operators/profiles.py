"""Daily load profiles.

A *pooled* mean weighs every reading equally.  A *two-level* mean first
averages each epoch-aligned bucket over the fleet and then weighs every
bucket equally.  They differ whenever coverage is uneven, and the reports
use both on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null
from meterlytics.operators.resample import fleet_series


def slot_profile(series: DataFrame, bucket: str = "slot_start", value: str = "mean_value",
                 tz: str = tfn.DEFAULT_TZ, with_std: bool = True) -> DataFrame:
    """Second level of a two-level profile: per local (hour, minute) of the bucket start."""
    aggs = [F.avg(value).alias("mean_value")]
    if with_std:
        aggs.append(F.stddev_samp(value).alias("std_value"))
    return (series.groupBy(tfn.local_hour(bucket, tz).alias("hour"),
                           tfn.local_minute(bucket, tz).alias("minute"))
            .agg(*aggs))


def quarter_hour_profile(df: DataFrame, value: str = "value", step="15 minutes",
                         time: str = "datetime", tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Two-level mean and sample deviation for each local (hour, minute) slot."""
    return slot_profile(fleet_series(df, value, step, time), tz=tz)


def pooled_profile(df: DataFrame, value: str, by: dict, name: str = "mean_value",
                   count_name: str = "readings") -> DataFrame:
    """Pooled mean and count of non-null, non-NaN values per group expression."""
    v = nan_to_null(value)
    return (df.groupBy(*[c.alias(n) for n, c in by.items()])
            .agg(F.avg(v).alias(name), F.count(v).alias(count_name))
            .where(F.col(count_name) > 0))


def hourly_profile(df: DataFrame, value: str, time: str = "datetime",
                   tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Pooled mean by local hour of day."""
    return pooled_profile(df, value, {"hour": tfn.local_hour(time, tz)})


def weekday_profile(df: DataFrame, value: str = "value", time: str = "datetime",
                    tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Pooled mean by local weekday, Monday = 0."""
    return pooled_profile(df, value, {"weekday": tfn.local_weekday(time, tz)})


def meter_profile(df: DataFrame, value: str = "value", key: str = "id",
                  ids: Sequence[int] | DataFrame | None = None, time: str = "datetime",
                  tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Pooled mean per meter and local (hour, minute) for all or chosen meters."""
    src = df
    if ids is not None:
        if isinstance(ids, DataFrame):
            src = src.join(ids.select(F.col(ids.columns[0]).alias(key)), key, "left_semi")
        else:
            src = src.where(F.col(key).isin(list(ids)))
    return pooled_profile(src, value, {key: F.col(key), "hour": tfn.local_hour(time, tz),
                                       "minute": tfn.local_minute(time, tz)})


def minute_profile(grid: DataFrame, power: str = "power", bucket: str = "minute_start",
                   tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Pooled mean of a one-minute grid for each local minute of the day."""
    return pooled_profile(grid, power, {"hour": tfn.local_hour(bucket, tz),
                                        "minute": tfn.local_minute(bucket, tz)},
                          name="mean_power", count_name="minutes")


def side_by_side(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
                 keys: Sequence[str] = ("hour", "minute"), value: str = "mean_value") -> DataFrame:
    """Two profiles joined on their slot; a slot missing on one side gives null there."""
    a = left.select(*keys, F.col(value).alias(left_name))
    b = right.select(*keys, F.col(value).alias(right_name))
    return a.join(b, list(keys), "full")
