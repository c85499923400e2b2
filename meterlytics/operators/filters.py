"""Row selection: calendar slices, instant ranges, value caps, relabels, repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import at_most, not_above


def filter_calendar(df: DataFrame, id: int | None = None, year: int | None = None,
                    month: int | None = None, day: int | None = None,
                    time: str = "datetime", key: str = "id",
                    tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Rows of an optional meter and any mix of local year, month and day.

    A month without a year spans all years, and a day without a month spans
    all months.  A full date becomes an instant range on the stored column,
    so the predicate reaches the Parquet scan.
    """
    out = df
    if id is not None:
        out = out.where(F.col(key) == F.lit(id))
    if year is not None and month is not None and day is not None:
        start = F.lit(f"{year:04d}-{month:02d}-{day:02d}").cast("date")
        lo = tfn.date_to_epoch(start, tz)
        hi = tfn.date_to_epoch(F.date_add(start, 1), tz)
        return out.where((F.col(time) >= lo) & (F.col(time) < hi))
    local = tfn.local_date(time, tz)
    if year is not None:
        out = out.where(F.year(local) == F.lit(year))
    if month is not None:
        out = out.where(F.month(local) == F.lit(month))
    if day is not None:
        out = out.where(F.dayofmonth(local) == F.lit(day))
    return out


def filter_time_range(df: DataFrame, start, end, time: str = "datetime") -> DataFrame:
    """Rows with start <= time <= end.  Bounds are numbers or one-row columns."""
    lo = F.lit(start) if not isinstance(start, Column) else start
    hi = F.lit(end) if not isinstance(end, Column) else end
    return df.where((F.col(time) >= lo) & (F.col(time) <= hi))


def filter_range_frame(df: DataFrame, bounds: DataFrame, time: str = "datetime",
                       start: str = "start_datetime", end: str = "end_datetime") -> DataFrame:
    """Rows inside the closed range held by a one-row ``bounds`` frame.

    The range is a scalar subquery, evaluated once and compared per row.
    """
    r = bounds.select(F.struct(F.col(start).alias("lo"), F.col(end).alias("hi"))).scalar()
    return df.where((F.col(time) >= r.getField("lo")) & (F.col(time) <= r.getField("hi")))


def cap_values(df: DataFrame, limit: float = 1.13, value: str = "value",
               precision: str = "float") -> DataFrame:
    """Keep rows with value <= limit in the stored precision; null and NaN drop."""
    return df.where(at_most(value, limit, precision))


def drop_above(df: DataFrame, limit: float = 2.186, value: str = "value",
               precision: str = "float") -> DataFrame:
    """Remove rows with value > limit; null and NaN rows stay."""
    return df.where(not_above(value, limit, precision))


def keep_below(df: DataFrame, limit: float, value: str) -> DataFrame:
    """Keep rows with value < limit; null drops."""
    return df.where(F.col(value) < F.lit(limit))


def relabel(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Replace category labels and leave the others as they are."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows across the whole table; nulls match nulls.

    Two values for one instant both stay.  The aggregation is partial, so
    repeated rows collapse before the shuffle.
    """
    return df.dropDuplicates()
