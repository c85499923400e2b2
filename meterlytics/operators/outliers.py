"""The three outlier rules of the three data subsets, kept separate on purpose.

* household totals: one fleet-wide bound from the positive values; rows up to
  it stay (zeros too);
* water heaters: a bound per heater from all its values; rows strictly below
  it stay;
* appliances: a bound per meter from its positive values; values above it
  become 0 and every row stays.

Bounds are aggregated once: one row per meter, sent to the readings so that
these aren't gathered by meter, or a single fleet-wide value used as a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.values import present
from meterlytics.operators.quantiles import approx_quantile, exact_quantile


def trim_global_quantile(df: DataFrame, q: float = 0.99, value: str = "value",
                         exact: bool = True, accuracy: int = 100000) -> DataFrame:
    """Rows with value <= the q quantile of the positive values, with ``bound``.

    Null and NaN rows drop; zeros and negatives stay.  ``exact=False`` takes
    the bound from a mergeable sketch with relative rank error 1/accuracy.
    """
    positive = F.col(value) > 0
    if exact:
        bound = exact_quantile(df, value, q, where=positive)
    else:
        bound = approx_quantile(df, value, q, where=positive, accuracy=accuracy)
    b = bound.scalar()
    return df.where(present(value) & (F.col(value) <= b)).withColumn("bound", b)


def meter_bounds(df: DataFrame, q: float = 0.99, value: str = "power", key: str = "id",
                 positive_only: bool = False) -> DataFrame:
    """The q quantile per meter, of all its values or of its positive ones."""
    where = (F.col(value) > 0) if positive_only else None
    return exact_quantile(df, value, q, by=[key], where=where)


def trim_meter_quantile(df: DataFrame, q: float = 0.99, value: str = "power", key: str = "id",
                        inclusive: bool = False) -> DataFrame:
    """Rows strictly below the meter's own q quantile (<= with ``inclusive``), with ``bound``.

    Null power drops.  A meter whose quantile equals its minimum keeps
    nothing unless ``inclusive`` is set.
    """
    bounds = meter_bounds(df, q, value, key)
    joined = df.join(F.broadcast(bounds), key, "inner")
    cmp = (F.col(value) <= F.col("bound")) if inclusive else (F.col(value) < F.col("bound"))
    return joined.where(cmp).select(*df.columns, "bound")


def zero_meter_outliers(df: DataFrame, q: float = 0.99, value: str = "apower",
                        key: str = "meter_id") -> DataFrame:
    """Values above the meter's q quantile of positive values become 0; rows stay."""
    bounds = meter_bounds(df, q, value, key, positive_only=True)
    joined = df.join(F.broadcast(bounds), key, "left")
    new = F.when(F.col(value) > F.col("bound"), F.lit(0.0)).otherwise(F.col(value))
    return joined.select(*[new.alias(c) if c == value else F.col(c) for c in df.columns])


def top_outliers(df: DataFrame, q: float = 0.99999, k: int = 15, value: str = "power",
                 key: str = "id", time: str = "datetime") -> DataFrame:
    """The k largest rows strictly above the fleet-wide q quantile, ranked.

    Ties are broken by key and time.  Only rows above the bound reach the
    final sort, and the sort keeps just k of them per task before merging.
    """
    bound = exact_quantile(df, value, q).scalar()
    above = df.where(F.col(value) > bound)
    top = above.orderBy(F.desc(value), F.asc(key), F.asc(time)).limit(k)
    w = Window.orderBy(F.desc(value), F.asc(key), F.asc(time))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def filter_impact(rule: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a cleaning rule and how many it removed."""
    b = before.agg(F.count("*").alias("rows_before"))
    a = after.agg(F.count("*")).scalar()
    return (b.withColumn("rows_after", a)
            .select(F.lit(rule).alias("rule"), "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("removed")))
