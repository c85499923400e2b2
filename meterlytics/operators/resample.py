"""Bucketing, gap-free grids, downsampling and imputation.

Buckets are epoch-aligned [start, start + step) and labelled by their start
in epoch seconds.  A meter's grid runs from its own first bucket to its own
last one.

Grids are built without a window over a meter's whole series: readings are
spread over the cluster by meter and local day, and each observed bucket
reaches up to the next.  A meter holding a large share of the rows is
therefore spread over many tasks.  A grid can stay in the form of runs, in
which one row stands for a stretch of equal buckets within a local day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null


def spread(df: DataFrame, *keys) -> DataFrame:
    """Rows dealt out by their keys over all shuffle partitions.

    The explicit number keeps adaptive execution from merging partitions: readings
    compress so well that a merged one would take far more memory than its size suggests.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def bucket_aggregate(df: DataFrame, key: str, time: str, step, aggs: dict,
                     bucket: str = "bucket", by_day: bool = False) -> DataFrame:
    """Aggregate rows per (key, bucket); ``aggs`` maps output names to Columns.

    ``by_day`` first spreads the rows by key and local day.  It suits buckets that
    hold about one row each: there, aggregating before the shuffle merges nothing
    and keeps a task's whole share of the table in memory.
    """
    rows = df.withColumn(bucket, tfn.bucket_start(time, step))
    by = [key, bucket]
    if by_day:
        rows = spread(rows.withColumn("_day", tfn.local_date(bucket)), key, "_day")
        by = [key, "_day", bucket]
    return rows.groupBy(*by).agg(*[c.alias(n) for n, c in aggs.items()]).drop("_day")


def grid_runs(df: DataFrame, key: str, time: str, step, aggs: dict,
              bucket: str = "bucket", times: str = "buckets") -> DataFrame:
    """Observed bucket aggregates and the empty stretches between them, on a gap-free grid.

    ``times`` is the number of buckets that a row stands for: 1 if observed, else the
    length of the stretch, which has nulls and ends with the local day.

    Every meter gets a marker for each day from its first bucket to its last.
    Readings and markers are dealt out together by meter and day, and each
    bucket then reaches up to the next one.
    """
    width = tfn.step_seconds(step)
    first_bucket = lambda day: (F.ceil(tfn.date_to_epoch(day) / F.lit(width)) * F.lit(width)).cast("bigint")
    rows = df.withColumn(bucket, tfn.bucket_start(time, step))
    bounds = rows.groupBy(key).agg(F.min(bucket).alias("_first"), F.max(bucket).alias("_last"))
    markers = (bounds.select("*", F.explode(F.sequence(tfn.local_date("_first"), tfn.local_date("_last"))).alias("_day"))
               .select(key, "_day", F.greatest(first_bucket("_day"), "_first").alias(bucket),
                       F.least(first_bucket(F.date_add("_day", 1)), F.col("_last") + width).alias("_end")))
    rows = rows.withColumn("_day", tfn.local_date(bucket)).unionByName(markers, allowMissingColumns=True)
    seen = spread(rows, key, "_day").groupBy(key, "_day", bucket, "_end").agg(*[c.alias(n) for n, c in aggs.items()])

    in_day = Window.partitionBy(key, "_day").orderBy(bucket, F.asc_nulls_last("_end"))
    until = F.coalesce(F.lead(bucket).over(in_day), F.first("_end").over(in_day))
    observed = F.col("_end").isNull()
    start = F.when(observed, F.col(bucket) + width).otherwise(F.col(bucket))
    empty = F.struct(start.alias("_start"), ((F.col("_until") - start) / width).cast("bigint").alias("_times"), F.lit(False).alias("_seen"))
    own = F.struct(F.col(bucket).alias("_start"), F.lit(1).cast("bigint").alias("_times"), F.lit(True).alias("_seen"))
    reach = seen.withColumn("_until", until).where(F.col("_until") > F.col(bucket))
    return (reach.withColumn("_run", F.explode(F.when(observed, F.array(own, empty)).otherwise(F.array(empty))))
            .where(F.col("_run._times") > 0)
            .select(key, F.col("_run._start").alias(bucket),
                    *[F.when(F.col("_run._seen"), F.col(name)).alias(name) for name in aggs],
                    F.col("_run._times").alias(times)))


def expand_runs(runs: DataFrame, step, bucket: str = "bucket", times: str = "buckets") -> DataFrame:
    """One row per bucket of a grid that is given as runs."""
    width = F.lit(tfn.step_seconds(step)).cast("bigint")
    starts = F.sequence(F.col(bucket), F.col(bucket) + (F.col(times) - 1) * width, width)
    return runs.withColumn("_bucket", F.explode(starts)).select(
        *[F.col("_bucket").alias(bucket) if c == bucket else F.col(c) for c in runs.columns if c != times])


def regular_grid(df: DataFrame, key: str, time: str, step, aggs: dict,
                 bucket: str = "bucket") -> DataFrame:
    """Observed bucket aggregates on a gap-free grid; empty buckets get nulls.

    Runs expand where they are, so grid rows are never shuffled.
    """
    return expand_runs(grid_runs(df, key, time, step, aggs, bucket), step, bucket)


def resample_mean_fill(df: DataFrame, step, measures: Sequence[str], key: str = "id",
                       time: str = "datetime", bucket: str = "bucket",
                       flag: str = "reconstructed", times: str | None = None) -> DataFrame:
    """Mean per (meter, bucket) on a gap-free grid, filled with 0 and flagged.

    ``flag`` is true when any measure has no value in the bucket; each
    missing measure becomes 0.  NaN counts as missing.  With ``times`` the
    grid stays in runs, and that column holds their numbers of buckets.
    """
    aggs = {m: F.avg(nan_to_null(m)) for m in measures}
    grid = (grid_runs(df, key, time, step, aggs, bucket, times) if times
            else regular_grid(df, key, time, step, aggs, bucket))
    missing = None
    for m in measures:
        cond = F.col(m).isNull()
        missing = cond if missing is None else missing | cond
    return grid.select(
        key, bucket,
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures],
        missing.alias(flag), *([times] if times else []))


def resample_max_fill(df: DataFrame, step, measure: str, key: str = "meter_id",
                      time: str = "datetime", bucket: str = "bucket") -> DataFrame:
    """Maximum per (meter, bucket) on a gap-free grid, empty buckets 0, no flag."""
    grid = regular_grid(df, key, time, step, {measure: F.max(nan_to_null(measure))}, bucket)
    return grid.select(key, bucket, F.coalesce(F.col(measure), F.lit(0.0)).alias(measure))


def fleet_series(df: DataFrame, value: str, step, time: str = "datetime",
                 bucket: str = "slot_start") -> DataFrame:
    """Mean of all meters' values per bucket; buckets without values are absent."""
    return (df.where(F.col(value).isNotNull())
            .withColumn(bucket, tfn.bucket_start(time, step))
            .groupBy(bucket)
            .agg(F.avg(nan_to_null(value)).alias("mean_value"),
                 F.count(nan_to_null(value)).alias("readings"))
            .where(F.col("readings") > 0))


def downsample(df: DataFrame, step, measure: str, key: str, bucket: str,
               out_bucket: str) -> DataFrame:
    """Mean per meter and coarser bucket of an already gridded series."""
    return (df.withColumn(out_bucket, tfn.bucket_start(bucket, step))
            .groupBy(key, out_bucket)
            .agg(F.avg(measure).alias(measure), F.count("*").alias("minutes")))


def impute_group_mean(df: DataFrame, measure: str, by: Sequence, flag: str = "reconstructed",
                      positive_only: bool = False, out: str = "imputed", times: str | None = None) -> DataFrame:
    """Replace flagged values of a grid by a mean over groups of the grid.

    ``by`` holds the meter key and a calendar group such as the local month
    or day.  On a gap-free grid such a group is bounded by the calendar
    (at most 2,976 quarter hours a month, 1,440 minutes a day), so one
    window partitioned by the group computes the mean in a single pass.
    With ``positive_only`` the mean covers values > 0 and is null when there
    is none; otherwise filled zeros count.

    A grid in runs is far smaller where meters were silent for long; ``times``
    names the column with the buckets that each run stands for.
    """
    parts = {f"_by{i}": F.col(b) if isinstance(b, str) else b for i, b in enumerate(by)}
    group = Window.partitionBy(*parts)
    n = F.when(F.col(measure).isNotNull(), F.col(times) if times else F.lit(1))
    if positive_only:
        n = F.when(F.col(measure) > 0, n)
    mean = F.try_divide(F.sum(F.when(n.isNotNull(), F.col(measure) * n)).over(group), F.sum(n).over(group))
    return (spread(df.withColumns(parts), *parts)
            .withColumn(out, F.when(F.col(flag), mean).otherwise(F.col(measure))).drop(*parts))
