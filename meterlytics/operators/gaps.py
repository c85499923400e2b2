"""Gaps between consecutive readings, without a window over a whole series.

Repeated instants never form a gap longer than zero, so gaps are computed on
distinct instants.  Instants are split into day chunks: within a chunk the
previous instant comes from a window partitioned by (meter, chunk); for the
first instant of a chunk it is the last instant of the meter's previous
non-empty chunk, found with a window over the small per-chunk summary.  No
task ever holds more than one meter-day of distinct instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import time as tfn
from meterlytics.operators.resample import spread

CHUNK = tfn.DAY


def consecutive_instants(df: DataFrame, key: str = "id", time: str = "datetime") -> DataFrame:
    """(key, prev_datetime, datetime) for every distinct instant after a meter's first."""
    inst = df.select(key, time).distinct().withColumn("_c", F.floor(F.col(time) / CHUNK))
    chunks = (inst.groupBy(key, "_c").agg(F.max(time).alias("_cmax"))
              .withColumn("_prev_max", F.lag("_cmax").over(Window.partitionBy(key).orderBy("_c")))
              .select(key, "_c", "_prev_max"))
    w = Window.partitionBy(key, "_c").orderBy(time)
    within = inst.withColumn("_prev", F.lag(time).over(w))
    joined = within.join(chunks, [key, "_c"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_max"))
    return (joined.where(prev.isNotNull())
            .select(key, prev.alias("prev_datetime"), F.col(time).alias("datetime")))


def find_gaps(df: DataFrame, longer_than: int = 60, shorter_than: int | None = None,
              key: str = "id", time: str = "datetime") -> DataFrame:
    """Gaps with gap_s > longer_than (and < shorter_than when given).

    The length is the whole difference between consecutive instants.
    ``longer_than`` must be >= 0: a zero difference (a repeated instant)
    is never a gap.
    """
    if longer_than < 0:
        raise ValueError("longer_than must be >= 0")
    pairs = consecutive_instants(df, key, time)
    gaps = pairs.withColumn("gap_s", F.col("datetime") - F.col("prev_datetime"))
    cond = F.col("gap_s") > F.lit(longer_than)
    if shorter_than is not None:
        cond = cond & (F.col("gap_s") < F.lit(shorter_than))
    return gaps.where(cond).select(key, "prev_datetime", "datetime", "gap_s")


def meter_gap_stats(readings: DataFrame, meters: DataFrame, longer_than: int = 60,
                    key: str = "meter_id", time: str = "datetime",
                    label: str = "appl_type") -> DataFrame:
    """Per listed meter: label, gap count, mean gap (null without gaps), span, readings.

    Unlisted meters are dropped; a repeated listing counts once.
    """
    listed = meters.select(key, label).dropDuplicates([key])
    kept = readings.join(listed.select(key), key, "left_semi")
    basic = kept.groupBy(key).agg(
        F.count("*").alias("readings"),
        (F.max(time) - F.min(time)).alias("span_s"))
    gap_stats = (find_gaps(kept, longer_than, key=key, time=time)
                 .groupBy(key).agg(F.count("*").alias("num_gaps"),
                                   F.avg("gap_s").alias("mean_gap_s")))
    return (basic.join(gap_stats, key, "left").join(listed, key, "inner")
            .select(key, label,
                    F.coalesce("num_gaps", F.lit(0)).cast("bigint").alias("num_gaps"),
                    F.col("mean_gap_s").cast("double"),
                    F.col("span_s").cast("bigint"),
                    F.col("readings").cast("bigint")))


def gap_stats_by_label(stats: DataFrame, label: str = "appl_type") -> DataFrame:
    """Per label: meters and the means of gap count, mean gap and span, most gaps first."""
    return (stats.groupBy(label)
            .agg(F.count("*").alias("meters"),
                 F.avg("num_gaps").alias("mean_num_gaps"),
                 F.avg("mean_gap_s").alias("mean_gap_s"),
                 F.avg("span_s").alias("mean_span_s"))
            .orderBy(F.desc("mean_num_gaps"), F.asc(label)))


def mark_reconstructed_context(grid: DataFrame, key: str = "id", bucket: str = "minute_start",
                               step: int = 60, flag: str = "reconstructed",
                               measure: str = "power") -> DataFrame:
    """Flag grid rows that are filled or next to a filled row of the same meter.

    A grid has no holes, so a row's neighbours are the buckets one step
    before and after.  The window runs per (meter, day chunk); the first and
    last bucket of each chunk are also copied, as ghosts, into the
    neighbouring chunk so that lag and lead see across the chunk edge.  Two
    extra rows per meter-day and no join; beyond a meter's ends nothing is
    filled.
    """
    chunk = CHUNK - CHUNK % step
    c = F.floor(F.col(bucket) / F.lit(chunk)).cast("bigint")
    offset_in_chunk = F.col(bucket) - c * F.lit(chunk)
    own = F.struct(c.alias("_c"), F.lit(False).alias("_ghost"))
    to_prev = F.struct((c - 1).alias("_c"), F.lit(True).alias("_ghost"))
    to_next = F.struct((c + 1).alias("_c"), F.lit(True).alias("_ghost"))
    copies = (F.when(offset_in_chunk == 0, F.array(own, to_prev))
              .when(offset_in_chunk == F.lit(chunk - step), F.array(own, to_next))
              .otherwise(F.array(own)))
    g = grid.select("*", F.explode(copies).alias("_copy")).select("*", "_copy._c", "_copy._ghost")
    w = Window.partitionBy(key, "_c").orderBy(bucket)
    prev_row, next_row = F.lag(bucket).over(w), F.lead(bucket).over(w)
    before = F.when(prev_row == F.col(bucket) - step, F.lag(flag).over(w))
    after = F.when(next_row == F.col(bucket) + step, F.lead(flag).over(w))
    near = F.col(flag) | F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))
    marked = spread(g, key, "_c").withColumn("near_filled", near).where(~F.col("_ghost"))
    return marked.select(
        *grid.columns,
        "near_filled",
        F.when(~F.col(flag), F.col(measure)).alias("observed"),
        F.when(F.col("near_filled"), F.col(measure)).alias("filled_view"))
