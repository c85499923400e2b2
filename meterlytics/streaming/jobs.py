"""Streaming ingest, daily counts, fleet means, contract alerts and gap alerts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlytics import schemas
from meterlytics.functions import time as tfn
from meterlytics.functions.values import at_most, nan_to_null, present
from meterlytics.operators.contracts import _over
from meterlytics.sources.files import is_committed, numbered_folders, write_parquet

#: Batches between two compactions of their partial aggregates.
COMPACT_EVERY = 20
#: Folder of the compactions beside the batches; Spark's readers pass over names with this first letter.
_COMPACTED = "_compacted"


def reading_stream(spark: SparkSession, source_dir: str, fmt: str = "csv",
                   schema=schemas.HOUSEHOLD_READINGS, max_files_per_trigger: int | None = None,
                   header: bool = True) -> DataFrame:
    """Readings from files landing in ``source_dir``, typed by the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", header).option("nanValue", "NaN")
        return reader.csv(source_dir)
    return reader.format(fmt).load(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_files(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, tz: str = tfn.DEFAULT_TZ) -> StreamingQuery:
    """Append every new reading CSV in ``source_dir`` to a Parquet table, each file once.

    Adds ``instant`` and ``local_time``; an empty or NaN value becomes null.
    With ``available_now`` the job processes what has landed and stops, so
    it can run as a scheduled batch that resumes from its checkpoint.
    """
    rows = reading_stream(spark, source_dir)
    rows = rows.select(
        "datetime", "id", nan_to_null("value").cast("float").alias("value"),
        tfn.epoch_to_instant("datetime").alias("instant"),
        tfn.epoch_to_local("datetime", tz).alias("local_time"))
    writer = (rows.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now)


def _merged_partials(spark: SparkSession, partials_dir: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All batches' partials as one: the last compaction, and the batches after it."""
    compacted = numbered_folders(spark, os.path.join(partials_dir, _COMPACTED), "up_to=")
    last = max(compacted, default=-1)
    folders = [*numbered_folders(spark, partials_dir, "batch_id=", after=last).values()]
    if compacted:
        folders.append(compacted[last])
    return merge(spark.read.parquet(*folders))


def compact_partials(spark: SparkSession, partials_dir: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the partials of all committed batches into one table, so that readers open few files.

    Readers ignore a compaction that was stopped part-way, and take its batches
    as before.  The batches' own folders stay; those up to the number in the
    compaction's name are no longer read, and whoever runs the job may remove them.
    """
    last = max(numbered_folders(spark, partials_dir, "batch_id="), default=None)
    target = os.path.join(partials_dir, _COMPACTED, f"up_to={last}")
    if last is not None and not is_committed(spark, target):
        write_parquet(_merged_partials(spark, partials_dir, merge), target)


def _run_partials(spark: SparkSession, stream: DataFrame, partials_dir: str, checkpoint_dir: str, build, merge,
                  available_now: bool, compact_every: int) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(build(batch), os.path.join(partials_dir, f"batch_id={batch_id}"))
        if (batch_id + 1) % compact_every == 0:
            compact_partials(spark, partials_dir, merge)

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir), available_now)


def daily_count_partials(batch: DataFrame, tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """One micro-batch's contribution to the daily record counts."""
    return (batch.groupBy("id", tfn.local_date("datetime", tz).alias("day"))
            .agg(F.count_if(present("value")).alias("value")))


def merge_daily_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("id", "day").agg(F.sum("value").alias("value"))


def stream_daily_record_counts(spark: SparkSession, source_dir: str, partials_dir: str,
                               checkpoint_dir: str, fmt: str = "csv", available_now: bool = True,
                               compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Maintain daily record counts per meter from landing reading files."""
    return _run_partials(spark, reading_stream(spark, source_dir, fmt), partials_dir, checkpoint_dir,
                         daily_count_partials, merge_daily_counts, available_now, compact_every)


def read_daily_record_counts(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Current daily record counts: the merged partials of every committed batch."""
    return _merged_partials(spark, partials_dir, merge_daily_counts)


def fleet_mean_partials(batch: DataFrame, cap: float = 1.13) -> DataFrame:
    """One micro-batch's sums and counts of capped values per 15-minute bucket."""
    kept = batch.where(at_most("value", cap))
    return (kept.groupBy(tfn.bucket_start("datetime", 900).alias("slot_start"))
            .agg(F.sum(F.col("value").cast("double")).alias("total"),
                 F.count("*").alias("readings")))


def merge_fleet_means(partials: DataFrame) -> DataFrame:
    return partials.groupBy("slot_start").agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))


def stream_fleet_quarter_hour_means(spark: SparkSession, source_dir: str, partials_dir: str,
                                    checkpoint_dir: str, fmt: str = "csv", available_now: bool = True,
                                    compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Maintain the fleet's 15-minute mean consumption from landing reading files."""
    return _run_partials(spark, reading_stream(spark, source_dir, fmt), partials_dir, checkpoint_dir,
                         fleet_mean_partials, merge_fleet_means, available_now, compact_every)


def read_fleet_quarter_hour_means(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Current fleet means per bucket from the merged partial sums and counts."""
    merged = _merged_partials(spark, partials_dir, merge_fleet_means)
    return merged.select("slot_start", (F.col("total") / F.col("readings")).alias("mean_value"), "readings")


def stream_contract_alerts(spark: SparkSession, source_dir: str, attrs: DataFrame,
                           alerts_dir: str, checkpoint_dir: str, kw_per_unit: float = 0.25,
                           fmt: str = "csv", available_now: bool = True) -> StreamingQuery:
    """Append each reading over its customer's contracted power to an alert table, once.

    ``attrs`` is the static per-customer attribute table; the stream-static
    join needs no state, and the file sink commits each batch exactly once.
    """
    readings = reading_stream(spark, source_dir, fmt)
    static = attrs.select(F.col("customer_id").alias("id"), "min_power", "max_power")
    alerts = (readings.join(static, "id", "inner").where(_over("value", kw_per_unit))
              .select("datetime", "id", "value", F.col("max_power").alias("contracted_power")))
    writer = (alerts.writeStream.format("parquet").option("path", alerts_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now)


_GAP_SCHEMA = "id BIGINT, prev_datetime BIGINT, datetime BIGINT, gap_s BIGINT, batch_id INT"
_RANGE_SCHEMA = "id BIGINT, lo BIGINT, hi BIGINT, batch_id INT"
#: Days whose instants share a folder, so a long history has few of them.
_FOLDER_DAYS = 30
_INSTANT_SCHEMA = "id BIGINT, datetime BIGINT, day INT, batch_id INT, days_from INT"
_DAY_SCHEMA = "id BIGINT, day INT, first BIGINT, last BIGINT, batch_id INT"


def instants_of_days(spark: SparkSession, instants_dir: str, days: list[int]) -> DataFrame:
    """Stored heater instants of some days since 1970; folders without any of these days aren't read."""
    folders = sorted({d - d % _FOLDER_DAYS for d in days})
    return spark.read.schema(_INSTANT_SCHEMA).parquet(instants_dir).where(
        F.col("days_from").isin(folders) & F.col("day").isin(days))


def _gap_revision_writer(spark: SparkSession, state_dir: str, longer_than: int):
    instants_dir, days_dir, alerts_dir, ranges_dir = (
        os.path.join(state_dir, name) for name in ("instants", "days", "alerts", "ranges"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        day = F.floor(F.col("datetime") / tfn.DAY).cast("int")
        new = batch.select("id", "datetime", day.alias("day")).distinct()
        new = new.withColumn("days_from", F.col("day") - F.pmod("day", F.lit(_FOLDER_DAYS)))
        new.write.mode("overwrite").partitionBy("days_from").parquet(os.path.join(instants_dir, part))
        stored = spark.read.schema(_INSTANT_SCHEMA).parquet(instants_dir).where(F.col("batch_id") == batch_id)
        (stored.groupBy("id", "day").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
         .write.mode("overwrite").parquet(os.path.join(days_dir, part)))

        summaries = spark.read.schema(_DAY_SCHEMA).parquet(days_dir)
        touched = summaries.where(F.col("batch_id") == batch_id).select("id", "day")
        in_order = Window.partitionBy("id").orderBy("day")
        (summaries.join(touched.select("id").distinct(), "id", "left_semi")
         .groupBy("id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
         .select("id", "day", F.coalesce(F.lag("last").over(in_order), "first").alias("lo"),
                 F.coalesce(F.lead("first").over(in_order), "last").alias("hi"))
         .join(touched, ["id", "day"], "left_semi")
         .write.mode("overwrite").parquet(os.path.join(ranges_dir, part)))

        ranges = spark.read.parquet(os.path.join(ranges_dir, part))
        days = [r.day for r in ranges.select("day").distinct().collect()]
        inside = (instants_of_days(spark, instants_dir, days).join(ranges, ["id", "day"], "left_semi")
                  .select("id", "day", "datetime")
                  .unionByName(ranges.select("id", "day", F.explode(F.array("lo", "hi")).alias("datetime"))))
        before = F.lag("datetime").over(Window.partitionBy("id", "day").orderBy("datetime"))
        (inside.withColumn("prev_datetime", before).withColumn("gap_s", F.col("datetime") - F.col("prev_datetime"))
         .where(F.col("gap_s") > longer_than).select("id", "prev_datetime", "datetime", "gap_s").distinct()
         .write.mode("overwrite").parquet(os.path.join(alerts_dir, part)))
    return write


def stream_heater_gap_alerts(spark: SparkSession, source_dir: str, state_dir: str,
                             checkpoint_dir: str, longer_than: int = 3600, fmt: str = "csv",
                             available_now: bool = True) -> StreamingQuery:
    """Report heater gaps longer than ``longer_than`` from landing reading files.

    Each micro-batch stores its distinct (heater, instant) pairs by date, with
    the first and last instant of each heater's day.  For every heater and day
    it touched, it then recomputes the gaps from the last instant before that
    day to the first one after it (its revision range), and writes those gaps
    with the range.  A late reading therefore revises exactly the gaps around
    it, and a batch reads only folders with days that it touches.  A replayed
    batch overwrites its own folders, so results stay exactly-once.
    """
    stream = reading_stream(spark, source_dir, fmt, schema=schemas.HEATER_READINGS)
    writer = (stream.writeStream.foreachBatch(_gap_revision_writer(spark, state_dir, longer_than))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def read_heater_gap_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current gap alerts: every stored gap that no later batch's revision range reaches into."""
    alerts = spark.read.schema(_GAP_SCHEMA).parquet(os.path.join(state_dir, "alerts"))
    ranges = spark.read.schema(_RANGE_SCHEMA).parquet(os.path.join(state_dir, "ranges")).select(
        F.col("id").alias("_rid"), "lo", "hi", F.col("batch_id").alias("_rb"))
    superseded = ((F.col("id") == F.col("_rid")) & (F.col("_rb") > F.col("batch_id"))
                  & (F.col("lo") < F.col("datetime")) & (F.col("prev_datetime") < F.col("hi")))
    return alerts.join(ranges, superseded, "left_anti").select(
        "id", "prev_datetime", "datetime", "gap_s")
