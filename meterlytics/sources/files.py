"""CSV, JSON and Parquet readers and writers of the meter data.

Readers declare every schema: reading files never depends on inference, and
a header that repeats a column name does not matter because fields are taken
by position.  Writers are idempotent per target: ``mode='ignore'`` leaves an
existing table alone and ``'overwrite'`` replaces it atomically per job
commit, so a job stopped part-way and started again ends with one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics import schemas
from meterlytics.functions import time as tfn
from meterlytics.functions.values import nan_to_null


def _with_instants(df: DataFrame, tz: str, local: bool) -> DataFrame:
    out = df.withColumn("value", nan_to_null("value").cast("float"))
    out = out.withColumn("instant", tfn.epoch_to_instant("datetime"))
    if local:
        out = out.withColumn("local_time", tfn.epoch_to_local("datetime", tz))
    return out


def read_readings_csv(spark: SparkSession, path: str, tz: str = tfn.DEFAULT_TZ,
                      header: bool = True) -> DataFrame:
    """Household reading CSVs (datetime, id, value) as one typed table.

    Each file's header line is skipped; fields are typed by position.  An
    empty or NaN value becomes null.  Adds ``instant`` (UTC) and
    ``local_time`` (wall time in ``tz``).
    """
    df = (spark.read.schema(schemas.HOUSEHOLD_READINGS)
          .option("header", header).option("mode", "PERMISSIVE")
          .option("nanValue", "NaN").csv(path))
    return _with_instants(df, tz, local=True)


def read_headerless_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless reading CSVs named and typed by position, with ``instant``."""
    df = (spark.read.schema(schemas.HOUSEHOLD_READINGS)
          .option("header", False).option("nanValue", "NaN").csv(path))
    return _with_instants(df, tfn.DEFAULT_TZ, local=False)


def read_table_csv(spark: SparkSession, path: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """A dimension CSV with a header; declared types when a schema is given.

    Empty fields become null.  Without a schema the types are inferred,
    which is only meant for exploration.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_daily_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """A stored daily record count report: (id, day DATE, value)."""
    df = (spark.read.schema(schemas.DAILY_COUNTS_CSV)
          .option("header", True).csv(path))
    return df.select("id", F.to_date("datetime", "yyyy-MM-dd").alias("day"), "value")


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """A stored 15-minute profile report whose header repeats 'datetime'.

    The header is skipped and fields are taken by position.
    """
    df = (spark.read.schema(schemas.PROFILE_CSV)
          .option("header", True).option("enforceSchema", True).csv(path))
    return df.withColumn("slot", tfn.slot_label("hour", "minute"))


def read_iso_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Appliance reading CSVs whose time is text like '2019-08-01 03:00:00Z'."""
    return (spark.read.schema(schemas.APPLIANCE_READINGS_ISO)
            .option("header", True).csv(path))


def read_census_areas(spark: SparkSession, path: str, department: int | None = None,
                      fmt: str = "json") -> DataFrame:
    """Census section attributes and polygons from JSON lines or Parquet.

    The nested geometry keeps its parts, rings and vertices; an empty
    geometry stays an empty list.  ``department`` selects one department.
    """
    if fmt == "json":
        df = spark.read.schema(schemas.CENSUS_SECTIONS).json(path)
    else:
        df = spark.read.parquet(path).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.CENSUS_SECTIONS.fields])
    if department is not None:
        df = df.where(F.col("department") == F.lit(department))
    return df


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed (its ``_SUCCESS`` marker).

    A job stopped part-way leaves the folder without the marker; such a
    folder must be rewritten, not skipped.  Uses the Hadoop FileSystem of
    the path, so it works for any store the cluster reads.
    """
    fs, marker = located(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(marker))


def located(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def numbered_folders(spark: SparkSession, path: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Committed tables in ``path`` named ``prefix`` and a number above ``after``, by that number."""
    fs, where = located(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(where)] if fs.exists(where) else []
    found = {int(n.removeprefix(prefix)): f"{path}/{n}" for n in names
             if n.startswith(prefix) and n.removeprefix(prefix).isdecimal()}
    return {n: found[n] for n in sorted(found) if n > after and is_committed(spark, found[n])}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Snappy Parquet.

    ``mode='ignore'`` leaves a committed target untouched and rewrites one
    left behind by a stopped job, so a rerun ends with exactly one copy.
    """
    if mode == "ignore":
        if is_committed(df.sparkSession, path):
            return
        mode = "overwrite"
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def format_decimals(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Fractional columns as text with a fixed number of decimals."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            cols.append(F.format_string(f"%.{decimals}f", F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str, decimals: int = 3,
                     single_file: bool = False, header: list[str] | None = None) -> None:
    """A report as CSV with a header line and fixed decimals.

    ``single_file`` coalesces to one file; use it only for bounded reports
    such as profiles, never for per-meter tables.  ``header`` renames the
    columns positionally, which allows a header that repeats a name.
    """
    out = format_decimals(df, decimals)
    if header is not None:
        out = out.toDF(*header)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, dest: str,
                   if_exists: str = "skip", tz: str = tfn.DEFAULT_TZ) -> DataFrame:
    """Ingest reading CSVs into one typed Snappy Parquet table and return it.

    With ``if_exists='skip'`` a committed target is left as it is.  A run
    stopped part-way leaves no committed output (the commit protocol only
    publishes files and the ``_SUCCESS`` marker when the job finishes), so
    running again replaces whatever it left and writes the table once.
    """
    mode = {"skip": "ignore", "overwrite": "overwrite", "error": "error"}[if_exists]
    readings = read_readings_csv(spark, csv_path, tz=tz).select(
        "datetime", "id", "value", "instant", "local_time")
    write_parquet(readings, dest, mode=mode)
    return spark.read.parquet(dest)


def write_monthly(df: DataFrame, path: str, mode: str = "overwrite",
                  month_col: str = "month") -> None:
    """One output per local month: Parquet partitioned by ``month``.

    Rows are rebalanced by month before the write.  Adaptive execution then
    splits large months over several tasks and puts small ones together, so
    each month has few files of even size and none goes through a single task.
    A monthly selection reads only its own folder.  ``mode='ignore'`` skips
    only a committed target.
    """
    write_parquet(df.hint("rebalance", F.col(month_col)), path, mode=mode, partition_by=[month_col])
