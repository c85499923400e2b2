"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.session import work_dir

#: A word is a run of anything but the space and the control characters from tab to carriage return.
#: ``bytes.split()`` cuts UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a Python worker turns into results at once; bounds its memory whatever the Arrow batch size.
ROWS_AT_ONCE = 1000

Compute = Callable[..., list]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def others(df: DataFrame, *names: str) -> list[str]:
    """Column names of ``df`` except ``names``, compared as Spark does, without case."""
    gone = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in gone]


def with_computed(df: DataFrame, inputs: list[Column], outputs: T.StructType,
                  prepare: Callable[[], Compute]) -> DataFrame:
    """``df`` with columns that Python computes from Arrow batches of ``inputs``.

    ``prepare`` runs once per task and returns a function from the input
    arrays to one array (or list) per output field.  A column of ``df`` that
    has an output's name is replaced; every other column passes through.
    """
    kept = others(df, *outputs.fieldNames())
    rows = df.select(*[F.col(quoted(c)) for c in kept],
                     *[c.alias(f"__input_{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([*[df.schema[c] for c in kept], *outputs.fields])
    names, width = schema.names, len(kept)
    kinds = [arrow_type(f.dataType) for f in outputs.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(*part.columns[width:])
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *made], names=names)
            batch = part = made = None
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def stored(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which also cuts its lineage."""
    path = work_dir(spark, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
