"""Importance resampling of documents towards the words of a target corpus."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import others, quoted, stored, with_computed
from meterlytics.sources.tables import read_table

#: Lower-cases A-Z and blanks every other ASCII character that is neither a letter nor a digit.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
KEPT_FEATURES = 200_000
ROWS_PER_PLANE = 128

WEIGHTS = T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])


class Features(dict):
    """Buckets of words and of runs of up to ``longest`` words; recent ones are remembered."""

    def __init__(self, buckets: int, longest: int):
        super().__init__()
        self.buckets, self.longest = buckets, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KEPT_FEATURES:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the bucket of each of its features."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, self.longest + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """Features of all texts by bucket.  Each task adds up its own, so ``buckets`` numbers leave it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.bincount(features.of(x.as_py())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select(F.col(quoted(text))).mapInArrow(count, "bucket bigint, n bigint")
    found = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log likelihood ratio of the target against the corpus by bucket, in whole thousandths, one added to each count."""
    more, total, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + more) / ((s + 1) * (wanted + more))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of signed numbers, one packed row for each place, and what a bit counts there.

    The last row holds the signs.  It counts negative, as in two's complement.
    """
    places = int(np.abs(gains).max(initial=0)).bit_length() + 1
    values = np.left_shift(1, np.arange(places, dtype=np.int64))
    values[-1] *= -1
    return packed((gains >> np.arange(places)[:, None]) & 1), values


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1 as 64-bit words."""
    short = -bits.shape[1] % 64
    return np.packbits(np.pad(bits.astype(np.uint8), ((0, 0), (0, short))), axis=1).view(np.uint64)


def sliced_weights(rows: list[np.ndarray], gains: np.ndarray, values: np.ndarray, buckets: int) -> np.ndarray:
    """Sum of the gains of each row's buckets, repeats counted, from bits alone.

    Bit i of the rows' bucket counts makes one plane.  What it has in common
    with place j of the gains counts 2 ** i times that place's value.
    """
    weights = np.zeros(len(rows), np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    places, counts = np.unique(owner * buckets + np.concatenate([*rows, np.zeros(0, np.int64)]), return_counts=True)
    for i in range(int(counts.max(initial=0)).bit_length()):
        plane = np.zeros((len(rows), buckets), np.uint8)
        plane.reshape(-1)[places[(counts >> i) & 1 == 1]] = 1
        used = np.flatnonzero(plane.any(axis=1))
        common = np.bitwise_count(packed(plane[used])[:, None] & gains).sum(axis=2, dtype=np.int64)
        weights[used] += (common @ values) << i
    return weights


def with_weight(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``docs`` with n_words, n_features and weight, the exact sum of the gains of a text's features.

    Features are all runs of 1 to ``longest`` words.  Words are runs of
    letters, digits and characters beyond ASCII.  Null texts and texts without
    words weigh 0.  Columns with the results' names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def prepare() -> Callable:
        features = Features(len(shared.value), longest)
        planes, values = bit_planes(shared.value)

        def compute(texts: pa.Array) -> list:
            made = []
            for start in range(0, len(texts), ROWS_PER_PLANE):
                found = [features.of(x.as_py()) for x in texts[start:start + ROWS_PER_PLANE]]
                weights = sliced_weights([b for _, b in found], planes, values, features.buckets)
                made += [(n, len(b), w) for (n, b), w in zip(found, weights.tolist())]
            return list(zip(*made))
        return compute

    return with_computed(docs, [F.col(quoted(text))], WEIGHTS, prepare)


def with_draw(weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
              id_col: str = "doc_id") -> DataFrame:
    """``weighted`` with score and rank; ``percent`` of the rows with ``min_words`` words are drawn.

    A row's score is its weight plus Gumbel noise, so the highest scores are a
    draw without replacement in proportion to the likelihood ratio.  The noise
    comes from a hash of ``seed`` and id, so reruns agree.  Ranks start at 1;
    ties go to the smaller id, null last, and rows that are not drawn have none.
    Repeated rows are drawn as often as they stand there.

    Rows are dealt into ranges of the score, and a range starts where the ones
    above it end, so no task sorts more than one range.  The rows are written
    to the work folder twice: select the columns that you need before.
    """
    spark = weighted.sparkSession
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(spark, weighted.select(
        *map(quoted, others(weighted, "score", "rank")),
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "weights")

    best = [F.desc("score"), F.asc_nulls_last(quoted(id_col))]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    able = stored(spark, scored.where(F.col("n_words") >= min_words).repartitionByRange(ranges, *best)
                  .withColumn("__range", F.spark_partition_id()), "score_ranges")
    sizes = {r["__range"]: r["count"] for r in able.groupBy("__range").count().collect()}
    drawn = percent * sum(sizes.values()) // 100
    starts, before = {}, 0
    for name in sorted(sizes):
        starts[name], before = before, before + sizes[name]
    touched = [(name, start) for name, start in starts.items() if start < drawn]

    above = able.join(F.broadcast(spark.createDataFrame(touched, "__range int, __start bigint")), "__range")
    place = F.col("__start") + F.row_number().over(Window.partitionBy("__range").orderBy(*best))
    ranked = above.withColumn("rank", F.when(place <= drawn, place)).drop("__range", "__start")
    below = able.where(~F.col("__range").isin([name for name, _ in touched])).drop("__range")
    short = scored.where(F.coalesce(F.col("n_words") < min_words, F.lit(True)))
    return ranked.unionByName(below.unionByName(short).withColumn("rank", F.lit(None).cast("bigint")))


def benchmark_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the stored documents, drawn for being worded like the stored benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, data_dir, "benchmark")))
    return with_draw(with_weight(docs, gains).drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
