"""Text quality learnt from trusted good texts and unlabelled ones (positive-unlabelled learning)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import quoted, with_computed
from meterlytics.sources.tables import read_table

SIGNS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
SCORE = T.StructType([T.StructField("score", T.DoubleType())])


@dataclass(frozen=True)
class Model:
    """A linear model over standardised text measures; ``weights`` ends with the constant."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return sigmoid(standardised(features, self.mean, self.scale) @ self.weights)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def standardised(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((features - mean) / scale, -8, 8), np.ones(len(features))])


def measures(text: str | None) -> np.ndarray:
    """Length, word and line repetition, capitals, digits and the share of every ASCII sign of a text."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.lower().split(), [x for x in raw.split(b"\n") if x]
    return np.concatenate([
        [np.log1p(len(raw)), np.log1p(len(words)), size / max(1, len(words)), len(set(words)) / max(1, len(words)),
         len(set(lines)) / max(1, len(lines)), counts[10] / size, counts[65:91].sum() / size, counts[48:58].sum() / size],
        np.sqrt(counts[SIGNS] / size)])


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.05,
        decay: float = 1e-3) -> Model:
    """The model with the lowest non-negative unbiased risk.

    ``prior`` is the share of good texts among all.  The risk of calling bad
    texts good is that of all unlabelled texts less that of the good ones among
    them.  Where the model overfits, this difference falls below 0, which no
    risk can be, and the step goes the other way.  Losses are logistic, so
    scores are probabilities.  Without good or unlabelled texts every score is
    the prior.
    """
    width = max(good.shape[1], unlabelled.shape[1])
    if not len(good) or not len(unlabelled):
        weights = np.zeros(width + 1)
        weights[-1] = np.log(prior / (1 - prior))
        return Model(np.zeros(width), np.ones(width), weights)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = standardised(good, mean, scale), standardised(unlabelled, mean, scale)
    weights, moment, square = (np.zeros(width + 1) for _ in range(3))
    for step in range(1, steps + 1):
        of_good, of_all = p @ weights, u @ weights
        bad_risk = np.logaddexp(0, of_all).mean() - prior * np.logaddexp(0, of_good).mean()
        slope = u.T @ sigmoid(of_all) / len(u) - prior * (p.T @ sigmoid(of_good)) / len(p)
        if bad_risk >= 0:
            slope -= prior * (p.T @ sigmoid(-of_good)) / len(p)
        else:
            slope = -slope
        slope += decay * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(mean, scale, weights)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
          max_good: int = 20_000, max_unlabelled: int = 60_000) -> Model:
    """A model from documents of which some are labelled.

    The prior is estimated from all labels.  The fit itself takes about
    ``max_good`` documents labelled 1 as trusted ones and ``max_unlabelled`` of
    all documents, whose labels it doesn't look at.  Hashes of the ids choose
    them, and only their measures leave the tasks.  Labels that are null or
    of no document teach nothing.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label)).alias("label")).where(
        "id IS NOT NULL AND label IS NOT NULL")
    total, ones = known.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    prior = (ones + 1) / (total + 2)

    def drawn(name: str, ids: Column, most: int, rows: int) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(name), ids), 11) / F.lit(float(1 << 53))
        return draw < min(1.0, most / max(1, rows))

    good = known.where((F.col("label") == 1) & drawn("good", F.col("id"), max_good, ones)).select("id").distinct()
    ids = F.col(quoted(id_col))
    chosen = docs.select(ids.alias("id"), F.col(quoted(text)).alias("text"), F.coalesce(
        drawn("unlabelled", ids, max_unlabelled, docs.count()), F.lit(False)).alias("unlabelled"))
    chosen = chosen.join(F.broadcast(good.withColumn("good", F.lit(True))), "id", "left").where("good OR unlabelled")
    table = with_computed(chosen.select(F.coalesce("good", F.lit(False)).alias("good"), "unlabelled", "text"),
                          [F.col("text")], FEATURES,
                          lambda: lambda texts: [[measures(x.as_py()) for x in texts]]).drop("text").toArrow()
    width = len(measures(None))
    features = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit(features[table["good"].to_numpy()], features[table["unlabelled"].to_numpy()], prior)


def with_score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good; null counts as empty, which is scored too."""
    shared = docs.sparkSession.sparkContext.broadcast((model.mean, model.scale, model.weights))

    def prepare() -> Callable:
        known = Model(*shared.value)
        return lambda texts: [pa.array(known.score(np.array([measures(x.as_py()) for x in texts])))]

    return with_computed(docs, [F.col(quoted(text))], SCORE, prepare)


def held_out() -> Column:
    """Documents whose labels aren't learnt from, a quarter of all by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every stored document, learnt from the labels of those that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = with_score(docs.withColumn("held_out", held_out()), train(docs.where(~held_out()), labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
