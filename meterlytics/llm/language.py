"""Language identification by known words first, then shorter and shorter character n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import quoted, with_computed
from meterlytics.sources.tables import read_table

#: Runs of word characters without digits and underscores; ``str.isalpha`` then tells letters from other numbers.
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
KEPT_WORDS = 100_000
PIECE = 64

RESULT = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                       T.StructField("covered", T.DoubleType())])


@dataclass(frozen=True)
class Model:
    """Per-language log frequencies of words and of character n-grams, one matrix row each."""
    languages: list[str]
    rows: dict[str, int]
    logs: np.ndarray
    longest: int


def pieces(word: Column, longest: int) -> Column:
    """A word between two spaces, cut every ``PIECE`` characters.

    Each piece goes on for ``longest`` - 1 characters, so n-grams that start
    before the cut are whole.
    """
    piece = f"(?s)(?=(.{{1,{PIECE + longest - 1}}})).{{1,{PIECE}}}"
    return F.regexp_extract_all(F.concat(F.lit(" "), word, F.lit(" ")), F.lit(piece), 1)


def grams(piece: Column, longest: int) -> Column:
    """N-grams of 1 to ``longest`` characters that start in a piece before its cut, repeats included."""
    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.when(
        n <= F.length(piece), F.transform(F.sequence(F.lit(1), F.least(F.lit(PIECE), F.length(piece) - n + 1)),
                                          lambda i: F.substring(piece, i, n))).otherwise(F.array())))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 1500,
          longest: int = 4) -> Model:
    """A model from labelled documents.

    It learns from a sample of about ``docs_per_language`` documents of each
    language, chosen by a hash of their text, and keeps all their words and
    n-grams.  The sample also bounds what the driver gathers.  Rows without text
    or language teach nothing.
    """
    labelled = docs.select(F.col(quoted(text)).alias("text"), F.col(quoted(lang)).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, np.zeros((0, 0), np.float32), longest)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 11) / F.lit(float(1 << 53))
    counts = (labelled.where(draw < share[F.col("lang")])
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("term"))
              .groupBy("lang", "term").agg(F.count("*").alias("n")).persist())
    parts = counts.select("lang", F.explode(pieces(F.col("term"), longest)).alias("piece"), "n")
    parts = parts.select("lang", F.explode(grams(F.col("piece"), longest)).alias("term"), "n")
    parts = parts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    found = []
    for kind in (counts, parts):
        by_lang = [F.coalesce(F.sum(F.when(F.col("lang") == k, F.col("n"))), F.lit(0)) for k in languages]
        found.append(kind.groupBy("term").agg(F.array(*by_lang).alias("n"))
                     .orderBy("term").toArrow().combine_chunks())
    counts.unpersist()

    rows: dict[str, int] = {}
    logs = []
    for mark, terms in zip(("\n", ""), found):
        table = pc.list_flatten(terms["n"]).to_numpy().astype(np.float64).reshape(-1, len(languages))
        logs.append(np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * (len(table) + 1))))
        rows.update({mark + term: len(rows) + i for i, term in enumerate(terms["term"].to_pylist())})
    return Model(languages, rows, np.concatenate(logs).astype(np.float32), longest)


class Scorer:
    """Scores words by a model and remembers those that it has backed off for."""

    def __init__(self, model: Model):
        self.model, self.size = model, len(model.logs)
        self.words = {k[1:]: i for k, i in model.rows.items() if k[0] == "\n"}
        whole = np.ones((self.size, 1), np.float32)
        self.logs = np.concatenate([np.hstack([model.logs, whole]),
                                    np.zeros((KEPT_WORDS, len(model.languages) + 1), np.float32)])
        self.known, self.used = dict(self.words), self.size

    def _row(self, word: str) -> int:
        if self.used == len(self.logs):
            self.known, self.used = dict(self.words), self.size
        self.logs[self.used] = self.backed_off(word)
        self.known[word] = self.used
        self.used += 1
        return self.used - 1

    def backed_off(self, word: str) -> np.ndarray:
        """The mean log frequency of the longest known n-grams that cover a word from left to right.

        The last number is the share of the word in n-grams of two characters or more.
        """
        padded, at, rows, covered = f" {word} ", 0, [], 0
        while at < len(padded):
            for n in range(min(self.model.longest, len(padded) - at), 0, -1):
                row = self.model.rows.get(padded[at:at + n])
                if row is not None:
                    rows.append(row)
                    covered += n if n > 1 else 0
                    break
            else:
                n = 1
            at += n
        means = self.model.logs[rows].mean(axis=0) if rows else np.zeros(len(self.model.languages))
        return np.append(means, covered / len(padded))

    def predict(self, text: str | None) -> tuple[str, float, float]:
        words = LETTERS.findall((text or "").lower())
        if not self.model.languages or not any(map(str.isalpha, words)) and not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 0.0
        total = np.zeros(len(self.model.languages) + 1)
        for start in range(0, len(words), KEPT_WORDS // 2):
            part = words[start:start + KEPT_WORDS // 2]
            if self.used + len(part) > len(self.logs):
                self.known, self.used = dict(self.words), self.size
            known = self.known
            total += self.logs[[known[w] if w in known else self._row(w) for w in part]].sum(axis=0, dtype=np.float64)
        total, covered = total[:-1], float(total[-1] / max(1, len(words)))
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum()), covered


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``covered``.

    ``score`` is the model's probability for the language and grows with the
    length of a text.  ``covered`` doesn't: it is the mean share of a word that
    the model knows, as a whole or in n-grams of two characters or more, and is
    low for languages that it hasn't learnt.

    A word of the model counts by its log frequency in each language; any
    other word by the longest n-grams of it that the model has.  Texts that
    are null or have no letter get ``und``, 0 and 0, and so does every text if the
    model has learnt nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))

    def prepare():
        scorer = Scorer(Model(*shared.value))
        return lambda texts: list(zip(*[scorer.predict(x) for x in texts.to_pylist()]))

    return with_computed(docs, [F.col(quoted(text))], RESULT, prepare)


def held_out() -> Column:
    """Documents that the stored model doesn't learn from, a quarter of all by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, learnt from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
