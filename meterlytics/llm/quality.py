"""Quality rules that measure how much of a text repeats itself."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import quoted, with_computed
from meterlytics.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: An odd factor for rolling hashes modulo 2 ** 64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("dup_line_chars", T.DoubleType()),
    T.StructField("dup_ngram_chars", T.DoubleType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType())])


@dataclass(frozen=True)
class Rules:
    """Largest shares of a text's word characters that may lie in repeated lines and in repeated n-grams."""
    dup_lines: float = 0.15
    dup_ngrams: dict[int, float] = field(default_factory=lambda: {5: 0.15, 7: 0.15, 10: 0.15})
    min_words: int = 50
    max_repeat_percent: int = 50


def repeated(values: np.ndarray, first: bool) -> np.ndarray:
    """Marks values that stand more than once; their first occurrence only if ``first``."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    marks = np.zeros(len(values), bool)
    marks[order[1:]] = same
    if first:
        marks[order[:-1]] |= same
    return marks


def covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Marks the words in windows of ``n`` words whose starts are marked."""
    edges = np.zeros(len(starts) + n, np.int64)
    edges[:len(starts)] += starts
    edges[n:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: str | None, rules: Rules) -> tuple:
    """The values of ``RESULT`` for one text; null counts as empty and fails for want of words."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    lengths = np.array([len(w) for w in words] if raw.isascii() else [len(w.decode()) for w in words], np.int64)
    chars = int(lengths.sum())
    symbols = sum(raw.count(bytes([s])) for s in SYMBOLS)

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in raw.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(len(w.decode()) for w in line.split())
        elif line and not line.isspace():
            seen.add(line)

    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    repeat_words = 0
    if n >= 3:
        pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
        repeat_words = int(covered(repeated(pairs[:-1] * len(codes) + ids[2:], first=True), 3).sum())
    failed = n < rules.min_words or 100 * repeat_words > rules.max_repeat_percent * n

    worst, kept = 0.0, dup_line_chars <= rules.dup_lines * chars
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * FACTOR
    mixed ^= mixed >> np.uint64(29)
    rolling, width = mixed.copy(), 1
    for size, most in sorted(rules.dup_ngrams.items()):
        while width < size and len(rolling) > 1:
            rolling = rolling[:-1] * FACTOR + mixed[width:]
            width += 1
        if width < size or not repeat_words:
            break
        again = repeated(rolling, first=False)
        if not again.any():
            break
        share = float(lengths[covered(again, size)].sum()) / chars
        worst, kept = max(worst, share), kept and share <= most
    return (n, chars, symbols, dup_lines, repeat_words, dup_line_chars / chars if chars else 0.0, worst,
            failed, kept and not failed)


def with_quality(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """``docs`` with counts of words, symbols and repeats, and the verdict ``kept``.

    A text is kept if it has enough words and few repeated three-word
    windows, and if the characters inside repeated lines and inside repeated
    n-grams of every length stay within ``rules``.  Later occurrences count as
    repeated, first ones don't.  Null and empty texts have no words, so they
    fail; very long ones are measured whole.  Columns with the results' names
    are replaced.
    """
    def prepare():
        return lambda texts: list(zip(*[measure(x, rules) for x in texts.to_pylist()]))

    return with_computed(docs, [F.col(quoted(text))], RESULT, prepare)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict for every stored document."""
    return with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
