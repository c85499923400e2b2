"""Scoring of texts by a word bigram model with Katz backoff.

The model covers all training documents and grows with them, so neither its
tables nor the texts fit one machine.  Each pair of neighbouring words has a
bucket.  Training sends pair counts to their buckets, scoring sends the pairs of
all texts there, and sums per text return.  What travels is packed in compressed
arrays, a row for each bucket and a few million words of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.common import quoted, stored
from meterlytics.sources.tables import read_table

#: Pairs with a higher count are taken as they are; lower counts get a Good-Turing discount.
DISCOUNTED = 5
#: Every worker knows the words with at least this share of all training tokens by a short number.  There can't be more
#: than one over the share of them.  All other words go by their hash, and what is known of them stays in the buckets.
SHARE = 1e-6
#: Training tokens whose word pairs go to one bucket, beyond the first 256 buckets.
BUCKET_TOKENS = 300_000
#: Words of text packed at once.
WORDS_AT_ONCE = 2_000_000
#: Binary digits after the point that sums keep on their way back to their texts.  The others would only take space.
SUM_DIGITS = 32
ODD = np.uint64(0x9E3779B97F4A7C15)

PACKED = "part bigint, bucket int, kind int, a binary, b binary, c binary"
PAIRS, RARE, PAIR_TABLE, RARE_TABLE, TEXTS, SUMS, COUNTS = range(7)


def pack(values: np.ndarray) -> bytes:
    """Compressed values, first bytes first, as equal bytes then stand together."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word of a text, A-Z in lower case."""
    return np.array([xxhash.xxh64_intdigest(w) for w in (text or "").encode().lower().split()], np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of frequent words with their counts, and counts of everything else.

    Word numbers are places in ``frequent``.  They pack best if the commonest
    words come first, as most numbers are small then.  The end of a text, which also
    stands before the first word, has the number after the next; the one
    between stands for all rare words in sums.  A rare word's own number is
    negative and made of its hash.
    """
    frequent: np.ndarray
    counts: np.ndarray
    texts: int
    rare_tokens: int
    rare_once: int
    distinct: int
    buckets: int

    @property
    def tokens(self) -> int:
        return int(self.counts.sum()) + self.rare_tokens + self.texts

    @property
    def rare(self) -> int:
        return len(self.frequent)

    @property
    def total(self) -> int:
        """All tokens, one more end so that none has probability 0, and what Good-Turing leaves to new words."""
        return self.tokens + self.rare_once + 2

    @cached_property
    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Frequent words by ascending hash, and their numbers."""
        order = np.argsort(self.frequent)
        return self.frequent[order], order

    def numbers(self, words: np.ndarray) -> np.ndarray:
        ordered, number = self.by_hash
        at = np.searchsorted(ordered, words)
        known = at < self.rare
        known[known] = ordered[at[known]] == words[known]
        found = (words | np.uint64(1 << 63)).view(np.int64)
        found[known] = number[at[known]]
        return found

    def seen(self) -> np.ndarray:
        """Training tokens of every word number that isn't negative."""
        return np.concatenate((self.counts, [self.rare_tokens, self.texts])).astype(np.float64)

    def low(self) -> np.ndarray:
        """Probabilities without context of frequent words, of all others together, and of the end."""
        return (self.seen() + np.where(np.arange(self.rare + 2) == self.rare, self.rare_once + 1,
                                       np.arange(self.rare + 2) > self.rare)) / self.total

    def low_rare(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities without context of words outside ``frequent``, by their training tokens."""
        return np.where(counts > 0, counts, self.rare_once + 1) / self.total

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def pairs(self, numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The token before and the token itself, for each token of some texts."""
        end = np.array([self.rare + 1])
        last = np.concatenate([x for words in numbers for x in (words, end)])
        return np.concatenate((end, last[:-1])), last

    def bucket(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Buckets of pairs: one for each context, or as many as its share of all tokens would fill."""
        spread = 1 + (self.seen() * (2 * self.buckets / max(1, self.tokens))).astype(np.int64)
        spread = np.where(before < 0, 1, spread[np.maximum(before, 0)])
        return self.scattered(before * (self.buckets * 3) + self.scattered(last) % spread)

    def scattered(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * ODD) >> np.uint64(33)).astype(np.int64) % self.buckets


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def pair_keys(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number for each pair, different for all pairs of frequent words and as good as a hash for others."""
    return before.view(np.uint64) * ODD + last.view(np.uint64)


def _pair_rows(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token before, token, count and the token's own count if it is rare, from rows of a pair table."""
    if not rows:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    counts = np.concatenate([unpack(r["c"], np.int64).reshape(2, -1) for r in rows], axis=1)
    return (np.concatenate([np.cumsum(unpack(r["a"], np.int64)) for r in rows]),
            np.concatenate([unpack(r["b"], np.int64) for r in rows]), *counts)


def _by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Slices of columns that are in the order of their buckets."""
    edges = np.flatnonzero(np.diff(buckets)) + 1
    for a, b in zip([0, *edges], [*edges, len(buckets)]):
        if b > a:
            yield int(buckets[a]), [c[a:b] for c in columns]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["part", "bucket", "kind", "a", "b", "c"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Rows without their text, and word hashes of the texts, a few million words at a time."""
    rows, texts, size = [], [], 0
    for batch in batches:
        for *row, text in zip(*[c.to_pylist() if i < batch.num_columns - 1 else c
                                for i, c in enumerate(batch.columns)]):
            rows.append(row)
            texts.append(hashes(text.as_py()))
            size += len(texts[-1]) + 1
            if size >= WORDS_AT_ONCE:
                yield rows, texts
                rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): training tokens of every word, by its hash."""
    def count(batches):
        for _, words in _gathered(batches):
            found, n = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, vocabulary) -> DataFrame:
    """The pairs of all training texts with their counts, by bucket.

    Pairs that end in a rare word are first gathered by that word, which gives
    the word's own count too, and take it along to their bucket.
    """
    def packed(buckets, before, last, n, own):
        order = np.lexsort((last, before, buckets))
        return [(0, bucket, PAIR_TABLE, pack(np.diff(b, prepend=0)), pack(w), pack(np.stack((m, o))))
                for bucket, (b, w, m, o) in _by_bucket(buckets[order], *(x[order] for x in (before, last, n, own)))]

    def count(batches):
        v = vocabulary.value
        for _, words in _gathered(batches):
            before, last = v.pairs([v.numbers(w) for w in words])
            _, first, n = np.unique(pair_keys(before, last), return_index=True, return_counts=True)
            before, last = before[first], last[first]
            gathered = np.where(last < 0, v.scattered(last), v.bucket(before, last))
            yield _rows(packed(gathered, before, last, n, np.zeros_like(n)))

    def add(table):
        v = vocabulary.value
        before, last, n, _ = _pair_rows(table.to_pylist())
        _, first, at = np.unique(pair_keys(before, last), return_index=True, return_inverse=True)
        before, last, n = before[first], last[first], np.bincount(at, n).astype(np.int64)
        _, word = np.unique(last, return_inverse=True)
        own = np.where(last < 0, np.bincount(word, n).astype(np.int64)[word], 0)
        of_counts = np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2).astype(np.int64)
        return pa.Table.from_batches([_rows([(0, table["bucket"][0].as_py(), COUNTS, of_counts.tobytes(), None, None),
                                              *packed(v.bucket(before, last), before, last, n, own)])])

    return texts.mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(add, PACKED)


def good_turing(of_counts: np.ndarray) -> np.ndarray:
    """Factors for pair counts 0 to 5, from how many pairs have each count up to 6.

    Where these numbers are too few or too uneven for factors between 0 and 1,
    half a count is taken off instead.
    """
    r = np.arange(DISCOUNTED + 1, dtype=np.float64)
    factors = np.concatenate(([1.0], (r[1:] - 0.5) / r[1:]))
    if of_counts[1:].all():
        most = (DISCOUNTED + 1) * of_counts[DISCOUNTED + 1] / of_counts[1]
        estimated = ((r[1:] + 1) * of_counts[2:] / (r[1:] * of_counts[1:-1]) - most) / (1 - most) if most < 1 else r[:-1]
        if ((estimated > 0) & (estimated < 1)).all():
            factors[1:] = estimated
    return factors


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n <= DISCOUNTED, factors[np.minimum(n, DISCOUNTED)], 1.0)


def context_sums(v: Vocabulary, factors: np.ndarray, before: np.ndarray, last: np.ndarray, n: np.ndarray,
                 own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each context in some pairs: its number, count, discounted count, and what its words have without context."""
    context, at = np.unique(before, return_inverse=True)
    low = np.where(last < 0, v.low_rare(own), v.low()[np.maximum(last, 0)])
    return context, *(np.bincount(at, x, len(context)) for x in (n, discounted(n, factors), low))


def left_over(v: Vocabulary, divisor: np.ndarray, mass: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The weight of words unseen after a context, which makes the probabilities there add up to one."""
    return (1 - mass / divisor) / np.maximum(1 - low, 1 / v.total)


def backoff_weights(pairs: DataFrame, vocabulary, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every frequent context: what its discounted counts are divided by, and the weight of words unseen after it.

    One count more than the context has is always left to unseen words, so
    they keep some probability even where no count is discounted.  Rare
    contexts have all their pairs in one bucket and get theirs there.
    """
    def add(batches):
        v = vocabulary.value
        for batch in batches:
            before, *values = _pair_rows(batch.to_pylist())
            frequent = before >= 0
            context, _, mass, low = context_sums(v, factors, before[frequent], *(x[frequent] for x in values))
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(mass), pa.array(low)],
                                             names=["context", "mass", "low"])

    sums = (pairs.mapInArrow(add, "context bigint, mass double, low double")
            .groupBy("context").agg(F.sum("mass"), F.sum("low")).toArrow())
    v = vocabulary.value
    divisor = v.seen() + 1
    mass, low = np.zeros(len(divisor)), np.zeros(len(divisor))
    at = sums[0].to_numpy()
    mass[at], low[at] = sums[1].to_numpy(), sums[2].to_numpy()
    return divisor, left_over(v, divisor, mass, low)


def ask(texts: DataFrame, vocabulary) -> DataFrame:
    """What scoring needs to know of the buckets: every text's pairs, and its rare words.

    Texts stand in parts; each part also has a row with its texts' ids and
    what is known of them already.
    """
    def split(batches):
        v = vocabulary.value
        known_base = v.base(v.counts)
        task = TaskContext.get().partitionId()
        for n, (rows, words) in enumerate(_gathered(batches)):
            part = (task << 32) + n
            numbers = [v.numbers(w) for w in words]
            lengths = np.array([len(w) for w in words])
            text = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
            flat, flat_numbers = np.concatenate(words), np.concatenate(numbers)
            known = flat_numbers >= 0
            base = np.bincount(text[known], known_base[flat_numbers[known]], len(words)) + v.base(np.array(v.texts))
            facts = np.stack((lengths + 1, np.bincount(text[known], minlength=len(words)) + (v.texts > 0), base,
                              np.zeros(len(words))))
            ids = pa.BufferOutputStream()
            with pa.ipc.new_stream(ids, (table := pa.table({"rows": pa.array(rows, pa.list_(pa.int64()))})).schema) as out:
                out.write_table(table)
            made = [(part, part % v.buckets, TEXTS, ids.getvalue().to_pybytes(), pack(facts), None)]

            before, last = v.pairs(numbers)
            buckets, owner = v.bucket(before, last), np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
            order = np.lexsort((last, before, buckets))
            made += [(part, bucket, PAIRS, pack(np.diff(b, prepend=0)), pack(w), pack(t))
                     for bucket, (b, w, t) in _by_bucket(buckets[order], before[order], last[order], owner[order])]

            rare, owner = flat[~known], text[~known]
            buckets = v.scattered(rare)
            order = np.lexsort((rare, buckets))
            made += [(part, bucket, RARE, pack(w), pack(t), None)
                     for bucket, (w, t) in _by_bucket(buckets[order], rare[order], owner[order])]
            yield _rows(made)

    return texts.mapInArrow(split, PACKED)


def rare_table(words: DataFrame, vocabulary, least: int) -> DataFrame:
    """Rare words and their counts, packed by bucket."""
    def split(batches):
        v = vocabulary.value
        for batch in batches:
            hashed, n = batch["word"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            buckets = v.scattered(hashed)
            order = np.lexsort((hashed, buckets))
            yield _rows([(0, bucket, RARE_TABLE, pack(w), pack(m), None)
                         for bucket, (w, m) in _by_bucket(buckets[order], hashed[order], n[order])])

    return words.where(F.col("n") < least).mapInArrow(split, PACKED)


def answer(table: pa.Table, v: Vocabulary, factors: np.ndarray, divisor: np.ndarray, weight: np.ndarray) -> pa.Table:
    """Sums for each part's texts over the pairs and rare words of one bucket."""
    rows = table.to_pylist()
    of = lambda kind: [r for r in rows if r["kind"] == kind]
    made = [tuple(r.values()) for r in of(TEXTS)]
    low = np.log10(v.low())

    before, last, n, own = _pair_rows(of(PAIR_TABLE))
    rare = before < 0
    contexts, seen, *sums = context_sums(v, factors, before[rare], last[rare], n[rare], own[rare])
    # The last place is for contexts without any training token.
    divisors = np.concatenate((divisor, seen + 1, [1.0]))
    weights = np.log10(np.concatenate((weight, left_over(v, seen + 1, *sums), [1.0])))
    keys = pair_keys(before, last)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    # Rare words get their probability without context below, which a pair seen in training takes back.
    share = np.where(last < 0, np.log10(v.low_rare(own)), 0.0)[order]
    places = np.arange(1, len(contexts) + 1)
    for r in of(PAIRS):
        before, last = np.cumsum(unpack(r["a"], np.int64)), unpack(r["b"], np.int64)
        at = _looked_up(pair_keys(before, last), keys, np.arange(1, len(keys) + 1)) - 1
        context = np.where(before < 0, len(divisor) - 1 + _looked_up(before, contexts, places), before)
        context[(before < 0) & (context == len(divisor) - 1)] = len(divisors) - 1
        score = weights[context] + np.where(last < 0, 0.0, low[np.maximum(last, 0)])
        known = at >= 0
        at = at[known]
        score[known] = np.log10(discounted(n[at], factors) / divisors[context[known]]) - share[at]
        made.append(_sums(r["part"], unpack(r["c"], np.int32), score))

    model = of(RARE_TABLE)
    words, counts = (np.concatenate([unpack(r[x], kind) for r in model]) if model else np.zeros(0, kind)
                     for x, kind in (("a", np.uint64), ("b", np.int64)))
    words, counts = _summed(words, counts)
    for r in of(RARE):
        n = _looked_up(unpack(r["a"], np.uint64), words, counts)
        made.append(_sums(r["part"], unpack(r["b"], np.int32), np.log10(v.low_rare(n)), v.base(n), n > 0))
    return pa.Table.from_batches([_rows(made)])


def _looked_up(asked: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, counts[at], 0)


def _sums(part: int, text: np.ndarray, score: np.ndarray, base: np.ndarray | None = None,
          known: np.ndarray | None = None) -> tuple:
    """Sums for each text; base and known counts come with rare words only."""
    texts, at = np.unique(text, return_inverse=True)
    add = lambda x: np.rint(np.ldexp(np.bincount(at, x, len(texts)), SUM_DIGITS)).astype(np.int64)
    more = None if base is None else pack(np.stack((add(known), add(base))))
    return part, 0, SUMS, pack(np.diff(texts, prepend=0).astype(np.int32)), pack(add(score)), more


def finish(table: pa.Table, columns: list[str]) -> pa.Table:
    """One row for each text of a part."""
    rows = table.to_pylist()
    own = next(r for r in rows if r["kind"] == TEXTS)
    ids = pa.ipc.open_stream(own["a"]).read_all()["rows"].to_pylist()
    facts = unpack(own["b"], np.float64).reshape(4, -1).copy()
    sums = lambda packed: np.ldexp(unpack(packed, np.int64).astype(np.float64), -SUM_DIGITS)
    for r in rows:
        if r["kind"] == SUMS:
            text = np.cumsum(unpack(r["a"], np.int32))
            facts[3, text] += sums(r["b"])
            if r["c"] is not None:
                facts[1:3, text] += sums(r["c"]).reshape(2, -1)
    return pa.table(dict(zip(columns, zip(*ids))) | {
        "n_tokens": facts[0].astype(np.int64), "n_known": facts[1].astype(np.int64), "base_score": facts[2],
        "score": facts[3]}, schema=pa.schema([*[(c, pa.int64()) for c in columns], ("n_tokens", pa.int64()),
                                              ("n_known", pa.int64()), ("base_score", pa.float64()),
                                              ("score", pa.float64())]))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text",
                buckets: int | None = None) -> DataFrame:
    """One row per document: its id, n_tokens, n_known, train_tokens, base_score and score.

    The documents for which ``training`` is true teach the model.  Tokens are
    the words of a text, A-Z in lower case, and one end.  ``score`` is the log10
    probability of the text: a word seen after the one before it has its
    discounted share there, and any other its share of all tokens times the
    weight that the context leaves to unseen words.  Every word has its own
    counts, however rare it is; words without any training token share what
    Good-Turing leaves to them.
    ``base_score`` takes each token alone, with 0.1 added to its count.

    A bucket's pairs must fit in a task, so without ``buckets`` their number
    grows with the training tokens.  It doesn't change the scores.  Null texts count as empty, rows with the same id stay apart, and
    ids are integers or null.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(quoted(id_col)).cast("bigint").alias("id"), F.col(quoted(text)).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    taught = texts.where("training").select("text")
    words = stored(spark, count_words(taught), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = buckets or max(256, total // BUCKET_TOKENS)
    learnt = taught.count()
    least = max(2, int(np.ceil(SHARE * total)))
    frequent = words.where(F.col("n") >= least).toArrow().combine_chunks()
    rare_tokens, rare_once = words.where(F.col("n") < least).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    hashed, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.lexsort((hashed, -counts))
    v = Vocabulary(hashed[order], counts[order], learnt, rare_tokens, rare_once, distinct + (learnt > 0), buckets)
    shared = _Shared(spark, v)

    pairs = stored(spark, count_pairs(taught, shared), "pairs")
    found = [np.frombuffer(r.a, np.int64) for r in pairs.where(F.col("kind") == COUNTS).select("a").toLocalIterator()]
    pairs = pairs.where(F.col("kind") == PAIR_TABLE)
    factors = good_turing(np.sum(found, axis=0) if found else np.zeros(DISCOUNTED + 2, np.int64))
    divisor, weight = backoff_weights(pairs, shared, factors)
    model = spark.sparkContext.broadcast((factors, divisor, weight))

    everything = ask(texts.select("id", "text"), shared).unionByName(pairs).unionByName(rare_table(words, shared, least))
    sums = everything.groupBy("bucket").applyInArrow(lambda t: answer(t, shared.value, *model.value), PACKED)
    result = sums.groupBy("part").applyInArrow(
        lambda t: finish(t, ["id"]), "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return result.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(v.tokens).alias("train_tokens"),
                         "base_score", "score")


class _Shared:
    """A vocabulary that workers read from a broadcast of its plain values."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.values = spark.sparkContext.broadcast(tuple(getattr(vocabulary, f.name) for f in fields(vocabulary)))

    @property
    def value(self) -> Vocabulary:
        return Vocabulary(*self.values.value)


def held_out() -> Column:
    """Documents that the stored model doesn't learn from, a tenth of all by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every stored document, learnt from those that aren't held out."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
