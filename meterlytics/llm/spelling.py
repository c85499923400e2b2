"""Groups of words that differ by a single letter, each led by its most frequent spelling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.common import quoted, stored

#: Code points by Latin-1 byte: A-Z lower-cased, a-z and U+00C0 to U+00FF as they are, a blank for anything else.
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256)).lower()
KEPT_WORDS = 300_000
#: Words of one group that are compared with each other before the group is split.
GROUP_WORDS = 2048
TILE_WORDS = 8192
BLOCK_WORDS = 64
BLOCK_BYTES = 1 << 20


def letters(text: str | None) -> bytes:
    """A text with one byte a code point, in which blanks part the lower-cased words."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): how often each word with enough letters occurs in all texts, from ``min_count`` times.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null texts have none.  Tasks add up their own words first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters]
            found.clear()
            return pa.RecordBatch.from_pylist([{"word": w, "n": n} for w, n in long],
                                              pa.schema([("word", pa.string()), ("n", pa.int64())]))

        found: Counter[bytes] = Counter()
        for batch in batches:
            for x in batch.column(0):
                found.update(letters(x.as_py()).split())
                if len(found) > KEPT_WORDS:
                    yield flushed()
        yield flushed()

    counted = docs.select(F.col(quoted(text))).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _group(word: Column, size: Column, low: Column, high: Column) -> Column:
    """Name of the words that can differ after ``low`` to ``high`` letters, the shorter one having ``size``."""
    tail = F.greatest(size - 1 - high, F.lit(0))
    return F.xxhash64(size, low, high, F.substring(word, F.lit(1), low), F.substring(word, F.length(word) - tail + 1, tail))


def _halves(rows: DataFrame) -> DataFrame:
    """Each row for the lower and for the upper half of its range, with the group it then belongs to."""
    middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
    split = rows.withColumn("half", F.explode(F.array(
        F.struct(F.col("low"), (middle - 1).alias("high")), F.struct(middle.alias("low"), F.col("high")))))
    split = split.select("word", "n", "size", "half.low", "half.high")
    return split.withColumn("group", _group(F.col("word"), F.col("size"), F.col("low"), F.col("high")))


def candidate_groups(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Rows of ``words`` with the groups in which they can have near words.

    Two near words agree before and after one place.  A group has a range for
    the number of letters before that place, and all its words agree in the
    letters outside it.  Groups with more than ``group_words`` words have their
    range halved again, down to one place, so frequent beginnings and endings
    end in small groups too and every near pair meets in exactly one group.
    """
    spark = words.sparkSession
    sizes = F.array(F.length("word"), F.length("word") - 1)
    rows = _halves(words.select("word", "n", F.explode(sizes).alias("size"))
                   .select("*", F.lit(0).alias("low"), F.col("size").alias("high")))
    small = None
    while True:
        large = rows.where("low < high").groupBy("group").count().where(F.col("count") > group_words).select("group")
        large = stored(spark, large, "large_groups")
        if large.isEmpty():
            return rows if small is None else small.unionByName(rows)
        done = rows.join(large, "group", "left_anti")
        small = done if small is None else small.unionByName(done)
        rows = _halves(rows.join(large, "group", "left_semi"))


def padded(words: list[bytes]) -> np.ndarray:
    """Code points of the words as rows of one width, eight of them in each 64-bit number, the first one lowest."""
    width = max(map(len, words)) // 8 + 1
    return np.array(words, f"S{8 * width}").view("<u8").reshape(len(words), width)


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that padded words have in common at the start, pair by pair as numpy aligns the two."""
    same = None
    for i in range(min(a.shape[-1], b.shape[-1])):
        differ = a[..., i] ^ b[..., i]
        equal = (np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3).astype(np.int32)
        same = equal if same is None else same + np.where(same == 8 * i, equal, 0)
    return same


def near_pairs(words: list[bytes], groups: np.ndarray, sizes: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words that are one edit apart, the word of ``size`` letters first.

    Rows are sorted by size and group.  Blocks of them are compared as a
    whole, each with the later blocks that its last group reaches into.
    """
    lengths = np.array([len(w) for w in words], np.int32)
    blocks, start = [], 0
    while start < len(words):
        most = max(1, int((BLOCK_BYTES / (int(sizes[start:start + BLOCK_WORDS].max()) + 8)) ** 0.5))
        part = slice(start, min(len(words), start + min(BLOCK_WORDS, most)))
        blocks.append((part, padded(words[part]), padded([w[::-1] for w in words[part]])))
        start = part.stop
    for i, first in enumerate(blocks):
        for second in blocks[i:]:
            if second is not first and groups[second[0].start] != groups[first[0].stop - 1]:
                break
            for (x, a, a_back), (y, b, b_back) in {id(first): (first, second), id(second): (second, first)}.values():
                near = (groups[x, None] == groups[None, y]) & (lengths[x] == sizes[x])[:, None]
                before = common_prefix(a[:, None], b[None])
                near &= (before >= low[x, None]) & (before <= high[x, None]) & (before < lengths[None, y])
                p, q = np.nonzero(near)
                kept = before[p, q] + common_prefix(a_back[p], b_back[q]) >= lengths[y][q] - 1
                yield p[kept] + x.start, q[kept] + y.start


def near_words(groups: DataFrame, tiles: int) -> DataFrame:
    """(word, n_near, best): how many near words each word has, and the most frequent of them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("group", "ascending")]).combine_chunks()
        words = [w.encode("latin-1") for w in table["word"].to_pylist()]
        lengths = np.array([len(w) for w in words])
        pairs = list(near_pairs(words, *[table[c].to_numpy() for c in ("group", "size", "low", "high")]))
        p, q = (np.concatenate(x) for x in zip(*pairs))
        longer = lengths[p] != lengths[q]
        p, q = np.concatenate([p, q[longer]]), np.concatenate([q, p[longer]])
        order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
        place, best = np.empty(len(order), np.int64), np.full(len(order), len(order))
        place[order] = np.arange(len(order))
        np.minimum.at(best, p, place[q])
        found = np.flatnonzero(best < len(order))
        form = table.take(order[best[found]])
        return pa.table({"word": table["word"].take(found), "n_near": np.bincount(p, minlength=len(order))[found],
                         "minus": pc.negate(form["n"]), "form": form["word"]})

    tile = F.pmod(F.col("group"), F.lit(tiles))
    found = groups.withColumn("tile", tile).groupBy("tile").applyInArrow(
        compare, "word string, n_near bigint, minus bigint, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus", "form")).alias("best"))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with the last word that their chain of forms leads to.

    Each round replaces a word's root by the root of that, so rounds grow with
    the logarithm of the longest chain.
    """
    spark = words.sparkSession
    ends = stored(spark, words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, ends.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ends = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return words.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3,
                      times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    Near words differ by one inserted, deleted or replaced letter.  A word's
    form is its most frequent near word, the first in code-point order among
    equals, if that occurs ``times`` times as often or more.  ``root`` follows
    the forms to the last one, so ``times`` must be more than 1.  Without texts
    the result is empty; copies and repeated rows count every time.
    """
    if times <= 1:
        raise ValueError("times must be more than 1, or forms could lead back to a word")
    spark = docs.sparkSession
    words = stored(spark, word_counts(docs, text, min_letters, min_count), "words")
    groups = candidate_groups(words)
    near = near_words(groups, max(1, 4 * words.count() // TILE_WORDS))
    frequent = -F.col("best.minus") >= times * F.col("n")
    joined = stored(spark, words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus")).alias("form_n")), "forms")
    return with_roots(joined).select("word", "form", "root", "n", "n_near", "form_n")
