"""Removal of passages that a document shares with an earlier one."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import others, quoted, stored, with_computed
from meterlytics.sources.tables import read_table

#: Letters of scripts that put no spaces between words, with the usual length of a word.
SYLLABLES, ALPHABETS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNSPACED = f"[{SYLLABLES}{ALPHABETS}]"
UNSPACED_WORD = (f"[{SYLLABLES}]{{1,2}}|[{ALPHABETS}]{{1,4}}"
                 rf"|[\p{{L}}\p{{N}}&&[^{SYLLABLES}{ALPHABETS}]][^\s{SYLLABLES}{ALPHABETS}]*")


def patience_diff(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of equal lines of two sequences, in order.

    Equal lines at both ends match.  Between them, lines that are unique in
    both are put in the longest order that both share, and the stretches
    between these are compared in the same way.
    """
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        common = [(i, places[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in places]
        if not common:
            continue
        ends, last, before = [], [], []
        for n, (_, j) in enumerate(common):
            at = bisect_left(ends, j)
            before.append(last[at - 1] if at else -1)
            ends[at:at + 1], last[at:at + 1] = [j], [n]
        chain, n = [], last[-1]
        while n >= 0:
            chain.append(common[n])
            n = before[n]
        end = (a1, b1)
        for i, j in chain:
            matches.append((i, j))
            todo.append((i + 1, end[0], j + 1, end[1]))
            end = (i, j)
        todo.append((a0, end[0], b0, end[1]))
    return sorted(matches)


def word_count(line: Column) -> Column:
    """Words between spaces; where a script has none, two characters count as a word, or four of an alphabet."""
    spaced = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return F.when(line.rlike(UNSPACED), F.regexp_count(line, F.lit(UNSPACED_WORD))).otherwise(spaced)


def runs_of_lines(hashes: np.ndarray, words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """(hash, first, last) of the shortest runs with ``min_words`` words that start or end at each line.

    Every longer run is covered by those within it, so two texts have a
    passage of ``min_words`` words in common where they have such runs in common.
    """
    until = np.concatenate(([0], np.cumsum(words)))
    ends = np.searchsorted(until, until[:-1] + min_words)
    starts = np.searchsorted(until, until[1:] - min_words, "right") - 1
    found = {(i, int(j) - 1) for i, j in enumerate(ends) if j < len(until)}
    found |= {(int(i), j) for j, i in enumerate(starts) if i >= 0}
    digests = [xxhash.xxh64_intdigest(hashes[i:j + 1].tobytes()) for i, j in found]
    return [(d - (1 << 64) if d >> 63 else d, i, j) for d, (i, j) in zip(digests, found)]


def common_blocks(later: dict[int, tuple[int, int]], earlier: dict[int, int], min_words: int) -> set[int]:
    """Lines of a document in blocks of ``min_words`` words or more that an earlier one has too.

    ``later`` gives hash and words of lines by their place, ``earlier`` hashes
    only.  Both are aligned with a patience diff, common blocks are taken out of
    the later document, and what it has left is aligned again.
    """
    gone: set[int] = set()
    there = sorted(earlier)
    while True:
        left = [n for n in sorted(later) if n not in gone]
        matches = patience_diff([later[n][0] for n in left], [earlier[n] for n in there])
        blocks: list[list[int]] = []
        place = (-2, -2)
        for i, j in matches:
            if (left[i] - 1, there[j] - 1) != place:
                blocks.append([])
            blocks[-1].append(left[i])
            place = (left[i], there[j])
        found = {n for b in blocks if sum(later[n][1] for n in b) >= min_words for n in b}
        if not found:
            return gone
        gone |= found


def aligned(runs: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Positions (first, last) of the passages that a document shares with its earlier partners.

    ``runs`` are those that led to partners.  Each partner is aligned on its
    own, by the lines that the runs name.  A run between repeated lines that no
    diff can tell apart is then aligned with its own place in the partner.
    """
    partners: dict[tuple, list[dict]] = {}
    for run in runs:
        partners.setdefault(tuple(run["origin"]["doc"].values()), []).append(run)
    at, gone = {}, set()
    for shared in partners.values():
        later, earlier = {}, {}
        for run in shared:
            for k, line in enumerate(run["lines"]):
                later[run["from"] + k] = (line["hash"], line["words"])
                earlier[run["origin"]["from"] + k] = line["hash"]
                at[run["from"] + k] = line["at"]
        gone |= common_blocks(later, earlier, min_words)
        for run in shared:
            places = range(run["from"], run["from"] + len(run["lines"]))
            if not gone.issuperset(places):
                start = run["origin"]["from"] - run["from"]
                gone |= common_blocks({n: later[n] for n in places}, {n + start: later[n][0] for n in places}, min_words)
    made: list[list[int]] = []
    for n in sorted(gone):
        if made and n == made[-1][0] + 1:
            made[-1][::2] = n, at[n]
        else:
            made.append([n, at[n], at[n]])
    return [(first, last) for _, first, last in made]


def matched(rows: DataFrame, found: DataFrame, most: int = 10_000) -> DataFrame:
    """``rows`` joined with ``found``, which has one row per hash and how often it occurs, ``n``.

    Rows of a hash with more than ``most`` of them are dealt out to several
    tasks.  ``most`` grows with the table, so the broadcast list of such hashes
    has 10,000 entries at most.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    most = max(most, total // 10_000)
    hot = found.where(F.col("n") > most).select("hash", F.ceil(F.col("n") / most).cast("int").alias("__parts"))
    dealt = rows.join(F.broadcast(hot), "hash", "left").withColumn(
        "__part", F.when(F.col("__parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc"), "__parts"))).drop("__parts")
    parts = F.when(F.col("n") > most, F.sequence(F.lit(0), F.ceil(F.col("n") / most) - 1)).otherwise(F.array(F.lit(0).cast("bigint")))
    return dealt.join(found.withColumn("__part", F.explode(parts)).drop("n"), ["hash", "__part"]).drop("__part")


def shared_blocks(docs: DataFrame, id_col: str, text: str, min_words: int) -> DataFrame:
    """(doc, blocks): line positions of the passages that each document shares with an earlier one."""
    spark = docs.sparkSession
    key = F.struct(F.col(quoted(id_col)).alias("id"), F.xxhash64(quoted(text)).alias("hash"))
    numbered = F.filter(F.transform(F.split(quoted(text), "\n"), lambda x, i: F.struct(
        i.alias("at"), F.btrim(x, F.lit(" \t\r\f\v")).alias("line"))), lambda x: x["line"] != "")
    lines = (docs.select(key.alias("doc"), F.posexplode(numbered).alias("n", "x"))
             .select("doc", "n", F.col("x.at").alias("at"), F.xxhash64("x.line").alias("hash"),
                     word_count(F.col("x.line")).alias("words")))
    repeated = stored(spark, lines.groupBy("hash").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count("*").alias("n"))
                      .where("a < b").select("hash", "n"), "repeated_lines")
    shared = matched(lines.withColumnRenamed("n", "place"), repeated).withColumnRenamed("place", "n").distinct()

    stretch = F.col("n") - F.row_number().over(Window.partitionBy("doc").orderBy("n"))
    stretches = (shared.withColumn("stretch", stretch).groupBy("doc", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("n", "at", "hash", "words"))).alias("lines"), F.sum("words").alias("words"))
        .where(F.col("words") >= min_words).select("doc", "lines"))
    whole, place = T.LongType(), T.IntegerType()
    line = T.StructType([T.StructField("hash", whole), T.StructField("words", place), T.StructField("at", place)])
    run = T.StructType([T.StructField("hash", whole), T.StructField("from", place), T.StructField("lines", T.ArrayType(line))])

    def cut():
        def runs(stretch):
            n, at, hashes, words = (x.to_numpy() for x in stretch.values.flatten())
            found = list(zip(hashes.tolist(), words.tolist(), at.tolist()))
            return [(h, n[i], found[i:j + 1]) for h, i, j in runs_of_lines(hashes, words, min_words)]
        return lambda all_lines: [[runs(x) for x in all_lines]]

    runs = with_computed(stretches, [F.col("lines")], T.StructType([T.StructField("runs", T.ArrayType(run))]), cut)
    runs = stored(spark, runs.select("doc", F.inline("runs")), "runs_of_lines")
    origins = stored(spark, runs.groupBy("hash").agg(
        F.min(F.struct("doc", "from")).alias("origin"), F.max("doc").alias("b"), F.count("*").alias("n"))
        .where("origin.doc < b").select("hash", "origin", "n"), "first_runs")
    found = (matched(runs, origins).where("origin.doc < doc").groupBy("doc")
             .agg(F.collect_list(F.struct("origin", "from", "lines")).alias("found")))
    block = T.StructType([T.StructField("first", place), T.StructField("last", place)])
    return with_computed(found, [F.col("found")], T.StructType([T.StructField("blocks", T.ArrayType(block))]),
                         lambda: lambda x: [[aligned(b.as_py(), min_words) for b in x]]).select("doc", "blocks")


def without_shared_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` without the passages that an earlier document has too, and with ``n_lines`` and ``removed_lines``.

    Earlier means a smaller id.  A passage is a run of neighbouring lines with
    ``min_words`` words or more in all.  The hash of each of a document's
    shortest such runs leads to the first document that has it.  The document
    is aligned with these partners, and blocks that both have are deleted from
    the later one.  So every passage is found, however many documents have it,
    in whatever order or how often, and no others are compared.  The first
    document to have a passage keeps it.

    White space around a line and empty lines don't matter.  Rows with the same
    id and text are one document, of which each row stays.  Null texts stay
    null; a text that lies in earlier documents as a whole becomes empty.
    """
    blocks = shared_blocks(docs, id_col, text, min_words).select(
        F.col("doc.id").alias("__id"), F.col("doc.hash").alias("__hash"), F.col("blocks").alias("__blocks"))
    joined = docs.join(blocks, F.col(quoted(id_col)).eqNullSafe(F.col("__id"))
                       & (F.xxhash64(quoted(text)) == F.col("__hash")), "left")
    lines = F.split(quoted(text), "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists("__blocks", lambda b: i.between(b["first"], b["last"])))
    made = others(docs, "n_lines", "removed_lines")
    return joined.select(
        *[F.when(F.col("__blocks").isNull(), F.col(quoted(c))).otherwise(F.array_join(kept, "\n")).alias(c)
          if c.lower() == text.lower() else F.col(quoted(c)) for c in made],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("__blocks").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept)).alias("removed_lines"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the passages of earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_shared_passages(docs).select("doc_id", "n_lines", "removed_lines", "text")
