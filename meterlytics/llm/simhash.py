"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.llm.common import others, quoted, stored, with_computed
from meterlytics.llm.components import connected_components
from meterlytics.sources.tables import read_table

#: Shingles hashed before their bits are counted; bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16

#: Blocks with more fingerprints than this are linked through shared neighbours instead of pairs.
PAIRED_BLOCK = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    A-Z is lower-cased, words are joined by one space into shingles of
    ``shingle_words`` (the whole text if it is shorter), and a bit is set if
    more than half of the shingles' XXH64 values have it.  No words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        until = at + SHINGLES_AT_ONCE
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[at:until], ends[at:until])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint) of a text column."""
    def prepare():
        return lambda texts: [[fingerprint(x, shingle_words) for x in texts.to_pylist()]]

    return with_computed(docs, [F.col(quoted(text))], T.StructType([T.StructField("fingerprint", T.LongType())]),
                         prepare)


def _bits(low: int, high: int) -> int:
    """Bits low to high - 1 of a 64-bit word, as a signed integer."""
    mask = (1 << high) - (1 << low)
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(fingerprints: DataFrame, max_distance: int = 2, blocks: int = 5) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_distance`` bits of each other.

    The word is split into ``blocks`` blocks.  Two fingerprints that differ
    in d bits agree in all but d blocks at least, so every choice of
    ``blocks - max_distance`` blocks is a join key, and pairs that share a key
    are verified by their Hamming distance.

    A key that many fingerprints share, such as a large group of near
    copies, would give a number of pairs that grows with its square.  There,
    each fingerprint is sent to all words within half the distance that keep
    the key.  Close fingerprints meet in such a word, and all that meet in
    one are close to each other, so they are linked to their smallest.  Both
    ways reach the same components.  The second needs an even ``max_distance``.
    """
    if max_distance % 2 or not 0 < max_distance < blocks:
        raise ValueError("max_distance must be even, above 0 and below the number of blocks")
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [_bits(a, b) for a, b in zip(edges, edges[1:])]
    keys = []
    for chosen in combinations(range(blocks), blocks - max_distance):
        mask = 0
        for i in chosen:
            mask |= masks[i]
        keys.append(F.struct(F.lit(mask).cast("bigint").alias("mask"),
                             F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint")).alias("value")))
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(fingerprints.sparkSession, keyed.join(sizes, ["mask", "value"]), "blocks")

    few = shared.where(F.col("size") <= PAIRED_BLOCK).drop("size")
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.withColumnRenamed("fingerprint", "b"), ["mask", "value"])
             .where("a > b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))

    many = shared.where(F.col("size") > PAIRED_BLOCK)
    met = many.select("fingerprint", "mask", F.explode(_around(F.col("fingerprint"), F.col("mask"),
                                                               max_distance // 2)).alias("word"))
    lowest = met.groupBy("mask", "word").agg(F.min("fingerprint").alias("b"), F.count("*").alias("size"))
    stars = (met.join(lowest.where("size > 1"), ["mask", "word"]).where("fingerprint > b")
             .select(F.col("fingerprint").alias("a"), "b"))
    return pairs.unionByName(stars).distinct()


def _around(word: Column, mask: Column, distance: int) -> Column:
    """All words within ``distance`` bits of ``word`` that differ only outside ``mask``."""
    flips = [0]
    for n in range(1, distance + 1):
        flips += [sum(1 << i for i in chosen) for chosen in combinations(range(64), n)]
    signed = F.array(*[F.lit(f - (1 << 64) if f >> 63 else f).cast("bigint") for f in flips])
    return F.transform(F.filter(signed, lambda f: f.bitwiseAND(mask) == 0), lambda f: word.bitwiseXOR(f))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits, and a component's id is the smallest document id
    in it.  Copies share a fingerprint, so links are sought between distinct
    fingerprints only.  Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows stay; an empty table gives no rows.
    """
    return _grouped(docs, id_col, text, shingle_words, max_distance).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def _grouped(docs: DataFrame, id_col: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, text_hash, fingerprint, root, component_id) per document; ``root`` tells components apart if ids repeat."""
    marked = with_fingerprint(docs.select(F.col(quoted(id_col)).alias("id"), F.xxhash64(quoted(text)).alias("text_hash"),
                                          F.col(quoted(text)).alias("__text")), "__text", shingle_words)
    marked = stored(docs.sparkSession, marked.select("id", "text_hash", "fingerprint"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance))
    classes = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(lowest, "root").select("fingerprint", "root", "component_id")
    return marked.join(classes, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with one row from each group of near duplicates, which has the smallest id.

    Rows are told apart by id and text, so ids may repeat.  Rows without an id stay.
    """
    groups = _grouped(docs, id_col, text, shingle_words, max_distance).where("id IS NOT NULL")
    first = groups.groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("first")).select(
        F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__first_hash"))
    rows = docs.withColumn("__hash", F.xxhash64(quoted(text)))
    kept = rows.join(first, (F.col(quoted(id_col)) == F.col("__id")) & (F.col("__hash") == F.col("__first_hash")),
                     "left_semi").dropDuplicates([id_col, "__hash"])
    return kept.unionByName(rows.where(F.col(quoted(id_col)).isNull())).select(*map(quoted, others(docs)))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
