"""Exact byte-pair encoding of whole texts in independent fragments, and decoding."""

from __future__ import annotations

import json
import re
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models

from meterlytics.llm.common import quoted, with_computed
from meterlytics.sources.tables import read_table

#: Distinct words whose ids a task keeps; it starts anew when they are more.
KEPT_WORDS = 200_000

#: Texts of these characters only are the same after canonical composition, are lower-cased by Python
#: as by the tokenizer, and are cut into words at the same places.
PLAIN = re.compile(r"[\t\n\r -~¡-įı-ɏ]*")


class FragmentEncoder:
    """Encodes text as the tokenizer does, fragment by fragment.

    White space is in no token, so each word is encoded on its own.  Inside a
    word, a pair of neighbouring bytes that no vocabulary token contains marks
    a cut that no merge can cross.  The fragments between cuts are encoded
    independently and their ids are concatenated.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.final = self.tokenizer.model
        bare = [t.removesuffix(suffix) for t in model["vocab"]]
        self.joined = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = {t: np.array([i], "<i4").tobytes() for t, i in special.items()}
        self.controls = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if not text:
            return b""
        if self.controls is None or not self.controls.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.controls.split(text))

    def _plain(self, text: str) -> bytes:
        plain = PLAIN.fullmatch(text)
        words = text.lower().split() if plain else self.tokenizer.normalizer.normalize_str(text).split(" ")
        new = set(words).difference(self.words)
        if new and len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set(words)
        if new:
            self._learn(list(new))
        return b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Cuts new words into pieces in one call, and encodes each piece fragment by fragment."""
        ids, sizes = [], [0] * len(words)
        end, word = len(words[0]), 0
        for piece, (place, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(words)):
            while place >= end:
                word += 1
                end += len(words[word]) + 1
            before, start = len(ids), 0
            if not self.joined.issuperset(map(add, piece, piece[1:])):
                for i in range(1, len(piece)):
                    if piece[i - 1:i + 1] not in self.joined:
                        ids += [t.id for t in self.inner.tokenize(piece[start:i])]
                        start = i
            ids += [t.id for t in self.final.tokenize(piece[start:])]
            sizes[word] += 4 * (len(ids) - before)
        joined, at = np.array(ids, "<i4").tobytes(), 0
        for word, size in zip(words, sizes):
            self.words[word] = joined[at:at + size]
            at += size


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of a text column.

    ``definition`` is the JSON text of a tokenizer whose model is byte-level
    BPE.  Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        encoder = FragmentEncoder(shared.value)

        def compute(texts):
            parts = [encoder.encode(x) for x in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, parts)]) // 4
            values = np.frombuffer(b"".join(parts), "<i4")
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))]
        return compute

    return with_computed(docs, [F.col(quoted(text))],
                         T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()))]), prepare)


def decode(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of a column of token ids, special tokens included.

    The tokenizer must have no decoder step, so tokens stand with one space
    between them.  No ids give an empty text.
    """
    parts = json.loads(definition)
    if parts["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder step are supported")
    tokens = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    table = [""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = token
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def prepare():
        names = pa.array(shared.value, pa.string())

        def compute(lists):
            lists = lists.fill_null([]) if lists.null_count else lists
            ends = pc.subtract(lists.offsets, lists.offsets[0])
            return [pc.binary_join(pa.ListArray.from_arrays(ends, names.take(lists.flatten())), " ")]
        return compute

    return with_computed(docs, [F.col(quoted(ids))], T.StructType([T.StructField(text, T.StringType())]), prepare)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    import os
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    definition = tokenizer_definition(tokenizer_dir)
    docs = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), definition)
    docs = decode(docs.select("doc_id", "ids"), definition)
    return docs.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
