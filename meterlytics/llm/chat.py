"""Chat formatting with token masks for the parts that a model shall learn."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer

from meterlytics.llm.common import quoted, with_computed

#: Control strings before a turn's role, between role and text, and after the text; each is one token.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

FORMATTED = T.StructType([
    T.StructField("formatted", T.StringType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])
PARSED = T.StructType([
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                                     T.StructField("text", T.StringType())]))),
    T.StructField("loss_text", T.StringType())])


def escape(text: str) -> str:
    r"""``text`` without ``<|``: one backslash more stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (START, MIDDLE, END)])
    return tokenizer


def render(turns: list[dict], learnt: frozenset[str]) -> tuple[str, list[tuple[int, int]]]:
    """A whole conversation as text, and the sorted spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = START + escape(role) + MIDDLE
        if role in learnt and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Marks the tokens that overlap a span; both are sorted, so each end is found by binary search."""
    mask = np.zeros(len(offsets), bool)
    if spans and len(offsets):
        first = np.searchsorted(offsets[:, 1], [a for a, _ in spans], side="right")
        last = np.searchsorted(offsets[:, 0], [b for _, b in spans], side="left")
        for a, b in zip(first, last):
            mask[a:b] = True
    return mask


def list_array(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    """One list for each of ``parts``, without a Python object for every value."""
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *parts])))


def format_conversations(turns: DataFrame, definition: str, roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, ids and loss_mask.

    ``turns`` has conv_id, turn, role and text.  Turns stand in the order of
    turn, then role and text, null first.  Null roles and texts count as
    empty.  A conversation is one training example, so it is rendered and
    encoded whole, in one row.  ``loss_mask`` marks the tokens of texts by
    ``roles``; control strings are tokens of their own, so no token crosses the
    end of a text.  ``definition`` is the JSON text of a byte-level tokenizer.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    learnt = frozenset(roles)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def prepare():
        tokenizer = chat_tokenizer(shared.value)

        def compute(conversations):
            rendered = [render(x, learnt) for x in conversations.to_pylist()]
            texts, ids, masks = [], [], []
            for text, spans in rendered:
                encoded = tokenizer.encode(text, add_special_tokens=False)
                texts.append(text)
                ids.append(np.array(encoded.ids, np.int32))
                offsets = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(encoded))
                masks.append(token_mask(offsets.reshape(-1, 2), spans))
            return [texts, list_array(ids, np.int32), list_array(masks, bool)]
        return compute

    return with_computed(whole, [F.col("turns")], FORMATTED, prepare).drop("turns")


def read_conversations(formatted: DataFrame, definition: str) -> DataFrame:
    """``formatted`` with its turns read back from the text, and the text under the mask.

    ``loss_text`` is decoded from the marked tokens, one run of them after the other.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(definition)

    def prepare():
        tokenizer = chat_tokenizer(shared.value)

        def masked(ids: np.ndarray, mask: np.ndarray) -> str:
            edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
            return "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
                           for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))

        def compute(texts, ids, masks):
            turns = []
            for text in texts.to_pylist():
                pieces = [x.partition(MIDDLE) for x in text.removeprefix(START).removesuffix(END).split(END + START)]
                turns.append([{"role": unescape(role), "text": unescape(said)} for role, _, said in pieces])
            ends = np.asarray(ids.offsets) - ids.offsets[0].as_py()
            tokens, marks = np.asarray(ids.flatten()), masks.flatten().to_numpy(zero_copy_only=False)
            return [turns, [masked(tokens[a:b], marks[a:b]) for a, b in zip(ends[:-1], ends[1:])]]
        return compute

    return with_computed(formatted, [F.col("formatted"), F.col("ids"), F.col("loss_mask")], PARSED, prepare)


def conversation_digests(turns: DataFrame, definition: str) -> DataFrame:
    """Digests of what a reader of the formatted conversations finds in them."""
    read = read_conversations(format_conversations(turns, definition), definition)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), F.size("ids").cast("bigint").alias("n_tokens"))
