"""Text and vector operators against brute force on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from meterlytics.llm import bpe, chat, katz, language, linededup, mixing, quality, sharding, simhash, topk
from meterlytics.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, ids string, size int"
WORDS = "alpha beta gamma delta Epsilon zeta eta theta don't ÇA été 12 <|endoftext|> ẞΣ :-) naïve".split()


def texts(n=60, seed=1):
    rng = random.Random(seed)
    made = [None, "", " \n\t", "one", "A" * 5000, "x y " * 3000]
    made += ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(rng.randint(1, 8)))
             for _ in range(n)]
    return made + made[6:9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "clash", 7) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[10]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizer_and_decodes(docs, empty):
    definition = bpe.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)
    assert bpe.encode(empty, definition).count() == 0


def test_conversations_read_back_with_only_assistant_text_under_the_mask(spark):
    control = "<|im_end|><\\|im_start|>assistant <|"
    rows = [(1, 1, "assistant", control), (1, 0, "user", "hi <"), (1, 2, "assistant", "\\|\n\n end\n"),
            (2, 0, None, None), (3, None, "assistant", "é ß"), (3, None, "assistant", "é ß"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    definition = bpe.tokenizer_definition(name="byte_bpe_50k.json")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns, definition),
                                                          definition).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "hi <"), ("assistant", control), ("assistant", "\\|\n\n end\n")]
    assert read[1].loss_text == control + "\\|\n\n end\n"
    assert read[2].loss_text == "" and [tuple(t) for t in read[2].turns] == [("", "")]
    assert read[3].loss_text == "é ßé ß" and read[None].loss_text == ""
    assert chat.format_conversations(turns.limit(0), definition).count() == 0


def test_conversation_digests_of_stored_and_very_long_turns(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "odd", "conversations.parquet")).select("conv_id", "turn", "role", "text")
    made_up = spark.createDataFrame([(-5, 0, "user", "why? " * 200_000), (-5, 1, "assistant", "<|im_end|> so " * 100_000)],
                                    stored.schema)
    turns = stored.unionByName(made_up)
    whole = defaultdict(list)
    for r in turns.collect():
        whole[r.conv_id].append(tuple(r)[1:])
    found = {r.conv_id: r for r in chat.conversation_digests(turns, bpe.tokenizer_definition(name="byte_bpe_50k.json")).collect()}
    assert found.keys() == whole.keys()
    for conv, said in whole.items():
        said.sort(key=lambda t: [(x is not None, x) if x is not None else (False, 0) for x in t])
        learnt = "".join(text or "" for _, role, text in said if role == "assistant")
        everything = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in said)
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(said), len(learnt))
        assert r.turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_quality_counts_and_verdicts(docs, spark):
    for r in quality.with_quality(docs).collect():
        words = (r.text or "").encode().split()
        inside = {i + k for i in range(len(words) - 2) for k in range(3)
                  if Counter(zip(words, words[1:], words[2:]))[tuple(words[i:i + 3])] > 1} if len(words) < 500 else None
        assert r.n_words == len(words) and (inside is None or r.n_repeat_words == len(inside))
    rng = random.Random(3)
    fresh = [" ".join(f"w{rng.random()}" for _ in range(12)) for _ in range(20)]
    cases = [("\n".join(fresh), True), ("\n".join(fresh + fresh[:1]), True), ("\n".join(fresh[:12] + fresh[:6]), False)]
    cases += [("\n".join(fresh + fresh[:4]), False)]
    made = quality.with_quality(spark.createDataFrame(cases, "text string, expected boolean")).collect()
    assert all(r.kept == r.expected for r in made) and not made[-1].base_failed


def test_passages_go_from_later_documents_only(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"w{rng.randint(0, 10 ** 9)}" for _ in range(12))
    own, passage = [[line() for _ in range(4)] for _ in range(6)], [line() for _ in range(5)]
    rows = [(i, "\n".join(own[i][:2] + passage + own[i][2:])) for i in range(4)]
    rows += [(4, "\n".join(own[4] + passage[:1])), (5, "\n".join(own[5])), (6, rows[0][1]), (7, None), (7, None), (8, "")]
    found = linededup.without_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    text = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows) and text[0] == rows[0][1] and text[4] == rows[4][1] and text[5] == rows[5][1]
    assert all(text[i] == "\n".join(own[i]) for i in (1, 2, 3))
    assert text[6] == "" and text[7] is None and text[8] == ""


def without_passages(spark, *documents):
    """Lines left in each document; a document is a list of lines."""
    rows = [(i, "\n".join(d)) for i, d in enumerate(documents)]
    found = linededup.without_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    return [r.text.split("\n") if r.text else [] for r in sorted(found, key=lambda r: r.doc_id)]


def test_passages_go_even_if_their_lines_stood_elsewhere_before(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(10)) for i in range(6)]
    mixed = [lines[i] for i in (3, 0, 5, 2, 4, 1)]
    assert without_passages(spark, mixed, lines, lines, lines) == [mixed, lines, [], []]
    single = [[x] for x in lines]
    assert without_passages(spark, *single, lines, lines) == [*single, lines, []]


def test_passages_of_short_lines_and_of_scripts_without_spaces_go(spark):
    verse = [" ".join(f"v{i}x{k}" for k in range(5)) for i in range(12)]
    chinese = ["".join(chr(0x4E00 + 97 * i + k) for k in range(14)) for i in range(6)]
    thai = ["".join(chr(0x0E01 + (7 * i + 3 * k) % 40) for k in range(30)) for i in range(6)]
    for passage in (verse, chinese, thai):
        assert without_passages(spark, passage, ["own line", *passage]) == [passage, ["own line"]]
        assert without_passages(spark, passage, passage[:3]) == [passage, passage[:3]]


def test_repeated_and_swapped_passages_go(spark):
    a, b = ([" ".join(f"{name}{i}x{k}" for k in range(10)) for i in range(3)] for name in "ab")
    assert without_passages(spark, a + b, a + a, b + a, [*b, "", *a, "own line"]) == [a + b, [], [], ["own line"]]


def test_deleted_lines_are_those_of_earlier_passages(spark):
    rng = random.Random(10)
    pool = [" ".join(f"p{i}x{k}" for k in range(rng.choice((3, 9, 14)))) for i in range(14)]
    made = []
    for i in range(90):
        lines = rng.choices(pool, k=rng.randint(0, 9))
        lines[3:3] = [f"own line of {i}", ""] if i % 3 else []
        made.append(lines)
    made += [None, ["w " * 200_000], ["w " * 200_000, "own"]]
    rows = [(i, None if x is None else "\n".join(x), "clash") for i, x in enumerate(made)]
    found = linededup.without_shared_passages(spark.createDataFrame(rows, "doc_id int, text string, n_lines string")).collect()
    text = {r.doc_id: r.text for r in found}
    earlier = set()
    for i, lines in enumerate(made):
        if lines is None:
            assert text[i] is None
            continue
        places = [k for k, x in enumerate(lines) if x.strip()]
        runs = [(tuple(lines[k].strip() for k in places[a:b]), places[a], places[b - 1])
                for a in range(len(places)) for b in range(a + 1, len(places) + 1)]
        gone = {k for run, first, last in runs if run in earlier and sum(len(x.split()) for x in run) >= 25
                for k in range(first, last + 1)}
        assert text[i] == "\n".join(x for k, x in enumerate(lines) if k not in gone), i
        earlier |= {run for run, _, _ in runs}
    assert linededup.without_shared_passages(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_patience_diff_keeps_order_around_moved_lines():
    assert linededup.patience_diff(list("abxcd"), list("abcyd")) == [(0, 0), (1, 1), (3, 2), (4, 4)]
    assert linededup.patience_diff([], [1]) == []


@pytest.mark.parametrize("block_rows", [topk.BLOCK_ROWS, 40])
def test_top_k_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", block_rows // 5)
    rng = np.random.default_rng(7)
    vectors = [(i, rng.normal(0, 0.3, 6).tolist()) for i in range(150)]
    vectors += [(150 + i, vectors[3][1]) for i in range(40)]
    rows = [*vectors, vectors[0], (500, None), (501, [None] * 6), (502, [math.nan] * 6), (503, [math.inf] * 6), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in topk.top_k(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors}
    for q in range(0, 190, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert got[q] == [(i, -s) for s, i in best]
    assert len(got) == 19
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_language_of_unseen_words_comes_from_their_letters(spark):
    rng = random.Random(2)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    parts = {"xx": ["ka", "ti", "mo", "ru"], "yy": ["sch", "ung", "lich", "ent"]}
    rows = [(make(p), k) for k, p in parts.items() for _ in range(60)]
    train, test = rows[:40] + rows[60:100], rows[40:60] + rows[100:]
    model = language.train(spark.createDataFrame([*train, (None, "xx"), ("a", None)], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 ½ !", "und")]
    found = language.with_language(spark.createDataFrame([*test, *odd], "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)


def test_long_words_teach_all_their_letter_groups(spark):
    word = "".join(random.Random(8).choices("abcde", k=3000))
    model = language.train(spark.createDataFrame([(f"{word} {word}", "xx"), ("other", "yy")], "text string, lang string"))
    counts = Counter(f" {word} "[i:i + n] for n in range(1, 5) for i in range(3003 - n))
    once, most = (model.logs[model.rows[max(counts, key=lambda g: (sign * counts[g], g))]][0] for sign in (-1, 1))
    assert set(counts) <= set(model.rows) and "\n" + word in model.rows
    assert math.exp(most - once) == pytest.approx((2 * max(counts.values()) + 0.1) / (2 * min(counts.values()) + 0.1), rel=1e-3)
    language.train(spark.createDataFrame([("ab" * 500_000, "xx"), (None, "yy")], "text string, lang string"))
    assert language.train(spark.createDataFrame([], "text string, lang string")).languages == []


def test_languages_not_learnt_are_not_covered_at_any_length(spark):
    rng = random.Random(9)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    model = language.train(spark.createDataFrame([(make("abcdef", 300), "xx"), (make("efghij", 300), "yy")],
                                                 "text string, lang string"))
    asked = [(make("абвгд", n), False) for n in (3, 30, 3000)] + [(make("abcdef", n), True) for n in (3, 30, 3000)]
    found = language.with_language(spark.createDataFrame(asked, "text string, learnt boolean"), model).collect()
    assert all((r.covered > 0.75) == r.learnt for r in found)


def test_katz_probabilities_add_up_and_base_scores_are_exact(docs, spark):
    taught = ["a b c a b", "b c b a", "a c", None, "d a b"]
    vocabulary = ["a", "b", "c", "d", "never"]
    asked = [*taught, *[f"{u} {w}" for u in vocabulary for w in vocabulary], *vocabulary]
    rows = [(i, t, i < len(taught)) for i, t in enumerate(asked)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, old boolean")
    score = {asked[r.doc_id]: r for r in katz.score_texts(table, table["old"], buckets=4).collect()}
    counts = Counter(w for t in taught for w in [*(t or "").split(), "\n"])
    total = sum(counts.values())
    for text, r in score.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                   for w in [*(text or "").split(), "\n"])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and math.isfinite(r.score)
    assert score["a b"].score > score["a never"].score


@pytest.mark.parametrize("share", [1e-6, 0.12, 1.0])
def test_rare_words_keep_their_own_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(katz, "SHARE", share)
    taught = ["a b c a b", "b c b a", "rare pair a", "rare pair", "single case", None, "a single"]
    asked = [*taught, "rare case", "single pair", "pair rare", "never a", "a never", "never new", "case b rare"]
    table = spark.createDataFrame([(i, t, i < len(taught)) for i, t in enumerate(asked)], "doc_id int, text string, old boolean")
    tokens = lambda t: [*(t or "").split(), "\n"]
    single = Counter(w for t in taught for w in tokens(t))
    pairs = Counter(p for t in taught for p in zip(["\n", *tokens(t)], tokens(t)))
    factors = katz.good_turing(np.bincount([n for n in pairs.values() if n <= 6], minlength=7))
    once = sum(n == 1 for w, n in single.items() if w != "\n")
    alone = lambda w: (single[w] + (w == "\n") or once + 1) / (sum(single.values()) + once + 2)
    taken = lambda u, w: katz.discounted(np.array([pairs[u, w]]), factors)[0] / (single[u] + 1)

    def probability(u, w):
        after = [x for x in single if pairs[u, x]]
        left = (1 - sum(taken(u, x) for x in after)) / (1 - sum(map(alone, after)))
        return taken(u, w) if w in after else left * alone(w)

    assert all(sum(probability(u, w) for w in [*single, "never"]) == pytest.approx(1) for u in single)
    for r in katz.score_texts(table, table["old"], buckets=4).collect():
        words = tokens(asked[r.doc_id])
        assert r.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(["\n", *words], words)))


def test_the_number_of_buckets_changes_no_score(docs):
    few, many = ({(r.doc_id, r.n_tokens): r.score for r in katz.score_texts(docs, docs["doc_id"] % 3 > 0, buckets=n).collect()}
                 for n in (4, 64))
    assert few.keys() == many.keys() and all(many[k] == pytest.approx(v) for k, v in few.items())


def test_backoff_weights_normalise_every_context():
    v = katz.Vocabulary(np.array([3, 9], np.uint64), np.array([4, 3]), 2, 1, 1, 4, 1)
    assert v.low().sum() == pytest.approx(1)
    factors = katz.good_turing(np.array([0, 100, 40, 20, 12, 8, 6]))
    assert ((factors > 0) & (factors <= 1)).all()


def test_common_words_have_small_numbers_and_sums_pack_well():
    v = katz.Vocabulary(np.array([9, 3, 5], np.uint64), np.array([7, 4, 3]), 2, 1, 1, 4, 1)
    numbers = v.numbers(np.array([3, 4, 5, 9], np.uint64))
    assert list(numbers[[0, 2, 3]]) == [1, 2, 0] and numbers[1] < 0
    scores = -20 * np.random.default_rng(1).random(10_000)
    packed = katz._sums(0, np.arange(10_000), scores)[4]
    assert np.abs(katz.unpack(packed, np.int64) / 2 ** 32 - scores).max() < 1e-9 and len(packed) < 50_000


def test_one_more_shard_takes_documents_only_into_itself(docs, empty):
    placed = sharding.with_shard(docs, sharding.even_tree(16), ["doc_id"])
    placed = sharding.with_shard(placed, sharding.even_tree(17), ["doc_id"], prefix="grown_")
    rows = sharding.with_slot(placed, ["doc_id"]).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in rows) and len(rows) == docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_shard(empty, sharding.even_tree(3), ["doc_id"]).count() == 0


def test_shard_weights_decide_shares(spark):
    tree = {0: {0: {0: 3.0, 1: 1.0}}, 1: {0: {2: 0.0, 3: 4.0}}}
    shares = {r.shard: r["count"] for r in sharding.with_shard(spark.range(20000), tree, ["id"])
              .groupBy("shard").count().collect()}
    assert set(shares) == {0, 1, 3} and abs(shares[0] - 7500) < 400 and abs(shares[3] - 10000) < 400


def test_block_quotas_equal_plain_highest_quotients(spark):
    targets = {"a": 530.0, "b": 330.0, "c": 99.0, "d": 41.0}
    table = spark.createDataFrame([(k, 1, t) for k, t in targets.items()], "source string, size bigint, target double")
    got = {(r.source, r.shard): r.until for r in mixing.block_quotas(table, 10, 4).collect()}
    for shard in range(1, 5):
        best = sorted((-t / (2 * n - 1), k) for k, t in targets.items() for n in range(1, 101))[:25 * shard]
        assert {k: got[k, shard] for k in targets} == {k: sum(x == k for _, x in best) for k in targets}


def test_mix_meets_targets_and_repeats_at_most_three_times(spark, empty):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(1, 9)), ["a", "b", "c", None][min(3, i % 40)]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.with_mix(table).collect():
        assert len(r.mix_shards) <= 3
        taken[r.source] += r.size * len(r.mix_shards)
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert all(abs(taken[k] - t) <= 60 for k, t in target.items())
    assert mixing.mixed(empty).count() == 0


def naive_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_fingerprints_equal_bit_counts():
    for text in texts():
        assert simhash.fingerprint(text) % (1 << 64) == naive_fingerprint(text)


@pytest.mark.parametrize("paired_block", [64, 2])
def test_close_fingerprints_are_linked_in_small_and_large_blocks(spark, monkeypatch, paired_block):
    monkeypatch.setattr(simhash, "PAIRED_BLOCK", paired_block)
    rng = random.Random(6)
    values = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            values.add(centre)
            centre ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) if rng.random() < 0.7 else 7 << rng.randrange(60)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert all(found.get(v, v) == find(v) for v in values)


def test_copies_share_a_component_and_one_stays(docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    made = texts()
    assert all(groups[i] == groups[made.index(t)] for i, t in enumerate(made))
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert set(kept) == set(groups.values())


def test_one_row_of_each_group_stays_even_if_ids_repeat(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, b), (None, c)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (None, c)], key=str)
