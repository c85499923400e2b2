"""Quality scores, importance weights and spelling variants against brute force.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meterlytics.llm import importance, puquality, spelling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(1)
    made = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(250)]
    made += ["interest" + "".join(rng.choices("abc", k=2)) for _ in range(9)] + ["x" * 3000, "x" * 3001, "straße", "strasse"]
    return sorted(set(made))


@pytest.mark.parametrize("group_words", [2048, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, words, group_words):
    monkeypatch.setattr(spelling.candidate_groups, "__defaults__", (group_words,))
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)
    rng = random.Random(2)
    texts = [" ".join(rng.choices([words[i] for i in range(len(words)) if i % 9 <= k % 9], k=60)) for k in range(60)]
    rows = [(x.upper() if i % 7 == 0 and x.isascii() else x, i, "clash") for i, x in enumerate(texts)]
    rows += [(None, 1, "clash"), ("", 1, None), ("one1two_interestaa 中文", 1, None), rows[0]]
    counts = Counter(w for x, _, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (x or "").translate(LOWER)))
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    form = {}
    partners = {w: [x for x in known if x != w and abs(len(x) - len(w)) < 2 and near(w, x)] for w in known}
    for w, found in partners.items():
        best = min(found, key=lambda x: (-known[x], x), default=None)
        if best and known[best] >= 2 * known[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.spelling_variants(spark.createDataFrame(rows, "text string, n int, word string")).collect()
    assert len(got) == len(known) and form
    for r in got:
        assert tuple(r) == (r.word, form.get(r.word), root(r.word), known[r.word], len(partners[r.word]),
                            known.get(form.get(r.word)))


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), times=1)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_sums_and_sorting(spark, longest):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(80)] + ["Über", "12", "don't", "a-b"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), 9) for i in range(300)]
    rows += [(300, None, 9), (301, "w1 " * 40_000, 9), (302, "?!", 9), (303, "a" * 200_000, 9), (304, rows[5][1], 9)]
    target = ["w1 w2 w3 w3", "w4 Über w5", None]

    def buckets(text):
        found = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(x.encode()) % 500 for x in runs]

    corpus = Counter(b for _, x, _ in rows for b in buckets(x)[1])
    wanted = Counter(b for x in target for b in buckets(x)[1])
    total, aimed = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 500) / ((corpus[b] + 1) * (aimed + 500))))
            for b in range(500)]
    expected = {}
    for i, text, _ in rows:
        n, found = buckets(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((-e[3], i) for i, e in expected.items() if e[0] >= 20)
    for place, (_, i) in enumerate(able[:len(able) // 10]):
        expected[i][4] = place + 1

    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight int")
    targets = spark.createDataFrame([(x,) for x in target], "text string")
    gains = importance.bucket_gains(*(importance.bucket_counts(x, buckets=500, longest=longest) for x in (docs, targets)))
    assert gains.tolist() == gain
    got = importance.with_draw(importance.with_weight(docs, gains, longest=longest).drop("text")).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected
    assert importance.with_draw(importance.with_weight(docs.limit(0), gains)).count() == 0


def test_rows_without_ids_or_with_the_same_one_can_be_drawn(spark):
    rows = [(None, 30, 5), (1, 30, 5), (1, 30, 5), (2, None, None)]
    weighted = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, weight bigint")
    got = importance.with_draw(weighted, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]


def test_bits_of_signed_gains_add_up():
    rng = np.random.default_rng(4)
    gains = rng.integers(-30_000, 30_000, 130)
    rows = [rng.integers(0, 130, n) for n in (0, 1, 700, 5)]
    assert importance.sliced_weights(rows, *importance.bit_planes(gains), 130).tolist() == [gains[r].sum() for r in rows]
    assert importance.sliced_weights(rows, *importance.bit_planes(gains * 0), 130).tolist() == [0] * 4


def junk_and_prose(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        made = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
        good = i % 4 > 0
        yield i, " ".join(made) + "." if good else " | ".join(made).upper(), int(good)


def test_quality_is_learnt_from_good_and_unlabelled_texts(spark):
    made = list(junk_and_prose(900, 5))
    docs = spark.createDataFrame([(i, x, 0.5) for i, x, _ in made], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([*[(i, q) for i, _, q in made[:500]], (1, None), (None, 1), (5_000, 1)],
                                   "doc_id bigint, quality int")
    model = puquality.train(docs, labels)
    got = {r.doc_id: r.score for r in puquality.with_score(docs, model).collect()}
    assert np.mean([(got[i] >= 0.7) == q for i, _, q in made[500:]]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("word " * 300_000,), ("a" * 2_000_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in puquality.with_score(odd, model).collect())


def test_quality_without_texts_or_labels_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in puquality.with_score(docs, puquality.train(docs, labels)).collect()] == [0.5]
    assert puquality.with_score(docs.limit(0), puquality.train(docs.limit(0), labels)).count() == 0


def test_negative_risk_turns_the_step_around():
    rng = np.random.default_rng(6)
    good, bad = rng.normal(1, 1, (40, 30)), rng.normal(-1, 1, (10, 30))
    model = puquality.fit(good, np.concatenate([good, bad]), 0.8, steps=2000)
    scores = model.score(np.concatenate([rng.normal(1, 1, (200, 30)), rng.normal(-1, 1, (200, 30))]))
    assert (scores[:200] > 0.5).mean() > 0.95 and (scores[200:] < 0.5).mean() > 0.9
