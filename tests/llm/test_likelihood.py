"""Text scores against plain sums over tokens, and on text whose order can be learned (made up for the tests)."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from docketry.llm import gru, likelihood

DRAW = random.Random(4)
NOUNS, VERBS = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]


def sentence(n):
    return " ".join(DRAW.choice(NOUNS if i % 2 else VERBS) for i in range(n))


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + [None]


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n", "É é N1 n1", "rare unseen words", "x " * 30_000]
    return [sentence(DRAW.randint(5, 60)) for _ in range(1500)] + odd + odd


@pytest.mark.parametrize("common", [1 << 20, 20])
def test_scores_by_counts_equal_plain_sums(spark, monkeypatch, texts, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    monkeypatch.setattr(likelihood, "TOKENS", min(common, 60))
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    model = likelihood.fit_language_model(table.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in likelihood.score_texts(table.repartition(3), model).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    total, size = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (size + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0
    held_out = [got[i] for i in range(0, 1500, 3)]
    if common > 60:
        # Which half of the words comes next is certain, which is worth log10(2) a word.
        gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
        assert gain > 0.2
    assert likelihood.score_texts(table.limit(0), model).count() == 0


def test_the_network_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "ROWS", 8)
    # Made up for the test: what the first rows miss, the other texts still teach.
    monkeypatch.setattr(likelihood, "_first_rows", lambda *_: np.zeros((0, likelihood.ROW_TOKENS + 1), np.int64))
    table = spark.createDataFrame([(sentence(200),) for _ in range(600)], "text string").repartition(3)
    model = likelihood.fit_language_model(table)
    sums = likelihood.score_texts(table, model).selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    assert sums > 0.1


def test_without_training_texts_all_words_are_unknown(spark):
    table = spark.createDataFrame([("a b",), (None,)], "text string")
    model = likelihood.fit_language_model(table.limit(0))
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in likelihood.score_texts(table, model).collect()} == {(3, 0, 0), (1, 0, 0)}


def test_probabilities_add_up_and_do_not_depend_on_the_neighbours():
    draw = np.random.default_rng(1)
    model = gru.RecurrentModel.untrained(draw.integers(1, 500, 30), 5)
    model.train(draw.integers(0, 30, (64, 65)))
    states = draw.normal(0, 0.5, (4, gru.STATE)).astype(np.float32)
    every = [np.exp(model.log_chances(states, np.full(4, token))) for token in range(30)]
    assert np.allclose(sum(every), 1, atol=1e-4)
    sizes = [1, 300, 7, 40]
    tokens, first = draw.integers(1, 30, sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    together = model.text_chances(tokens, first)
    alone = [model.text_chances(tokens[a:b], np.array([0, b - a])) for a, b in zip(first, first[1:])]
    assert np.allclose(together, np.concatenate(alone), atol=1e-4)


def test_the_gradient_follows_the_loss():
    """One small step on a window lowers its loss, as the slope of a few single weights says it must."""
    draw = np.random.default_rng(3)
    rows = draw.integers(0, 12, (8, 9))
    model = gru.RecurrentModel.untrained(np.ones(12), 3)
    model.train(draw.integers(0, 12, (64, 33)))

    def loss():
        state, total = np.zeros((8, gru.STATE), np.float32), 0.0
        for i in range(8):
            state = np.where((rows[:, i] == gru.END)[:, None], np.float32(0), state)
            state = model.step(rows[:, i], state)[0]
            total -= model.log_chances(state, rows[:, i + 1]).sum()
        return total / 64

    slopes = {}
    model._descend = lambda name, slope, at=slice(None): slopes.setdefault(name, slope)
    model.train_window(rows, np.zeros((8, gru.STATE), np.float32))
    for place in [(0, 0), (3, gru.STATE + 1), (5, 2 * gru.STATE + 2)]:
        weight = model.weights["memory"]
        weight[place] += 0.02
        more = loss()
        weight[place] -= 0.04
        less = loss()
        weight[place] += 0.02
        assert (more - less) / 0.04 == pytest.approx(slopes["memory"][place], abs=2e-4, rel=0.05)


def test_a_long_text_takes_no_more_time_per_word():
    model = gru.RecurrentModel.untrained(np.arange(50, 0, -1), 5)

    def seconds(n):
        spent = []
        for _ in range(3):
            start = time.process_time()
            model.text_chances(np.ones(n, np.int64), np.array([0, n]))
            spent.append(time.process_time() - start)
        return min(spent) / n

    assert seconds(8_000) < 2 * seconds(500)
