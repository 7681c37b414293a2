"""Spelling variants against a comparison of all words, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketry.llm import spellings

DRAW = random.Random(11)
SYLLABLES = ("ka", "ne", "ru", "té", "sol", "in", "er", "a")


def misspelt(word):
    at = DRAW.randrange(len(word))
    return DRAW.choice((word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :], word[:at] + "o" + word[at:]))


def edits_of_one(a, b):
    """Whether exactly one code point is inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def expected(texts):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [(-counts[v], v) for v in counts if edits_of_one(w, v)] for w in counts}
    form = {w: min(x)[1] if x and -min(x)[0] >= 2 * counts[w] else None for w, x in near.items()}
    rows = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (word, form[word], root, n, len(near[word]), counts.get(form[word]))
    return rows


@pytest.mark.parametrize("crowd", [100, 2])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, crowd):
    monkeypatch.setattr(spellings, "CROWD", crowd)
    words = ["".join(DRAW.choices(SYLLABLES, k=DRAW.randint(2, 4))) for _ in range(150)]
    words += [misspelt(w) for w in words if len(w) > 4 for _ in range(3)]
    texts = [" ".join(DRAW.choices(words, k=400)) for _ in range(12)]
    texts += [None, "", "12 ?!", "Aaaaa aAaaa aaaaaa aaaaaa-aaaaaa aaaaa", "ÉÉÉÉÉ éÉÉÉÉ × ÷÷÷÷÷ " * 3, "x" * 5000 + " "] * 2
    texts += ["lantern " * 12 + "lanterm " * 6 + "lanterrm " * 3]
    table = spark.createDataFrame([(t, i, "w") for i, t in enumerate(texts)], "text string, n long, word string")
    got = {r.word: tuple(r) for r in spellings.group_spellings(table).collect()}
    assert got == expected(texts)
    assert got["lanterrm"][1:3] == ("lanterm", "lantern")


def test_without_words_there_are_no_variants(spark):
    table = spark.createDataFrame([(None,), ("",)], "text string")
    assert spellings.group_spellings(table).count() == 0
    assert spellings.group_spellings(table.limit(0)).count() == 0


def test_words_that_all_begin_alike_lose_no_pair(spark):
    words = {"begin" + "".join(DRAW.choices("abcdefghij", k=7)) for _ in range(4000)}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    found = {frozenset((r.a, r.b)) for r in spellings.near_words(table).collect()}
    cuts = {}
    for word in words:
        for i in range(len(word)):
            cuts.setdefault((i, word[:i] + word[i + 1 :]), []).append(word)
    assert found == {frozenset((a, b)) for group in cuts.values() for a in group for b in group if a < b}
