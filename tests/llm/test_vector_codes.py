"""Vector codes against a plain reading of the rules, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from docketry.llm import vector_codes

DRAW = random.Random(5)
NAN, INF = float("nan"), float("inf")


def expected(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    numbers = [[math.floor(4096 * x) for x in v] for _, v, _ in kept]
    width = len(numbers[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in numbers] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books, found = [list(part[:entries]) for part in cut], []
    nearest = lambda part, book: min(range(len(book)), key=lambda i: (distance(part, book[i]), i))
    for part, book in zip(cut, books):
        for _ in range(rounds):
            own = [nearest(x, book) for x in part]
            for i in set(own):
                members = [x for x, o in zip(part, own) if o == i]
                book[i] = tuple(sum(c) // len(members) for c in zip(*members))
        found.append([(i, distance(x, book[i])) for x in part for i in [nearest(x, book)]])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(f[k][1] for f in found) for k in range(len(kept))]
    sums = {}
    for (_, _, label), error in zip(kept, errors):
        sums[label] = sums.get(label, 0) + error
    return sorted(
        (r[0], "".join(f"{f[k][0]:02x}" for f in found), errors[k], sums[r[2]], digest) for k, r in enumerate(kept)
    )


@pytest.fixture(scope="module")
def rows():
    made = [(i, [DRAW.gauss(i % 3, 0.4) for _ in range(8)], i % 4 or None) for i in range(120)]
    odd = [(200, None, 1), (201, [], 1), (202, [1.0, None] * 4, 1), (203, [NAN] * 8, 1), (204, [-INF] + [0.0] * 7, 1)]
    return made + made[:7] + [(i, made[0][1], None) for i in (-3, -2, 300)] + odd


@pytest.mark.parametrize("parts, entries, rounds", [(4, 6, 6), (2, 100, 3)])
def test_codes_equal_a_plain_reading(spark, rows, parts, entries, rounds):
    table = spark.createDataFrame(rows, "code long, error array<double>, label int")
    got = vector_codes.compress_vectors(table.repartition(5), "code", "error", "label", parts, entries, rounds)
    assert sorted(map(tuple, got.collect())) == expected(rows, parts, entries, rounds)


def test_other_lengths_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0]), (3, [1e30, -1e30, 0.0]), (4, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_codes.compress_vectors(table, "vec_id", parts=2, entries=1, rounds=0).collect()
    assert [(r.vec_id, r.code, r.label_error) for r in sorted(got)] == [(1, "0000", None), (3, "0000", None), (4, "0000", None)]
    assert vector_codes.compress_vectors(table.limit(0), "vec_id").count() == 0
    assert vector_codes.compress_vectors(table.selectExpr("vec_id", "null as embedding").selectExpr("vec_id", "cast(embedding as array<float>) embedding"), "vec_id").count() == 0


def test_candidates_hold_all_entries_within_reach():
    draw = np.random.default_rng(2)
    entries, parts = draw.integers(-50, 50, (130, 3)), draw.integers(-60, 60, (300, 3))
    masks = vector_codes.Codebook(entries).candidates(parts, np.full(300, 9))
    within = (np.abs(parts[:, None] - entries[None]) <= 9).all(axis=2)
    got = [[bool(int(m[e // 64]) >> e % 64 & 1) for e in range(130)] for m in masks]
    assert np.array_equal(got, within)
