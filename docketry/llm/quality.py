"""Document quality rules whose limits adapt to each language and source.

Fixed cutoffs suit one corpus and fail the next.  Here every (language, source) group states its
own normal range in quantile sketches (KLL), which merge: partial sketches meet in the shuffle,
groups with few documents lean on the merged sketches of their language, or of the whole corpus.
A document is rejected when it lies far outside its group's middle range.

A group that is mostly junk would call junk normal.  So no limit goes far beyond what the lower half of
the language, and for shares of the corpus, suggests: that half stays clean while junk is the smaller part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import data, with_columns
from docketry.llm.words import BLANKS, mix, runs, span_hashes, spans, words

_COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals",
]
COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS])

#: What is measured: a count, and the count it is a share of.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Documents a group needs before its own sketch is used.
MIN_GROUP = 200
#: Width of the accepted range beyond the upper quartile: in interquartile ranges, and in events.
SPREADS, EVENTS = 10.0, 8.0
#: Least interquartile range of a share, for groups whose documents are all alike.
LEAST_SPREAD = 0.004
#: How many times the limit of its language or of the corpus a group's own limit may reach.
MARGIN = 2.0


def _per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _again(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash within its text: does it occur twice or more, and is it a later occurrence?"""
    keys = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    raw, at = data(texts)
    found = words(texts, BLANKS)
    starts_character = (raw & 0xC0) != 0x80
    inside = BLANKS.in_word(raw)

    window, begins = runs(found, 5)
    twice, _ = _again(window, found.owners()[begins])
    edge = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edge, begins[twice], 1)
    np.add.at(edge, begins[twice] + 5, -1)
    repeated = np.cumsum(edge[:-1]) > 0

    line_from, line_to = spans(raw != 10, at)
    sums = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(inside, out=sums[1:])
    worded = sums[line_to] > sums[line_from]
    line_from, line_to = line_from[worded], line_to[worded]
    line_owner = np.searchsorted(at, line_from, side="right") - 1
    _, later = _again(span_hashes(raw, line_from, line_to), line_owner)

    n = len(texts)
    return [
        found.counts,
        _per_text(inside & starts_character, at),
        _per_text(_class(SYMBOLS)[raw], at),
        np.bincount(line_owner[later], minlength=n),
        np.bincount(found.owners()[repeated], minlength=n),
        np.bincount(line_owner, minlength=n),
        _per_text(_class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))[raw], at),
        _per_text(_class(bytes(range(65, 91)))[raw], at),
    ]


def _share(name: str) -> Column:
    part, whole = RATIOS[name]
    return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))


def group_limits(measured: DataFrame, groups: tuple[str, str]) -> DataFrame:
    """Each group's upper limit per ratio, from its quantile sketches.

    Columns: the two group columns, and ``limit_<ratio>``.  One row per distinct pair of groups.
    Word lengths differ too much between scripts to be bounded by the corpus where the language is known well.
    """
    outer, inner = groups
    sketches = measured.groupBy(outer, inner).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(_share(r)).alias(r) for r in RATIOS]
    )
    merged = [F.kll_merge_agg_double(r).alias(r) for r in RATIOS]
    by_outer = sketches.groupBy(outer).agg(F.sum("n").alias("n"), *merged)
    overall = sketches.agg(F.sum("n").alias("n"), *merged)

    def limits(frame: DataFrame, label: str) -> DataFrame:
        def limit(ratio: str) -> Column:
            q1, q3 = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.25, 0.75))
            return (q3 + SPREADS * F.greatest(q3 - q1, F.lit(LEAST_SPREAD))).alias(ratio)

        def bound(ratio: str) -> Column:
            q1, q2 = (F.kll_sketch_get_quantile_double(ratio, F.lit(q)) for q in (0.25, 0.5))
            return (MARGIN * (q2 + SPREADS * F.greatest(2 * (q2 - q1), F.lit(LEAST_SPREAD)))).alias(f"most_{ratio}")

        return F.struct("n", *[limit(r) for r in RATIOS], *[bound(r) for r in RATIOS]).alias(label)

    own = sketches.select(outer, inner, limits(sketches, "own"))
    parent = by_outer.select(F.col(outer).alias("_outer"), limits(by_outer, "parent"))
    whole = overall.select(F.lit(1).alias("_one"), limits(overall, "whole"))
    joined = (
        own.join(parent, F.col(outer).eqNullSafe(F.col("_outer")))
        .withColumn("_one", F.lit(1))
        .join(whole, "_one")
    )
    chosen = F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(
        F.col("parent.n") >= MIN_GROUP, F.col("parent")
    ).otherwise(F.col("whole"))

    def bounded(ratio: str) -> Column:
        by_corpus = F.col(f"whole.most_{ratio}")
        by_language = F.when(F.col("parent.n") >= MIN_GROUP, F.col(f"parent.most_{ratio}"))
        most = F.coalesce(by_language, by_corpus) if ratio == "word_length" else F.least(by_language, by_corpus)
        return F.least(F.col(f"_l.{ratio}"), most).alias(f"limit_{ratio}")

    return joined.withColumn("_l", chosen).select(outer, inner, *[bounded(r) for r in RATIOS])


def judge_quality(
    documents: DataFrame,
    text: str = "text",
    groups: tuple[str, str] = ("lang", "source"),
    carry: list[str] | None = None,
) -> DataFrame:
    """Every document with its counts, ``base_failed``, the ratios that exceed their limits and ``kept``.

    ``base_failed`` marks texts of under ten words, and texts where over a fifth of the words lie in
    five-word runs that occur twice or more.  Null and empty texts have no words, so they fail.  A
    null language or source is a group like any other.  Repeated rows are judged alike, one by one.
    ``carry`` names the columns to keep (all by default); a column named like a new one gives way.
    An empty table gives an empty result.
    """
    outer, inner = "_group_outer", "_group_inner"
    kept = documents.columns if carry is None else carry
    named = documents.withColumns({outer: F.col(groups[0]), inner: F.col(groups[1])})
    limits = group_limits(with_columns(named, text, COUNTS, text_counts, [outer, inner]), (outer, inner))
    limits = limits.withColumnsRenamed({outer: "_limit_outer", inner: "_limit_inner"})
    measured = with_columns(named, text, COUNTS, text_counts, [*kept, outer, inner])
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    beyond = F.array_compact(
        F.array(*[
            F.when(F.col(part) > F.col(f"limit_{ratio}") * F.col(whole) + EVENTS, F.lit(ratio))
            for ratio, (part, whole) in RATIOS.items()
        ])
    )
    new = {"base_failed", "beyond_limits", "kept"}
    return (
        measured.join(
            limits,
            F.col(outer).eqNullSafe(F.col("_limit_outer")) & F.col(inner).eqNullSafe(F.col("_limit_inner")),
            "left",
        )
        .select(
            *[F.col(f"`{c}`") for c in kept if c.lower() not in new | {x.lower() for x in _COUNTS}],
            *_COUNTS,
            base.alias("base_failed"),
            beyond.alias("beyond_limits"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("beyond_limits") == 0))
    )
