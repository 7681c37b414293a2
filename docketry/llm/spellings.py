"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two disjoint bigrams of each word serve as its pivots.  One edit breaks one of them at most, so either
the head, up to the end of the first pivot, or the tail, from the start of the second, stands unbroken
in the other word, at the same distance from that end.  Pivots are therefore looked up among the other
words' heads and tails (pivotal prefix filter, Deng, Li and Feng 2014).  All words rank their heads and
tails by one estimate of rarity, made from bigram counts.  The pivots are the pair whose commoner one is
rarest, and only what is as rare as that has to be indexed: of two near words, the pivots of the one
with the lower limit lie within the limit of the other.

Heads and tails that very many words share would still pair all of these.  There, the words are matched
by what is left of them beside the head or tail without one letter, so that pairs grow with the words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.llm.storage import stored

#: Runs of Latin letters; as there are 90 of them in lower case, there are 8,100 bigrams at most.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A head or tail that more words than this have as pivot is split by what is left of the words.
CROWD = 100
_KEY = ["side", "anchor", "length", "left"]
INDEXED = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("anchor", T.StringType()),
        T.StructField("pivot", T.BooleanType()),
        T.StructField("word", T.StringType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("lim", T.LongType()),
    ]
)


def count_words(documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of at least that many letters and occurrences in all texts."""
    found = documents.select(F.explode_outer(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias("word"))
    long = found.where(F.length("word") >= min_length).select(F.translate("word", UPPER, LOWER).alias("word"))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def bigram_costs(words: DataFrame) -> dict[str, int]:
    """How common each bigram and letter is in ``words``: a scaled logarithm of its share."""
    at = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(at, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counts = Counter({r.gram: r["n"] for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()})
    for gram, n in list(counts.items()):
        counts[gram[0]] += n
    total = sum(n for gram, n in counts.items() if len(gram) == 2)
    return {gram: round(1000 * math.log(n / total)) for gram, n in counts.items()}


def choose_pivots(word: str, costs: dict[str, int]) -> tuple[int, int, list[int], list[int]]:
    """The limit of rarity, where the second pivot starts, and how common the head and tail at each bigram are."""
    last = len(word) - 1
    heads, tails = [costs[word[:2]]], [costs[word[-2:]]]
    for i in range(1, last):
        heads.append(heads[-1] + costs[word[i : i + 2]] - costs[word[i]])
    for i in range(last - 2, -1, -1):
        tails.append(tails[-1] + costs[word[i : i + 2]] - costs.get(word[i + 1], 0))
    tails.reverse()
    limit, second = min((max(heads[i - 2], tails[i]), i) for i in range(2, last))
    return limit, second, heads, tails


def index_words(words: DataFrame, costs: dict[str, int]) -> DataFrame:
    """Each word's heads and tails within its limit, with its pivots marked."""
    shared = words.sparkSession.sparkContext.broadcast(costs)
    names, arrow = INDEXED.names, to_arrow_schema(INDEXED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in names}
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                limit, second, heads, tails = choose_pivots(word, shared.value)
                parts = [("head", word[: i + 2], i + 2 == second) for i, cost in enumerate(heads) if cost <= limit]
                parts += [("tail", word[i:], i == second) for i, cost in enumerate(tails) if cost <= limit]
                for part in parts:
                    for column, value in zip(columns.values(), (*part, word, len(word), n, limit), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(columns, arrow)

    return words.select("word", "n").mapInArrow(run, INDEXED)


def _rest() -> Column:
    """What is left of a word beside its head or tail."""
    size = F.length("anchor")
    return F.when(F.col("side") == "head", F.expr("substring(word, length(anchor) + 1)")).otherwise(
        F.substring("word", F.lit(1), F.length("word") - size)
    )


def _without_one_letter() -> Column:
    at = F.sequence(F.lit(1), F.length("rest"))
    cut = F.transform(at, lambda i: F.concat(F.substring("rest", F.lit(1), i - 1), F.substring("rest", i + 1, F.length("rest"))))
    return F.when(F.length("rest") > 0, cut).otherwise(F.array().cast("array<string>"))


def _numbered(cuts: str) -> Column:
    return F.transform(cuts, lambda cut, i: F.concat(i.cast("string"), F.lit(":"), cut))


def _tagged(tag: str, values: Column) -> Column:
    return F.transform(values, lambda x: F.concat(F.lit(tag), x))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words(word, n)`` one edit apart, once: ``a``, ``n_a``, ``b`` and ``n_b``.

    Words are distinct and have at least four letters each, all of them Latin and in lower case.
    """
    index = stored(index_words(words, bigram_costs(words)), "spelling-index")
    shifts = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("shift")
    pivots = index.where("pivot").select("*", shifts).withColumn("length", F.col("length") + F.col("shift"))
    key = _KEY[:3]
    crowded = pivots.groupBy(*key).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > CROWD)
    crowded = stored(crowded.select(*key, F.lit(True).alias("crowded")), "spelling-crowds")

    def divided(rows: DataFrame, ways: Column) -> DataFrame:
        rows = rows.join(crowded, key, "left").withColumn("rest", _rest())
        rows = rows.withColumn("cuts", F.when(F.col("crowded"), _without_one_letter()))
        whole = F.array(F.lit(""))
        return rows.withColumn("left", F.explode_outer(F.when(F.col("crowded"), ways).otherwise(whole))).drop("cuts", "rest")

    rest = F.array("rest")
    asked = divided(
        pivots,
        F.when(F.col("shift") == 0, _numbered("cuts"))
        .when(F.col("shift") < 0, _tagged("<", F.array_distinct("cuts")))
        .otherwise(_tagged(">", rest)),
    ).select(*_KEY, F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("lim").alias("lim_a"))
    held = divided(
        index, F.concat(_numbered("cuts"), _tagged("<", rest), _tagged(">", F.array_distinct("cuts")))
    ).select(*_KEY, F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("lim").alias("lim_b"))
    # A pair that shares both head and tail is left to its head.
    before = F.length("a") - F.length("anchor")
    anew = (F.col("side") == "head") | (F.substring("a", F.lit(1), before) != F.substring("b", F.lit(1), before))
    ordered = (F.col("lim_a") < F.col("lim_b")) | ((F.col("lim_a") == F.col("lim_b")) & (F.col("a") < F.col("b")))
    near = F.levenshtein("a", "b", 1) == 1
    return asked.join(held, _KEY).where(ordered & anew & near).select("a", "n_a", "b", "n_b")


def follow_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its forms end.  ``links(word, form)`` has no cycles."""
    chains = links.select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(
            chains.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if chains.where("moved").isEmpty():
            return chains.drop("moved")


def group_spellings(
    documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """The words of all texts with the commoner spelling that each is a variant of.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``min_length`` letters (four or
    more) and ``min_count`` occurrences ``n``.  ``n_near`` counts the words one edit away.  ``form`` is
    the commonest of these (the first by code point among equals) if it is ``ratio`` (two or more)
    times as common as the word, else null; ``form_n`` is its count.  ``root`` follows the forms to the
    last, and is the word itself without one.  Null and empty texts hold no words; without any words
    the result is empty.  Other columns of ``documents`` are not read.
    """
    if min_length < 4 or ratio < 2:
        raise ValueError("words need at least four letters for two pivots, and forms must be twice as common")
    words = stored(count_words(documents, text, min_length, min_count), "spelling-words")
    pairs = stored(near_words(words), "spelling-pairs")
    both = pairs.select(F.col("a").alias("word"), F.struct(-F.col("n_b"), "b").alias("other")).union(
        pairs.select("b", F.struct(-F.col("n_a"), "a"))
    )
    nearest = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    nearest = nearest.select("word", "n_near", F.col("best.b").alias("best"), (-F.col("best.col1")).alias("best_n"))
    clear = F.col("best_n") >= ratio * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word",
        F.when(clear, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best_n")).alias("form_n"),
    )
    formed = stored(formed, "spelling-forms")
    roots = follow_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
