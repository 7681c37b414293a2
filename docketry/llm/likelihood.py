"""Score texts by their probability under a language model of the corpus.

All words of the training texts are counted by Spark, and the counts never pass through one place as a
whole.  The most frequent words are the tokens of a gated recurrent network; any other word is one token
there, and its own share among the rest comes from its count.  The network starts from the counts of the
whole corpus and a first look at some of its rows.  From there each task goes on with all texts of its
part of the corpus, and the mean of what the tasks learned is the model.  A small part of each
probability comes from the counts alone, so no text is impossible.

A text's tokens are its words between blanks, A-Z lower-cased, and one end.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.llm.batches import slices
from docketry.llm.gru import END, RecurrentModel
from docketry.llm.storage import stored
from docketry.llm.words import BLANKS_FOLDED, words

#: Words that are tokens of the network, and their classes.
TOKENS, CLASSES = 4_096, 48
#: Words whose counts every task holds (16 bytes each); the others' counts are joined.
COMMON = 1 << 20
#: Rows of consecutive tokens that the network learns from at once, before and while the tasks go on with all texts.
ROWS, ROW_TOKENS = 2_048, 256
#: Rows that a task trains side by side, and weights that are averaged together.
LANES, PIECE = 256, 4_096
#: The part of each probability that comes from the counts alone.
FLOOR = 0.05
#: Distinct words that a task holds before it passes their counts on, and bytes of text read at once.
HELD, SLICE = 4_000_000, 2 << 20
#: Stands for the end of a text among the hashed words.
END_WORD = np.uint64(0)

_ADDED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)
_OPEN = [
    T.StructField("_row", T.LongType()),
    T.StructField("_rare", T.ArrayType(T.LongType())),
    T.StructField("_times", T.ArrayType(T.LongType())),
]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, and where each text starts."""
    found = words(texts, BLANKS_FOLDED)
    first = found.first + np.arange(len(found.first))
    hashes = np.full(first[-1], END_WORD, np.uint64)
    hashes[np.arange(len(found.hashes)) + found.owners()] = found.hashes
    return hashes, first


def _tallied(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``n`` for all tokens of all texts, tallied in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _tallied(*map(np.concatenate, zip(*held, strict=True)))

        def emitted() -> pa.RecordBatch:
            keys, counts = merged()
            return pa.RecordBatch.from_pydict({"word": keys.view(np.int64), "n": counts})

        for batch in batches:
            read = batch.column(0).fill_null("")
            for at, to in slices(read, SLICE):
                held.append(np.unique(tokens_of(read.slice(at, to - at))[0], return_counts=True))
                if len(held) > 8:
                    held = [merged()]
                if sum(len(keys) for keys, _ in held) > HELD:
                    yield emitted()
                    held = []
        if held:
            yield emitted()

    return texts.select(F.col(f"`{text}`")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words in order of their hashes, with their counts and tokens.

    Token ``other``, the last, stands for all other words; ``total`` and ``distinct`` count all words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    other: int
    total: int
    distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token of each word, and its count: 0 if it isn't among the most frequent."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.tokens[at], self.other), np.where(known, self.counts[at], 0)

    def token_counts(self) -> np.ndarray:
        """The count of each token in the whole corpus."""
        counts = np.bincount(self.tokens, self.counts, self.other + 1)
        counts[-1] = self.total - counts[:-1].sum()
        return counts


def _vocabulary(counts: DataFrame) -> Vocabulary:
    # Words of similar counts go together, so that the most frequent are found without sorting them all.
    level = F.floor(16 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(r["n"] for r in levels), sum(r["words"] for r in levels)
    lowest, held = None, 0
    for r in sorted(levels, reverse=True):
        held += r["words"]
        if held > COMMON:
            break
        lowest = r["level"]
    table = counts.where(level >= F.lit(lowest)).toArrow()
    hashes, n = table.column("word").to_numpy().astype(np.int64).view(np.uint64), table.column("n").to_numpy().astype(np.int64)
    order = np.lexsort((hashes, -n))
    hashes, n = hashes[order], n[order]
    ends = hashes == END_WORD
    # The end is token 0, whatever its count; the other words follow by frequency.
    hashes, n = np.concatenate([[END_WORD], hashes[~ends]]), np.concatenate([[n[ends].sum()], n[~ends]])
    order, other = np.argsort(hashes), min(len(n), TOKENS)
    return Vocabulary(hashes[order], n[order], np.minimum(order, other), other, int(total), int(distinct))


def _first_rows(texts: DataFrame, text: str, vocabulary: Vocabulary) -> np.ndarray:
    """At most ``ROWS`` rows of consecutive tokens, drawn from all texts; each starts with the token before it.

    They give all tasks the same start, without which the mean of their networks would mean little.
    """
    share = min(1.0, 4 * ROWS * ROW_TOKENS / max(1, vocabulary.total))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw, rest = np.random.default_rng(TaskContext.get().partitionId()), np.array([END])
        for batch in batches:
            read = batch.column(0).fill_null("")
            for at, to in slices(read, SLICE):
                tokens, _ = shared.value.look_up(tokens_of(read.slice(at, to - at))[0])
                tokens = np.concatenate([rest, tokens])
                n = (len(tokens) - 1) // ROW_TOKENS
                rest = tokens[n * ROW_TOKENS :]
                for i in range(0, n, ROWS):
                    starts = np.arange(i, min(n, i + ROWS)) * ROW_TOKENS
                    rows = tokens[starts[:, None] + np.arange(ROW_TOKENS + 1)]
                    yield pa.RecordBatch.from_pydict({"draw": draw.random(len(rows)), "tokens": rows.tolist()})

    sample = texts.select(F.col(f"`{text}`")).where(F.rand(7) < share).mapInArrow(run, "draw double, tokens array<long>")
    rows = sample.orderBy("draw").limit(ROWS).toArrow().column("tokens").combine_chunks()
    return rows.flatten().to_numpy().astype(np.int64).reshape(-1, ROW_TOKENS + 1)


def _learn_all(texts: DataFrame, text: str, vocabulary: Vocabulary, network: RecurrentModel) -> None:
    """Go on training ``network`` with every token of every text: the weighted mean of what each task learned."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, network))
    names = sorted(network.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value[0], deepcopy(shared.value[1])
        rest, seen = np.array([END]), 0
        for batch in batches:
            read = batch.column(0).fill_null("")
            for at, to in slices(read, SLICE):
                tokens, _ = known.look_up(tokens_of(read.slice(at, to - at))[0])
                seen, rest = seen + len(tokens), np.concatenate([rest, tokens])
                n = (len(rest) - 1) // ROW_TOKENS
                if n >= LANES:
                    own.train(rest[np.arange(n)[:, None] * ROW_TOKENS + np.arange(ROW_TOKENS + 1)], passes=1, lanes_at_once=LANES)
                    rest = rest[n * ROW_TOKENS :]
        n = (len(rest) - 1) // ROW_TOKENS
        if n:
            own.train(rest[np.arange(n)[:, None] * ROW_TOKENS + np.arange(ROW_TOKENS + 1)], passes=1)
        if len(rest) - 1 > n * ROW_TOKENS:
            own.train(rest[None, n * ROW_TOKENS :], passes=1)
        if seen:
            weights = np.concatenate([own.weights[name].ravel() for name in names]).astype(np.float64) * seen
            pieces = [weights[i : i + PIECE] for i in range(0, len(weights), PIECE)]
            yield pa.RecordBatch.from_pydict({"piece": range(len(pieces)), "seen": [seen] * len(pieces), "weights": pieces})

    def mean(pieces: pa.Table) -> pa.Table:
        sums = sum(w.values.to_numpy() for w in pieces.column("weights")) / sum(pieces.column("seen").to_pylist())
        return pa.table({"piece": pieces.column("piece")[:1], "weights": [sums]})

    # A task that saw few texts would learn them by heart, so small corpora are read by fewer tasks.
    tasks = max(1, vocabulary.total // (ROWS * ROW_TOKENS))
    learned = texts.select(F.col(f"`{text}`")).coalesce(tasks).mapInArrow(run, "piece long, seen long, weights array<double>")
    means = learned.groupBy("piece").applyInArrow(mean, "piece long, weights array<double>").toArrow().sort_by("piece")
    if len(means):
        weights, at = means.column("weights").combine_chunks().flatten().to_numpy().astype(np.float32), 0
        for name in names:
            shape = network.weights[name].shape
            size = int(np.prod(shape))
            network.weights[name], at = weights[at : at + size].reshape(shape), at + size


@dataclass
class LanguageModel:
    """What scoring needs: all counts as a stored table, and what every task holds of them with the network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: RecurrentModel


def fit_language_model(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the tokens of all texts, and train the network on them.

    Null texts count as empty: they add an end.  Without any text, every word is equally unknown.
    """
    counts = stored(count_tokens(texts, text), "token-counts")
    vocabulary = _vocabulary(counts)
    network = RecurrentModel.untrained(vocabulary.token_counts(), CLASSES)
    network.train(_first_rows(texts, text, vocabulary))
    _learn_all(texts, text, vocabulary, network)
    return LanguageModel(counts, vocabulary, network)


def _scorer(vocabulary: Vocabulary, network: RecurrentModel):
    """Per text: tokens, known ones, both scores without the counts of rare words, and these words."""
    whole = vocabulary.total + 0.5 * (vocabulary.distinct + 1)
    tokens_known = int((vocabulary.tokens < vocabulary.other).sum())
    others = vocabulary.token_counts()[-1] + 0.5 * (vocabulary.distinct - tokens_known + 1)

    def score(texts: pa.Array) -> tuple[np.ndarray, ...]:
        hashes, first = tokens_of(texts)
        tokens, counts = vocabulary.look_up(hashes)
        is_other = tokens == vocabulary.other
        chance = np.exp(network.text_chances(tokens, first).astype(np.float64))
        # Both parts hold the factor count + 0.5, taken out here, and added for rare words when it is known.
        own = np.where(is_other, chance / others, chance / (counts + 0.5))
        rare = counts == 0
        weight = np.where(rare, 0.0, np.log10(counts + 0.5))
        mixed = np.log10((1 - FLOOR) * own + FLOOR / whole) + weight
        sums = [np.add.reduceat(x, first[:-1]) for x in (~rare, weight - np.log10(whole), mixed)]
        owner = np.repeat(np.arange(len(texts)), np.diff(first))[rare]
        order = np.lexsort((hashes[rare], owner))
        words, owner = hashes[rare][order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])[: len(words)])
        at = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (words[new].view(np.int64), np.diff(np.append(new, len(words))))]
        return np.diff(first), *sums, *lists

    return score


def score_texts(texts: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every text with its log10 probability under the model (``score``) and by word counts alone (``base_score``).

    ``n_tokens`` counts the words and the end, ``n_known`` those that the training texts hold.  The
    network reads each text from start to end, however long.  Null texts count as empty, and an empty
    text is just an end.  Equal texts have equal scores but for rounding.  ``carry`` names the columns to
    keep (all by default); a column named like a new one gives way.  An empty table gives none.
    """
    taken = {f.name for f in [*_ADDED, *_OPEN]}
    kept = [c for c in (texts.columns if carry is None else carry) if c.lower() not in taken]
    schema = T.StructType([texts.schema[c] for c in kept] + list(_ADDED) + _OPEN)
    arrow = to_arrow_schema(schema)
    shared = texts.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, row = _scorer(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            read = batch.column(n).fill_null("")
            for at, to in slices(read, SLICE):
                *numbers, rare, times = score(read.slice(at, to - at))
                columns = [batch.column(i).slice(at, to - at) for i in range(n)]
                columns += [*map(pa.array, numbers), pa.array(np.arange(row, row + to - at)), rare, times]
                row += to - at
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    read = texts.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text_to_read"))
    # Stored, since the numbers of the rows have to stay the same for the join.
    scored = stored(read.mapInArrow(run, schema), "text-scores")
    rare = scored.select("_row", F.explode(F.arrays_zip("_rare", "_times")).alias("_w"))
    rare = rare.select("_row", F.col("_w._rare").alias("word"), F.col("_w._times").alias("_times"))
    found = rare.join(model.counts, "word", "left").groupBy("_row").agg(
        F.sum(F.col("_times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_weight"),
        F.sum(F.when(F.col("n") > 0, F.col("_times")).otherwise(0)).alias("_known"),
    )
    weight, known = F.coalesce("_weight", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.join(found, "_row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + weight).alias("base_score"),
        (F.col("score") + weight).alias("score"),
    )
