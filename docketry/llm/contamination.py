"""Find passages of benchmark items in documents.

Every run of thirteen consecutive words of an item is a pattern; an item of fewer words is one
pattern.  All patterns form one Aho-Corasick automaton over word numbers, so a document is scanned
once, whatever the number of items.  Words are runs of ASCII letters, digits and characters beyond
ASCII, with A-Z folded to a-z; the words' places in the original text are kept for the found spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import data, with_columns
from docketry.llm.storage import stored
from docketry.llm.words import ALPHANUMERIC_FOLDED, Words, words

WINDOW = 13
#: Words of benchmark text in one automaton, which takes about 1 KB for each.  More items than fit are
#: looked for in further scans, each with its own automaton.
BLOCK_WORDS = 200_000
#: A document is contaminated when at least one word in this many lies in a found passage.
LEAST_SHARE = 20

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("word", "to_word", "start", "end")])),
        ),
    ]
)


class Passages:
    """The automaton of some items' windows."""

    def __init__(self, items: list[tuple[int, str]]):
        found = words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_FOLDED)
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        owners: dict[tuple[int, ...], set[int]] = {}
        for (item, _), at, to in zip(items, found.first[:-1], found.first[1:], strict=True):
            own = (numbers[at:to] + 1).tolist()
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                owners.setdefault(tuple(own[i : i + WINDOW]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, holders in owners.items():
            self.automaton.add_word(window, (len(window), holders))
        if owners:
            self.automaton.make_automaton()
        self.shortest = min(map(len, owners), default=0)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word among the items' words, 0 for words that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def mark(self, found: Words, owner: np.ndarray, edges: np.ndarray, items: list[set[int]]) -> None:
        """Add 1 to ``edges`` where a passage starts and -1 behind its end, and its ids to ``items``."""
        if not self.shortest or not len(found.hashes):
            return
        known = self.numbers(found.hashes)
        # A pattern lies within a run of known words of one text, so each such run is scanned by itself.
        parted = np.concatenate([[True], owner[1:] != owner[:-1]])
        opens = (known > 0) & (parted | np.concatenate([[True], known[:-1] == 0]))
        closes = (known > 0) & np.concatenate([parted[1:] | (known[1:] == 0), [True]])
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        enough = ends - starts >= self.shortest
        for at, to in zip(starts[enough].tolist(), ends[enough].tolist(), strict=True):
            for last, (size, holders) in self.automaton.iter(tuple(known[at:to].tolist())):
                edges[at + last + 1 - size] += 1
                edges[at + last + 1] -= 1
                items[owner[at]] |= holders


def blocks(items: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """The items in turn, in lists of about ``BLOCK_WORDS`` words."""
    block, room = [], BLOCK_WORDS
    for item, text in items:
        block.append((item, text))
        room -= text.count(" ") + 1
        if room <= 0:
            yield block
            block, room = [], BLOCK_WORDS
    if block:
        yield block


class Scanner:
    """Scans texts for the passages of one block of items; each task builds the automaton once."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.passages: Passages | None = None

    def __call__(self, texts: pa.Array) -> list:
        if self.passages is None:
            self.passages = Passages(self.items)
        found = words(texts, ALPHANUMERIC_FOLDED)
        owner = found.owners()
        edges = np.zeros(len(owner) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(len(texts))]
        self.passages.mark(found, owner, edges, items)
        hit = np.cumsum(edges[:-1]) > 0
        n_hit = np.bincount(owner[hit], minlength=len(texts))
        spans = [character_spans(found, hit, texts, i) if n_hit[i] else [] for i in range(len(texts))]
        return [found.counts, n_hit, [sorted(x) for x in items], spans]


def character_spans(found: Words, hit: np.ndarray, texts: pa.Array, i: int) -> list[dict[str, int]]:
    """The runs of hit words of text ``i``: in words, and in characters of the original text."""
    raw, at = data(texts)
    characters = np.cumsum((raw[at[i] : at[i + 1]] & 0xC0) != 0x80)
    own = slice(found.first[i], found.first[i + 1])
    inside = np.concatenate([[False], hit[own], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    begins, stops = found.starts[own] - at[i], found.ends[own] - at[i]
    return [
        {
            "word": int(a),
            "to_word": int(b),
            "start": int(characters[begins[a]]) - 1,
            "end": int(characters[stops[b - 1] - 1]),
        }
        for a, b in zip(turns[::2], turns[1::2], strict=True)
    ]


def _merged(scans: DataFrame) -> DataFrame:
    """One row per text from the scans of several blocks: all items, and the spans joined where they meet."""
    span = scans.select("text_key", F.explode("spans").alias("span")).select("text_key", "span.*")
    in_order = Window.partitionBy("text_key").orderBy("word", "to_word")
    reached = F.max("to_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = span.withColumn("opens", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
    joined = opened.withColumn("run", F.sum("opens").over(in_order)).groupBy("text_key", "run").agg(
        *[F.min(c).alias(c) for c in ("word", "start")], *[F.max(c).alias(c) for c in ("to_word", "end")]
    )
    spans = joined.groupBy("text_key").agg(
        F.sum(F.col("to_word") - F.col("word")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("word", "to_word", "start", "end"))).alias("spans"),
    )
    items = scans.select("text_key", F.explode("items").alias("item")).groupBy("text_key").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    )
    return spans.join(items, "text_key")


def _scanned_in_blocks(documents: DataFrame, text: str, parts: Iterable[list[tuple[int, str]]], carry: list[str] | None) -> DataFrame:
    """``documents`` scanned once for each block of items; only texts with a passage are stored and merged.

    Equal texts hold equal passages, so a text's digest stands for it, however many rows have it.
    """
    key = F.sha2(F.col(f"`{text}`").cast("binary"), 256)
    texts = documents.select(key.alias("text_key"), F.col(f"`{text}`").alias("text"))
    scans = [
        stored(with_columns(texts, "text", FOUND, Scanner(part), ["text_key"]).where("n_hit > 0").dropDuplicates(["text_key"]), "passages")
        for part in parts
    ]
    merged = stored(_merged(reduce(DataFrame.unionByName, scans)), "passages")
    new = [f.name for f in FOUND]
    kept = [c for c in (documents.columns if carry is None else carry) if c.lower() not in new]
    # The rows travel as one struct, so no column of theirs can clash with a name used here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), key.alias("text_key"), F.col(f"`{text}`").alias("text"))
    counted = with_columns(rows, "text", FOUND, Scanner([]), ["_row", "text_key"]).select("_row", "text_key", "n_words")
    none = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<bigint>"), "spans": F.array().cast(FOUND["spans"].dataType)}
    return counted.join(merged, "text_key", "left").select(
        *[F.col("_row")[c].alias(c) for c in kept], "n_words", *[F.coalesce(c, empty).alias(c) for c, empty in none.items()]
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Every document with the benchmark passages that it holds.

    New columns: ``n_words``, ``n_hit`` (words inside a found passage), ``items`` (ids of the found
    items, ascending), ``spans`` (the passages as character offsets ``start`` and ``end`` into the
    original text and as word numbers ``word`` and ``to_word``, ends exclusive, overlapping ones joined)
    and ``contaminated`` (at least a twentieth of the words are hit).  Null and empty texts have no words
    and are clean, items without words or without an id are never found, and an empty benchmark finds
    nothing.  An empty table gives an empty result.  A very long text is scanned whole, by itself.
    Repeated documents are each scanned; items with equal text are all reported.  The benchmark is read
    in blocks of ``BLOCK_WORDS`` words: neither the driver nor a task holds more than one, or two while
    the first is read, and the documents are scanned once for each.  ``carry`` names the columns to keep
    (all by default); a column named like a new one gives way to it.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).dropna()
    parts = blocks(tuple(row) for row in items.toLocalIterator())
    first, second = next(parts, []), next(parts, None)
    if second is None:
        found = with_columns(documents, text, FOUND, Scanner(first), carry)
    else:
        found = _scanned_in_blocks(documents, text, chain([first, second], parts), carry)
    return found.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))
    )
