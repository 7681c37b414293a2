"""Group documents whose sets of word shingles overlap by a given share.

1. *Sketch.*  One-permutation hashing: one hash per shingle deals it to a bin, each bin keeps its
   minimum, and empty bins borrow from a bin found by hashing (optimal densification, Shrivastava
   2017).  Documents with equal sets share one node from here on, however many copies there are.
2. *Candidates.*  Bins are joined in bands.  Documents that agree on a band share a bucket, and a
   bucket gives a star: each member is paired with one hub, never with all others.  The hub is the
   member that shares the most buckets with others: for a family of edited copies, its original.
3. *Links.*  Each candidate pair is confirmed on the full shingle sets.
4. *Groups.*  Links are contracted to components.  Buckets whose members are still in different
   components get a further star around the best-connected member outside the first hub's
   component, until a round finds no new link.
5. *The rest.*  What is still apart in a bucket then meets pair by pair.  Large buckets are parted
   first: linked sets share one of their rarest shingles, so only sets that do so meet.  A bitmap of each
   set tells without error which pairs differ too much, so few full sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import with_columns
from docketry.llm.components import connected_components
from docketry.llm.storage import stored
from docketry.llm.words import BLANKS_FOLDED, mix, runs, words

#: Thirty bands of five bins miss a pair of similarity 0.8 once in 100,000 times.
BANDS, ROWS = 30, 5
SIMILAR_PERCENT = 80
_EMPTY = np.uint64(2**64 - 1)
#: 64-bit parts of the bitmap of a set.
BITMAP = 16
#: Members of a bucket that one task pairs with as many others.
BLOCK = 256
#: Shingles are ranked by how often their cell, one of this many, occurs.  Any ranking finds all pairs.
CELLS = 1 << 18

SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)
SHINGLES = T.StructType(
    [
        T.StructField("set_id", T.LongType()),
        T.StructField("shingles", T.ArrayType(T.LongType())),
        T.StructField("bitmap", T.ArrayType(T.LongType())),
    ]
)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, ascending within each text, and each text's first.

    A text of fewer than ``size`` words has one shingle, its whole sequence; one without words none.
    """
    found = words(texts, BLANKS_FOLDED)
    owner = found.owners()
    hashes, begins = runs(found, size)
    keys, of = [hashes], [owner[begins]]
    for fewer in range(1, size):
        only = np.flatnonzero(found.counts == fewer)
        joined = np.full(len(only), fewer, np.uint64)
        for i in range(fewer):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + found.hashes[found.first[only] + i])
        keys.append(joined)
        of.append(only)
    shingles, holder = np.concatenate(keys), np.concatenate(of)
    order = np.lexsort((shingles, holder))
    shingles, holder = shingles[order], holder[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (holder[1:] != holder[:-1])
    shingles, holder = shingles[new], holder[new]
    return shingles, np.searchsorted(holder, np.arange(len(texts) + 1))


def densified(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin from a bin that hashing picks; the picks are the same for every document."""
    n, attempt = bins.shape[1], 1
    filled, source = bins.copy(), bins != _EMPTY
    rows, columns = np.nonzero(~source)
    while len(rows):
        picked = (mix(columns.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(n)).astype(int)
        hit = source[rows, picked]
        filled[rows[hit], columns[hit]] = bins[rows[hit], picked[hit]]
        rows, columns = rows[~hit], columns[~hit]
        attempt += 1
    return filled


def _ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(77)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _optional(values: np.ndarray, present: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64(), mask=~present)


def sketches(size: int):
    def compute(texts: pa.Array) -> list:
        shingles, first = shingle_sets(texts, size)
        count = np.diff(first)
        some = count > 0
        n = BANDS * ROWS
        cell = np.repeat(np.arange(len(texts)), count) * n + (mix(shingles) % np.uint64(n)).astype(np.int64)
        bins = np.full(len(texts) * n, _EMPTY, np.uint64)
        np.minimum.at(bins, cell, mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
        full = densified(bins.reshape(-1, n)[some]).reshape(-1, BANDS, ROWS)
        joined = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), full.shape[:2]).copy()
        for i in range(ROWS):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + full[:, :, i])
        at = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
        buckets = pa.ListArray.from_arrays(pa.array(at), pa.array(joined.reshape(-1).view(np.int64)))
        return [count, _optional(_ids(shingles, first), some), buckets]

    return compute


def full_sets(size: int):
    def compute(texts: pa.Array) -> list:
        shingles, first = shingle_sets(texts, size)
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
        bits = np.zeros((len(texts), 64 * BITMAP), bool)
        bits[np.repeat(np.arange(len(texts)), np.diff(first)), (mix(shingles) % np.uint64(64 * BITMAP)).astype(int)] = True
        parts = pa.array(np.packbits(bits, axis=1).reshape(-1).view(np.int64))
        bitmaps = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BITMAP), parts)
        return [_optional(_ids(shingles, first), np.diff(first) > 0), lists, bitmaps]

    return compute


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets overlap enough."""
    first, second = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"in_{c}")) for c in "ab")
    common = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - common
    return pairs.join(first, "a").join(second, "b").where(100 * common >= SIMILAR_PERCENT * union).select("a", "b")


def _stars(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's hub, once, if their sizes allow a link."""
    smaller, larger = F.least("n_shingles", "hub.n"), F.greatest("n_shingles", "hub.n")
    return (
        members.join(hubs, "bucket")
        .where((F.col("set_id") != F.col("hub.id")) & (100 * smaller >= SIMILAR_PERCENT * larger))
        .select(F.col("hub.id").alias("a"), F.col("set_id").alias("b"))
        .distinct()
    )


def rarest_shingles(counts: np.ndarray):
    """The rarest shingles of each set, so many that two linked sets share one of them (prefix filtering)."""

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((flat, counts[flat & (CELLS - 1)], owner))
            first = np.concatenate([[0], np.cumsum(size)])
            needed = size + 1 + (-SIMILAR_PERCENT * size) // 100
            chosen = order[np.arange(len(order)) - first[owner] < needed[owner]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[chosen])), pa.array(flat[chosen])], ["set_id", "shingle"]
            )

    return run


def _parted(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` with each large bucket parted into buckets of sets that share a rare shingle.

    Pairing copies a row once for each block of its bucket, parting once for each of its rare shingles;
    a bucket is large where parting makes fewer copies.
    """
    copies = 1 + F.avg("n_shingles") * (100 - SIMILAR_PERCENT) / 100
    held = members.groupBy("bucket").agg((F.count(F.lit(1)) > BLOCK * copies).alias("large"))
    small = members.join(held.where(~F.col("large")).select("bucket"), "bucket")
    large = stored(members.join(held.where("large").select("bucket"), "bucket"), "large-buckets")
    if large.isEmpty():
        return members
    own = stored(sets.select("set_id", "shingles").join(large.select("set_id").distinct(), "set_id"), "large-sets")
    cell = F.col("shingle").bitwiseAND(F.lit(CELLS - 1).cast("long"))
    found = own.select(F.explode("shingles").alias("shingle")).groupBy(cell.alias("cell")).count().toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["count"].to_numpy()
    rare = own.mapInArrow(rarest_shingles(counts), "set_id long, shingle long")
    apart = large.join(rare, "set_id").withColumn("bucket", F.xxhash64("bucket", "shingle"))
    return small.unionByName(apart.select(*members.columns))


def _pairs_apart(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of a bucket's members in different components, but for those that can't be linked.

    Each bit that only one of two bitmaps has stands for a shingle that only one of the sets has, and
    linked sets have few of these.  Large buckets are dealt to tasks in blocks of pairs.
    """
    blocks = F.ceil(F.col("held") / BLOCK)
    dealt = (
        members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "bucket")
        .join(sets.select("set_id", "bitmap"), "set_id")
        .select(
            "bucket",
            F.struct("set_id", "n_shingles", "component", "bitmap").alias("set"),
            F.pmod(F.xxhash64("set_id"), blocks).alias("own"),
            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
        )
    )
    one = dealt.select("bucket", F.col("own").alias("row"), F.col("other").alias("column"), F.col("set").alias("a"))
    two = dealt.select("bucket", F.col("other").alias("row"), F.col("own").alias("column"), F.col("set").alias("b"))
    smaller, larger = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    differing = sum(F.bit_count(F.col("a.bitmap")[i].bitwiseXOR(F.col("b.bitmap")[i])) for i in range(BITMAP))
    return (
        one.join(two, ["bucket", "row", "column"])
        .where(
            (F.col("a.set_id") < F.col("b.set_id"))
            & (F.col("a.component") != F.col("b.component"))
            & (100 * smaller >= SIMILAR_PERCENT * larger)
            & ((100 + SIMILAR_PERCENT) * differing <= (100 - SIMILAR_PERCENT) * (smaller + larger))
        )
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .distinct()
    )


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, members["set_id"] == components["node"], "left").select(
        *[members[c] for c in members.columns], F.coalesce("component", "set_id").alias("component")
    )


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(links))


def group_near_duplicates(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 5,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Documents are linked when their sets of ``shingle_words``-word shingles (blank-separated words,
    A-Z folded) share at least 80 % of their union.  ``component_id`` is the smallest id that links
    lead to, and ``kept`` is true for the document of that id.  Texts without words (null, empty,
    blank) have no set, link to nothing and are kept.  Repeated rows are copies of each other and
    get equal results.  A document without an id joins its group but never names it; it is kept
    only in a group without any id.  An empty table gives an empty result.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = stored(with_columns(named, "text", SKETCH, sketches(shingle_words), ["doc_id"]), "sketches")
    nodes = sketched.where("set_id is not null").dropDuplicates(["set_id"])
    dealt = nodes.select("set_id", "n_shingles", F.explode("buckets").alias("bucket"))
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = stored(dealt.join(sizes, "bucket"), "buckets")
    # A set's standing: with how many others it shares buckets.
    standing = shared.groupBy("set_id").agg(F.sum("held").alias("standing"))
    members = stored(shared.drop("held").join(standing, "set_id"), "members")

    # The full sets of the candidates: found by one document of each, so texts without any are not read again.
    holders = sketched.join(standing.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    needed = named.join(holders.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(with_columns(needed, "text", SHINGLES, full_sets(shingle_words), []).dropDuplicates(["set_id"]), "sets")

    rank = F.struct("standing", "set_id")
    hub = F.struct(F.col("set_id").alias("id"), F.col("n_shingles").alias("n"))
    hubs = members.groupBy("bucket").agg(F.max_by(hub, rank).alias("hub"))
    found = stored(_confirmed(_stars(members, hubs), sets), "links")
    components = connected_components(found)
    while True:
        placed = _labelled(members, components)
        parted = placed.groupBy("bucket").agg(
            F.max_by("component", rank).alias("first"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        open_buckets = stored(placed.join(parted.where("low != high").select("bucket", "first"), "bucket"), "open")
        if found.isEmpty():
            break
        outside = open_buckets.where("component != first").groupBy("bucket").agg(
            F.max_by(hub, rank).alias("hub"), F.max_by("component", rank).alias("own")
        )
        others = open_buckets.join(outside.select("bucket", "own"), "bucket").where("component != own")
        found = stored(_confirmed(_stars(others, outside.drop("own")), sets), "links")
        components = _joined(components, found)
    parted_buckets = _parted(open_buckets.select("bucket", "set_id", "n_shingles", "component"), sets)
    rest = stored(_confirmed(_pairs_apart(parted_buckets, sets), sets), "links")
    if not rest.isEmpty():
        components = _joined(components, rest)

    group = F.coalesce("component", "set_id")
    labelled = sketched.drop("buckets").join(components, F.col("set_id") == F.col("node"), "left").withColumn("_group", group)
    smallest = labelled.where("_group is not null").groupBy(F.col("_group").alias("_of")).agg(F.min("doc_id").alias("_least"))
    named_groups = labelled.join(smallest, F.col("_group") == F.col("_of"), "left")
    component = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_least"))
    return named_groups.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 5
) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that of the smallest id.

    Repeated rows, and rows that share an id but not a text, are told apart by their text.  Texts
    without words stay, but a repeated row of the same id and text stays once.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    keyed = documents.withColumn("_key", key)
    groups = stored(group_near_duplicates(keyed, text, "_key", shingle_words).select("doc_id", "kept"), "groups")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_key")).distinct()
    repeated = groups.where("kept").groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key")
    left = keyed.join(dropped, "_key", "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        left = left.join(repeated, "_key", "left_anti").unionByName(once)
    return left.select(*[F.col(f"`{c}`") for c in documents.columns])
