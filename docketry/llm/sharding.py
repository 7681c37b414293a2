"""Deal rows to shards on a consistent-hash ring whose shards have a bounded load.

Rows and virtual nodes (many per shard) lie on a ring.  A row belongs to the next virtual node
clockwise.  When that shard is full, the row continues clockwise to the first one with room
(Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).  So no shard
exceeds its capacity, and a changed number of shards moves few rows.

The ring is cut into a fixed number of bins.  Only the count of rows in each bin reaches the driver,
which works out what part of which bin goes where; rows are numbered within their bins by Spark.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bins of the ring, a bound for what the driver holds.
BINS = 1 << 14
VIRTUAL_NODES = 64


def capacities(rows: int, shards: int, slack: float) -> np.ndarray:
    """Rows that each shard takes at most: an even share, plus ``slack`` as a part of it."""
    even = np.full(shards, rows // shards) + (np.arange(shards) < rows % shards)
    return np.ceil(even * (1 + slack)).astype(np.int64)


def _nodes(shards: int) -> list[tuple[int, int]]:
    """Bin and shard of each virtual node, clockwise; a shard's nodes don't depend on the others."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big") % BINS
    return sorted((place(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def plan(counts: np.ndarray, shards: int, slack: float) -> pd.DataFrame:
    """Where each part of each bin goes: ``bin``, ``first`` and ``end`` row in it, ``shard``, ``slot`` of the first."""
    nodes, starts = _nodes(shards), np.concatenate([[0], np.cumsum(counts)])
    room = capacities(int(starts[-1]), shards, slack)
    used = np.zeros(shards, np.int64)
    parts: list[tuple[int, int, int, int]] = []

    def put(start: int, end: int, shard: int) -> int:
        """Place what fits, and return where the rest starts."""
        taken = min(end - start, int(room[shard] - used[shard]))
        if taken > 0:
            parts.append((start, start + taken, shard, int(used[shard])))
            used[shard] += taken
        return start + max(0, taken)

    edges = [-1, *(b for b, _ in nodes), BINS - 1]
    left = []
    for i, (before, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        own, start, end = i % len(nodes), int(starts[before + 1]), int(starts[last + 1])
        left.append((put(start, end, nodes[own][1]), end, own))
    for start, end, own in left:
        step = own
        while start < end:
            step = (step + 1) % len(nodes)
            start = put(start, end, nodes[step][1])

    parts.sort()
    begin, _, shard, slot = np.array(parts, np.int64).reshape(-1, 4).T
    cuts = np.unique(np.concatenate([begin, starts[:-1][counts > 0]]))
    held = np.searchsorted(starts, cuts, side="right") - 1
    of = np.searchsorted(begin, cuts, side="right") - 1
    ends = np.append(cuts[1:], starts[-1])[: len(cuts)]
    return pd.DataFrame(
        {"bin": held, "first": cuts - starts[held], "end": ends - starts[held], "shard": shard[of], "slot": slot[of] + cuts - begin[of]}
    )


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, without gaps from 0).

    With ``slack`` 0 the shards' row counts differ by one at most; more slack moves fewer rows when
    the number of shards changes.  Rows with equal or null keys lie at one point of the ring and may
    still be dealt to several shards.  Columns named ``shard`` or ``slot`` are replaced.  An empty
    table gives an empty result.
    """
    point = F.xxhash64(key)
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    binned = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        point.alias("_point"),
        F.pmod(F.shiftrightunsigned(point, 20), F.lit(BINS)).cast("int").alias("_bin"),
    )
    counts = np.zeros(BINS, np.int64)
    for at, n in binned.groupBy("_bin").agg(F.count(F.lit(1))).collect():
        counts[at] = n
    dealt = plan(counts, shards, slack)
    parts = rows.sparkSession.createDataFrame(dealt, "_bin int, _first long, _end long, shard int, _slot long")
    order = Window.partitionBy("_bin").orderBy("_point", F.xxhash64("_row"))
    place = F.col("_place")
    return (
        binned.withColumn("_place", F.row_number().over(order).cast("long") - 1)
        .join(parts, "_bin")
        .where((place >= F.col("_first")) & (place < F.col("_end")))
        .select("_row.*", "shard", (F.col("_slot") + place - F.col("_first")).alias("slot"))
    )
