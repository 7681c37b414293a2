"""Compress vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found by slicing and intersecting bitmasks.  For each coordinate, the entries are
sorted, and each place in that order carries a mask of the entries before it.  The distance to any one
entry gives a radius within which the nearest must lie, so two binary searches per coordinate and the
difference of two masks tell which entries are within reach there.  The masks of all coordinates, ANDed,
leave the candidates, of which none is missing; only these are measured.

Vectors are compared as integers, so results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.llm.storage import stored

SCALE = 4096
#: Scaled components beyond this count as this, so that no distance overflows 64 bits.
LARGEST = 1 << 26
WORD = 64


class Codebook:
    """The entries for one part of the vectors, indexed by coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        size, width = entries.shape
        words = -(-size // WORD)
        bits = np.zeros((size, words), np.uint64)
        bits[np.arange(size), np.arange(size) // WORD] = np.uint64(1) << (np.arange(size) % WORD).astype(np.uint64)
        self.before = np.zeros((width, size + 1, words), np.uint64)
        for i in range(width):
            np.bitwise_or.accumulate(bits[order[:, i]], axis=0, out=self.before[i, 1:])

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from each part by ``radius`` at most in every coordinate."""
        masks = None
        for i, column in enumerate(parts.T):
            from_ = np.searchsorted(self.sorted[:, i], column - radius, side="left")
            to = np.searchsorted(self.sorted[:, i], column + radius, side="right")
            within = self.before[i, from_] ^ self.before[i, to]
            masks = within if masks is None else masks & within
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part (the first of equals) and its squared distance."""
        widest = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        near = np.searchsorted(self.sorted[:, widest], parts[:, widest]).clip(0, len(self.entries) - 1)
        start = np.argsort(self.entries[:, widest], kind="stable")[near]
        reach = ((parts - self.entries[start]) ** 2).sum(axis=1)
        masks = self.candidates(parts, np.ceil(np.sqrt(reach.astype(np.float64))).astype(np.int64) + 1)
        best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks[:, entry // WORD] & (np.uint64(1) << np.uint64(entry % WORD)))
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            closer = distance < least[rows]
            best[rows[closer]], least[rows[closer]] = entry, distance[closer]
        return best, least


@dataclass
class Codebooks:
    """One codebook for each part: an array of part, entry and place within the part."""

    entries: np.ndarray
    dimensions: int

    def digest(self) -> str:
        """A checksum of all numbers in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def indexed(self) -> list[Codebook]:
        return [Codebook(part) for part in self.entries]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there, not empty, and made of finite numbers."""
    value = F.col(f"`{vector}`")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(value.isNotNull() & (F.size(value) > 0) & ~broken)


def whole_numbers(values: pa.Array, dimensions: int, parts: int) -> np.ndarray:
    """Scaled vectors as integers by row, part and place; a last part that is too short gets zeros."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    scaled = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = -(-dimensions // parts)
    return np.pad(scaled, ((0, 0), (0, parts * width - dimensions))).reshape(-1, parts, width)


def _summed(vectors: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """For each part, entry and place, how many parts are nearest to the entry and what they add up to."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        indexed, n_parts = books.indexed(), len(books.entries)
        sums = np.zeros(books.entries.shape, np.int64)
        counts = np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            numbers = whole_numbers(batch.column(0), books.dimensions, n_parts)
            for i, book in enumerate(indexed):
                own, _ = book.nearest(numbers[:, i])
                np.add.at(sums[i], own, numbers[:, i])
                counts[i] += np.bincount(own, minlength=counts.shape[1])
        used = np.repeat(counts.ravel(), sums.shape[2])
        cells = np.flatnonzero(used)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells], "n": used[cells]})

    partial = vectors.select(F.col(f"`{vector}`")).mapInArrow(run, "cell long, total long, n long")
    return partial.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def fit_codebooks(
    vectors: DataFrame, vector_id: str, vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks | None:
    """Codebooks by k-means over all vectors, from the parts of those with the smallest ids.

    Only sums of ``parts * entries`` groups come to the driver.  Each round reads ``vectors`` once.
    Without any usable vector there are no codebooks.
    """
    order = [F.col(f"`{vector_id}`").asc_nulls_last(), F.col(f"`{vector}`")]
    first = usable(vectors, vector).orderBy(*order).limit(1).select(F.size(f"`{vector}`")).first()
    if first is None:
        return None
    alike = _of_size(vectors, vector, first[0])
    start = alike.orderBy(*order).limit(entries).select(F.col(f"`{vector}`")).toArrow().column(0).combine_chunks()
    books = Codebooks(whole_numbers(start, first[0], parts).transpose(1, 0, 2).copy(), first[0])
    for _ in range(rounds):
        flat = books.entries.ravel().copy()
        for cell, total, n in _summed(alike, vector, books).collect():
            flat[cell] = int(total) // n
        books = Codebooks(flat.reshape(books.entries.shape), books.dimensions)
    return books


def _of_size(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    return usable(vectors, vector).where(F.size(f"`{vector}`") == size)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding", carry: list[str] | None = None) -> DataFrame:
    """The usable vectors with ``code``, two hex digits for each part, and ``error``, the squared distance to it."""
    kept = [c for c in (vectors.columns if carry is None else carry) if c.lower() not in ("code", "error")]
    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    schema = T.StructType([vectors.schema[c] for c in kept] + added)
    arrow, shared = to_arrow_schema(schema), vectors.sparkSession.sparkContext.broadcast(books)
    digits = np.array([f"{i:02x}" for i in range(256)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = shared.value.indexed()
        for batch in batches:
            numbers = whole_numbers(batch.column(len(kept)), shared.value.dimensions, len(indexed))
            error, code = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), "U1")
            for i, book in enumerate(indexed):
                own, distance = book.nearest(numbers[:, i])
                error, code = error + distance, np.char.add(code, digits[own])
            columns = [batch.column(i) for i in range(len(kept))] + [pa.array(code.tolist(), pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    read = _of_size(vectors, vector, books.dimensions)
    return read.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector}`").alias("_vector")).mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame,
    vector_id: str,
    vector: str = "embedding",
    label: str | None = None,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> DataFrame:
    """Each vector's id, ``code`` and ``error``, the ``label_error`` of its label and the ``codebooks_sha256``.

    Components are scaled by 4,096 and rounded down.  Rows whose vector is null, empty or holds null or
    non-finite numbers are left out, and so are vectors of another length than the one with the
    smallest id.  Vectors that don't divide into ``parts`` are filled up with zeros, and components
    beyond 16,384 count as that.  Equal distances go to the first entry.  Repeated ids keep all their
    rows.  With fewer vectors than ``entries`` (256 at most) the codebooks are smaller; without any, the
    result is empty.  ``label_error`` adds up the errors of equal labels, nulls together (null without a
    label column, or where the sum exceeds 64 bits).
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits tell 256 entries apart at most")
    books = fit_codebooks(vectors, vector_id, vector, parts, entries, rounds)
    names = [F.col(f"`{vector_id}`").alias("_id"), (F.col(f"`{label}`") if label else F.lit(None)).alias("_label")]
    read = vectors.select(*names, F.col(f"`{vector}`").alias("_vector"))
    if books is None:
        return _result(read.limit(0).select("_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), vector_id, F.lit(0).cast("long"), "")
    coded = stored(encode_vectors(read, books, "_vector", ["_id", "_label"]), "vector-codes")
    if not label:
        return _result(coded, vector_id, F.lit(None).cast("long"), books.digest())
    sums = coded.groupBy(F.col("_label").alias("_own")).agg(F.try_sum("error").alias("_sum"))
    joined = coded.join(sums, F.col("_label").eqNullSafe(F.col("_own")))
    return _result(joined, vector_id, F.col("_sum"), books.digest())


def _result(coded: DataFrame, vector_id: str, label_error: Column, digest: str) -> DataFrame:
    return coded.select(
        F.col("_id").alias(vector_id), "code", "error", label_error.alias("label_error"), F.lit(digest).alias("codebooks_sha256")
    )
