"""Run a numpy function over the text column of a DataFrame, in bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 512 << 10


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``max_bytes`` each; a longer text has a range of its own."""
    if not len(texts):
        return
    ends = np.asarray(offsets(texts), dtype=np.int64)[1:]
    at, n = 0, len(texts)
    base = int(ends[0]) - len(texts[0].as_buffer())
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield at, to
        base, at = int(ends[to - 1]), to


def offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of a string array without nulls in its data buffer."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]


def data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and where each text starts (and the last ends)."""
    at = offsets(texts).astype(np.int64)
    held = texts.buffers()[2]
    raw = np.frombuffer(held, np.uint8)[at[0] : at[-1]] if held is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def with_columns(
    frame: DataFrame,
    text: str,
    added: T.StructType,
    compute: Callable[[pa.Array], Iterable],
    carry: list[str] | None = None,
) -> DataFrame:
    """``frame`` with the columns ``added``, which ``compute`` derives from the text column.

    ``compute`` gets an Arrow string array (null texts as empty ones) and returns one sequence per
    added column.  It sees about half a megabyte of text at a time, or a single longer text.  ``carry``
    names the columns of ``frame`` to keep: all by default.  A carried column whose name an added
    one also has gives way to it.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in (frame.columns if carry is None else carry) if c.lower() not in new]
    schema = T.StructType([frame.schema[c] for c in kept] + list(added))
    arrow = to_arrow_schema(schema)
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(n).fill_null("")
            for at, to in slices(texts):
                columns = [batch.column(i).slice(at, to - at) for i in range(n)]
                columns += list(compute(texts.slice(at, to - at)))
                yield pa.RecordBatch.from_arrays(
                    [
                        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                        for c, f in zip(columns, arrow, strict=True)
                    ],
                    schema=arrow,
                )

    quoted = [F.col(f"`{c}`") for c in kept]
    return frame.select(*quoted, F.col(f"`{text}`").alias("_text_to_read")).mapInArrow(run, schema)
