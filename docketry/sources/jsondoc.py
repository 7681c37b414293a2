"""Writing one ordered JSON document per group without building it in memory.

A JSON document such as ``{"examples": [r0, r1, ...]}`` or ``[[r, r], [], [r]]``
is written one token group per line: opening brackets, one record per line
(with a leading comma after the first), closing brackets.  Each line is a
plain string computed row by row, then the lines are sorted and streamed by a
single writer per document, so the value is never assembled as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def element_line(record_json: Column, is_first: Column) -> Column:
    return F.when(is_first, record_json).otherwise(F.concat(F.lit(","), record_json))


def write_single_document(lines: DataFrame, sort_cols: Sequence[str], path: str) -> str:
    """Write all ``line`` rows, in ``sort_cols`` order, as one text file in ``path``.

    One file needs one writer task, so the lines are sorted there; the sort spills to disk.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(*sort_cols)
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def write_documents_by(lines: DataFrame, group_col: str, sort_cols: Sequence[str], path: str) -> str:
    """Write one text file per ``group_col`` value (folder ``<group_col>=<v>``)."""
    (
        lines.repartition(group_col)
        .sortWithinPartitions(group_col, *sort_cols)
        .select(group_col, "line")
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(path)
    )
    return path
