"""Projections, filters, samples and splits.

Samples and splits are drawn from a hash of the row key, not from a random
generator, so a row's fate does not depend on partitioning or on retries:
``u = int(md5("<seed>:<key>")[:8], 16) / 2**32``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.positions import dense_positions

DEFAULT_PATTERNS = ("/s", "&gt:")


def unit_hash(key: Column, seed: int | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5("<seed>:<key>")."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def project_comments(comments: DataFrame, prefix_len: int = 3) -> DataFrame:
    """One row per comment id with the six scoring columns; ``link_id`` loses its type prefix."""
    return comments.dropDuplicates(["id"]).select(
        "id",
        "body",
        "created_utc",
        "author_flair_text",
        "score",
        F.expr(f"substring(link_id, {prefix_len + 1})").alias("link_id"),
    )


def exclude_patterns(df: DataFrame, col: str = "body", patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Drop rows whose text contains any pattern literally, and rows without text."""
    keep = F.col(col).isNotNull()
    for p in patterns:
        keep = keep & ~F.col(col).contains(p)
    return df.where(keep)


def sample_rows(df: DataFrame, key: str = "id", fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Keep rows whose key hash falls below ``fraction``."""
    return df.where(unit_hash(F.col(key), seed) < fraction)


def split_random(
    df: DataFrame,
    key: str = "id",
    splits: Sequence[tuple[str, int]] = (("pos_split", 0), ("neg_split", 1)),
    train_weight: float = 0.5,
) -> DataFrame:
    """Add one ``train``/``test`` column per (name, seed); rows of one key share a split."""
    return df.withColumns(
        {
            name: F.when(unit_hash(F.col(key), seed) < train_weight, "train").otherwise("test")
            for name, seed in splits
        }
    )


def split_every_nth(df: DataFrame, order_col: str = "opinion_id", n: int = 10) -> DataFrame:
    """Number rows in order (``seq``) and mark every n-th one, from the first, as ``test``."""
    numbered = dense_positions(df, [order_col], out="seq")
    return numbered.withColumn(
        "split", F.when(F.col("seq") % n == 0, "test").otherwise("train")
    )


def exclude_titles(df: DataFrame, col: str = "title", needle: str = "In re") -> DataFrame:
    """Drop rows whose title contains ``needle`` anywhere, case-sensitively; null titles stay."""
    return df.where(F.col(col).isNull() | ~F.col(col).contains(needle))


def resolve_links(df: DataFrame, href: str = "href", base: str = "https://caselaw.example.test", out: str = "url") -> DataFrame:
    """Keep an href starting with ``http``; put ``base`` in front of any other."""
    h = F.col(href)
    return df.withColumn(out, F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(base), h)))


def join_parents(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Inner join of comments to their submission, adding its title and score."""
    subs = submissions.select(
        F.col("id").alias("_sub_id"),
        F.col("title").alias("submissions_title"),
        F.col("score").alias("submission_score"),
    )
    return comments.join(subs, comments.link_id == subs._sub_id).select(
        "id", "link_id", "body", "created_utc", "author_flair_text", "score",
        "submissions_title", "submission_score",
    )


def join_labels(labels: DataFrame, comments: DataFrame, on: str = "_c0", text: str = "body") -> DataFrame:
    """Each polarity mark with the text of the comment it rates; unknown ids drop.

    Comments are first cut to the rated ids (a semi-join), so only the rated
    comments' text is shuffled for the deduplication, however large the table.
    """
    rated = labels.select(F.col(on).alias("id")).distinct()
    c = comments.select("id", text).join(rated, "id", "left_semi").dropDuplicates(["id"])
    return labels.join(c, labels[on] == c.id).select(
        c.id, F.col("_c3").alias("polarity_text"), c[text]
    )
