"""TF-IDF in long form: ``(doc, term, weight)`` rows computed with joins and aggregates.

Terms are the lowercased text's maximal runs of two or more word characters
(letters, digits, underscore) minus a stop list.  With ``n`` training documents
and ``df`` the documents holding a term, ``idf = ln((1 + n) / (1 + df)) + 1``;
a weight is count x idf, and each document is scaled to Euclidean length 1.

The vocabulary is never gathered on the driver: the idf table is a DataFrame
joined by term, so it can be as large as the corpus makes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    text = resources.files("docketry.functions").joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(w for w in text.split("\n") if w and not w.startswith("#"))


def term_counts(
    docs: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """``(id, term, tf)``: how often each kept term occurs in each document."""
    stop = english_stop_words() if stop_words is None else tuple(stop_words)
    terms = docs.select(
        F.col(id_col).alias("doc"),
        F.explode_outer(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TERM_PATTERN), 0)).alias("term"),
    ).where(F.col("term").isNotNull())
    if stop:
        terms = terms.where(~F.col("term").isin(*stop))
    return terms.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_idf(counts: DataFrame, n_docs: int) -> DataFrame:
    """``(term, idf)`` for every training term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf")
    )


def weigh(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(doc, term, weight)``: count x idf over known terms, scaled to unit length per document."""
    w = counts.join(idf, "term").select("doc", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc")))
    return w.select("doc", "term", (F.col("w") / norm).alias("weight"))


def fit_tfidf(
    train: DataFrame, id_col: str = "opinion_id", text_col: str = "opinion",
    stop_words: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Learn the idf table from ``train`` and return ``(vectors, idf)``."""
    n_docs = train.count()
    counts = term_counts(train, id_col, text_col, stop_words)
    idf = fit_idf(counts, n_docs)
    return weigh(counts, idf), idf


def transform_tfidf(
    docs: DataFrame, idf: DataFrame, id_col: str = "opinion_id", text_col: str = "opinion",
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Vectors of new documents with the training vocabulary and idf; unknown terms ignored."""
    return weigh(term_counts(docs, id_col, text_col, stop_words), idf)
