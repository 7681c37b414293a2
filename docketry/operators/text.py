"""Corpus text jobs: clean, tokenize, unigrams, n-grams and the four renderings.

Each job keeps the key column(s) and adds its outputs, so they chain.  The
token array is computed once into a column and the later steps read it by
reference, which keeps one regex pass per text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import text as T


def clean_corpus(df: DataFrame, col: str = "opinion", out: str = "clean") -> DataFrame:
    """Collapse whitespace, delete URLs and straighten curly single quotes."""
    return df.withColumn(out, T.clean_text(F.col(col)))


def with_raw_tokens(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: lowercase tokens of ``col``'s cleaned text, empty pieces kept."""
    return df.withColumn(out, T.raw_tokens(T.clean_text(F.col(col))))


def tokenize_corpus(df: DataFrame, col: str = "opinion") -> DataFrame:
    """Add ``tokens`` (non-empty tokens in order) and ``parsed_text``."""
    tmp = "_raw_tokens"
    df = with_raw_tokens(df, col, tmp)
    return df.withColumns(
        {
            "tokens": T.nonempty_tokens(F.col(tmp)),
            "parsed_text": T.parsed_text(F.col(tmp)),
        }
    ).drop(tmp)


def corpus_unigrams(df: DataFrame, col: str = "opinion") -> DataFrame:
    """Add ``unigrams`` (words in order, repeats kept) and ``unigram_text``."""
    tmp = "_raw_tokens"
    df = with_raw_tokens(df, col, tmp)
    words = T.unigrams(F.col(tmp))
    return (
        df.withColumn("unigrams", words)
        .withColumn("unigram_text", T.joined(F.col("unigrams")))
        .drop(tmp)
    )


def corpus_ngrams(df: DataFrame, col: str = "opinion", sizes: Sequence[int] = (2, 3)) -> DataFrame:
    """Add one array column per n-gram size: ``bigrams``, ``trigrams``, ``<n>grams``."""
    tmp = "_raw_tokens"
    df = with_raw_tokens(df, col, tmp)
    return df.withColumns({_ngram_name(n): T.ngrams(F.col(tmp), n) for n in sizes}).drop(tmp)


def _ngram_name(n: int) -> str:
    return {1: "unigrams", 2: "bigrams", 3: "trigrams"}.get(n, f"{n}grams")


def sanitize_corpus(df: DataFrame, cols: Sequence[str] = ("opinion", "summary")) -> DataFrame:
    """Replace each text column by its parsed text and add the three n-gram strings.

    For a column ``c`` the outputs are ``c`` (parsed text), ``c_unigrams``,
    ``c_bigrams`` and ``c_trigrams``, each from that column's own text.
    """
    for c in cols:
        tmp = f"_raw_{c}"
        df = with_raw_tokens(df, c, tmp)
        toks = F.col(tmp)
        df = df.withColumns(
            {
                c: T.parsed_text(toks),
                f"{c}_unigrams": T.joined(T.unigrams(toks)),
                f"{c}_bigrams": T.joined(T.ngrams(toks, 2)),
                f"{c}_trigrams": T.joined(T.ngrams(toks, 3)),
            }
        ).drop(tmp)
    return df


def distinct_renderings(df: DataFrame, col: str = "opinion", out: str = "renderings") -> DataFrame:
    """Per row, the distinct strings among the four renderings, sorted by code point."""
    r = sanitize_corpus(df.select("*"), [col])
    four = F.array(
        F.col(col), F.col(f"{col}_unigrams"), F.col(f"{col}_bigrams"), F.col(f"{col}_trigrams")
    )
    return r.withColumn(out, F.when(F.col(col).isNotNull(), F.array_sort(F.array_distinct(four)))).drop(
        f"{col}_unigrams", f"{col}_bigrams", f"{col}_trigrams"
    )


def ngram_terms(df: DataFrame, col: str, out: str = "terms") -> DataFrame:
    """Add ``out``: the distinct unigrams, bigrams and trigrams of ``col``.

    A null text has no terms (an empty array), so it never matches a vocabulary.
    """
    tmp = "_raw_tokens"
    df = with_raw_tokens(df, col, tmp)
    toks = F.col(tmp)
    terms = F.array_distinct(F.concat(T.unigrams(toks), T.ngrams(toks, 2), T.ngrams(toks, 3)))
    return df.withColumn(out, F.coalesce(terms, F.array().cast("array<string>"))).drop(tmp)
