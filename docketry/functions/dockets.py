"""Column expressions for trial-court docket keys.

A docket marker is ``Super.``, ``Ct.``, ``No.``, each followed by zero or more
U+0020 spaces, case-sensitive.  The key an opinion cites is read from the run
of non-space characters after its first marker (the run may cross newlines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = r"Super\. *Ct\. *No\. *"
FIRST_CITATION = MARKER + r"[^ ]*"

# Python's whitespace, used where a value is split into tokens.
_WS = r"\s\x1c-\x1f"
LAST_TOKEN = rf"(?U)([^{_WS}]+)[{_WS}]*$"

# Python's float() grammar: sign, digits with single underscores, optional point
# and exponent; or inf, infinity, nan in any case.
_DIGITS = r"\d(?:_?\d)*"
NUMBER = (
    rf"(?U)^[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?$"
    r"|^(?i)[+-]?(?:inf|infinity|nan)$"
)

TRAILING_NON_ALNUM = r"[^\p{L}\p{N}]+$"
# Escapes every character that could be a regex metacharacter.
_META = r"([^\p{L}\p{N}])"


def literal_regex(value: Column) -> Column:
    """``value`` escaped so that it matches itself literally in a Java regex."""
    return F.regexp_replace(value, _META, r"\\$1")


def first_citation(text: Column) -> Column:
    """The first marker and the run after it; "" when there is no marker."""
    return F.regexp_extract(text, FIRST_CITATION, 0)


def last_token(value: Column) -> Column:
    return F.regexp_extract(value, LAST_TOKEN, 1)


def is_number(value: Column) -> Column:
    return value.rlike(NUMBER)


def tokens_after_no(citation: Column) -> Column:
    """Tokens after the first token containing ``No``, joined by single spaces."""
    toks = F.split(F.trim(F.regexp_replace(citation, rf"(?U)[{_WS}]+", " ")), " ")
    idx = F.array_position(F.transform(toks, lambda t: t.contains("No")), True)
    return F.when(
        idx > 0, F.array_join(F.slice(toks, (idx + 1).cast("int"), F.size(toks)), " ")
    )


def with_docket_key(df, text_col: str = "opinion", out: str = "docket"):
    """``df`` with ``out``: the cited docket key, computed in stages.

    1. first marker + run; 2. its last whitespace-separated token; 3. a token
    under six characters that is not a number is a prefix such as ``RIC``: the
    first marker followed by it, spaces and a run is read again and the key is
    the tokens after the one containing ``No``; 4. trailing non-alphanumerics
    are stripped, and an empty key is null.

    Each intermediate value is its own column, so Catalyst keeps it as one projection read by the next stage
    instead of copying the regex into every place that uses it.
    """
    text = F.col(text_col)
    df = df.withColumn("_first", first_citation(text))
    df = df.withColumn("_cand", last_token(F.col("_first")))
    df = df.withColumn("_short", (F.length("_cand") < 6) & ~is_number(F.col("_cand")))
    pattern = F.concat(F.lit(MARKER), literal_regex(F.col("_cand")), F.lit(r" *[^ ]*"))
    again = F.when(F.col("_short"), F.call_function("regexp_extract", text, pattern, F.lit(0)))
    df = df.withColumn("_again", again)
    key = F.when(F.col("_first") == "", F.lit(None)).when(
        F.col("_short"), F.when(F.col("_again") != "", tokens_after_no(F.col("_again")))
    ).otherwise(F.col("_cand"))
    df = df.withColumn("_key", F.regexp_replace(key, TRAILING_NON_ALNUM, ""))
    return df.withColumn(out, F.when(F.col("_key") != "", F.col("_key"))).drop(
        "_first", "_cand", "_short", "_again", "_key"
    )


def citation_tails(text: Column, max_len: int) -> Column:
    """The up to ``max_len`` characters after every marker, in order.

    The capture sits in a lookahead, so a nearby second marker is not consumed.
    """
    pattern = MARKER + r"(?=([\s\S]{0," + str(int(max_len)) + r"}))"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def cites(text: Column, key: Column, exact: bool = False) -> Column:
    """Whether a marker in ``text`` is followed by ``key``, with ``exact`` as a whole."""
    end = r"(?![\p{L}\p{N}])" if exact else ""
    return F.call_function("rlike", text, F.concat(F.lit(MARKER), literal_regex(key), F.lit(end)))
