"""Column expressions for the opinion-text sanitizer.

Everything here is a native Spark expression (regexes and higher-order array
functions), so it runs inside whole-stage code generation with no Python.

Rules, in order:

1. every run of Unicode whitespace (Python's definition, which adds U+001C to
   U+001F to Java's) becomes one space;
2. URLs are deleted, ignoring case;
3. U+2018 and U+2019 become ``'``;
4. the text splits on single spaces, so a deleted free-standing URL leaves an
   empty token;
5. non-alphanumeric characters at either edge of a piece become one-character
   tokens, interior ones stay;
6. one-character symbols other than ``. ! ? , ; :`` are dropped;
7. tokens are lowercased;
8. a word is a token starting with a letter or digit; an n-gram is n adjacent
   words, so kept punctuation and empty tokens break n-grams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str whitespace: Java's Unicode \s plus the four separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# The liberal URL pattern the sanitizer deletes (Gruber's public "liberal URL"
# regex).  Its original form nests unbounded repeats, which backtrack exponentially on
# runs of trailing punctuation.  The form below matches the same spans: after
# the prefix, the URL is the run of URL characters and balanced parenthesis
# groups, minus trailing characters that may not end a URL, and it must keep at
# least two elements.  Every repeat after the prefix is possessive.
_STOP = r"\s()<>\[\]"  # characters that end a URL run
_TRAIL = r"`!{};:'\".,?"  # may appear inside a URL but never end it
_ANY = rf"[^{_STOP}]"
_END = rf"[^{_STOP}{_TRAIL}]"
_TRAILING = rf"[{_TRAIL}]"
_PAREN = rf"(?>\((?:{_ANY}++|\({_ANY}++\))*+\))"
_PREFIX = r"\b(?:[a-z][\w-]+:(?:/{1,3}|[a-z0-9%])|www\d{0,3}[.]|[a-z0-9.\-]+[.][a-z]{2,4}/)"
_SINGLE = rf"(?:{_END}|{_PAREN}){_TRAILING}*+(?!{_END}|{_PAREN})"
URL_PATTERN = (
    rf"(?iU){_PREFIX}(?!{_SINGLE})"
    rf"(?:{_END}++|{_TRAILING}++(?={_END}|{_PAREN})|{_PAREN})++"
)

# Punctuation kept as tokens.
KEPT_PUNCTUATION = (".", "!", "?", ",", ";", ":")

# Steps 4 to 6 in one pass: a piece's alphanumeric core, a kept punctuation
# character, or the empty piece between two adjacent spaces.
TOKEN_PATTERN = r"[\p{L}\p{N}](?:[^ ]*[\p{L}\p{N}])?|[.!?,;:]|(?<= )(?= )"

NON_WORDS = ("",) + KEPT_PUNCTUATION


def clean_text(text: Column) -> Column:
    """Steps 1 to 3: collapse whitespace, delete URLs, straighten single quotes."""
    text = F.regexp_replace(text, WHITESPACE_RUN, " ")
    text = F.regexp_replace(text, URL_PATTERN, "")
    return F.translate(text, "‘’", "''")


def raw_tokens(clean: Column) -> Column:
    """Steps 4 to 7 on cleaned text: lowercase tokens, empty pieces included."""
    found = F.regexp_extract_all(clean, F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def is_word(token: Column) -> Column:
    return ~token.isin(*NON_WORDS)


def parsed_text(tokens: Column) -> Column:
    """All tokens joined by single spaces, trimmed at both ends."""
    return F.trim(F.array_join(tokens, " "))


def nonempty_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != "")


def unigrams(tokens: Column) -> Column:
    """The words, in order, repeats kept."""
    return F.filter(tokens, is_word)


def ngrams(tokens: Column, n: int) -> Column:
    """n-grams of adjacent words joined by ``_``; any non-word token breaks them.

    The n shifted slices are zipped first, so the lambda only sees its own
    element: nothing inside it reads the whole token array again.
    """
    m = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    names = [f"w{k}" for k in range(n)]
    shifted = F.arrays_zip(*[F.slice(tokens, k + 1, m).alias(name) for k, name in enumerate(names)])

    def gram(z: Column) -> Column:
        parts = [z[name] for name in names]
        ok = reduce(lambda a, b: a & b, [is_word(p) for p in parts])
        return F.when(ok, F.concat_ws("_", *parts))

    return F.filter(F.transform(shifted, gram), lambda g: g.isNotNull())


def joined(words: Column) -> Column:
    return F.array_join(words, " ")
