"""Identify languages with interpolated Kneser-Ney character models.

One model per language predicts each letter, and each word's end, from up to three letters before it
within the word.  N-grams are counted over all labelled documents by Spark.  The models live in
sorted arrays of packed n-grams, with one column of log-probabilities per language, so one binary
search per letter scores it under every language at once.  The language with the lowest cross-entropy
per letter wins; text that fits even its best language about as badly as foreign text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import slices, with_columns

ORDER = 4
UNKNOWN = "und"
_LOW = np.uint64(16)
_LETTERS: list[np.ndarray] = []

IDENTIFIED = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("cross_entropy", T.DoubleType()),
        T.StructField("lang_rejected", T.BooleanType()),
    ]
)


def letters() -> np.ndarray:
    """For each code point its lower-case letter as a 16-bit number, 0 if it isn't a letter."""
    if not _LETTERS:
        codes = ((ord(chr(i).lower()[0]) & 0xFFFF) or 1 if chr(i).isalpha() else 0 for i in range(0x110000))
        _LETTERS.append(np.fromiter(codes, np.uint64, 0x110000))
    return _LETTERS[0]


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter and word end, and the first one of each text."""
    joined = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters()[joined]
    before = np.concatenate([[np.uint64(0)], codes[:-1]])
    events = (codes > 0) | (before > 0)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    at = np.concatenate([[0], np.cumsum(sizes)])
    counted = np.concatenate([[0], np.cumsum(events)])
    grams, context = codes[events], before[events]
    back, shift = 1, _LOW
    where = np.flatnonzero(events)
    while True:
        grams = grams | (context << shift)
        back += 1
        if back == ORDER:
            return grams, counted[at]
        earlier = np.where(where >= back, codes[where - back], np.uint64(0))
        context = np.where(context > 0, earlier, np.uint64(0))
        shift = shift + _LOW


def _tallied(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_grams(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang``, ``gram`` and ``n`` over all labelled documents, tallied in each task before the shuffle."""
    schema = "lang string, gram long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(name: str) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = zip(*held[name], strict=True)
            return _tallied(np.concatenate(keys), np.concatenate(counts))

        def emitted() -> Iterator[pa.RecordBatch]:
            for name in held:
                keys, counts = merged(name)
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(keys), "gram": keys.view(np.int64), "n": counts})
            held.clear()

        for batch in batches:
            texts, names = batch.column(0).fill_null(""), batch.column(1)
            for at, to in slices(texts):
                values, own = texts.slice(at, to - at).to_pylist(), names.slice(at, to - at).to_pylist()
                for name in set(own):
                    grams, _ = letter_grams([v for v, o in zip(values, own, strict=True) if o == name])
                    held.setdefault(name, []).append(_tallied(grams))
                    if len(held[name]) > 8:
                        held[name] = [merged(name)]
                if sum(len(keys) for parts in held.values() for keys, _ in parts) > 4_000_000:
                    yield from emitted()
        yield from emitted()

    return (
        labelled.where(F.col(lang).isNotNull())
        .select(F.col(text), F.col(lang))
        .mapInArrow(run, schema)
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


@dataclass
class Level:
    """N-grams of one length: log-probabilities of those seen, and back-off weights of their contexts."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _level(counts: list[tuple[np.ndarray, np.ndarray]], lower) -> Level:
    """Interpolated Kneser-Ney estimates from each language's counts; ``lower`` scores shorter n-grams."""
    keys = np.unique(np.concatenate([k for k, _ in counts]))
    contexts = np.unique(keys >> _LOW)
    shorter = np.exp(lower(keys))
    chances = np.zeros((len(keys), len(counts)), np.float32)
    backoff = np.zeros((len(contexts), len(counts)), np.float32)
    own = np.searchsorted(contexts, keys >> _LOW)
    for i, (seen, n) in enumerate(counts):
        once, twice = int((n == 1).sum()), int((n == 2).sum())
        discount = once / (once + 2 * twice) if once and twice else 0.75
        full = np.zeros(len(keys))
        full[np.searchsorted(keys, seen)] = n
        total = np.bincount(own, full, len(contexts))
        kinds = np.bincount(own, full > 0, len(contexts))
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        chances[:, i] = np.log(np.maximum(full - discount, 0) / np.maximum(total, 1)[own] + weight[own] * shorter[:, i])
        backoff[:, i] = np.log(weight)
    return Level(keys, chances, contexts, backoff)


class LanguageModels:
    """Kneser-Ney models of several languages over one set of n-grams."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.levels: list[Level] = []
        if not languages:
            return
        by_length = [counts]
        for length in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts once for each letter that precedes it, not for each occurrence.
            mask = np.uint64((1 << (16 * length)) - 1)
            by_length.insert(0, [_tallied(keys & mask) for keys, _ in by_length[0]])
        self.unseen = -np.log(len(np.unique(np.concatenate([k for k, _ in by_length[0]]))) + 1.0)
        for length in range(ORDER):
            self.levels.append(_level(by_length[length], lambda grams, below=length: self.log_chances(grams, below)))
        self._calibrate(counts)

    def log_chances(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last letter under each language."""
        if not length:
            return np.full((len(grams), len(self.languages)), self.unseen, np.float32)
        level = self.levels[length - 1]
        own = grams & np.uint64((1 << (16 * length)) - 1)
        at, seen = _places(level.keys, own)
        chances = level.chances[at]
        if not seen.all():
            other = own[~seen]
            where, known = _places(level.contexts, other >> _LOW)
            chances[~seen] = self.log_chances(other, length - 1) + np.where(known[:, None], level.backoff[where], 0)
        return chances

    def _calibrate(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Reject beyond half-way between a language's own text and the nearest foreign text."""
        n = len(self.languages)
        mean, spread = np.zeros((n, n)), np.zeros(n)
        for i, (keys, times) in enumerate(counts):
            loss = -self.log_chances(keys)
            mean[i] = times @ loss / times.sum()
            spread[i] = np.sqrt(times @ (loss[:, i] - mean[i, i]) ** 2 / times.sum())
        own = mean.diagonal().copy()
        np.fill_diagonal(mean, np.inf)
        nearest = np.minimum(mean.min(axis=0), own + 4)
        self.limit, self.spread = (own + np.maximum(nearest, own + 1)) / 2, spread

    def __call__(self, texts: pa.Array) -> list:
        n = len(texts)
        if not self.languages:
            return [[UNKNOWN] * n, np.zeros(n), np.full(n, np.nan), np.ones(n, bool)]
        grams, first = letter_grams(texts.to_pylist())
        sums = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(self.log_chances(grams), axis=0, out=sums[1:], dtype=np.float64)
        size = np.diff(first)
        entropy = (sums[first[:-1]] - sums[first[1:]]) / np.maximum(size, 1)[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(n), best]
        # Neighbouring letters depend on each other, so evidence grows with the root of the length.
        odds = np.exp(-(entropy - lowest[:, None]) * 4 * np.sqrt(size)[:, None])
        rejected = lowest > self.limit[best] + 5 * self.spread[best] / np.sqrt(np.maximum(size, 1))
        some = size > 0
        names = [self.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist(), strict=True)]
        return [names, np.where(some, 1 / odds.sum(axis=1), 0.0), lowest, rejected | ~some]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of every language that ``labelled`` names, from all of its text.

    Rows without a language are left out; null and empty texts add nothing.  A language whose texts
    hold no letter has no model, and without any model every text is of unknown language.
    """
    table = count_grams(labelled, text, lang).toArrow()
    names = sorted(table.column("lang").unique().to_pylist())
    split = []
    for name in names:
        own = table.filter(pc.equal(table.column("lang"), name))
        keys, times = (own.column(c).to_numpy() for c in ("gram", "n"))
        split.append(_tallied(keys.view(np.uint64), times))
    return LanguageModels(names, split)


def identify_languages(
    documents: DataFrame, models: LanguageModels, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Every document with its language.

    New columns: ``lang_pred`` (``und`` for texts without letters, null and empty ones included),
    ``score`` (0 to 1: how clearly it beats the other languages), ``cross_entropy`` (nats per letter)
    and ``lang_rejected`` (no letters, or too unlike the language that fits best).  Ties go to the
    first language by name.  ``carry`` names the columns to keep (all by default); a column named
    like a new one gives way.  An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    return with_columns(documents, text, IDENTIFIED, lambda texts: shared.value(texts), carry)
