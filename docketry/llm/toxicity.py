"""Score texts for toxicity with a classifier that learns from toxic examples and unlabelled text.

Confirmed toxic texts are few, and unlabelled text holds toxic passages too, so it can't stand in for
clean text as it is.  Non-negative positive-unlabelled learning (Kiryo et al. 2017) corrects for that:
with the share of toxic text known, the risk on clean text is that on unlabelled text minus the part
that toxic text has in it, and it is never let below zero, which would be overfitting.

The classifier is linear over hashed character n-grams, so it needs no vocabulary.  Only n-grams that
stand out in toxic texts take part, which keeps a long clean text from adding up to a toxic one.  It is
trained with numpy on a bounded sample; scoring reads whole texts on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import with_columns
from docketry.llm.languages import letter_grams
from docketry.llm.words import mix

SLOTS = 1 << 18
#: Texts that training reads at most: confirmed toxic ones, and unlabelled ones.
POSITIVES, UNLABELLED = 3_000, 9_000
STEPS, BATCH, RATE, DECAY = 1_500, 512, 0.1, 1e-4
#: How much more frequent in toxic texts an n-gram has to be: in standard errors, and as a ratio.
LEAST_DEVIATIONS, LEAST_LIFT = 5.0, 2.0
#: A text counts as toxic from this score on.
THRESHOLD = 0.3
FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])
SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def slots_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-gram that ends at each letter or word end, and the text that it is in."""
    grams, first = letter_grams(texts.to_pylist())
    earlier = np.zeros_like(grams)
    earlier[2:] = np.where((grams[2:] >> np.uint64(32)) & np.uint64(0xFFFF) > 0, grams[:-2], np.uint64(0))
    slots = mix(grams ^ mix(earlier)) & np.uint64(SLOTS - 1)
    return slots.astype(np.int32), np.repeat(np.arange(len(texts)), np.diff(first))


def _distinct(slots: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's slots without repeats, and each text's first."""
    keys = np.unique(owner * SLOTS + slots)
    return keys % SLOTS, np.searchsorted(keys, np.arange(n + 1) * SLOTS)


def feature_lists(texts: pa.Array) -> list:
    slots, first = _distinct(*slots_of(texts), len(texts))
    return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(slots.astype(np.int32)))]


@dataclass
class ToxicityModel:
    """Weights per hashed n-gram, most of them 0, and what makes a score of their sum."""

    weights: np.ndarray
    bias: float
    shift: float = 0.0

    def margins(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        return sums[first[1:]] - sums[first[:-1]] + self.bias

    def __call__(self, texts: pa.Array) -> list:
        slots, owner = slots_of(texts)
        telling = self.weights[slots] != 0
        margins = self.margins(*_distinct(slots[telling], owner[telling], len(texts)))
        return [1 / (1 + np.exp(-np.clip(margins + self.shift, -50, 50)))]


def _picked(slots: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = (first[1:] - first[:-1])[rows]
    at = np.concatenate([[0], np.cumsum(size)])
    return slots[np.repeat(first[rows] - at[:-1], size) + np.arange(at[-1])], at


def _only(slots: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = wanted[slots]
    return slots[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def telling_slots(positive: tuple, unlabelled: tuple) -> np.ndarray:
    """The n-grams that are clearly more frequent in toxic texts than in unlabelled ones."""
    n, m = len(positive[1]) - 1, len(unlabelled[1]) - 1
    toxic, other = np.bincount(positive[0], minlength=SLOTS) / n, np.bincount(unlabelled[0], minlength=SLOTS) / m
    pooled = (toxic * n + other * m) / (n + m)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) + 1e-9
    return ((toxic - other) / error > LEAST_DEVIATIONS) & (toxic > LEAST_LIFT * other)


def train(positive: tuple, unlabelled: tuple, prior: float, seed: int = 7) -> ToxicityModel:
    """Minimize the non-negative PU risk with the logistic loss, by AdaGrad on mini-batches."""
    telling = telling_slots(positive, unlabelled)
    positive, unlabelled = _only(*positive, telling), _only(*unlabelled, telling)
    model, draw = ToxicityModel(np.zeros(SLOTS), 0.0), np.random.default_rng(seed)
    seen = np.full(SLOTS + 1, 1e-6)
    n_positive, n_unlabelled = len(positive[1]) - 1, len(unlabelled[1]) - 1
    for _ in range(STEPS):
        toxic = _picked(*positive, draw.integers(0, n_positive, BATCH))
        other = _picked(*unlabelled, draw.integers(0, n_unlabelled, BATCH))
        at_toxic, at_other = model.margins(*toxic), model.margins(*other)
        clean_risk = np.logaddexp(0, at_other).mean() - prior * np.logaddexp(0, at_toxic).mean()
        chance = lambda x: 1 / (1 + np.exp(-x))
        push_other, push_toxic = chance(at_other) / BATCH, -prior * chance(at_toxic) / BATCH
        if clean_risk < 0:
            push_other, push_toxic = -push_other, -push_toxic
        else:
            push_toxic = push_toxic - prior * chance(-at_toxic) / BATCH
        slope = np.zeros(SLOTS + 1)
        for (slots, first), push in ((toxic, push_toxic), (other, push_other)):
            slope[:SLOTS] += np.bincount(slots, np.repeat(push, np.diff(first)), SLOTS)
            slope[SLOTS] += push.sum()
        slope[:SLOTS] += DECAY * model.weights
        seen += slope**2
        step = RATE * slope / np.sqrt(seen)
        model.weights -= step[:SLOTS]
        model.bias -= step[SLOTS]
    # Put the threshold where as many unlabelled texts lie above it as are toxic, but never so low
    # that a text without any telling n-gram passes.
    cut = np.quantile(model.margins(*unlabelled), 1 - prior)
    model.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - max(cut, model.bias + 0.2))
    return model


def _sampled_features(frame: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of about ``size`` rows, drawn one by one, or of all if there are fewer."""
    share = min(1.0, size / max(1, frame.count()))
    picked = frame.where(F.rand(7) < share)
    lists = with_columns(picked, text, FEATURES, feature_lists, []).toArrow().column("features").combine_chunks()
    return lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64)


def drawn_ids(ids: DataFrame, column: str) -> DataFrame:
    """About as many of the distinct ``ids`` as training reads toxic texts, or all if there are fewer."""
    share = min(1.0, POSITIVES / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < share * 1_000_000)


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """A model from confirmed toxic texts and unlabelled ones, of which a share ``prior`` is toxic.

    Reads at most about ``POSITIVES`` and ``UNLABELLED`` texts.  Without any toxic or any unlabelled
    text, the model scores every text alike, below the threshold.
    """
    positive, other = _sampled_features(toxic, text, POSITIVES), _sampled_features(unlabelled, text, UNLABELLED)
    if len(positive[1]) < 2 or len(other[1]) < 2 or not 0 < prior < 1:
        return ToxicityModel(np.zeros(SLOTS), -3.0)
    return train(positive, other, prior)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Every document with ``score`` (0 to 1) and ``toxic_pred`` (1 from ``THRESHOLD`` on).

    Null and empty texts get the score of a text without telling n-grams.  ``carry`` names the columns
    to keep (all by default); a column named like a new one gives way.  An empty table gives none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = with_columns(documents, text, SCORE, lambda texts: shared.value(texts), carry)
    return scored.withColumn("toxic_pred", (F.col("score") >= THRESHOLD).cast("int"))
