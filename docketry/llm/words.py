"""Words of many texts at once, as 64-bit hashes computed over their UTF-8 bytes with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docketry.llm.batches import data

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}
_BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd multiplier and of its inverse, modulo 2**64."""
    held = _POWERS.get("up")
    if held is None or len(held) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; equal spans have equal hashes in every process."""
    up, down = _powers(max(1, len(raw)))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class Lexer:
    """Which bytes part words, and whether A-Z counts as a-z."""

    separators: bytes
    lower: bool = False

    def folded(self, raw: np.ndarray) -> np.ndarray:
        if not self.lower:
            return raw
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        return table[raw]

    def in_word(self, raw: np.ndarray) -> np.ndarray:
        table = np.ones(256, bool)
        table[list(self.separators)] = False
        return table[raw]


#: Words between blanks, with and without folding of A-Z.
BLANKS = Lexer(b"\t\n\v\f\r ")
BLANKS_FOLDED = Lexer(b"\t\n\v\f\r ", lower=True)
#: Runs of ASCII letters, digits and any other character beyond ASCII.
ALPHANUMERIC_FOLDED = Lexer(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class Words:
    """The words of some texts: hash and byte span of each, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def spans(inside: np.ndarray, texts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of true values that end where a text ends, as starts and ends."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts_at[(texts_at > 0) & (texts_at < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(texts: pa.Array, lexer: Lexer) -> Words:
    raw, at = data(texts)
    starts, ends = spans(lexer.in_word(raw), at)
    return Words(span_hashes(lexer.folded(raw), starts, ends), starts, ends, np.searchsorted(starts, at))


def runs(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``size`` consecutive words within a text, and the word at which each starts."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = found.owners()
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    joined = np.zeros(len(at), np.uint64)
    for i in range(size):
        joined = mix(joined * np.uint64(_MULTIPLIER) + found.hashes[at + i])
    return joined, at
