"""Tokenize documents and pack them into training sequences of a fixed length.

Documents longer than a sequence are first cut into full sequences; what is left of each goes,
longest first, to the open sequence with the least room that still fits it (best-fit decreasing).
Each task packs the documents that it reads, so neither texts nor tokens are shuffled, and a
restarted task gives the same sequences again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docketry.llm.batches import data, slices
from docketry.llm.words import Lexer, span_hashes, spans

SEQUENCE = 4096
#: Tokens that a task packs at a time (64 MB), which bounds its memory whatever it reads.
TOKENS_AT_ONCE = 16_000_000
#: Distinct words whose tokens a task remembers (about 50 MB) before it starts anew.
REMEMBERED_WORDS = 1_000_000
BLANKS_AND_BREAKS = Lexer(b" \n", lower=True)
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
OTHER = np.array([not chr(b).isalpha() and b < 128 for b in range(256)])

PIECE = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("token_ids", T.BinaryType()),
    ]
)


class Vocabulary:
    """Token ids of texts, each distinct word tokenized once as long as it is remembered.

    For tokenizers that fold case, drop white space, mark word ends, and never join letters to other
    characters or anything across white space: a text's ids are those of its words, one after the other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start with no words: hashes in order, where the ids of each begin in ``ids``, and how many they are."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), "<u4", int(sizes.sum())), sizes

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Remember words.  Those of letters alone are tokenized as one text, cut again at the word ends."""
        # The small form of this letter has a mark after it, which is a word of its own.
        lettered = np.fromiter((w.isalpha() and "\u0130" not in w for w in words), bool, len(words))
        ids, _ = self._encode([" ".join(compress(words, lettered))])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != lettered.sum():
            lettered[:] = False
            ids, ends = ids[:0], ends[:0]
        others, other_sizes = self._encode(list(compress(words, ~lettered)))
        sizes = np.zeros(len(words), np.int64)
        sizes[lettered], sizes[~lettered] = np.diff(ends, prepend=0), other_sizes
        begins = np.zeros(len(words), np.int64)
        begins[lettered] = ends - sizes[lettered]
        begins[~lettered] = len(ids) + np.cumsum(other_sizes) - other_sizes
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids, others])

    def __call__(self, texts: pa.Array, end: int) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers, closed by ``end``."""
        closing = np.array([end], "<u4").tobytes()
        raw, at = data(texts)
        held = raw.tobytes()
        if any(token in held for token in self.special):
            ids, sizes = self._encode(texts.to_pylist())
            stops = np.cumsum(sizes)
            return [ids[a:b].tobytes() + closing for a, b in zip((stops - sizes).tolist(), stops.tolist(), strict=True)]
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        # Besides blanks, a word ends where an ASCII letter meets another ASCII character.
        parts = np.flatnonzero(LETTER[raw[:-1]] & OTHER[raw[1:]]) + 1
        starts, ends = spans(BLANKS_AND_BREAKS.in_word(raw), np.concatenate([at, parts]))
        hashes = span_hashes(BLANKS_AND_BREAKS.folded(raw), starts, ends)
        keys, example, of = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            begins, stops = starts[example[new]].tolist(), ends[example[new]].tolist()
            self._learn(keys[new], [held[a:b].decode() for a, b in zip(begins, stops, strict=True)])
        known = np.searchsorted(self.keys, keys)[of]
        sizes = self.sizes[known]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[known] - stops + sizes, sizes) + np.arange(sizes.sum())]
        cuts = np.concatenate([[0], stops])[np.searchsorted(starts, at)]
        return [ids[a:b].tobytes() + closing for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


_VOCABULARIES: dict[str, Vocabulary] = {}


def token_ids(texts: pa.Array, path: str, end: int) -> list[bytes]:
    """Each text's ids, by the vocabulary that this process keeps for the tokenizer at ``path``."""
    if path not in _VOCABULARIES:
        _VOCABULARIES[path] = Vocabulary(path)
    return _VOCABULARIES[path](texts, end)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece, by best-fit decreasing.

    A segment tree over remaining room (leaf r: is a sequence with room r open?) finds the tightest
    open sequence for a piece in O(log capacity).
    """
    leaves = 1 << capacity.bit_length()
    tree = bytearray(2 * leaves)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0

    def mark(room: int, is_open: int) -> None:
        node = room + leaves
        tree[node] = is_open
        while node > 1:
            node >>= 1
            either = tree[2 * node] | tree[2 * node + 1]
            if tree[node] == either:
                return
            tree[node] = either

    def tightest(least: int) -> int:
        """The smallest room of at least ``least`` that is open, or -1."""
        node = least + leaves
        if tree[node]:
            return least
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node + (not tree[2 * node])
                return node - leaves
            node >>= 1
        return -1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tightest(length) if length < capacity else -1
        if room < 0:
            into, room = count, capacity
            count += 1
        else:
            into = open_with[room].pop()
            if not open_with[room]:
                mark(room, 0)
        sequence[piece], offset[piece] = into, capacity - room
        left = room - length
        if left:
            if not open_with[left]:
                mark(left, 1)
            open_with[left].append(into)
    return sequence, offset


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    text: str = "text",
    sequence: int = SEQUENCE,
    carry: list[str] | None = None,
) -> DataFrame:
    """Pieces of tokenized documents, placed in sequences of at most ``sequence`` tokens.

    One row per piece: ``start`` (its document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence, without gaps) and ``token_ids``
    (little-endian 32-bit ids).  ``end_id`` closes each document, so null and empty texts are one
    token long.  No token is lost, repeated or reordered within its document.  ``tokenizer`` is the
    path of a tokenizer file with word-end marks, readable on every machine.  ``carry`` names the
    document columns to repeat on each piece (all but the text by default); one named like a new
    column gives way to it.  An empty table gives no pieces.
    """
    new = {f.name for f in PIECE}
    kept = carry if carry is not None else [c for c in documents.columns if c != text]
    kept = [c for c in kept if c.lower() not in new]
    schema = T.StructType([documents.schema[c] for c in kept] + list(PIECE))
    arrow = to_arrow_schema(schema)
    n = len(kept)

    def placed(held: list[tuple[pa.RecordBatch, list[bytes]]], first: int) -> Iterator[pa.RecordBatch]:
        ids = [x for _, coded in held for x in coded]
        rows = pa.Table.from_batches([batch for batch, _ in held])
        tokens = np.array([len(x) // 4 for x in ids], np.int64)
        pieces = -(-tokens // sequence)
        owner = np.repeat(np.arange(len(ids)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence
        length = np.minimum(tokens[owner] - start, sequence)
        into, offset = best_fit(length, sequence)
        order = np.lexsort((offset, into))
        for at in range(0, len(order), 2000):
            some = order[at : at + 2000]
            cut = [ids[owner[i]][4 * start[i] : 4 * (start[i] + length[i])] for i in some]
            own = rows.take(pa.array(owner[some])).combine_chunks()
            values = [own.column(i).combine_chunks() for i in range(n)]
            values += [start[some], length[some], tokens[owner[some]], into[some] + first, offset[some], cut]
            yield pa.RecordBatch.from_arrays(
                [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)],
                schema=arrow,
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Sequences are numbered within a task, in a range of ids that is its own.
        first = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.RecordBatch, list[bytes]]] = []
        size = 0
        for batch in batches:
            texts = batch.column(n).fill_null("")
            for at, to in slices(texts, 4 << 20):
                coded = token_ids(texts.slice(at, to - at), tokenizer, end_id)
                held.append((batch.select(range(n)).slice(at, to - at), coded))
                size += sum(map(len, coded)) // 4
                if size >= TOKENS_AT_ONCE:
                    yield from placed(held, first)
                    first += size // sequence + sum(len(c) for _, c in held) + 1
                    held, size = [], 0
        if held:
            yield from placed(held, first)

    return documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text_to_read")).mapInArrow(
        run, schema
    )
