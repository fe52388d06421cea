"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The distinct words of a slice of a partition are merged together.  An index
holds, for each mergeable pair, every position where it occurs in any of them.
Active pairs are applied in ascending rank: all occurrences of a pair merge at
once, and the lists of the pairs that this creates are extended.  Results are
those of merging each word by itself, as a pair that holds a merged symbol
always ranks after the merge that makes the symbol.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flockstat.llm.text_pieces import PieceEncoder, slices

#: The public split pattern of this kind of vocabulary.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END, GONE = -1, -2
#: Bytes of text, and distinct pieces, that are merged together: the index of
#: their pairs takes several times their room.
SLICE, PIECES, REMEMBERED = 3_000_000, 50_000, 200_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself where
    printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairs:
    """The vocabulary of a byte-level BPE tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["normalizer"] or spec["model"]["type"] != "BPE" or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level BPE without normaliser or stripping tokens is handled")
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        characters = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._byte_ids = np.array([vocab[c] for c in characters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self._left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self._right = np.array([vocab[b] for _, b in pairs], np.int64)
        self._made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        made_at = {int(x): rank for rank, x in enumerate(self._made)}
        if any(made_at.get(int(x), -1) >= rank for rank, ab in enumerate(zip(self._left, self._right)) for x in ab):
            raise ValueError("a merge uses a symbol that is made after it")
        keys = self._left << 32 | self._right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        byte_of = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 for those that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._order[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, merged together over all of them."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.full(ends[-1] + 1, END, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        after[-1] = 0
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(positions: np.ndarray) -> None:
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(positions[a:b])

        note(np.flatnonzero(inside))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self._left[rank], self._right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run such as aaaa, every other one
                at = np.unique(at)
                fresh = np.append(True, after[at[:-1]] != at[1:])
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            merged = after[at]
            symbols[at], symbols[merged] = self._made[rank], GONE
            after[at] = after[merged]
            before[after[merged]] = at
            note(np.concatenate([before[at], at]))
        ids = symbols[symbols >= 0].astype(np.uint32).tobytes()
        stops = (4 * np.cumsum(symbols >= 0)[ends]).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), PIECES):
            some = pieces[start:start + PIECES]
            split = [WORDS.findall(piece) for piece in some]
            words = list({word for found in split for word in found})
            ids = dict(zip(words, self.encode_words([w.encode() for w in words])))
            ids |= {text: np.uint32(i).tobytes() for text, i in self.special.items()}
            for piece, found in zip(some, split):
                yield ids[piece] if piece in self.special else b"".join([ids[word] for word in found])

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, np.uint32).tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(definition: str) -> tuple[BytePairs, PieceEncoder]:
    """Kept by a Python worker from task to task."""
    pairs = BytePairs(definition)
    return pairs, PieceEncoder(pairs.encode_pieces, pairs.special, REMEMBERED)


def encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """doc_id and ids of batches of doc_id and text, within a task."""
    _, encoder = _codec(definition)
    for batch in batches:
        for part in slices(batch, most=SLICE):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(encoder.encode(part["text"]), pa.binary())],
                                             ["doc_id", "ids"])
    encoder.forget()


def decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """doc_id, ids and text of batches of doc_id and ids, within a task."""
    pairs, _ = _codec(definition)
    for batch in batches:
        for part in slices(batch, "ids", 4 * SLICE):
            texts = [pairs.decode(ids or b"") for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every row of
    ``docs`` (doc_id, text).  A null text has no ids.  Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encoded(batches, definition), f"doc_id {kind}, ids binary")


def decode_ids(rows: DataFrame, definition: str) -> DataFrame:
    """doc_id, ids and the decoded text of every row of ``rows`` (doc_id, ids);
    null ids decode to an empty text."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(
        lambda batches: decoded(batches, definition), f"doc_id {kind}, ids binary, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """:func:`encode_texts`, then :func:`decode_ids`, in one Python worker for
    each task, so that vocabulary and cache are held once."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decoded(encoded(batches, definition), definition), f"doc_id {kind}, ids binary, text string")
