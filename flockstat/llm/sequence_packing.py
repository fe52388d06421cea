"""Packing documents into training sequences without changing their order.

The tokens of all documents form one stream, and a sequence is a window of it.
Windows may end between documents or sentences, or for a higher price every
:data:`GRID` tokens.  Dynamic programming chooses the ends that cost least in
padding and cuts together.  The cheapest start of a window moves along with its
end in a monotone queue, so the work grows with the number of places to cut.

A sequence is padded to full length unless its length is a power of two, as
training batches exist for those lengths.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flockstat.llm.text_pieces import PieceEncoder, slices, word_blocks

#: Tokens between places where a window may end inside a sentence.
GRID = 64
#: Tokens that are planned at once, and bytes of text encoded at once.
HORIZON, SLICE = 1_000_000, 4_000_000


class Prices(NamedTuple):
    """What a cut costs, in tokens of padding, by where it falls; and every sequence."""

    sentence: int = 4
    inside: int = 24
    sequence: int = 8


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> tuple[PieceEncoder, np.ndarray]:
    """An encoder for the tokenizer file with the JSON text ``definition``, and
    for each id whether it ends a sentence.

    For tokenizers that never join tokens over white space and have a special
    token.  A full stop after an abbreviation counts as the end of a sentence.
    """
    from tokenizers import Tokenizer

    # Spark runs a task on every core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if re.search(r"[.!?][\"')\]]*(</w>)?$", token)]] = True
    special = {t.content: np.uint32(i).tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
    mark = min(special)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        # Many pieces in one call, set apart by a special token.
        for start in range(0, len(pieces), 20_000):
            some = pieces[start:start + 20_000]
            text = mark.join(["" if p in special else p for p in some])
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            stops = (4 * np.flatnonzero(ids == np.frombuffer(special[mark], np.uint32))).tolist()
            data = ids.tobytes()
            for piece, a, b in zip(some, [0, *(x + 4 for x in stops)], [*stops, len(data)], strict=True):
                yield special.get(piece) or data[a:b]

    return PieceEncoder(encode, special), ends


def padding(length: int, size: int) -> int:
    """Tokens that fill up a sequence of ``length``."""
    return 0 if length & (length - 1) == 0 else size - length


def cheapest_windows(places: np.ndarray, prices: Sequence[int], size: int, each: int) -> list[int]:
    """The places at which windows end so that padding and prices add up to the least.

    ``places`` rise from 0 by at most ``size``.  Cutting at one costs its entry
    of ``prices``, and every window costs ``each``.
    """
    # Windows of a shorter power of two: which place each could start from.
    short = [(end, start) for width in 2 ** np.arange(int(size).bit_length()) if width < size
             for start in [np.searchsorted(places, places - width)] for end in [np.flatnonzero(places[start] == places - width)]]
    ends = np.concatenate([end for end, _ in short])
    order = np.argsort(ends, kind="stable")
    starts = np.concatenate([start[end] for end, start in short])[order].tolist()
    stops = np.cumsum(np.bincount(ends, minlength=len(places))).tolist()

    at = places.tolist()
    cost, came_from = [0] * len(at), [0] * len(at)
    queue, head = deque([0]), [0] * len(at)
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - size:
            queue.popleft()
        start = queue[0]
        least = head[start] + size - at[j]
        for i in starts[stops[j - 1]:stops[j]]:
            if cost[i] < least:
                start, least = i, cost[i]
        cost[j], came_from[j] = least + prices[j] + each, start
        # Padding falls as a window's start moves back, so starts compare by cost plus place.
        head[j] = cost[j] + at[j]
        while queue and head[queue[-1]] >= head[j]:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = came_from[j]
    return chosen[::-1]


def _plan(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, size: int, prices: Prices, last: bool) -> list[int]:
    """Ends of the windows over ``ids``.  At the end of the stream, the last tokens may be cut anywhere."""
    price = np.full(len(ids) + 1, -1)
    price[::GRID] = prices.inside
    if last:
        price[-size:] = prices.inside
    price[1:][sentence_ends[ids]] = prices.sentence
    price[doc_ends] = 0
    places = np.flatnonzero(price >= 0)
    return cheapest_windows(places, price[places].tolist(), size, prices.sequence)


def pack_documents(docs: DataFrame, definition: str, size: int = 2048, end: int = 1, prices: Prices = Prices()) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in exactly one sequence of at most ``size``.

    Returns the pieces of documents: doc_id, start (its document's tokens before
    it), doc_tokens (of the whole document with its end id), sequence_id, offset
    (its place there) and ids (little-endian unsigned 32-bit integers).

    Documents keep the order in which their partition holds them, and each
    partition is a stream of its own.  A null text is empty and gives the end id
    alone; rows that repeat or lack a doc_id are documents of their own.
    ``definition`` is the JSON text of a tokenizer file, see :func:`word_encoder`.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sentence_ends = word_encoder(definition)
        sequence, name_type = TaskContext.get().partitionId() << 33, None
        # Documents not yet packed, or what is left of them: doc_id, start, ids.
        waiting: list[tuple[object, int, np.ndarray]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            ids = np.concatenate([x for _, _, x in waiting])
            stops = np.cumsum([len(x) for _, _, x in waiting])
            ends = np.array(_plan(ids, stops, sentence_ends, size, prices, last))
            if not last:
                ends = ends[:-1]  # what follows may still join the last window
            bounds = np.unique(np.concatenate([[0], ends, stops[stops < ends[-1]]]))
            begin, length = bounds[:-1], np.diff(bounds)
            doc, window = np.searchsorted(stops, begin, side="right"), np.searchsorted(ends, begin, side="right")
            firsts = np.array([start for _, start, _ in waiting]) - np.append(0, stops[:-1])
            whole = np.array([start + len(x) for _, start, x in waiting])
            data = ids.tobytes()
            out = pa.RecordBatch.from_arrays(
                [pa.array([waiting[k][0] for k in doc.tolist()], name_type), pa.array(firsts[doc] + begin), pa.array(whole[doc]),
                 pa.array(sequence + window), pa.array(begin - np.append(0, ends)[window]),
                 pa.array([data[4 * a:4 * (a + n)] for a, n in zip(begin.tolist(), length.tolist())], pa.binary())],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(ends)
            k = int(np.searchsorted(stops, ends[-1], side="right"))
            done = ends[-1] - (stops[k - 1] if k else 0)
            waiting = [(name, start + (done if not i else 0), x[done if not i else 0:])
                       for i, (name, start, x) in enumerate(waiting[k:])]
            return out

        tokens = 0
        for batch in batches:
            name_type = batch.schema.field("doc_id").type
            for rows in slices(batch, most=SLICE):
                texts = [x or b"" for x in rows["text"].cast(pa.binary()).to_pylist()]
                blocks = [list(word_blocks(x, SLICE)) for x in texts]
                flat = pa.record_batch([pa.array([x for some in blocks for x in some], pa.binary()).cast(pa.string())], ["text"])
                codes = (code for some in slices(flat, most=SLICE) for code in encoder.encode(some["text"]))
                for name, some in zip(rows["doc_id"].to_pylist(), blocks):
                    ids = np.frombuffer(b"".join([next(codes) for _ in some]), np.uint32)
                    waiting.append((name, 0, np.append(ids, np.uint32(end))))
                    tokens += len(waiting[-1][2])
                    if tokens >= HORIZON:
                        yield packed(False)
                        tokens = sum(len(x) for _, _, x in waiting)
        if waiting:
            yield packed(True)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary")
