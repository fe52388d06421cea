"""Token ids as directly addressable codes, with random access to any token.

Each id is split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id and a bitmap that says which ids go on; level 1 holds the next chunk
of just those, and so on.  Running counts over the bitmaps (rank directories)
lead from a position in one level to its place in the next, so a token is found
by a few look-ups and no block has to be decoded.

A store is a Parquet table with one row for each segment of about a million
ids.  Documents lie in ascending doc_id order, over segments and parts, and
each ends with an end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.llm.text_pieces import PieceEncoder, slices

SEGMENT = 1_000_000
#: Bytes of bitmap that one entry of a rank directory covers.
STEP = 64
LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"


def split_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        padded = np.append(bits, np.zeros(-len(bits) % STEP, np.uint8)).reshape(-1, STEP)
        counts = np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": np.append(np.uint32(0), counts[:-1]).astype(np.uint32).tobytes()})
        rest = rest[more] >> 8
    return levels


class TokenCodes:
    """Reads ids from the levels of a segment."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self._levels = [tuple(np.frombuffer(level[k], t) for k, t in
                              (("chunks", np.uint8), ("more", np.uint8), ("ranks", np.uint32))) for level in levels]

    def __len__(self) -> int:
        return len(self._levels[0][0]) if self._levels else 0

    def tokens(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``, each found on its own."""
        at, rows = np.asarray(positions, np.int64), np.arange(len(positions))
        ids = np.zeros(len(at), np.uint32)
        for depth, (chunks, more, ranks) in enumerate(self._levels):
            ids[rows] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            goes_on = (more[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            at, rows = at[goes_on], rows[goes_on]
            # Continuing ids before this one: by the directory, then within its step.
            window = (at // (8 * STEP) * STEP)[:, None] + np.arange(STEP)
            inside = more[np.minimum(window, len(more) - 1)]
            bits_left = np.clip(at[:, None] - 8 * window, 0, 8)
            inside = inside & ((1 << bits_left) - 1).astype(np.uint8)
            at = ranks[at // (8 * STEP)].astype(np.int64) + np.bitwise_count(inside).sum(axis=1, dtype=np.int64)
        return ids

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        ids = np.zeros(0, np.uint32)
        for chunks, more, _ in reversed(self._levels):
            upper, ids = ids, chunks.astype(np.uint32)
            ids[np.unpackbits(more, count=len(chunks), bitorder="little").astype(bool)] |= upper << np.uint32(8)
        return ids


@lru_cache(maxsize=1)
def library_encoder(definition: str, ordinary: bool = False) -> PieceEncoder:
    """Encodes by the tokenizers library, given a tokenizer file's JSON text.

    Pieces without inner white space are encoded in one call, set apart by line
    breaks.  With ``ordinary``, special strings in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = ordinary
    special = [] if ordinary else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    line_break = tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def encode(pieces: list[str]) -> list[bytes]:
        codes: dict[str, bytes] = {}
        words = [p for p in pieces if p[1:] and p.split() == [p.removeprefix(" ")]]
        for start in range(0, len(words), 10_000):
            some = words[start:start + 10_000]
            ids = np.array(tokenizer.encode_batch_fast(["\n".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(ids == line_break)
            data = ids.tobytes()
            codes.update(zip(some, [data[a:b] for a, b in zip(
                [0, *(4 * stops + 4).tolist()], [*(4 * stops).tolist(), len(data)])], strict=True))
        rest = [p for p in pieces if p not in codes]
        found = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        codes.update(zip(rest, [np.array(x.ids, np.uint32).tobytes() for x in found]))
        return [codes[p] for p in pieces]

    return PieceEncoder(encode, special)


def _segments(definition: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stop = library_encoder(definition), np.uint32(end).tobytes()
        part, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            levels = split_levels(np.frombuffer(b"".join(ids), np.uint32))
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": number, "n_tokens": size // 4, "doc_ids": names,
                "lengths": [len(x) // 4 for x in ids], "levels": levels}], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())),
                ("levels", pa.list_(pa.struct([(k, pa.binary()) for k in ("chunks", "more", "ranks")])))])
            for some in slices(batch):
                for name, code in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"])):
                    names.append(name)
                    ids.append(code + stop)
                    size += len(ids[-1])
                    if size >= 4 * SEGMENT:
                        yield segment()
                        number, names, ids, size = number + 1, [], [], 0
        if ids:
            yield segment()
    return run


def write_tokens(docs: DataFrame, path: str, definition: str, end: int = 0) -> None:
    """Encode every row of ``docs`` (doc_id, text) into a new token store at ``path``.

    A null text is empty.  Null doc_ids come first; rows that repeat a doc_id
    all stay, side by side.  ``definition`` is the JSON text of a tokenizer file.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_segments(definition, end), f"part int, segment int, n_tokens long, doc_ids array<{kind}>, "
                                             f"lengths array<long>, levels {LEVELS}")
     .write.option("compression", "zstd").parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store, each with start, the number of ids before it.

    Sums run over the parts first and then within each, on counts alone.
    """
    table = spark.read.parquet(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("part_start"))
    inner = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.select("part", "segment", F.coalesce(F.sum("n_tokens").over(inner), F.lit(0)).alias("ahead"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("ahead")).alias("start"))
    return table.join(starts, ["part", "segment"])


def document_digests(segments: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document, from its stored ids.

    The checksum is over the ids as little-endian unsigned 32-bit integers,
    with the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k] for c in batch.schema.names}
                data = TokenCodes(row["levels"].as_py()).all().tobytes()
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(row["start"].as_py() + ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.select("start", "doc_ids", "lengths", "levels").mapInArrow(
        run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
