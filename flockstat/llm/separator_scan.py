"""Token counts of documents in flat token files that have no index.

A flat file is a run of ids in which only an end-of-document id tells documents
apart.  It is stored in blocks of equal length that documents cross freely.
Each block is searched for the end id in one array operation; a prefix scan
over the blocks, one row each, then finds which document every end id closes
and where that document began, however many blocks ago.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstat.llm.text_pieces import slices
from flockstat.llm.token_codes import library_encoder

BLOCK = 1_000_000


def write_flat_tokens(docs: DataFrame, path: str, definition: str, end: int) -> None:
    """Encode ``docs`` (doc_id, text) into flat files under the new folder ``path``.

    Its rows hold file, block and ids (little-endian, 16 bits where the end id
    fits), and doc_ids, the names of the documents written since the last block,
    which the scan does not need.  A null text is empty.  Special strings are ordinary text, so
    only the writer sets end ids.
    """
    width = np.uint16 if end < 1 << 16 else np.uint32
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, block = library_encoder(definition, True), TaskContext.get().partitionId(), 0
        names, rest, name_type = [], np.zeros(0, width), None

        def out(ids: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int32()), pa.array([block], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([names], pa.list_(name_type))], ["file", "block", "ids", "doc_ids"])

        for batch in batches:
            name_type = batch.schema.field("doc_id").type
            for some in slices(batch):
                names += some["doc_id"].to_pylist()
                ids = [np.append(np.frombuffer(x, np.uint32), np.uint32(end)) for x in encoder.encode(some["text"])]
                rest = np.concatenate([rest, np.concatenate(ids).astype(width)])
                while len(rest) >= BLOCK:
                    yield out(rest[:BLOCK])
                    block, names, rest = block + 1, [], rest[BLOCK:]
        if len(rest) or names:
            yield out(rest)

    (docs.select("doc_id", "text").mapInArrow(run, f"file int, block int, ids binary, doc_ids array<{kind}>")
     .write.option("compression", "zstd").parquet(path))


def scan_separators(blocks: DataFrame, end: int) -> DataFrame:
    """The documents of flat token files, from ``blocks`` (file, block, ids).

    Returns file, position (of the document in its file, from 0), start (ids
    ahead of it) and n_tokens, without the end id.  Ids after a file's last end
    id are a document too.  An empty file has none.
    """
    width = np.uint16 if end < 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, width) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array(map(len, ids), pa.int64()),
                 pa.array([np.flatnonzero(x == end) for x in ids], pa.list_(pa.int64()))],
                ["file", "block", "n_ids", "ends"])

    found = blocks.select("file", "block", "ids").mapInArrow(run, "file int, block int, n_ids long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("ahead", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    last = F.col("ahead") + F.try_element_at("ends", F.lit(-1)) + 1
    placed = (placed.withColumn("closed", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
              .withColumn("open", F.coalesce(F.max(F.when(F.size("ends") > 0, last)).over(before), F.lit(0)))
              .withColumn("final", F.lead("block").over(order).isNull()))
    total = F.col("ahead") + F.col("n_ids")
    ends = F.transform("ends", lambda x: x + F.col("ahead"))
    loose = F.col("final") & (total > F.greatest(F.coalesce(last, F.lit(0)), "open"))
    ends = F.when(loose, F.concat(ends, F.array(total))).otherwise(ends)
    starts = F.concat(F.array("open"), F.transform("ends", lambda x: x + F.col("ahead") + 1))
    return (placed.select("file", "closed", starts.alias("starts"), F.posexplode(ends).alias("k", "stop"))
            .select("file", (F.col("closed") + F.col("k")).alias("position"),
                    F.get("starts", F.col("k")).alias("start"), (F.col("stop") - F.get("starts", F.col("k"))).alias("n_tokens")))


def named_counts(blocks: DataFrame, end: int) -> DataFrame:
    """doc_id, file, start and n_tokens of each document that
    :func:`write_flat_tokens` wrote, by its place in its file."""
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    names = blocks.select("file", "block", "doc_ids").withColumn(
        "ahead", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)))
    names = names.select("file", "ahead", F.posexplode("doc_ids").alias("k", "doc_id")).select(
        "file", (F.col("ahead") + F.col("k")).alias("position"), "doc_id")
    return scan_separators(blocks, end).join(names, ["file", "position"]).select("doc_id", "file", "start", "n_tokens")
