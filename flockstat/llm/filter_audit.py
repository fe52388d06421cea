"""How filters interact: what each removes in every order of applying them.

A document fails some of five filters, so it survives some of their 32 subsets.
One 32-bit word holds that: bit ``s`` is set if the document passes all filters
of subset ``s``.  Adding up the words bit by bit gives the survivors of every
subset, and with them each step of all 120 orders.  The sums are taken with
carry-save adders, which add three words at a time for all 32 bits at once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstat.llm.text_pieces import slices, word_blocks
from flockstat.session import store

#: A: too short, B: repeats its words, C: shouts, D: holds symbols, E: a copy.
FILTERS = "ABCDE"
#: The subsets that a document survives, by the set of filters it fails.
SURVIVED = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], np.uint32)

_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))


def count_words(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct words, which ASCII white space separates."""
    total, seen = 0, set()
    for block in word_blocks(text):
        words = block.split()
        total += len(words)
        seen.update(words)
    return total, len(seen)


def _own_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch):
            texts = pc.fill_null(rows["text"], "")
            failed, digests = [], []
            for text, length in zip(texts.cast(pa.binary()).to_pylist(), pc.utf8_length(texts).to_pylist()):
                words, distinct = count_words(text)
                capitals = len(text) - len(text.translate(None, _CAPITALS))
                failed.append((words < 50) | (100 * distinct < 65 * words) << 1 | (100 * capitals > 5 * length) << 2
                              | (_SYMBOL.search(text) is not None) << 3)
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pc.fill_null(rows["source"], ""), pa.array(failed, pa.int32()),
                                              pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and the set of filters that each row of ``docs`` (doc_id, text, source) fails.

    Bit 0 of ``failed`` stands for filter A.  A copy is a text that a smaller
    doc_id has too; a null doc_id counts as greater than all.  Only the first
    doc_id of each text is looked up, and by itself, so many copies of one text
    never meet in one task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows, _ = store(docs.select("doc_id", "text", "source").mapInArrow(
        _own_failures, f"doc_id {kind}, part string, failed int, digest binary"), "failures")
    first = rows.groupBy(F.col("digest").alias("text")).agg(F.min("doc_id").alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("text"))
    copy = F.when(F.col("text").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, is_first, "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How often each of the 32 bits is set along the last axis of ``words``."""
    totals, weight = np.zeros((*words.shape[:-1], 32), np.int64), 1
    while words.shape[-1]:
        carries = [words[..., :0]]
        while words.shape[-1] > 2:
            third = words.shape[-1] // 3
            a, b, c = (words[..., k * third:(k + 1) * third] for k in range(3))
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[..., 3 * third:]], axis=-1)
        totals += weight * (words[..., None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=-2, dtype=np.int64)
        words, weight = np.concatenate(carries, axis=-1), 2 * weight
    return totals


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch["part"].dictionary_encode()
        which = parts.indices.to_numpy()
        order = np.argsort(which, kind="stable")
        words = SURVIVED[batch["failed"].to_numpy()][order]
        marks = [batch[c].to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic")]
        words = np.stack([words, *(np.where(mark, words, np.uint32(0)) for mark in marks)])
        cuts = np.cumsum(np.bincount(which))[:-1]
        sums = np.stack([positional_popcount(x) for x in np.split(words, cuts, axis=1)])
        names = parts.dictionary.take(pa.array(np.repeat(np.arange(len(sums)), 32)))
        yield pa.RecordBatch.from_arrays(
            [names, pa.array(np.tile(np.arange(32, dtype=np.int32), len(sums))), *(pa.array(sums[:, k].ravel()) for k in range(3))],
            ["part", "subset", "n", "good", "toxic"])


def subset_survivors(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part that pass all filters of each subset: part, subset, n, good, toxic.

    ``failures`` holds doc_id, part and failed, and ``labels`` doc_id, quality
    and toxic.  A document is good if any of its labels has quality 1, and
    toxic if any has toxic 1.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = failures.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    sums = rows.mapInArrow(_survivors, "part string, subset int, n long, good long, toxic long")
    return sums.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def order_steps() -> list[dict]:
    """Every step of every order: its filter, and the subsets applied before and after it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": own, "before": before, "after": before | own})
            before |= own
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, in each part of ``docs``.

    ``docs`` holds doc_id, text (null: empty) and source (null: the part ``''``);
    for ``labels`` see :func:`subset_survivors`.  Returns part, filter_order,
    step, kept, removed, redundant (fail this filter, but went earlier),
    unique_fails (fail no other filter), good_lost and toxic_lost (of those
    removed), and shapley (removed by this filter, summed over all orders).
    Repeated rows count each time; no documents, no rows.
    """
    survivors = subset_survivors(failed_filters(docs), labels)
    counts = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("by"))
    steps = F.from_json(F.lit(json.dumps(order_steps())),
                        "array<struct<filter_order:string,step:int,own:int,before:int,after:int>>")
    rows = counts.select("part", "by", F.explode(steps).alias("at")).select("part", "by", "at.*")

    def left(subset, count: str = "n"):
        return F.col("by")[subset][count]

    every = F.lit((1 << len(FILTERS)) - 1)
    removed = left(F.col("before")) - left(F.col("after"))
    return rows.select(
        "part", "filter_order", "step", left(F.col("after")).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(F.col("own")) - removed).alias("redundant"),
        (left(every - F.col("own")) - left(every)).alias("unique_fails"),
        *[(left(F.col("before"), c) - left(F.col("after"), c)).alias(f"{c}_lost") for c in ("good", "toxic")],
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"))
