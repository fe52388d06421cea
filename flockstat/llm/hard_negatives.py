"""Hard negatives for contrastive training, by lists that similar anchors share.

Anchors are clustered by direction.  For each cluster the candidates are sorted
once, by the highest score that any of its members can reach with them: a
candidate's length times the cosine of its angle to the cluster's centre, less
the widest angle of a member.  Every member walks that list from the top and
stops for certain when no later candidate can beat what it has found.

The search runs twice, for the rows of the same label nearest to each anchor
(its positives), then for rows of other labels that score just below each of
them.  Candidates are dealt out in slices of bounded size, and the anchors
pass each slice cluster by cluster, so a task holds one slice and a few anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.session import store

#: Candidates in a slice, anchors that walk a list together, and candidates they take at a time.
SLICE, MEMBERS, STEP = 50_000, 256, 1024
#: Clusters at most, and anchors that their centres are fitted on at most.
CLUSTERS, SAMPLE = 256, 20_000
FOUND = "anchor_id long, positive_id long, found_id long, score long"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each list, filled up with zeros where lengths differ."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each vector with each centre, which has length 1; 1 for a vector
    of zeros, which no angle can lead out of reach."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 0, np.clip(_products(vectors, centres) / np.maximum(norms, 1e-300), -1, 1), 1.0)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """``count`` directions at most, each the mean of the vectors nearest to it."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[:count]
    for _ in range(rounds if len(vectors) else 0):
        nearest = _products(unit, centres).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-300), centres)
    return centres


class SharedList:
    """The candidates of a slice in the order in which one cluster visits them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centre: np.ndarray, widest: float):
        norms = np.linalg.norm(vectors, axis=1)
        angles = np.arccos(_cosines(vectors, centre[None])[:, 0])
        reach = norms * np.cos(np.maximum(angles - widest, 0))
        self.order = np.lexsort([ids, -reach])
        # Rounding must not end a walk too early.
        self.reach = reach[self.order] + 1e-6 * norms.max(initial=0)
        self.ids, self.labels, self.vectors = ids, labels, vectors


class Wanted(NamedTuple):
    """What is searched for: one entry for each anchor, or for each of its positives."""

    member: np.ndarray
    least: np.ndarray
    most: np.ndarray


def walk(listed: SharedList, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, wanted: Wanted,
         same_label: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``count`` candidates for each entry of ``wanted``: entry, candidate's id and score.

    ``ids``, ``labels`` and ``vectors`` are those of the anchors.  A candidate
    scores between ``least`` and ``most``, and its label is the anchor's or not.
    """
    norms, least = np.linalg.norm(vectors, axis=1)[wanted.member], wanted.least.astype(float)
    entry, found, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
    open_entries, start = np.arange(len(least)), 0
    while start < len(listed.order):
        open_entries = open_entries[norms[open_entries] * listed.reach[start] >= least[open_entries]]
        if not len(open_entries):
            break
        some = listed.order[start:start + STEP]
        members, own = np.unique(wanted.member[open_entries], return_inverse=True)
        scores = _products(vectors[members], listed.vectors[some])
        fits = (labels[members][:, None] == listed.labels[some]) == same_label
        fits &= ids[members][:, None] != listed.ids[some]
        scores = np.where(fits, scores, np.nan)[own]
        row, column = np.nonzero((scores >= least[open_entries, None]) & (scores <= wanted.most[open_entries, None]))
        entry = np.concatenate([entry, open_entries[row]])
        found, score = np.concatenate([found, listed.ids[some][column]]), np.concatenate([score, scores[row, column]])
        order = np.lexsort([found, -score, entry])
        entry, found, score = entry[order], found[order], score[order]
        rank = np.arange(len(entry)) - np.searchsorted(entry, entry)
        full = rank == count - 1
        least[entry[full]] = score[full]
        entry, found, score = (x[rank < count] for x in (entry, found, score))
        start += STEP
    return entry, found, score


def _search(centres: np.ndarray, widest: dict[int, float], same_label: bool, count: int,
            percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over rows sorted by slice and cluster, the candidates of a slice (cluster -1) first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, candidates, listed, cluster = None, [], None, None, None
        for batch in batches:
            places = np.stack([batch["slice"].to_numpy(), batch["cluster"].to_numpy()])
            cuts = [0, *(1 + np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0))).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                here, now, some = places[0, start], places[1, start], batch.slice(start, stop - start)
                if here != part:
                    part, rows, candidates, cluster = here, [], None, None
                if now < 0:
                    rows.append(some)
                    continue
                if candidates is None:
                    if not rows:
                        continue  # no candidate fell into this slice
                    table = pa.Table.from_batches(rows).combine_chunks()
                    candidates = (table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks()))
                    rows = []
                if now != cluster:
                    listed, cluster = SharedList(*candidates, centres[now], widest[now]), now
                for first in range(0, some.num_rows, MEMBERS):
                    yield _found(listed, some.slice(first, MEMBERS), same_label, count, percent)
    return run


def _found(listed: SharedList, anchors: pa.RecordBatch, same_label: bool, count: int, percent: int) -> pa.RecordBatch:
    ids = anchors["vec_id"].to_numpy()
    if same_label:
        every = np.full(len(ids), np.inf)
        wanted, positives = Wanted(np.arange(len(ids)), -every, every), pa.nulls(len(ids), pa.int64())
    else:
        lists = anchors["positives"]
        positives, tops = (lists.flatten().field(k) for k in ("found_id", "score"))
        top = tops.to_numpy()
        wanted = Wanted(np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), top * percent / 100, top)
    entry, found, score = walk(listed, ids, anchors["label"].to_numpy(), _matrix(anchors["vector"]), wanted, same_label, count)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[wanted.member[entry]]), positives.take(pa.array(entry)), pa.array(found), pa.array(score.astype(np.int64))],
        ["anchor_id", "positive_id", "found_id", "score"])


def whole_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """vec_id, label, vector of whole numbers, and anchor; one row for each id.

    Left out are rows where the id, the label, the vector or one of its
    components is null, or a component isn't finite.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.col("label").cast("long").alias("label"), parts.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best negatives below it.

    ``vectors`` holds vec_id and label (integers) and embedding; ``is_anchor``
    says which rows are anchors.  Components are rounded down to whole numbers
    after multiplication by ``scale``, and rows score by their inner product,
    which is exact below 2**53; ties go to the smaller vec_id.  An anchor's
    positives are its first other rows of the same label.  Negatives have
    another label and score at least ``percent`` of the positive's score and at
    most as much as it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without negatives has no row.  Of rows that
    share a vec_id, the one with the smallest label and vector counts.  A
    shorter vector is filled up with zeros.  For what takes no part, see
    :func:`whole_vectors`.
    """
    rows, _ = store(whole_vectors(vectors, is_anchor, scale), "whole-vectors")
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    slices = max(1, -(-n_rows // SLICE))
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    centres = fit_centres(_matrix(sample), min(CLUSTERS, int(np.ceil(np.sqrt(n_anchors)))))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _cosines(_matrix(batch["vector"]), centres)
            best = cosines.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.astype(np.int32)), pa.array(cosines.max(axis=1))],
                                             [*batch.schema.names, "cluster", "cosine"])

    anchors, _ = store(anchors.mapInArrow(nearest, "vec_id long, label long, vector array<long>, cluster int, cosine double"), "anchors")
    widest = {r.cluster: float(np.arccos(r.cosine)) for r in anchors.groupBy("cluster").agg(F.min("cosine").alias("cosine")).collect()}
    no_positives = F.lit(None).cast("array<struct<found_id:long,score:long>>")
    candidates = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"), F.lit(-1).alias("cluster"),
                             "vec_id", "label", "vector", no_positives.alias("positives"))

    def search(members: DataFrame, same_label: bool, count: int) -> DataFrame:
        everywhere = members.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), *candidates.columns[1:])
        found = (candidates.unionByName(everywhere).repartition("slice").sortWithinPartitions("slice", "cluster")
                 .mapInArrow(_search(centres, widest, same_label, count, percent), FOUND))
        first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)

    near = search(anchors.withColumn("positives", no_positives), True, positives)
    near, _ = store(near.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives")), "positives")
    found = search(anchors.join(near, F.col("vec_id") == F.col("anchor_id")), False, negatives)
    scores = near.select("anchor_id", F.explode("positives").alias("p")).select(
        "anchor_id", F.col("p.found_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
