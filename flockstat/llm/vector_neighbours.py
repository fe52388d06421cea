"""Near-duplicate embeddings found by NN-descent.

A graph of each vector's nearest neighbours starts from cells of random
projections and is refined by joining it with itself: neighbours of neighbours
are compared, and a list keeps the best.  It has settled when a round changes
next to nothing.  Neighbours that pass the threshold hang together in groups.
In a dense group lists are saturated, all their entries passing, and may hide
links to other groups.  Such lists get as many places again for neighbours
outside the group, until no list is full of links that join groups.  Within a
group all vectors are compared tile by tile in double precision.  An audit compares a sample of vectors with all others; while
it finds too many links across groups, the graph is refined from further cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.operators.graph import connected_components
from flockstat.session import store

#: Vectors of a cell or tile, and pairs of vectors compared at once.
CELL, PAIRS = 1000, 50_000
#: Room for rounding in the search; links are decided on doubles.
SLACK = 1e-4


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1).astype(kind)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """node, label and vector (bytes of doubles, length 1) of the ``vectors``
    (vec_id, label, embedding) that can link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in batch["embedding"].to_pylist():
                x = np.array([np.nan if v is None else v for v in values], float)
                peak = np.abs(x).max(initial=0)
                usable = np.isfinite(peak) and peak > 0
                found.append((x / peak / np.linalg.norm(x / peak)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(found, pa.binary())],
                                             ["node", "label", "vector"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    rows = vectors.select("vec_id", "label", "embedding").dropna()
    return rows.mapInArrow(run, f"node {kinds['vec_id']}, label {kinds['label']}, vector binary").where("vector is not null")


def _cells(nodes: DataFrame, seed: int) -> DataFrame:
    """``nodes`` with the cell each falls in: vectors of one label and length on
    the same side of random planes, more planes for larger labels and none for
    those that fit in a cell."""
    sizes = nodes.groupBy("label", F.length("vector").alias("length")).count().select(
        F.col("label").alias("_label"), "length",
        F.when(F.col("count") <= CELL, 0).otherwise(F.ceil(F.log2(F.col("count") / CELL + 1))).cast("int").alias("planes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for vector, planes in zip(batch["vector"].to_pylist(), batch["planes"].to_pylist()):
                x = np.frombuffer(vector, np.float64)
                normals = np.random.default_rng(seed).standard_normal((planes, len(x)))
                sides.append(int("1" + "".join("01"[int(s)] for s in normals @ x > 0), 2))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "component", "label", "vector")), pa.array(sides, pa.int64())],
                                             ["node", "component", "label", "vector", "side"])

    kinds = {c: nodes.schema[c].dataType.simpleString() for c in ("node", "label")}
    placed = (nodes.join(sizes, (F.col("label") == F.col("_label")) & (F.length("vector") == F.col("length")))
              .select("node", "component", "label", "vector", "planes")
              .mapInArrow(run, f"node {kinds['node']}, component {kinds['node']}, label {kinds['label']}, vector binary, side long"))
    placed, _ = store(placed.withColumn("length", F.length("vector")), "cells")
    full = placed.groupBy("label", "length", "side").agg(F.ceil(F.count("*") / CELL).cast("long").alias("chunks"))
    return placed.join(full, ["label", "length", "side"]).withColumn(
        "chunk", F.pmod(F.xxhash64("node", F.lit(seed)), "chunks"))


def _best_in_cell(k: int, schema: pa.Schema):
    def run(cell: pa.Table) -> pa.Table:
        x, names = _matrix(cell["vector"], np.float32), cell["node"].to_numpy()
        if len(x) < 2:
            return schema.empty_table()
        near, group = x @ x.T, np.unique(cell["component"].to_numpy(), return_inverse=True)[1]
        near[group[:, None] == group] = -2
        best = np.argpartition(-near, min(k, len(x) - 1) - 1, axis=1)[:, :min(k, len(x) - 1)]
        near = np.take_along_axis(near, best, 1).ravel().astype(float)
        outside = near > -1.5
        return pa.table([np.repeat(names, best.shape[1])[outside], names[best].ravel()[outside], near[outside]], schema=schema)
    return run


def _neighbours_of_neighbours(schema: pa.Schema):
    """Pairs that meet at a hub and would enter a list: one is in the hub's list,
    the other there too or listing the hub, one of the two is new, and they are
    of different components."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("hub")
        x, names = _matrix(table["vector"], np.float32), table["member"].to_numpy()
        hubs, floor = table["hub"].to_numpy(), table["floor"].to_numpy()
        group = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        own, fresh = (table[c].to_numpy() for c in ("own", "fresh"))
        starts = np.searchsorted(hubs, hubs, side="left")
        sizes, out = np.searchsorted(hubs, hubs, side="right") - starts, []
        listed = np.flatnonzero(own)
        load = np.cumsum(sizes[listed])
        for part in np.split(listed, np.searchsorted(load, np.arange(PAIRS, load[-1] if len(load) else 0, PAIRS))):
            a = np.repeat(part, sizes[part])
            b = np.arange(len(a)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part]) + starts[a]
            keep = (group[a] != group[b]) & (fresh[a] | fresh[b])
            a, b = a[keep], b[keep]
            near = np.einsum("ij,ij->i", x[a], x[b])
            for p, q in ((a, b), (b, a)):
                better = near > floor[p]
                out.append(pa.table([names[p[better]], names[q[better]], near[better].astype(float)], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()
    return run


def _best(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` best neighbours of each node; an entry met before isn't fresh."""
    order = Window.partitionBy("node").orderBy(F.col("near").desc(), "other")
    return (lists.groupBy("node", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))


def _nearest_outside(nodes: DataFrame, within: DataFrame | None, lists: DataFrame | None, k: int,
                     settled: float, seed: int) -> DataFrame:
    """The ``k`` nearest neighbours of ``nodes`` (node, component, label, vector)
    outside their components: node, other, near and fresh.

    ``lists`` has those known so far.  Neighbours ``within`` components only
    lead the way.
    """
    kind, name = nodes.schema["node"].dataType.simpleString(), nodes.select("node").limit(0).toArrow().schema.field("node").type
    schema, ddl = pa.schema([("node", name), ("other", name), ("near", pa.float64())]), f"node {kind}, other {kind}, near double"
    count = nodes.count()
    for turn in range(2):
        found = _cells(nodes, seed + turn).groupBy("label", "length", "side", "chunk").applyInArrow(
            _best_in_cell(k, schema), ddl).withColumn("fresh", F.lit(True))
        lists, _ = store(_best(found if lists is None else lists.unionByName(found), k), "neighbours")
    while lists.where("fresh").count() > settled * k * count:
        floors = lists.groupBy("node").agg(F.when(F.count("*") >= k, F.min("near")).otherwise(-2.0).alias("floor"))
        every = lists if within is None else lists.unionByName(within)
        pairs = every.select(F.col("node").alias("hub"), F.col("other").alias("member"), F.lit(True).alias("own"), "fresh").unionByName(
            every.select(F.col("other").alias("hub"), F.col("node").alias("member"), F.lit(False).alias("own"), "fresh"))
        pairs = pairs.groupBy("hub", "member").agg(F.max("own").alias("own"), F.max("fresh").alias("fresh"))
        members = (nodes.select("node", "component", "vector").join(floors, "node", "left").fillna(-2.0, ["floor"])
                   .withColumnRenamed("node", "member"))
        found = (pairs.join(members, "member").groupBy(F.pmod(F.xxhash64("hub"), F.lit(count // CELL + 1)))
                 .applyInArrow(_neighbours_of_neighbours(schema), ddl))
        old = lists.withColumn("fresh", F.lit(False))
        lists, _ = store(_best(old.unionByName(found.withColumn("fresh", F.lit(True))), k), "neighbours")
    return lists.withColumn("fresh", F.lit(False))


def _reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of ``linked`` the first row that links lead to; -1 without a link."""
    of_row, of_column = (np.full(n, -1) for n in linked.shape)
    columns_first = np.ascontiguousarray(linked.T)
    for first in np.flatnonzero(linked.any(axis=1)):
        rows = np.array([first] if of_row[first] < 0 else [], int)
        while len(rows):
            of_row[rows] = first
            columns = np.flatnonzero(linked[rows].any(axis=0) & (of_column < 0))
            of_column[columns] = first
            rows = np.flatnonzero(columns_first[columns].any(axis=0) & (of_row < 0))
    return of_row, of_column


def _tile(threshold: float, schema: pa.Schema):
    """Per vector of a tile, how many of the other side link with it, and a
    partner; the partners hold together all that the tile's links do."""
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        side = tile["row"].to_numpy()
        rows, others = (tile.filter(pa.array(s)) for s in (side, ~side))
        x, alone = _matrix(rows["vector"]) if len(rows) else None, tile["at"][0] == tile["to"][0]
        if x is None or not (alone or len(others)):
            return schema.empty_table()
        linked = x @ (x if alone else _matrix(others["vector"])).T >= threshold
        if alone:
            np.fill_diagonal(linked, False)
        names, out = rows["node"], []
        for part, links, first in zip((rows, rows if alone else others), (linked.sum(axis=1), linked.sum(axis=0)), _reached(linked)):
            some = first >= 0
            # Within one side rows and columns are the same vectors, counted once.
            counted = links[some] * (not (alone and out))
            out.append(pa.table([part["node"].filter(pa.array(some)), counted, names.take(pa.array(first[some]))], schema=schema))
        return pa.concat_tables(out)
    return run


def _group_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """node, links and partner for every vector and tile of its group."""
    kind, name = nodes.schema["node"].dataType.simpleString(), nodes.select("node").limit(0).toArrow().schema.field("node").type
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("long").alias("tiles"))
    rows = nodes.join(groups, "node").join(tiles, "component").withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
    # Two parts of a group meet once, in the tile named by the lower and the higher.
    sides = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "component", F.least("own", "met").alias("at"), F.greatest("own", "met").alias("to"), "node", "vector",
        (F.col("own") <= F.col("met")).alias("row"))
    return sides.groupBy("component", "at", "to").applyInArrow(
        _tile(threshold, pa.schema([("node", name), ("links", pa.int64()), ("partner", name)])),
        f"node {kind}, links long, partner {kind}")


def _audit(nodes: DataFrame, few: int, sample: int, threshold: float, seed: int) -> tuple[float, DataFrame]:
    """How much of their links vectors have within their component, and links that lead out.

    ``nodes`` (node, component, label, vector, full) are distinct vectors.  Of
    those with full lists and of the others, up to ``sample`` each are compared
    with all.  The share of links found is averaged over vectors, apart for
    those with at most ``few`` links and for those with more; the lower counts.
    """
    order = F.xxhash64("node", F.lit(seed))
    chosen = [row for full in (True, False) for row in nodes.where(F.col("full") == full).orderBy(order).limit(sample).collect()]
    queries: dict[tuple, list] = {}
    for row in chosen:
        queries.setdefault((row.label, len(row.vector)), []).append(row)
    kind, name = nodes.schema["node"].dataType.simpleString(), nodes.select("node").limit(0).toArrow().schema.field("node").type
    schema = pa.schema([("src", name), ("dst", name), ("links", pa.int64()), ("found", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label: dict[tuple, list[int]] = {}
            for k, (label, vector) in enumerate(zip(batch["label"].to_pylist(), batch["vector"].to_pylist())):
                by_label.setdefault((label, len(vector)), []).append(k)
            for key, places in by_label.items():
                asked = queries.get(key)
                if asked:
                    some = batch.take(pa.array(places))
                    x = np.frombuffer(b"".join([r.vector for r in asked]), np.float64).reshape(len(asked), -1)
                    names, groups = some["node"].to_numpy(zero_copy_only=False), some["component"].to_numpy(zero_copy_only=False)
                    linked = x @ _matrix(some["vector"]).T >= threshold
                    linked &= np.array([r.node for r in asked])[:, None] != names
                    missed = linked & (np.array([r.component for r in asked])[:, None] != groups)
                    links, lost = linked.sum(axis=1), missed.sum(axis=1)
                    rows = [(asked[i].node, names[missed[i].argmax()] if lost[i] else None, links[i], links[i] - lost[i])
                            for i in np.flatnonzero(links)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                                     [pa.array([], f.type) for f in schema], schema=schema)

    seen, _ = store(nodes.select("node", "component", "label", "vector").mapInArrow(
        run, f"src {kind}, dst {kind}, links long, found long"), "audit")
    shares = (seen.groupBy("src").agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
              .groupBy(F.col("links") <= few).agg(F.avg(F.col("found") / F.col("links")).alias("share")))
    return min((row.share for row in shares.collect()), default=1.0), seen.where("dst is not null").select("src", "dst")


def near_vectors(vectors: DataFrame, threshold: float = 0.98, k: int = 8, recall: float = 0.99,
                 settled: float = 0.002, sample: int = 2000) -> DataFrame:
    """Groups of ``vectors`` (vec_id, label, embedding) that are nearly equal.

    Vectors of equal label link when their cosine is at least ``threshold``.
    Returns one row per input row: vec_id, n_links (vectors linked directly),
    component_id (smallest vec_id that links lead to) and kept.

    Vectors link with nothing if they or their label are null, if they are
    zero or if a component is null or not finite; lengths must agree too.  Rows
    that repeat a vec_id count as one vector.  No link is below the threshold.
    Of its links a vector has a share of ``recall`` on average, as the audit of
    up to ``sample`` vectors in dense groups and as many others measures, both
    for vectors with few links and for those with many.
    """
    nodes, _ = store(unit_vectors(vectors).dropDuplicates(["node"]), "vectors")
    # Equal vectors are one in the search, so that they can't fill all lists.
    equal = nodes.groupBy("label", "vector").agg(F.min("node").alias("head"))
    copies, _ = store(nodes.join(equal, ["label", "vector"]).select("node", "head"), "equal-vectors")
    single, _ = store(equal.select(F.col("head").alias("node"), "label", "vector"), "distinct-vectors")
    same = copies.select(F.col("node").alias("src"), F.col("head").alias("dst"))
    missed, saturated = same.limit(0), single.select("node").limit(0)
    searched, within, lists, seed = single.withColumn("component", F.col("node")), None, None, 0
    while True:
        lists, seed = _nearest_outside(searched, within, lists, k, settled, seed), seed + 2
        full = lists.groupBy("node").agg(F.count("*").alias("n"), F.min("near").alias("last")).where(
            (F.col("n") >= k) & (F.col("last") >= threshold - SLACK))
        every = lists if within is None else lists.unionByName(within)
        close = every.where(F.col("near") >= threshold - SLACK).select(F.col("node").alias("src"), F.col("other").alias("dst"))
        groups = connected_components(close.unionByName(same).unionByName(missed))
        placed, _ = store(single.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
        # Two vectors whose link is in neither list have both lists full.
        searched, _ = store(placed.join(full, "node", "left_semi"), "saturated")
        saturated = saturated.unionByName(searched.select("node"))
        if searched.isEmpty():
            dense = saturated.distinct().withColumn("full", F.lit(True))
            found, more = _audit(placed.join(dense, "node", "left").fillna(False, ["full"]), k, sample, threshold, seed)
            missed = missed.unionByName(more)
            if found >= recall:
                groups = connected_components(groups.toDF("src", "dst").unionByName(more))
                break
            searched = placed
        one, two = (placed.select(F.col("node").alias(n), F.col("component").alias(c)) for n, c in (("node", "c1"), ("other", "c2")))
        every, _ = store(every.join(one, "node").join(two, "other").select(
            "node", "other", "near", "fresh", (F.col("c1") == F.col("c2")).alias("same")), "known-neighbours")
        within, lists = every.where("same").drop("same"), every.where("not same").drop("same")
    links, _ = store(_group_links(nodes, groups, threshold), "vector-links")
    final = connected_components(links.select(F.col("node").alias("src"), F.col("partner").alias("dst")).unionByName(same))
    totals = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(totals.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .join(final.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
