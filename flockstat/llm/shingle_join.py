"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact, and no step lists the pairs of a group:

1. A shingle that one document alone holds can't be shared.  Hashed shingles
   travel in packed blocks, a part of the hash range to each task, and only
   the repeated ones come back to their documents.
2. Two documents that are similar enough must share a token in the prefixes of
   their sets, under any order of all tokens.  Several orders are used, each
   with rare tokens first and its own order among equally rare ones.  Documents
   that share prefix tokens fall into one class; each order splits the classes
   of the one before, so a class is what passes all filters.
3. Within a class, similarities are computed from the sets.  Documents already
   joined by others aren't compared again, so a class of near copies costs a
   few comparisons for each.  A large class is dealt out in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.llm.text_pieces import slices
from flockstat.operators.graph import connected_components
from flockstat.session import store

#: Bits of a shingle's hash; the 16 bits above them hold a document's number.
BITS = np.uint64(48)
SLICE, NO_DOC = 4_000_000, (1 << 16) - 1
#: Bytes of text that are hashed at once, which takes some fifty times their room.
HASHED = 500_000
#: A token in this many documents of one slice is common everywhere.
COMMON = 16
#: Bytes of text whose shingles one part of the hash range holds in a task.
PART_BYTES = 32_000_000
#: Tokens of a class, or of a chunk of it, that one task compares.
CHUNK = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
_random = np.random.default_rng(5)
_BYTES, _BASE = (_random.integers(1, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (256, 8))


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = x * _BASE[1 + seed]
    x ^= x >> np.uint64(31)
    x = x * _BASE[7]
    return x ^ x >> np.uint64(29)


def shingles(texts: pa.Array, size: int) -> np.ndarray:
    """The distinct shingles of each text, sorted: the text's number in the top
    16 bits, 48 bits of hash below.

    Words are what ASCII white space separates, with A-Z in lower case.  A text
    of fewer than ``size`` words has all of them as its only shingle.
    """
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()),
                                         pa.scalar(b" ", pa.large_binary()))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    ends = ends[1:] - ends[0]
    inside = np.concatenate([[False], ~_GAP[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.full(lengths.max(), _BASE[0], np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    words = _mixed(np.add.reduceat(_BYTES[data[inside[1:-1]]] * powers[place], first))

    doc = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(doc, minlength=len(texts))
    stops = np.cumsum(counts)
    windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    at = np.arange(windows.sum()) + np.repeat(stops - counts - np.cumsum(windows) + windows, windows)
    stop, hashed = np.repeat(stops, windows), np.zeros(len(at), np.uint64)
    for k in range(size):
        inner = at + k < stop
        hashed = hashed * _BASE[6] + np.where(inner, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), windows)
    return np.unique(owner << BITS | _mixed(hashed) >> np.uint64(64 - 48))


def _pack(tokens: np.ndarray) -> bytes:
    """The low 48 bits of each token: first the upper 16 of all, which hardly change
    from one sorted token to the next and so compress well, then the lower 32."""
    return (tokens >> np.uint64(32)).astype("<u2").tobytes() + tokens.astype("<u4").tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    """The tokens of several packs, one after the other."""
    found = [np.frombuffer(data, "<u2", len(data) // 6).astype(np.uint64) << np.uint64(32)
             | np.frombuffer(data, "<u4", offset=len(data) // 3) for data in packed]
    return np.concatenate([np.zeros(0, np.uint64), *found])


def _slice_shingles(texts: pa.RecordBatch, size: int) -> np.ndarray:
    """:func:`shingles` of all rows, found for a few texts at a time."""
    found, first = [np.zeros(0, np.uint64)], 0
    for some in slices(texts, most=HASHED):
        found.append(shingles(some["text"], size) + (np.uint64(first) << BITS))
        first += some.num_rows
    return np.concatenate(found)


def _deal(size: int, parts: int, schema: pa.Schema):
    """Tokens of each slice by part of the hash range, and a row that names its documents."""
    low = (np.uint64(1) << BITS) - np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in slices(batch, most=SLICE):
                for start in range(0, some.num_rows, NO_DOC):
                    rows = some.slice(start, NO_DOC)
                    found = _slice_shingles(rows, size)
                    docs, tokens = (found >> BITS).astype(np.uint16), found & low
                    sizes = np.bincount(docs, minlength=rows.num_rows)
                    order = np.argsort(tokens)
                    docs, tokens = docs[order], tokens[order]
                    cuts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])) if len(tokens) else np.zeros(0, int)
                    runs = np.diff(np.append(cuts, len(tokens)))
                    common = np.repeat(runs >= COMMON, runs)
                    # Of a common token one entry is sent; its documents stay with the block.
                    known = _pack(tokens[common]), docs[common].tobytes()
                    sent = ~common
                    sent[cuts[runs >= COMMON]] = True
                    docs = np.where(common, np.uint16(NO_DOC), docs)[sent]
                    tokens = tokens[sent]
                    bounds = np.searchsorted(tokens, np.arange(parts + 1) * ((1 << 48) / parts)).tolist()
                    bounds[-1] = len(tokens)
                    # Block numbers come in steps, so they are hashed to spread over the parts.
                    home = int(_mixed(np.array([block], np.uint64))[0] % np.uint64(parts))
                    out = [{"part": home, "block": block, "tokens": known[0], "docs": known[1],
                            "names": rows["doc_id"].to_pylist(), "sizes": sizes.tolist()}]
                    out += [{"part": p, "block": block, "tokens": _pack(tokens[a:b]), "docs": docs[a:b].tobytes()}
                            for p, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    block += 1
    return run


def _repeated(schema: pa.Schema):
    """Of one part: the tokens of more than one document, back to their blocks,
    with how common they are on a logarithmic scale."""
    def run(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        out = [row | {"levels": b"\xff" * (len(row["docs"]) // 2)} for row in rows if row["names"] is not None]
        rows = [row for row in rows if row["names"] is None]
        if rows:
            tokens = _unpack([row["tokens"] for row in rows])
            docs = np.frombuffer(b"".join([row["docs"] for row in rows]), np.uint16)
            order = np.argsort(tokens)
            ordered = tokens[order]
            cuts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            runs = np.diff(np.append(cuts, len(tokens)))
            common = np.logical_or.reduceat(docs[order] == NO_DOC, cuts)
            level = np.where(common, 255, np.log2(runs).astype(np.uint8) + (runs > 1)).astype(np.uint8)
            levels = np.empty(len(tokens), np.uint8)
            levels[order] = np.repeat(level, runs)
            start = 0
            for row in rows:
                stop = start + len(row["docs"]) // 2
                keep = (levels[start:stop] > 0) & (docs[start:stop] != NO_DOC)
                if keep.any():
                    out.append({"block": row["block"], "tokens": _pack(tokens[start:stop][keep]),
                                "docs": docs[start:stop][keep].tobytes(), "levels": levels[start:stop][keep].tobytes()})
                start = stop
        return pa.Table.from_pylist(out, schema=schema)
    return run


def least_shared(sizes, percent: int):
    """Tokens that a set of this size shares with any set similar enough."""
    return -(-sizes * percent // 100)


def _gathered(percent: int, schema: pa.Schema):
    """The documents of one block with their repeated tokens, if those are enough for a link."""
    def run(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        head = next(row for row in rows if row["names"] is not None)
        tokens = _unpack([row["tokens"] for row in rows])
        docs = np.frombuffer(b"".join([row["docs"] for row in rows]), np.uint16)
        levels = np.frombuffer(b"".join([row["levels"] for row in rows]), np.uint8)
        order = np.lexsort([tokens, docs])
        tokens, levels = tokens[order], levels[order]
        stops = np.cumsum(np.bincount(docs, minlength=len(head["names"])))
        out = []
        for name, size, a, b in zip(head["names"], head["sizes"], np.append(0, stops[:-1]).tolist(), stops.tolist()):
            linked = size > 0 and b - a >= least_shared(size, percent)
            out.append({"doc_id": name, "n_shingles": size, "tokens": tokens[a:b].tobytes() if linked else None,
                        "levels": levels[a:b].tobytes() if linked else None})
        return pa.Table.from_pylist(out, schema=schema)
    return run


def shared_sets(docs: DataFrame, size: int, percent: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, n_shingles and a number (``row``) of every row of ``docs``; tokens and
    levels of those whose repeated shingles are enough for a link."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    # A part is held whole in a task, so their number follows from the input's size.
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-length // part_bytes), 1)
    name = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    shared = [("block", pa.int64()), ("tokens", pa.binary()), ("docs", pa.binary()),
              ("names", pa.list_(name)), ("sizes", pa.list_(pa.int64()))]
    ddl = f"block long, tokens binary, docs binary, names array<{kind}>, sizes array<long>"
    dealt = docs.select("doc_id", "text").mapInArrow(
        _deal(size, parts, pa.schema([("part", pa.int64()), *shared])), f"part long, {ddl}")
    repeated = dealt.groupBy("part").applyInArrow(
        _repeated(pa.schema([*shared, ("levels", pa.binary())])), f"{ddl}, levels binary")
    sets = repeated.groupBy("block").applyInArrow(
        _gathered(percent, pa.schema([("doc_id", name), ("n_shingles", pa.int64()), ("tokens", pa.binary()), ("levels", pa.binary())])),
        f"doc_id {kind}, n_shingles long, tokens binary, levels binary")
    return store(sets.withColumn("row", F.monotonically_increasing_id()), "shingles")[0]


def _prefixes(orders: int, percent: int):
    """The repeated tokens in each set's prefix under each of several orders of all tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(orders):
                found = []
                for size, tokens, levels in zip(*[batch[c].to_pylist() for c in ("n_shingles", "tokens", "levels")]):
                    tokens, levels = np.frombuffer(tokens, np.uint64), np.frombuffer(levels, np.uint8)
                    ranked = tokens[np.lexsort([_mixed(tokens, order), levels])]
                    found.append(ranked[:len(tokens) - least_shared(size, percent) + 1].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.full(batch.num_rows, order, np.int32)), pa.array(found, pa.list_(pa.int64()))],
                    ["doc_id", "order", "prefix"])
    return run


def candidate_classes(sets: DataFrame, own: DataFrame, orders: int, percent: int) -> DataFrame:
    """Classes of those of ``sets`` that ``own`` (doc_id) lists, outside which none of
    them has a link: doc_id, class."""
    kind = sets.schema["doc_id"].dataType.simpleString()
    # Only prefixes are shuffled, for all orders together; the sets stay where they are.
    prefixes, _ = store(sets.select("doc_id", "n_shingles", "tokens", "levels")
                        .mapInArrow(_prefixes(orders, percent), f"doc_id {kind}, order int, prefix array<long>")
                        .join(own, "doc_id", "left_semi"), "prefixes")
    classes = None
    for order in range(orders):
        rows = prefixes.where(F.col("order") == order)
        rows = rows.join(classes, "doc_id") if order else rows.withColumn("class", F.lit(None).cast(kind))
        tokens, _ = store(rows.select("doc_id", "class", F.explode("prefix").alias("token"))
                          .select("doc_id", F.xxhash64("class", "token").alias("token")), "prefix-tokens")
        hubs = tokens.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
        edges = (tokens.join(hubs.where(F.col("hub") != F.col("last")), "token")
                 .select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct())
        classes = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
    return classes


def _links(percent: int, schema: pa.Schema):
    """Links that join the similar sets of one chunk: as few as connect them."""
    def run(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("n_shingles")
        names, sizes = chunk["doc_id"].to_pylist(), chunk["n_shingles"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in chunk["tokens"].to_pylist()]
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        stops = np.cumsum(lengths)
        starts, labels, links = stops - lengths, np.arange(len(sets)), []
        tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
        mark = np.zeros(len(tokens), bool)
        last = np.searchsorted(sizes, sizes * 100 // percent, side="right")
        for i in range(len(sets) - 1):
            a, b = i + 1, last[i]
            if a >= b or (labels[a:b] == labels[i]).all():
                continue
            own = flat[starts[i]:stops[i]]
            mark[own] = True
            shared = np.add.reduceat(mark[flat[starts[a]:stops[b - 1]]], starts[a:b] - starts[a], dtype=np.int64)
            mark[own] = False
            alike = 100 * shared >= percent * (sizes[i] + sizes[a:b] - shared)
            for j in (a + np.flatnonzero(alike)).tolist():
                if labels[j] != labels[i]:
                    links.append({"src": names[i], "dst": names[j]})
                    labels[labels == labels[j]] = labels[i]
        return pa.Table.from_pylist(links, schema=schema)
    return run


def similar_links(sets: DataFrame, classes: DataFrame, percent: int, chunk: int = CHUNK) -> DataFrame:
    """Links (src, dst) that join all similar documents of each class.

    A class of more than ``chunk`` tokens is dealt out in chunks that are
    joined first.  Documents outside its largest joined group are then compared
    with every chunk, so those that matter to no open question stay where they are.
    """
    kind = sets.schema["doc_id"].dataType.simpleString()
    name = sets.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    links = _links(percent, pa.schema([("src", name), ("dst", name)])), f"src {kind}, dst {kind}"
    sized = sets.select("doc_id", (F.length("tokens") / 8).alias("n")).join(classes, "doc_id")
    chunks = sized.groupBy("class").agg(F.ceil(F.sum("n") / chunk).cast("long").alias("chunks"), F.count("*").alias("members"))
    chunks, _ = store(chunks.where(F.col("members") > 1), "classes")
    # All that can be told without the sets is told first, so that they are shuffled as little as possible.
    placed, _ = store(classes.join(chunks, "class").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks")), "places")
    rows = sets.select("doc_id", "n_shingles", "tokens").join(placed, "doc_id")
    columns = ["doc_id", "n_shingles", "tokens"]
    near, _ = store(rows.groupBy("class", "chunk").applyInArrow(*links), "links")
    large = rows.where(F.col("chunks") > 1)
    if chunks.where(F.col("chunks") > 1).isEmpty():
        return near

    # One document of each chunk's groups stands for it to find groups that meet.
    joined = connected_components(near).withColumnRenamed("node", "doc_id")
    large = large.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    heads = large.where(F.col("component") == F.col("doc_id")).select("class", "chunks", *columns)
    heads = heads.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.ceil(F.sqrt("chunks"))))
    met, _ = store(heads.groupBy("class", "chunk").applyInArrow(*links).unionByName(near), "links")
    joined = connected_components(met).withColumnRenamed("node", "doc_id")
    large, _ = store(large.drop("component").join(joined, "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "large-classes")
    groups = large.groupBy("class", "component").count()
    main = groups.groupBy("class").agg(F.max_by("component", "count").alias("main"))
    others = large.join(main, "class").where(F.col("component") != F.col("main"))
    bands = others.groupBy("class").agg(F.ceil(F.sum(F.length("tokens") / 8) / chunk).cast("long").alias("bands"))
    band = others.join(bands, "class").withColumn("band", F.pmod(F.xxhash64("doc_id"), "bands")).select(
        "class", "band", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), *columns)
    every = large.join(bands, "class").select(
        "class", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("band"), "chunk", *columns)
    far = band.unionByName(every).groupBy("class", "band", "chunk").applyInArrow(*links)
    return met.unionByName(far)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, orders: int = 2,
                    chunk: int = CHUNK) -> DataFrame:
    """Groups of documents whose sets of word ``size``-grams are similar.

    Two rows of ``docs`` (doc_id, text) link when their common shingles are at
    least ``percent`` of all that either has.  Returns one row per input row:
    doc_id, n_shingles, component_id (smallest doc_id that links lead to).

    A null, empty or blank text has no shingles and no links; a row without a
    doc_id has none either.  Rows that share a doc_id are parts of one document:
    each keeps its own links, and all are in one group.
    """
    sets = shared_sets(docs, size, percent)
    alike = sets.where(F.col("tokens").isNotNull() & F.col("doc_id").isNotNull())
    # Equal sets link without a comparison, and one row stands for them.
    # A set with a shingle of its own, which isn't among the tokens, has no equal.
    whole = F.length("tokens") == 8 * F.col("n_shingles")
    key = F.when(whole, F.sha2("tokens", 256)).otherwise(F.concat(F.lit("of "), F.col("row").cast("string")))
    heads = alike.groupBy(key.alias("key"), "n_shingles").agg(F.min("row").alias("head"))
    copies, _ = store(alike.select("row", "n_shingles", key.alias("key")).join(heads, ["key", "n_shingles"])
                      .select("row", "head"), "equal-sets")
    own = copies.where(F.col("row") == F.col("head")).select(F.col("row").alias("doc_id"))
    rows = alike.select(F.col("row").alias("doc_id"), "n_shingles", "tokens", "levels")
    shared = sets.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("row").alias("head"), F.max("row").alias("last"))
    parts = sets.join(shared.where(F.col("head") != F.col("last")), "doc_id").select("row", "head")
    links = similar_links(rows, candidate_classes(rows, own, orders, percent), percent, chunk)
    links = links.unionByName(copies.unionByName(parts).select(F.col("row").alias("src"), F.col("head").alias("dst")))
    groups = connected_components(links).withColumnRenamed("node", "row")
    rows = sets.select("row", "doc_id", "n_shingles").join(groups, "row", "left")
    smallest = rows.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
