"""Mixing sources to target weights by capped water-filling.

A mix of ``budget`` times all words is shared over the sources by weight.  No
source gives more than ``max_epochs`` times its own words; what it cannot give
is shared again over the others by weight, until none is above its limit.  The
words of a source are then taken in whole repetitions of all its documents plus
a part repetition: documents in seeded random order until the target is met,
the last of them in part.  So a source meets its target to the word, whatever
the sizes of its documents.  Where documents are given out, they stay whole: the
last one is added if that comes nearer to the target.  Only built-in functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.session import store

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source's random order whose sizes are summed ahead of sorting.
#: Only the part in which the target is met is put in order.
PARTS = 4096
#: Columns that a mix adds.
ADDED = ("size", "source_size", "target", "taken", "copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float,
                   max_epochs: float) -> DataFrame:
    """Target words of each source of ``sizes`` (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn.  A
    source is at its limit when the level to which the others are filled would
    pass it; ordered by limit over weight those come first, so running sums
    find the final level without repeating the rounds.  ``sizes`` has a row
    for each source, so the ordering handles names, not documents.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limits = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    limits = limits.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(budget))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    filled = limits.withColumn("level", level)
    # From the first source that the level does not fill, all share its level.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    final = F.first(open_level, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select("source", "source_size", F.coalesce(
        final * F.col("weight"), F.col("limit")).alias("target"))


def _place(seed: int, doc_id: Column) -> tuple[Column, Column]:
    """Where a document stands in the random order: its part, and its hash within."""
    place = F.xxhash64(F.lit(seed), doc_id)
    return F.pmod(F.shiftright(place, 20), F.lit(PARTS)), place


def _mix_plan(sizes: DataFrame, weights: Sequence[float], budget: float,
              max_epochs: float) -> DataFrame:
    """One row for each source: its target, whole repetitions, and the point of
    the random order up to which its documents are taken once more."""
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             weights, budget, max_epochs)
    words = F.round("target").cast("bigint")
    whole = F.floor(words / F.greatest("source_size", F.lit(1)))
    targets = targets.select(F.col("source").alias("of"), "source_size", "target",
                             whole.alias("whole"), (words - whole * F.col("source_size")).alias("left"))
    own = F.col("source").eqNullSafe(F.col("of"))

    # The part in which the rest of the target is met, and the words ahead of it.
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (parts.withColumn("ahead", F.coalesce(F.sum("part_size").over(running), F.lit(0)))
            .join(targets.select("of", "left"), own)
            .where((F.col("ahead") <= F.col("left"))
                   & (F.col("left") < F.col("ahead") + F.col("part_size")))
            .select("of", F.col("part").alias("last_part"), "ahead", "left"))
    # The document of that part with which it is met; rows of one doc_id are one.
    line = Window.partitionBy("source").orderBy("place", F.col("doc_id").asc_nulls_last())
    start = F.col("upto") - F.col("unit")
    cut = (sizes.join(last, own & (F.col("part") == F.col("last_part")))
           .groupBy("source", "part", "place", "doc_id")
           .agg(F.sum("size").alias("unit"), F.count("*").alias("sharing"), F.first("ahead").alias("ahead"), F.first("left").alias("left"))
           .withColumn("upto", F.col("ahead") + F.sum("unit").over(line))
           .where((start <= F.col("left")) & (F.col("left") < F.col("upto")))
           .select(F.col("source").alias("cut_source"),
                   F.struct("part", "place", F.col("doc_id").isNull().alias("no_id"), "doc_id").alias("cut"),
                   ((F.col("left") - start) / F.col("unit")).alias("share"), "sharing"))
    return targets.join(cut, F.col("of").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "left")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with the words that the mix takes.

    Adds size (words of the text), source_size, target (both of its source),
    taken (words taken, repetitions counted) and copies (how often the whole
    document comes nearest to that), in place of any columns of those names; other columns stay.  Results depend on ``seed`` and the rows
    alone.  A null or empty text has no words and none are taken; null is a
    source of its own; rows that repeat a doc_id share what is left for it.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    doc_id, source = F.col("doc.doc_id"), F.col("doc.source")
    part, place = _place(seed, doc_id)
    sizes, _ = store(rows.select(source.alias("source"), doc_id.alias("doc_id"), part.alias("part"),
                                 place.alias("place"), word_count(F.col("doc.text")).alias("size")), "sizes")
    # Stored, so that the planner sees whether it is small enough to broadcast.
    plan, _ = store(_mix_plan(sizes, weights, budget, max_epochs), "mix")

    here = F.struct(part.alias("part"), place.alias("place"), doc_id.isNull().alias("no_id"),
                    doc_id.alias("doc_id"))
    again = (F.when(here < F.col("cut"), F.lit(1.0)).when(here == F.col("cut"), F.col("share"))
             .otherwise(F.lit(0.0)))
    taken = F.col("whole") * F.col("size") + F.floor(again * F.col("size") + F.lit(1e-6))
    # Of rows that share a doc_id, as many stay as the share says, told by their texts.
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.text")), F.lit(1 << 20)) / (1 << 20)
    nearer = F.col("share") >= F.when(F.col("sharing") == 1, 0.5).otherwise(chance)
    copies = F.col("whole") + F.when((here < F.col("cut")) | ((here == F.col("cut")) & nearer), 1).otherwise(0)
    return (rows.withColumn("size", word_count(F.col("doc.text")))
            .join(plan, source.eqNullSafe(F.col("of")), "left")
            .withColumn("taken", taken.cast("bigint")).withColumn("copies", copies.cast("int"))
            .select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ADDED], *ADDED))


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each whole and as often as its copies say.

    Documents without words or copies are left out.
    """
    rows = mixed.select(F.struct("*").alias("doc")).where((F.col("doc.size") > 0) & (F.col("doc.copies") > 0))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("doc.copies")))).select(
        *[F.col(f"doc.`{c}`") for c in mixed.columns if c not in ADDED])
