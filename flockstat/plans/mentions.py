"""Mentions: counts and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import comma_fields, first_field
from flockstat.functions.text import mentions
from flockstat.operators.graph import connected_components, pagerank, triangle_counts
from flockstat.plans.common import TWEETS, USERS, tables
from flockstat.sources.tweets import tweet_fields


def mention_counts(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Mentions per handle, lines mentioning it, and whether it has a profile.

    Each line's mentions are reduced to (handle, occurrences) inside the row,
    so one aggregate gives both counts without a per-line shuffle.
    """
    t = tweet_fields(tweet_lines).select(mentions(F.col("text")).alias("m"))
    per_line = t.select(F.explode(F.transform(
        F.array_distinct("m"),
        lambda h: F.struct(h.alias("handle"),
                           F.size(F.filter("m", lambda x: x == h)).alias("occ")))).alias("e"))
    counts = per_line.groupBy(F.col("e.handle").alias("handle")).agg(
        F.sum("e.occ").cast("bigint").alias("n_mentions"),
        F.count(F.lit(1)).alias("n_lines"))
    profiles = (user_lines.select(first_field(comma_fields(F.col("line"))).alias("handle"))
                .distinct().withColumn("_p", F.lit(True)))
    return (counts.join(profiles, "handle", "left")
            .select("handle", "n_mentions", "n_lines",
                    F.coalesce("_p", F.lit(False)).alias("has_profile")))


def hashtag_counts(tweet_lines: DataFrame) -> DataFrame:
    """Uses of every ``#tag`` (lower-cased run of ``A-Za-z0-9_`` after ``#``)
    in tweet texts: uses, lines using it and distinct authors.

    Each line's tags are reduced to (tag, occurrences) inside the row, then
    aggregated per (tag, author) and per tag; both steps combine partially
    before their shuffle, so a tag used by a third of all lines sends one row
    per task and author.
    """
    t = tweet_fields(tweet_lines).select(
        "handle", F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"#([a-z0-9_]+)"), 1)
        .alias("tags"))
    per_line = t.select("handle", F.explode(F.transform(
        F.array_distinct("tags"),
        lambda g: F.struct(g.alias("tag"),
                           F.size(F.filter("tags", lambda x: x == g)).alias("occ")))).alias("e"))
    per_author = per_line.groupBy(F.col("e.tag").alias("tag"), "handle").agg(
        F.sum("e.occ").alias("uses"), F.count(F.lit(1)).alias("lines"))
    return per_author.groupBy("tag").agg(
        F.sum("uses").cast("bigint").alias("n_uses"),
        F.sum("lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_authors"))


def mention_reciprocity(tweet_lines: DataFrame) -> DataFrame:
    """Pairs of handles that mention each other, with the mentions each way.

    Mentions are counted per directed (author, mentioned) pair first; the
    counts are then equi-joined with themselves on the reversed pair.  One
    row per pair, ``handle_a`` before ``handle_b`` in code-point order.
    """
    t = tweet_fields(tweet_lines).where(F.col("handle") != "")
    e = (t.select(F.col("handle").alias("src"), F.explode(mentions(F.col("text"))).alias("dst"))
         .where(F.col("src") != F.col("dst"))
         .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    back = e.select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("n").alias("m"))
    pairs = e.join(back, ["src", "dst"]).where(F.col("src") < F.col("dst"))
    return pairs.select(F.col("src").alias("handle_a"), F.col("dst").alias("handle_b"),
                        F.col("n").alias("a_mentions_b"), F.col("m").alias("b_mentions_a"))


def mention_edges(tweet_lines: DataFrame) -> DataFrame:
    """Distinct directed edges author -> mentioned handle (no self loops,
    authors with an empty handle skipped)."""
    t = tweet_fields(tweet_lines).where(F.col("handle") != "")
    e = t.select(F.col("handle").alias("src"), F.explode(mentions(F.col("text"))).alias("dst"))
    return e.where(F.col("src") != F.col("dst")).distinct()


def mention_graph_components(tweet_lines: DataFrame) -> DataFrame:
    """Connected components of the undirected mention graph: every handle
    with its component (the smallest handle in it) and the component size."""
    comp = connected_components(mention_edges(tweet_lines))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("handle"), "component",
                                                "component_size")


def mention_graph_pagerank(tweet_lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every handle of the directed mention graph."""
    return pagerank(mention_edges(tweet_lines), damping).select(
        F.col("node").alias("handle"), "rank")


def contact_clustering(tweet_lines: DataFrame) -> DataFrame:
    """How tightly each handle's contacts know each other: of all pairs of its
    contacts, the share that are contacts too.  Null for a single contact."""
    contacts = F.col("degree")
    return triangle_counts(mention_edges(tweet_lines)).select(
        F.col("node").alias("handle"), contacts.alias("n_contacts"), F.col("triangles").alias("n_triangles"),
        F.when(contacts > 1, F.col("triangles") / (contacts * (contacts - 1) / 2)).alias("clustering"))


def run_contact_clustering(spark: SparkSession, root: str) -> DataFrame:
    return contact_clustering(*tables(spark, root, TWEETS))


def run_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return mention_counts(tweets, users)


def run_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return hashtag_counts(tweets)


def run_mention_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return mention_reciprocity(tweets)


def run_mention_graph_components(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return mention_graph_components(tweets)


def run_mention_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return mention_graph_pagerank(tweets)
