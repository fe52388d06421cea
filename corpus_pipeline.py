"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.  All but the
last return the columns that they were given.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm import byte_pairs, exact_dedup, language_id, shingle_join, source_mixing
from flockstat.llm.queries import tokenizer_definition
from flockstat.session import store
from flockstat.sources.tables import read_table


def with_plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with names that can't clash with what a stage adds, for all
    columns that no stage reads.  ``toDF(*docs.columns)`` gives them back."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source", "lang") else f"other_{k}"
                       for k, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, root: str, wanted: Collection[str] | None = None,
                   least_score: float = 0.3) -> DataFrame:
    """Documents in one of the languages ``wanted``, by default in any that their labels teach.

    Texts without a letter go, and so do those whose language scores less than
    ``least_score``.  Where no document has a language label, there is nothing to
    judge by, and all stay.
    """
    model = language_id.train(docs)
    if model is None:
        return docs
    plain = with_plain_names(docs)
    found = language_id.identify_language(plain, model, plain.columns)
    keep = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= least_score)
    if wanted is not None:
        keep &= F.col("lang_pred").isin(list(wanted))
    return found.where(keep).select(plain.columns).toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    groups, _ = store(exact_dedup.exact_duplicates(docs), "copies")
    ids = groups.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("id"))
    rows = docs.select(F.struct("*").alias("doc"))
    single = rows.join(ids.where((F.col("rows") == 1) & F.col("kept")), same_id, "left_semi")
    # Only where rows share a doc_id do their texts tell which of them stays.
    text = exact_dedup.sha256(exact_dedup.normalised(F.col("doc.text")))
    shared = (rows.join(ids.where((F.col("rows") > 1) & F.col("kept")), same_id, "left_semi")
              .select("doc", F.col("doc.doc_id").alias("own_id"), text.alias("own_text")))
    kept = groups.where("kept").select(F.col("doc_id").alias("id"), "text_sha256")
    shared = shared.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_text") == F.col("text_sha256")),
                         "left_semi").dropDuplicates(["own_id", "own_text"])
    return single.unionByName(shared.select("doc")).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = shingle_join.near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return (with_plain_names(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .toDF(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = source_mixing.mix_sources(with_plain_names(docs))
    return source_mixing.repeated_documents(mixed).toDF(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, ids, the text decoded from them, and n_tokens."""
    return byte_pairs.round_trip(docs, tokenizer_definition()).withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, root), name)
    return docs
