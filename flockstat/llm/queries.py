"""The jobs of this package over the tables stored under a folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm import (boilerplate_lines, byte_pairs, exact_dedup, filter_audit, language_id, separator_scan,
                           sequence_packing, shingle_join, source_mixing, token_codes, url_rules, vector_neighbours)
from flockstat.session import scratch_path
from flockstat.sources.tables import read_table

URL_POLICY = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_id.identify_language(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document for a mix of 1.5 times the corpus."""
    return source_mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL; toxic or low-quality labelled pages teach what to block."""
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select(
        "url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    return url_rules.judge_urls(pages, labelled, URL_POLICY).drop("url")


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, or else in TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def run_boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten sources or more share."""
    return boilerplate_lines.remove_shared_lines(read_table(spark, root, "documents"))


def run_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document, read back from a new token store."""
    path = scratch_path(spark, "token-store")
    token_codes.write_tokens(read_table(spark, root, "documents"), path, tokenizer_definition())
    return token_codes.document_digests(token_codes.read_segments(spark, path))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, from flat token files without an index."""
    path, end = scratch_path(spark, "flat-tokens"), 50256
    separator_scan.write_flat_tokens(read_table(spark, root, "documents"), path, tokenizer_definition(), end)
    return separator_scan.named_counts(spark.read.parquet(path), end)


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the text decoded from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_pairs.decoded(byte_pairs.encoded(batches, definition), definition):
            ids, texts = batch["ids"].to_pylist(), batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of every document encoded and decoded again."""
    return encoding_digests(read_table(spark, root, "documents"), tokenizer_definition())


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_neighbours.near_vectors(read_table(spark, root, "embeddings"))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def run_sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = sequence_packing.pack_documents(read_table(spark, root, "documents"), tokenizer_definition("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
