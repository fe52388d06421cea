"""The corpus stages on small tables made up here."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, id long, kept string"


def test_one_row_of_each_text_stays(spark):
    texts = [(1, "a  b"), (2, "a b"), (2, "c"), (2, "c "), (3, "c"), (4, None), (5, ""), (None, "lone"), (None, "a b"), (2, "c")]
    docs = spark.createDataFrame([(i, t, None, "s", 9, "k") for i, t in texts], DOCS)
    out = corpus_pipeline.without_copies(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == [(0, "lone"), (1, "a  b"), (2, "c"), (2, "c "), (4, "")]


def test_stages_end_in_tokens_of_distinct_documents(spark, tmp_path):
    words = ["the cat sat on the mat and %d dogs ran off to town", "le chat est sur la table et %d chiens sont partis en ville"]
    rows = [(i, words[i % 2] % i + " " + " ".join(f"w{i}x{k}" for k in range(30)), ["en", "fr"][i % 2], f"s{i % 3}", 0, "") for i in range(40)]
    rows += [(100 + i, rows[i][1], None, "s0", 0, "") for i in range(5)]  # copies
    rows += [(200 + i, rows[i][1] + " end", None, "s1", 0, "") for i in range(5)]  # near copies
    rows += [(300, None, None, None, None, None), (301, "12 34", None, "s2", 0, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", F.col("n_tokens") > 0).distinct().collect()
    assert {r[0] for r in out} <= set(range(40)) and len(out) > 20 and all(r[1] for r in out)


#: Names that stages use for what they add.
CLASHING = ["lang_pred", "score", "_known", "kept", "kept_id", "component_id", "size", "target", "taken", "doc", "copy",
            "own_id", "text_sha256", "n_tokens", "ids", "a.b"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_leave_other_columns_alone(spark, name, stage):
    # Made-up texts, with nulls, a copy and columns named like those that stages add.
    texts = [(i, " ".join(f"word{i}x{k}" for k in range(9)), "en", "ab"[i % 2]) for i in range(12)]
    texts += [(20, texts[0][1], None, None), (21, None, None, None), (22, "", "en", "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    out = stage(spark, docs, "")
    if name == "token_ids":
        assert out.columns == ["doc_id", "ids", "text", "n_tokens"] and out.count() == len(texts)
    else:
        rows = out.collect()
        assert out.schema.names == docs.schema.names and len(rows) >= 9
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), "").count() == 0


def test_a_corpus_without_labels_passes_the_language_stage_whole(spark):
    texts = ["The cat sat on the mat.", "Le chat est sur la table.", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 0, "") for i, t in enumerate(texts)], DOCS)
    assert sorted(corpus_pipeline.known_language(spark, docs, "").collect()) == sorted(docs.collect())


def test_only_wanted_languages_stay(spark):
    words = {"en": "the and with this that when", "de": "der und mit dass nicht wenn", "fr": "le avec une dans pour est"}
    rows = [(i, " ".join(w for k, w in enumerate(words[lang].split() * 4) if (i + k) % 5), lang if i < 60 else None, "s", 0, "")
            for i, lang in enumerate(list(words) * 30)]
    docs = spark.createDataFrame(rows + [(99, "12 34", "de", "s", 0, "")], DOCS)
    stage = corpus_pipeline.known_language
    assert {r.doc_id for r in stage(spark, docs, "", ["de", "fr"]).collect()} == {i for i in range(90) if i % 3}
    assert {r.doc_id for r in stage(spark, docs, "").collect()} == set(range(90))
    assert stage(spark, docs, "", least_score=1.1).count() == 0
