"""Language identification in two steps: family first, then close relatives.

The family of a text is the one whose linear support vector machine tells it
apart best from all others.  Within a family, a machine for every pair of its
languages votes, and the language with most votes wins.  All models read the same features, the shares of hashed
byte triples of the whole lower-cased text, so one pass of array operations
scores every model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockstat.llm.text_pieces import slices
from flockstat.session import store

#: Family of each language code.  A code that is not listed is its own family.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic",
    "sv": "germanic", "ca": "romance", "es": "romance", "fr": "romance", "it": "romance",
    "pt": "romance", "ro": "romance", "bg": "slavic", "cs": "slavic", "pl": "slavic",
    "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
BUCKETS = 2048
#: Bytes of text that a task holds features of at once.
SLICE = 1 << 22
UNKNOWN = "und"

# Letters in lower case and bytes of other alphabets stay, all else is a gap.
_KEPT = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte triple of ``texts``, and where each text starts.

    A text is followed by three gaps, so each has a triple and none spans two.
    """
    joined = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string()),
                                         pa.scalar("   ", pa.large_string()), pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = _KEPT[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.append(buckets, np.zeros(2, np.uint32)), offsets[:-1] - offsets[0]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most=SLICE):
            buckets, starts = _triples(part["text"])
            rows = [np.bincount(x, minlength=BUCKETS) / len(x) * BUCKETS for x in np.split(buckets, starts[1:])]
            yield pa.RecordBatch.from_arrays([part["lang"], pa.array(rows, pa.list_(pa.float64()))], ["lang", "shares"])


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` distinct texts (text, lang) of each language, chosen
    by a hash of the text, so the choice is the same in every run."""
    pick = Window.partitionBy("lang").orderBy("pick")
    hashed = labelled.select("lang", F.xxhash64("text").alias("pick")).distinct()
    chosen = (hashed.withColumn("n", F.row_number().over(pick)).where(F.col("n") <= per_language)
              .groupBy("lang").agg(F.max("pick").alias("last")))
    limits, _ = store(chosen, "sample")
    return labelled.join(limits, "lang").where(F.xxhash64("text") <= F.col("last")).select("text", "lang").distinct()


class LanguageModel:
    """Weights of all models side by side: a column for each family, then one for each pair."""

    def __init__(self, families: list[str], members: dict[str, list[str]], pairs: list[tuple[str, str]],
                 weights: np.ndarray, bias: np.ndarray):
        self.families, self.members, self.pairs = families, members, pairs
        self.weights, self.bias = weights.astype(np.float32), bias

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share of its family among all,
        times what the pairs of the winner hold for it."""
        buckets, starts = _triples(texts)
        lengths = np.diff(np.append(starts, len(buckets)))
        margins = np.stack([np.add.reduceat(w[buckets], starts, dtype=np.float64) for w in self.weights.T], axis=1)
        margins = margins / lengths[:, None] * BUCKETS + self.bias
        logits = 4 * margins[:, :len(self.families)]
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        names, scores = np.empty(len(starts), object), shares.max(axis=1)
        for k, family in enumerate(self.families):
            rows, langs = np.flatnonzero(best == k), self.members[family]
            votes, belief = np.zeros((len(rows), len(langs))), np.zeros((len(rows), len(langs)))
            for j, (a, b) in enumerate(self.pairs, len(self.families)):
                if a in langs:
                    side = 1 / (1 + np.exp(-np.clip(2 * margins[rows, j], -50, 50)))
                    for lang, p in ((a, 1 - side), (b, side)):
                        votes[:, langs.index(lang)] += p > 0.5
                        belief[:, langs.index(lang)] += p / (len(langs) - 1)
            winner = (votes + belief / 2).argmax(axis=1)
            names[rows] = np.array(langs, object)[winner]
            if len(langs) > 1:
                scores[rows] *= belief[np.arange(len(rows)), winner]
        return names.tolist(), np.clip(scores, 0, 1)


def _fit(rows: pa.Table) -> pa.Table:
    """Linear support vector machine (squared hinge loss) for one question, by
    dual coordinate descent.  The sample bounds the rows of a group."""
    shares = np.stack(rows["shares"].to_numpy())
    side = np.where(rows["inside"].to_numpy(zero_copy_only=False), 1.0, -1.0)
    x = np.column_stack([shares, np.ones(len(shares))]) * side[:, None]
    norms = (x * x).sum(axis=1)
    slack = norms.mean() * 0.01
    alpha, w, order = np.zeros(len(x)), np.zeros(x.shape[1]), np.random.default_rng(0)
    for _ in range(40):
        for i in order.permutation(len(x)):
            new = max(alpha[i] - (x[i] @ w - 1 + slack * alpha[i]) / (norms[i] + slack), 0.0)
            w += (new - alpha[i]) * x[i]
            alpha[i] = new
    return pa.table({"model": rows["model"][:1], "weights": pa.array([w], pa.list_(pa.float64()))})


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language of ``labelled``
    (text, lang); None if there are none."""
    sample = training_sample(labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()), per_language)
    rows, _ = store(sample.mapInArrow(_features, "lang string, shares array<double>"), "features")
    langs = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not langs:
        return None
    members: dict[str, list[str]] = {}
    for lang in langs:
        members.setdefault(FAMILIES.get(lang, lang), []).append(lang)
    families = sorted(members)

    pairs = [p for f in families for p in combinations(members[f], 2)]
    sides = [(k, lang, lang in members[f]) for k, f in enumerate(families) for lang in langs]
    sides += [(k, lang, lang == pair[1]) for k, pair in enumerate(pairs, len(families)) for lang in pair]
    sides = rows.sparkSession.createDataFrame(sides, "model int, lang string, inside boolean")
    fitted = sorted(rows.join(sides, "lang").select("model", "inside", "shares").groupBy("model")
                    .applyInArrow(_fit, "model int, weights array<double>").collect())
    weights = np.array([row.weights for row in fitted])
    return LanguageModel(families, members, pairs, weights[:, :-1].T, weights[:, -1])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel | None,
                      columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` of every row of ``docs`` (text, ...) with lang_pred and score (0 to 1).

    A text that is null or has no letter, and any text if there is no model,
    is ``und`` with score 0.  Whole texts are read, in slices that bound memory.
    """
    columns = [c for c in columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE):
                rows = part.num_rows
                names, scores = model.predict(part["text"]) if model else ([UNKNOWN] * rows, np.zeros(rows))
                known = part.column(rows_at["_known"]).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(rows_at[c]) for c in columns),
                     pa.array([n if k else UNKNOWN for n, k in zip(names, known, strict=True)], pa.string()),
                     pa.array(np.where(known, scores, 0.0))], [*columns, "lang_pred", "score"])

    needed = [*dict.fromkeys([*columns, "text"])]
    rows_at = {c: k for k, c in enumerate([*needed, "_known"])}
    schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(*needed, has_letter(F.col("text")).alias("_known")).mapInArrow(run, schema)
