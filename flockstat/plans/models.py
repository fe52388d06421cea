"""Learned models over the exports, trained and applied with Spark ML.

Every row takes part: rows are assigned to a training or held-out split by a
hash of their key (stable across runs and partitionings), the model is fit on
the training split and applied to every row, and the held-out split measures
it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import parse_int32
from flockstat.functions.html import unescape_html
from flockstat.functions.text import LETTERS, count_words
from flockstat.plans.common import POSTS, TWEETS, USERS, profile_locations, tables
from flockstat.plans.posts import TYPE_LABELS
from flockstat.session import store
from flockstat.sources.posts import post_fields
from flockstat.sources.tweets import tweet_fields

#: One in ``HOLDOUT_BUCKETS`` keys is held out for evaluation.
HOLDOUT_BUCKETS = 5
#: Different hashes that stand for words in a handle's list.
WORD_HASHES = 1 << 18
#: Label of the regions that are too rare to be told apart.
OTHER_REGION = "other"


def split_of(key: str) -> F.Column:
    """``test`` for one key in :data:`HOLDOUT_BUCKETS`, else ``train``."""
    return F.when(F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0,
                  F.lit("test")).otherwise(F.lit("train"))


def clean_post_text(text: F.Column) -> F.Column:
    """Lower-cased, entity-decoded text with every non-letter as a space."""
    return F.regexp_replace(unescape_html(F.lower(text)), "[^a-z]", " ")


def post_type_classifier(post_lines: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Tell question-opening rows (type 1) from answer rows (type 2) by their
    cleaned text, and label every other row that has a text.

    TF-IDF over hashed words and a logistic regression.  One row per line
    with a ``Text``: line_no, post_history_type_id, known label (null for
    other types), split (``train``, ``test`` or ``unknown``), predicted label
    and the probability of ``Question``.
    """
    p = post_fields(post_lines, "line_no").where(F.col("text").isNotNull())
    label = F.lit(None).cast("string")
    for code, name in TYPE_LABELS.items():
        label = F.when(F.col("post_history_type_id") == code, F.lit(name)).otherwise(label)
    rows = p.select("line_no", "post_history_type_id", label.alias("known"),
                    clean_post_text(F.col("text")).alias("clean"))
    rows = rows.withColumn("split", F.when(F.col("known").isNull(), F.lit("unknown"))
                           .otherwise(split_of("line_no")))
    train = rows.where(F.col("split") == "train").withColumn(
        "y", (F.col("known") == "Question").cast("double"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="clean", outputCol="words", pattern="[a-z]+", gaps=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=30, regParam=0.1),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    p_q = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "line_no", "post_history_type_id", "known", "split",
        F.when(F.col("prediction") == 1.0, F.lit("Question")).otherwise(F.lit("Response"))
        .alias("predicted"), p_q.alias("p_question"))


def favs_predictor(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Predict a tweet's favourites from its text, its author's activity and
    the author's location.

    Linear regression on ``log(1 + favs)`` over the text's shape (length,
    words, mentions, tags, links), the author's tweet count and a hashed
    location.  The L1 penalty drops features that tell nothing, down to the
    mean alone.  One row per tweet with a handle and a text: line_no, handle,
    favs (null when unreadable or negative), split (``train``, ``test``, or
    ``unknown`` without favs), predicted favourites.
    """
    t = tweet_fields(tweet_lines, "line_no").where(
        (F.col("handle") != "") & (F.col("text") != "")
        & (F.lower("handle") != "handle") & (F.col("text") != "Tweet"))
    favs = parse_int32(F.col("favs_raw"))
    t = t.withColumn("favs", F.when(favs >= 0, favs))
    activity = tweet_fields(tweet_lines).groupBy("handle").agg(
        F.count(F.lit(1)).alias("author_tweets"))
    loc = profile_locations(user_lines).select("handle", "location")
    rows = (t.join(activity, "handle", "left").join(loc, "handle", "left")
            .select("line_no", "handle", "favs",
                    F.log1p(F.length("text")).alias("log_len"),
                    F.log1p(count_words(F.col("text"), LETTERS)).alias("log_words"),
                    F.regexp_count("text", F.lit("@[A-Za-z0-9_]")).cast("double").alias("mentions"),
                    F.regexp_count("text", F.lit("#[A-Za-z0-9_]")).cast("double").alias("tags"),
                    F.regexp_count("text", F.lit("https?://")).cast("double").alias("links"),
                    F.log1p(F.coalesce("author_tweets", F.lit(0))).alias("log_author"),
                    F.array(F.concat(F.lit("loc="), F.coalesce("location", F.lit("?"))))
                    .alias("loc_token"),
                    F.log1p(F.col("favs").cast("double")).alias("y"),
                    F.when(F.col("favs").isNull(), F.lit("unknown"))
                    .otherwise(split_of("line_no")).alias("split")))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="loc_token", outputCol="loc_vec", numFeatures=1 << 8),
        VectorAssembler(inputCols=["log_len", "log_words", "mentions", "tags", "links",
                                   "log_author", "loc_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.05,
                         elasticNetParam=1.0),
    ])
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select(
        "line_no", "handle", "favs", "split",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_favs"))


def region_of(location: F.Column) -> F.Column:
    """The region of a location slug: its last ``_``-separated part
    (``St__Louis_MO`` gives ``MO``, ``Macon_Georgia`` gives ``Georgia``)."""
    return F.when(location != "", F.element_at(F.split(location, "_"), -1))


def user_location_inference(tweet_lines: DataFrame, user_lines: DataFrame,
                            features: int = 1 << 12, regions: int = 50) -> DataFrame:
    """Infer the region of tweeting handles without a usable profile location
    from the words they tweet.

    The region is the location slug's last part, such as ``GA`` or ``TX``: towns
    hold too few users to learn from.  The model tells the ``regions`` most
    common ones apart and calls every other :data:`OTHER_REGION`, so its size
    stays the same as the data grow.  It is a logistic regression over hashed
    words; the L1 penalty drops words that tell nothing, down to the share of
    each region alone.  It learns from handles whose first usable profile
    location has a region.  One row per tweeting handle: handle, known region
    (null when none), split (``train``, ``test`` or ``unknown``), inferred
    region and its probability.
    """
    t = tweet_fields(tweet_lines).where(F.col("handle") != "")
    # Words are hashed before they are gathered, so a handle's list has a bound
    # however many different words it writes.
    words = t.select("handle", F.explode(F.regexp_extract_all(
        F.lower(F.translate("text", "'", "")), F.lit("[a-z]+"), 0)).alias("w"))
    per_handle = (words.select("handle", F.pmod(F.xxhash64("w"), F.lit(WORD_HASHES)).cast("string").alias("w"))
        .distinct().groupBy("handle").agg(F.collect_list("w").alias("words")))
    handles = t.select("handle").distinct().join(per_handle, "handle", "left").select(
        "handle", F.coalesce("words", F.array().cast("array<string>")).alias("words"))
    loc = profile_locations(user_lines).select(
        "handle", region_of(F.col("location")).alias("known_region"))
    rows = handles.join(loc, "handle", "left")
    rows = rows.withColumn("split", F.when(F.col("known_region").isNull(), F.lit("unknown"))
                           .otherwise(split_of("handle")))
    # Counting the regions, fitting and scoring each read the rows again.
    rows, _ = store(rows, "handle-words")
    train = rows.where(F.col("split") == "train")
    common = (train.groupBy("known_region").count()
              .orderBy(F.col("count").desc(), "known_region").limit(regions))
    common = [r["known_region"] for r in common.collect()]
    train = train.withColumn("known_region", F.when(F.col("known_region").isin(common), F.col("known_region"))
                             .otherwise(F.lit(OTHER_REGION)))
    indexer = StringIndexer(inputCol="known_region", outputCol="y", stringOrderType="frequencyDesc").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=30,
                           regParam=0.05, elasticNetParam=1.0),
    ])
    model = pipeline.fit(indexer.transform(train))
    scored = model.transform(rows)
    names = IndexToString(inputCol="prediction", outputCol="inferred_region",
                          labels=indexer.labels)
    return names.transform(scored).select(
        "handle", "known_region", "split", "inferred_region",
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"))


def run_post_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    (posts,) = tables(spark, root, POSTS)
    return post_type_classifier(posts)


def run_favs_predictor(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return favs_predictor(tweets, users)


def run_user_location_inference(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return user_location_inference(tweets, users)
