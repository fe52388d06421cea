"""Command line: run one job over the tables under a folder and write its report.

    python -m flockstat <job> <root> <out> [--master local[*]] [--param k=v ...]

Text reports are ``key<TAB>value`` lines, one record per line, as plain text;
named outputs go to ``<out>/output=<name>/``; other jobs write Parquet.
``load_text_exports`` reads plain text exports from the folders
``<root>/tweet_lines``, ``user_lines`` and ``post_history_lines`` and writes the
line tables that every other job takes as its root.
The output folder must not exist.  Job counters are printed as JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from flockstat.plans import activity, cohort, favorites, locations, posts, words
from flockstat.plans.common import POSTS, TWEETS, USERS, tables
from flockstat.session import build_session
from flockstat.sources.posts import ingest_post_history
from flockstat.sources.sinks import write_key_value, write_named_outputs
from flockstat.sources.tables import read_lines
from flockstat.sources.tweets import ingest_tweets
from flockstat.sources.users import ingest_users


def _word_match(spark, root, out, params, case_sensitive):
    (tw,) = tables(spark, root, TWEETS)
    obs = Observation("word_match")
    df = words.word_match_count(tw, params.get("word", "go"), case_sensitive, obs)
    write_key_value(df, "word", "n", out)
    return obs.get


def _user_word_count(spark, root, out, params):
    (tw,) = tables(spark, root, TWEETS)
    write_key_value(words.user_word_count(tw, params.get("handle", "kettlebird")),
                    "handle", "n_words", out)
    return {}


def _post_type_counts(spark, root, out, params):
    (po,) = tables(spark, root, POSTS)
    write_key_value(posts.post_type_counts(po), "label", "n", out)
    return {}


def _user_post_summary(spark, root, out, params):
    (po,) = tables(spark, root, POSTS)
    obs = Observation("post_summary")
    # Persisted so the sampling pass of the sorted write and the write itself
    # share one computation, and the counter sees every line once.
    summary = posts.user_post_summary(po, obs).persist()
    report = posts.user_post_summary_report(summary)
    key = F.substring_index("line", "\t", 1)
    value = F.expr("substr(line, instr(line, '\t') + 1)")
    write_key_value(report, key, value, out, order_by=[F.col("user_id").cast("binary")])
    counters = obs.get
    summary.unpersist()
    return counters


def _cohort(spark, root, out, params):
    tw, us = tables(spark, root, TWEETS, USERS)
    df = cohort.cohort_tweet_averages(tw, us)
    write_key_value(df, F.lit(""), cohort.cohort_sentence(), out)
    return {}


def _split(spark, root, out, params):
    tw, us = tables(spark, root, TWEETS, USERS)
    df = activity.split_users_by_activity(tw, us, int(params.get("threshold", 10)))
    obs = Observation("split")
    df = df.observe(obs, *[F.count_if(F.col("bucket") == b).alias(b)
                           for b in (activity.ABOVE, activity.BELOW)])
    write_named_outputs(df.withColumnRenamed("bucket", "output"), "output", "handle",
                        activity.activity_report_line(df), out)
    return obs.get


def _top_tweets(spark, root, out, params):
    tw, us = tables(spark, root, TWEETS, USERS)
    report = favorites.top_favorited_tweets_report(tw, us, int(params.get("k", 10)))
    report.orderBy("position").select("report_line").write.mode("errorifexists").text(out)
    skipped = favorites.unreadable_favs(tw).first()[0]
    return {"SKIPPED_BAD_FAVS": skipped}


def _location_report(spark, root, out, params):
    tw, us = tables(spark, root, TWEETS, USERS)
    # One aggregation of the joined rows feeds both outputs.
    bins = locations.tweets_by_location(tw, us).persist()
    df = locations.report_from_bins(bins, int(params.get("k", 5)))
    # The counters observe the sorted rows: below the sort, the sampling pass
    # of the range partitioning would count them again.
    obs = Observation("locations")
    df = df.orderBy("output", "n_tweets", "location").observe(
        obs, *[F.count_if(F.col("output") == o).alias(o) for o in ("bins", "Top5")])
    value = F.when(F.col("output") == "bins", F.col("tweets")).otherwise(
        F.col("n_tweets").cast("string"))
    write_named_outputs(df, "output", "location", value, out)
    counters = dict(obs.get)
    counters["SKIPPED_PROFILES"] = locations.unlocated_profiles(us).first()[0]
    bins.unpersist()
    return counters


def _location_rows(spark, root, out, params):
    tw, us = tables(spark, root, TWEETS, USERS)
    locations.write_location_rows(locations.matched_tweet_rows(tw, us), out)
    return {}


def _load_text_exports(spark, root, out, params):
    for name in (TWEETS, USERS, POSTS):
        read_lines(spark, f"{root}/{name}").write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return {}


def _ingest(spark, root, out, name, typed):
    (lines,) = tables(spark, root, name)
    typed(lines).write.mode("errorifexists").parquet(out)
    return {}


JOBS = {
    "load_text_exports": _load_text_exports,
    "ingest_tweets": lambda s, r, o, p: _ingest(s, r, o, TWEETS, ingest_tweets),
    "ingest_users": lambda s, r, o, p: _ingest(s, r, o, USERS, ingest_users),
    "ingest_post_history": lambda s, r, o, p: _ingest(s, r, o, POSTS, ingest_post_history),
    "word_match_count": lambda s, r, o, p: _word_match(s, r, o, p, True),
    "word_match_count_ignore_case": lambda s, r, o, p: _word_match(s, r, o, p, False),
    "user_word_count": _user_word_count,
    "post_type_counts": _post_type_counts,
    "user_post_summary": _user_post_summary,
    "cohort_tweet_averages": _cohort,
    "split_users_by_activity": _split,
    "top_favorited_tweets": _top_tweets,
    "location_report": _location_report,
    "tweets_by_location_rows": _location_rows,
}


def run(spark: SparkSession, job: str, root: str, out: str, params: dict) -> dict:
    """Run ``job`` and write its report to ``out``; return its counters."""
    counters = JOBS[job](spark, root, out, params)
    return counters() if callable(counters) else counters


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flockstat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the line tables")
    parser.add_argument("out", help="output folder (must not exist)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], help="k=v job parameter")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    counters = run(spark, args.job, args.root, args.out, params)
    json.dump({"job": args.job, "counters": counters}, sys.stdout, default=str)
    sys.stdout.write("\n")
