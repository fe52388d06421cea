"""Trends, sessions, retention and rebuilt posts on small exports made up for the tests."""

import datetime as dt
import random
import shutil

import pytest
from pyspark.sql import functions as F

from flockstat.plans import  profiles, trends
from flockstat.session import scratch_path
from flockstat.streaming import history


def table(spark, lines):
    return spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_no long, file string, line string")


def tweets(spark, *rows):
    return table(spark, ["Handle,Tweet,Retweets,Favs,Posted,TweetId", ""] + [f"{h},{t},0,0,{p},1" for h, t, p in rows])


def day(month, year=2021):
    return dt.date(year, month, 1)


def test_hashtag_trends(spark):
    t = tweets(spark, ("a", "#Go,#go x#été", "2021-01-31"), ("", "#go", "2021-03-01T00:00:00Z"), ("b", "#go", "2021-02-30"),
               ("b", "#go", "2021-03-01 00:00"), ("b", "# go", "2021-04-01"))
    assert sorted(map(tuple, trends.hashtag_trends(t).collect())) == [
        ("go", day(1), 2, 0, 2), ("go", day(2), 0, 2, -2), ("go", day(3), 1, 0, 1),
        ("été", day(1), 1, 0, 1), ("été", day(2), 0, 1, -1)]


def test_sessions_join_over_midnight(spark):
    t = tweets(spark, ("a", "x", "2021-01-01 23:50:00"), ("a", "x", "2021-01-02 00:20:00"), ("a", "x", "2021-01-02T00:20:00Z"),
               ("a", "x", "2021-01-02 00:50:01"), ("A", "x", "2021-01-02 00:50:01"), ("a", "x", "2021-01-02"), ("", "x", "2021-01-02 00:00:00"))
    out = trends.tweet_sessions(t).select("handle", F.unix_seconds("session_start") % 86400, "length_s", "n_tweets")
    assert sorted(map(tuple, out.collect())) == [("A", 3001, 0, 1), ("a", 3001, 0, 1), ("a", 85800, 1800, 3)]


def test_monthly_retention(spark):
    t = tweets(spark, ("a", "x", "2020-12-05"), ("a", "x", "2020-12-06"), ("b", "x", "2020-12-31 23:59:59"), ("a", "x", "2021-02-01"), ("c", "x", "2021-02-28"))
    assert sorted(map(tuple, trends.monthly_retention(t).collect())) == [
        (day(12, 2020), 0, 2, 2, 1.0), (day(12, 2020), 1, 2, 0, 0.0), (day(12, 2020), 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0)]


def event(post, kind, time, text=None):
    text = "" if text is None else f' Text="{text}"'
    return f'  <row PostHistoryTypeId="{kind}" PostId="{post}" CreationDate="2021-01-{time}T00:00:00.000"{text} UserId="1" />'


def test_profile_history(spark):
    users = table(spark, ["Handle,Name", "a,1", "b,1", "a,1", "a,2", "", "a,1"])
    assert sorted(map(tuple, profiles.profile_history(users).collect())) == [
        ("a", 1, "a,1", 1, 4, False), ("a", 2, "a,2", 4, 6, False), ("a", 3, "a,1", 6, None, True), ("b", 1, "b,1", 2, None, True)]


def test_history_merged_file_by_file_equals_one_pass(spark):
    rng = random.Random(1)
    lines = [(k, f"users_{k // 50}.csv", rng.choice(["a,1", "a,2", "b,1", "b, 1", "", "Handle,Name", f"c,{k // 30}", f"{k},x"])) for k in range(400)]
    users = spark.createDataFrame(lines, "line_no long, file string, line string")
    want = sorted(map(repr, profiles.profile_history(users).collect()))
    table = scratch_path(spark, "history")
    assert history.profile_versions(spark, table).count() == 0
    for upto in (50, 150, 150, 400, 400):  # some files come again, alone or with new ones
        history.merge_profile_history(users.where(F.col("line_no") < upto), table)
    history.merge_profile_history(users.where(F.col("file") == "users_2.csv"), table)
    assert sorted(map(repr, history.profile_versions(spark, table).collect())) == want
    # A merge that was cut short before its log entry changes nothing, and is done again.
    more = spark.createDataFrame([(500, "users_9.csv", "a,9")], users.schema)
    history.merge_profile_history(more, table)
    shutil.rmtree(f"{table}/log/merge_id=3")
    assert sorted(map(repr, history.profile_versions(spark, table).collect())) == want
    history.merge_profile_history(more, table)
    both = sorted(map(repr, profiles.profile_history(users.unionByName(more)).collect()))
    assert sorted(map(repr, history.profile_versions(spark, table).collect())) == both
    with pytest.raises(ValueError, match="too late"):
        history.merge_profile_history(spark.createDataFrame([(450, "early.csv", "a,0")], users.schema), table)
