"""Hand-traced results on small invented exports, and one case per quirk.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest

from helpers import assert_same_rows, rows_of
from flockstat.functions.text import  count_words
from flockstat.plans import activity, cohort, locations, posts, words
from flockstat.sources.rejects import rejected_records

TWEETS = """Handle,Tweet,C3,Favs,C5,C6
ann,I can't wait,x,5,x,x
ann,red,green, blue,x,9,x,x
bob,hi @ann 2 go_far,x,9,x,x
anna,Go go GOAL,x,7,x,x
cy,,x,3,x,x
dee,no profile,x,1,x,x
"ann",quoted handle,x,2,x,x
bob,short,row"""

USERS = """Handle,Name,Location,C4,C5
ann,Ann,"Atlanta, GA",x,x
anna,Anna,"St. Louis, MO",x,x
bob,Bob,"LAS VEGAS, NV",x,x
cy,Cy,Paris,x,x
eve,Eve,"Macon, Georgia",x,x"""

POSTS = """<?xml version="1.0" encoding="utf-8"?>
<posthistory>
  <row Id="1" PostHistoryTypeId="1" CreationDate="2010-07-19T19:12:12.510" UserId="8" Text="Can't stop!" />
  <row Id="2" PostHistoryTypeId="2" CreationDate="2010-07-21T08:00:00.000" UserId="8" Text="a &amp;lt; b&#xA;" />
  <row Id="3" PostHistoryTypeId="2" CreationDate="2010-07-20T00:00:00.000" UserId="9" Text="it&#39;s &Eacute;&apos;" />
  <row Id="4" PostHistoryTypeId="3" CreationDate="not a date" UserId="9" Text="skipped" />
  <row Id="5" PostHistoryTypeId="1" CreationDate="2010-07-22T00:00:00.000" Text="no user" />
  <row Id="6" CreationDate="2010-07-23T00:00:00.000" UserId="9" Text="" />
</posthistory>"""


def table(spark, text, partitions=1, start=0):
    rows = [(start + i, "export", line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no bigint, file string, line string").repartition(partitions)


@pytest.fixture(scope="module")
def golden(spark):
    return table(spark, TWEETS), table(spark, USERS), table(spark, POSTS)


def test_word_counts(golden):
    tw, _, _ = golden
    assert rows_of(words.word_match_count(tw, "go")) == [("go", 2)]
    assert rows_of(words.word_match_count(tw, "go", False)) == [("go", 4)]
    assert rows_of(words.word_match_count(tw, "Go", False)) == []
    assert rows_of(words.user_word_count(tw, "ann")) == [("ann", 7)]


def test_posts(golden):
    _, _, po = golden
    assert_same_rows(rows_of(posts.post_type_counts(po)), [("Question", 2), ("Response", 2)])
    expect = [
        ("8", 2, dt.datetime(2010, 7, 19, 19, 12, 12, 510000), dt.datetime(2010, 7, 21, 8), 9),
        ("9", 1, dt.datetime(2010, 7, 20), dt.datetime(2010, 7, 20), 11),
    ]
    assert_same_rows(rows_of(posts.user_post_summary(po)), expect)
    report = dict(rows_of(posts.user_post_summary_report(posts.user_post_summary(po))))
    assert report["8"] == ("User 8\t has posted 2 times, first post : Mon Jul 19 19:12:12 UTC 2010, "
                           "last post :  Wed Jul 21 08:00:00 UTC 2010, average length : 9")


def test_cohort(golden):
    tw, us, _ = golden
    assert rows_of(cohort.cohort_tweet_averages(tw, us)) == [(2, 2)]
    assert rows_of(cohort.cohort_tweet_averages(tw, us, needles=("Nowhere",))) == [(None, None)]
    assert sorted(r[1] for r in rows_of(cohort.select_cohort(us))) == ["ann", "bob", "eve"]


def test_cohort_duplicates(spark, golden):
    tw, _, _ = golden
    users = table(spark, USERS + '\nann,Ann,"Atlanta, GA",x,x')
    assert rows_of(cohort.cohort_tweet_averages(tw, users)) == [(3, 2)]


def test_activity_split(golden):
    tw, us, _ = golden
    got = {r[0]: (r[2], r[3]) for r in rows_of(activity.split_users_by_activity(tw, us, 1))}
    assert got == {"ann": (2, "abovetentweets"), "cy": (0, "belowtentweets"),
                   "eve": (0, "belowtentweets")}


def test_locations(spark, golden):
    tw, us, _ = golden
    bins = rows_of(locations.tweets_by_location(tw, us))
    assert_same_rows(bins, [
        ("Atlanta_GA", 2, ":ann,I cant wait,x,5,x,x:ann,red,green, blue,x,9,x,x"),
        ("CyParis", 1, ":cy,,x,3,x,x"),
        ("LAS_VEGAS_NV", 2, ":bob,hi ann 2 gofar,x,9,x,x:bob,short,row"),
        ("St__Louis_MO", 1, ":anna,Go go GOAL,x,7,x,x"),
    ])
    top = rows_of(locations.top_locations(locations.location_counts(tw, us)))
    assert_same_rows(top, [("St__Louis_MO", 1), ("LAS_VEGAS_NV", 2)])
    # Same answer on seven partitions.
    tw7 = table(spark, TWEETS, 7)
    assert_same_rows(rows_of(locations.tweets_by_location(tw7, us)), bins)


def test_bad_input_is_reported(spark):
    tw = table(spark, "a,b\na,t,x,many,x,x")
    us = table(spark, "a,b")
    po = table(spark, "  <row />")
    got = rows_of(rejected_records(tw, us, po))
    assert sorted(r[3] for r in got) == ["bad_favs", "malformed_xml", "short_tweet_line",
                                         "short_user_line"]


def test_sums_are_64_bit(spark):
    tw = table(spark, "h,t,x,2000000000,x,x\nh,t,x,2000000000,x,x")
    assert rows_of(activity.top_users_by_favs(tw)) == [("h", 4_000_000_000, 2)]


def test_times_ignore_session_zone(spark, golden):
    _, _, po = golden
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        report = dict(rows_of(posts.user_post_summary_report(posts.user_post_summary(po))))
        days = sorted(r[0] for r in rows_of(posts.daily_post_activity(po)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert "first post : Mon Jul 19 19:12:12 UTC 2010" in report["8"]
    assert days[0] == dt.date(2010, 7, 19) and dt.date(2010, 7, 21) in days
