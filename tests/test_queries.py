"""Every query against a brute-force statement of its rules.

Runs on the smallest generated tables and on the odd tables, which carry
nulls, repeated rows and repeated keys.
"""

import pytest

import brute
from conftest import data_dir
from helpers import assert_same_rows, lines, rows_of

from flockstat.plans import activity, cohort, locations, mentions, posts, profiles, words
from flockstat.plans.common import tables
from flockstat.sources.posts import ingest_post_history
from flockstat.sources.rejects import rejected_records, rejection_counts
from flockstat.sources.tweets import ingest_tweets
from flockstat.sources.users import ingest_users

ROOTS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def data(request, spark):
    root = str(data_dir() / request.param)
    tw, us, po = tables(spark, root, "tweet_lines", "user_lines", "post_history_lines")
    return {"root": root, "tw": tw, "us": us, "po": po,
            "t": lines(tw), "u": lines(us), "p": lines(po)}


def test_ingest_tweets(data):
    assert_same_rows(rows_of(ingest_tweets(data["tw"])), brute.ingest_tweets(data["t"]))


def test_ingest_users(data):
    assert_same_rows(rows_of(ingest_users(data["us"])), brute.ingest_users(data["u"]))


def test_word_match_count(data):
    for word in ["go", "Go", "the", "@"]:
        for cs in [True, False]:
            got = rows_of(words.word_match_count(data["tw"], word, cs))
            assert_same_rows(got, brute.word_match_count(data["t"], word, cs))


def test_word_frequencies(data):
    assert_same_rows(rows_of(words.word_frequencies(data["tw"])),
                     brute.word_frequencies(data["t"]))


def test_user_word_count(data):
    for h in ["kettlebird", "sky", "nobody-has-this"]:
        assert_same_rows(rows_of(words.user_word_count(data["tw"], h)),
                         brute.user_word_count(data["t"], h))


def test_word_counts_by_user(data):
    assert_same_rows(rows_of(words.word_counts_by_user(data["tw"])),
                     brute.word_counts_by_user(data["t"]))


def test_tweet_word_counts(data):
    assert_same_rows(rows_of(words.tweet_word_counts(data["tw"])),
                     brute.tweet_word_counts(data["t"]))


def test_approx_top_words(data):
    got = rows_of(words.top_words(data["tw"], 20))
    freq = dict(brute.word_frequencies(data["t"]))
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    for _, w, n in got:
        assert freq[w] == n
    c20 = sorted(freq.values(), reverse=True)[:20][-1]
    assert all(freq[w] >= c20 for _, w, _ in got)


def test_user_profiles_first(data):
    assert_same_rows(rows_of(profiles.user_profiles_first(data["us"])),
                     brute.user_profiles_first(data["u"]))


def test_user_locations(data):
    assert_same_rows(rows_of(profiles.user_locations(data["us"])),
                     brute.user_locations(data["u"]))


def test_cohort_tweet_averages(data):
    for distinct in [False, True]:
        got = rows_of(cohort.cohort_tweet_averages(data["tw"], data["us"], distinct=distinct))
        assert_same_rows(got, brute.cohort_tweet_averages(data["t"], data["u"], distinct))


def test_approx_cohort_tweet_averages(data):
    cohort_handles = set(brute.cohort_entries(data["u"]))
    matched = [t for t in (brute.tweet(r["line"]) for r in data["t"]) if t["handle"] in cohort_handles]
    (a, w), = rows_of(cohort.approx_cohort_tweet_averages(data["tw"], data["us"]))
    if not matched:
        assert a is None and w is None
    else:
        assert a == pytest.approx(len(matched) / len({t["handle"] for t in matched}), rel=0.02)
        assert w == pytest.approx(sum(brute.words(t["text"], "0-9A-z") for t in matched) / len(matched))


def test_profiles_and_locations_in_full(data):
    tw, us, t, u = data["tw"], data["us"], data["t"], data["u"]
    assert_same_rows(rows_of(activity.user_activity_profile(tw, us)), brute.user_activity_profile(t, u))
    assert_same_rows(rows_of(cohort.cohort_tweet_averages_by_location(tw, us)),
                     brute.cohort_tweet_averages_by_location(t, u))
    assert_same_rows(rows_of(locations.top_locations(locations.location_counts(tw, us), ties="rows")),
                     brute.top_locations_all_ties(t, u))
    assert_same_rows(rows_of(locations.matched_tweet_rows(tw, us)), brute.tweets_by_location_rows(t, u))


def test_post_types_and_ingest(data, spark):
    (types,) = tables(spark, data["root"], "history_types")
    assert_same_rows(rows_of(posts.post_type_distribution(data["po"], types)),
                     brute.post_type_distribution(data["p"], rows_of(types.select("type_id", "name"))))
    got = [(r.line_no, r.line, sorted(r.attrs.items()), *r[3:]) for r in ingest_post_history(data["po"]).collect()]
    assert_same_rows(got, brute.ingest_post_history(data["p"]))


def test_split_users_by_activity(data):
    assert_same_rows(rows_of(activity.split_users_by_activity(data["tw"], data["us"])),
                     brute.split_users_by_activity(data["t"], data["u"]))


def test_locations(data):
    tw, us = data["tw"], data["us"]
    assert_same_rows(rows_of(locations.tweets_by_location(tw, us)),
                     brute.tweets_by_location(data["t"], data["u"]))
    counts = brute.tweet_counts_by_location(data["t"], data["u"])
    assert_same_rows(rows_of(locations.location_counts(tw, us)), counts)
    assert_same_rows(rows_of(locations.top_locations(locations.location_counts(tw, us))),
                     brute.top_locations(data["t"], data["u"]))
    report = rows_of(locations.location_report(tw, us))
    assert_same_rows([r[1:] for r in report if r[0] == "bins"],
                     brute.tweets_by_location(data["t"], data["u"]))
    assert_same_rows([r[1:3] for r in report if r[0] == "Top5"],
                     brute.top_locations(data["t"], data["u"]))
    approx = {r[0]: r for r in rows_of(locations.approx_distinct_tweeters_by_location(tw, us))}
    for loc, n, u in counts:
        assert approx[loc][1] == n and approx[loc][2] <= n
        assert abs(approx[loc][2] - u) <= max(1, 0.05 * u)


def test_top_words_by_location(data):
    assert_same_rows(rows_of(locations.top_words_by_location(data["tw"], data["us"])),
                     brute.top_words_by_location(data["t"], data["u"]))


def test_mention_counts(data):
    assert_same_rows(rows_of(mentions.mention_counts(data["tw"], data["us"])),
                     brute.mention_counts(data["t"], data["u"]))


def test_mention_graph(data):
    assert_same_rows(rows_of(mentions.mention_graph_components(data["tw"])),
                     brute.components(data["t"]))
    got = rows_of(mentions.mention_graph_pagerank(data["tw"]))
    assert_same_rows(got, brute.pagerank(data["t"]), tol=1e-9)
    assert sum(r[1] for r in got) == pytest.approx(1.0)


def test_post_queries(data):
    po, p = data["po"], data["p"]
    assert_same_rows(rows_of(posts.post_type_counts(po)), brute.post_type_counts(p))
    assert_same_rows(rows_of(posts.user_post_summary(po)), brute.user_post_summary(p))
    assert_same_rows(rows_of(posts.user_post_summary_dedup(po)),
                     brute.user_post_summary(p, dedup=True))
    assert_same_rows(rows_of(posts.post_clean_lengths(po)), brute.post_clean_lengths(p))
    assert_same_rows(rows_of(posts.post_text_unescaped(po)), brute.post_text_unescaped(p))
    assert_same_rows(rows_of(posts.daily_post_activity(po)), brute.daily_post_activity(p))


def test_rejected_records(data):
    assert_same_rows(rows_of(rejected_records(data["tw"], data["us"], data["po"])),
                     brute.rejected_records(data["t"], data["u"], data["p"]))
    assert_same_rows(rows_of(rejection_counts(rejected_records(data["tw"], data["us"], data["po"]))),
                     brute.rejection_counts(data["t"], data["u"], data["p"]))


def test_activity_extras(data):
    assert_same_rows(rows_of(activity.duplicate_tweet_lines(data["tw"])),
                     brute.duplicate_tweet_lines(data["t"]))
    assert_same_rows(rows_of(activity.top_users_by_favs(data["tw"])),
                     brute.top_users_by_favs(data["t"]))


def test_hashtags_and_reciprocity(data):
    assert_same_rows(rows_of(mentions.hashtag_counts(data["tw"])),
                     brute.hashtag_counts(data["t"]))
    assert_same_rows(rows_of(mentions.mention_reciprocity(data["tw"])),
                     brute.mention_reciprocity(data["t"]))


def test_join_year_activity(data):
    assert_same_rows(rows_of(activity.join_year_activity(data["tw"], data["us"])),
                     brute.join_year_activity(data["t"], data["u"]))


def test_components_on_a_long_chain(spark):
    from flockstat.operators.graph import connected_components
    chain = [(f"u{i:04d}", f"u{i + 1:04d}") for i in range(300)] + [("x", "y"), ("z", "z")]
    out = dict(connected_components(spark.createDataFrame(chain, "src string, dst string")).collect())
    assert out == {**{f"u{i:04d}": "u0000" for i in range(301)}, "x": "x", "y": "x"}
