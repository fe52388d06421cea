"""Streaming and incremental jobs: same result as the batch queries whatever
the batch boundaries, across a stop and restart."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from helpers import assert_same_rows, lines, rows_of

from flockstat.plans import activity, posts, profiles, words
from flockstat.plans.common import tables
from flockstat.sources.posts import ingest_post_history
from flockstat.sources.rejects import post_rejects, tweet_rejects
from flockstat.sources.tweets import ingest_tweets
from flockstat.streaming import jobs, merge
from flockstat.streaming.source import line_stream, read_batches, run_available

ROOT = "sf0.001"


def split_files(name: str, parts: int = 3) -> tuple[str, list[str]]:
    """Cut a line table into ``parts`` export files, in line_no order."""
    table = pq.read_table(data_dir() / ROOT / f"{name}.parquet").sort_by("line_no")
    folder = tempfile.mkdtemp(prefix="flockstat-stream-in-")
    staged = tempfile.mkdtemp(prefix="flockstat-stream-staged-")
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        path = os.path.join(staged, f"{name}_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        names.append(path)
    return folder, names


def deliver(folder: str, path: str, order: int) -> None:
    target = os.path.join(folder, os.path.basename(path))
    os.link(path, target)
    stamp = 1_700_000_000 + order * 10
    os.utime(target, (stamp, stamp))


def stream_twice(spark, name, start):
    """Run ``start`` over the first two files, stop, deliver the last and
    restart from the same checkpoint."""
    folder, files = split_files(name)
    out = tempfile.mkdtemp(prefix="flockstat-stream-out-")
    for i, f in enumerate(files[:2]):
        deliver(folder, f, i)
    run_available(start(line_stream(spark, folder, f"{name}_*.parquet"), out))
    deliver(folder, files[2], 2)
    run_available(start(line_stream(spark, folder, f"{name}_*.parquet"), out))
    return out


@pytest.fixture(scope="module")
def src(spark):
    root = str(data_dir() / ROOT)
    tw, us, po = tables(spark, root, "tweet_lines", "user_lines", "post_history_lines")
    return {"tw": tw, "us": us, "po": po, "p": lines(po)}


def test_tweet_ingest(spark, src):
    out = stream_twice(spark, "tweet_lines", lambda s, o: jobs.start_tweet_ingest(
        s, f"{o}/t", f"{o}/q", f"{o}/c"))
    got = rows_of(jobs.ingested(spark, f"{out}/t"))
    assert len({r[0] for r in got}) == len(got)
    assert_same_rows(got, rows_of(ingest_tweets(src["tw"])))
    assert_same_rows(rows_of(jobs.ingested(spark, f"{out}/q")), rows_of(tweet_rejects(src["tw"])))


def test_post_ingest(spark, src):
    out = stream_twice(spark, "post_history_lines", lambda s, o: jobs.start_post_ingest(
        s, f"{o}/t", f"{o}/q", f"{o}/c"))
    got = jobs.ingested(spark, f"{out}/t")
    assert got.count() == got.select("line_no").distinct().count()
    expect = ingest_post_history(src["po"])
    key = ["line_no", "line", "post_history_type_id", "user_id", "text", "created_at",
           F.array_sort(F.map_entries("attrs"))]
    assert_same_rows(rows_of(got.select(*key)), rows_of(expect.select(*key)))
    assert_same_rows(rows_of(jobs.ingested(spark, f"{out}/q")), rows_of(post_rejects(src["po"])))


def test_running_counts(spark, src):
    out = stream_twice(spark, "tweet_lines", lambda s, o: jobs.start_word_match_count(
        s, f"{o}/r", f"{o}/c"))
    assert_same_rows(rows_of(jobs.word_match_count_result(spark, f"{out}/r")),
                     rows_of(words.word_match_count(src["tw"], "go")))

    out = stream_twice(spark, "post_history_lines", lambda s, o: jobs.start_post_type_counts(
        s, f"{o}/r", f"{o}/c"))
    assert_same_rows(rows_of(jobs.post_type_counts_result(spark, f"{out}/r")),
                     rows_of(posts.post_type_counts(src["po"])))

    out = stream_twice(spark, "tweet_lines", lambda s, o: jobs.start_tweet_counts_by_handle(
        s, f"{o}/r", f"{o}/c"))
    got = rows_of(jobs.tweet_counts_by_handle_result(spark, f"{out}/r"))
    split = [(r[0], *r[2:]) for r in rows_of(activity.split_users_by_activity(src["tw"], src["us"])) if r[2] > 0]
    assert_same_rows([r for r in got if r[1] != 10], split)
    assert all(bucket is None for _, n, bucket in got if n == 10)


def test_user_post_summary(spark, src):
    out = stream_twice(spark, "post_history_lines", lambda s, o: jobs.start_user_post_summary(
        s, f"{o}/r", f"{o}/c"))
    assert_same_rows(rows_of(jobs.user_post_summary_result(spark, f"{out}/r")),
                     rows_of(posts.user_post_summary(src["po"])))
    # The newest copy on disk has one row for each user.
    table = spark.read.parquet(f"{out}/r")
    newest = table.where(F.col("batch_id") == table.agg(F.max("batch_id")).first()[0])
    assert newest.count() == newest.select("user_id").distinct().count() > 0


@pytest.mark.parametrize("parts", [0, 3])
def test_jobs_read_a_table_of_one_file_or_several(spark, src, tmp_path, parts):
    root = str(data_dir() / ROOT)
    if parts:
        root = str(tmp_path)
        for name, table in (("tweet_lines", src["tw"]), ("post_history_lines", src["po"])):
            table.repartition(parts).write.parquet(f"{root}/{name}.parquet")
    for job, expected in [
            (jobs.run_streaming_word_match_count, words.word_match_count(src["tw"], "go")),
            (jobs.run_streaming_post_type_counts, posts.post_type_counts(src["po"])),
            (jobs.run_streaming_user_post_summary, posts.user_post_summary(src["po"])),
            (jobs.run_incremental_tweet_ingest, ingest_tweets(src["tw"]))]:
        assert_same_rows(rows_of(job(spark, root)), rows_of(expected))
    assert jobs.run_incremental_post_ingest(spark, root).count() == len(src["p"])
    assert jobs.run_streaming_tweet_counts_by_handle(spark, root).count() > 0
    assert_same_rows(rows_of(jobs.run_windowed_post_counts(spark, root)), hourly_brute(src["p"]))


def hourly_brute(post_lines, days=30):
    rows = sorted(post_lines, key=lambda r: r["line_no"])
    best = None
    agg = defaultdict(lambda: [0, set()])
    for r in rows:
        a = brute.attrs(r["line"])
        t = brute.post_time(a.get("CreationDate"))
        if t is None:
            continue
        if best is None or t >= best - dt.timedelta(days=days):
            start = t.replace(minute=0, second=0, microsecond=0)
            agg[start][0] += 1
            if a.get("UserId") is not None:
                agg[start][1].add(a["UserId"])
        best = t if best is None else max(best, t)
    return [(s, s + dt.timedelta(hours=1), v[0], len(v[1])) for s, v in agg.items()]


def test_windowed_post_counts(spark, src):
    out = stream_twice(spark, "post_history_lines", lambda s, o: jobs.start_windowed_post_counts(
        s, f"{o}/r", f"{o}/c"))
    got = rows_of(jobs.windowed_post_counts_result(spark, f"{out}/r"))
    assert_same_rows(got, hourly_brute(src["p"]))
    final = rows_of(read_batches(spark, f"{out}/r/final").drop("batch_id"))
    assert len({r[0] for r in final}) == len(final)
    assert set(final) <= set(got)
    latest = max(t for t in (brute.post_time(brute.attrs(r["line"]).get("CreationDate"))
                             for r in src["p"]) if t is not None)
    closed = {r for r in got if r[1] < latest - dt.timedelta(days=30)}
    assert set(final) == closed


def test_windowed_lateness(spark, tmp_path):
    # Made-up dump lines: the third arrives 40 days late and is not counted.
    made_up = [
        {"line_no": 1, "line": '<row Id="1" CreationDate="2021-03-01T10:00:00.000" UserId="1" />'},
        {"line_no": 2, "line": '<row Id="2" CreationDate="2021-03-20T10:00:00.000" UserId="2" />'},
        {"line_no": 3, "line": '<row Id="3" CreationDate="2021-02-08T10:00:00.000" UserId="3" />'},
        {"line_no": 4, "line": '<row Id="4" CreationDate="2021-02-25T10:30:00.000" UserId="3" />'},
    ]
    rows = [(r["line_no"], "made_up.xml", r["line"]) for r in made_up]
    spark.createDataFrame(rows, "line_no long, file string, line string").coalesce(1).write.parquet(str(tmp_path / "in"))
    run_available(jobs.start_windowed_post_counts(line_stream(spark, str(tmp_path / "in")), str(tmp_path / "r"), str(tmp_path / "c")))
    got = rows_of(jobs.windowed_post_counts_result(spark, str(tmp_path / "r")))
    assert sorted((r[0].day, r[0].hour, r[2]) for r in got) == [(1, 10, 1), (20, 10, 1), (25, 10, 1)]


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_hours_don_t_depend_on_file_order_or_zone(spark, tmp_path, monkeypatch, block):
    # Made-up dump lines around a clock change, their files written last part first.
    monkeypatch.setattr(jobs, "_BLOCK", block)
    rng, start = random.Random(5), dt.datetime(2021, 2, 20)
    made_up = [{"line_no": k, "line": "<posthistory>" if k % 40 == 0 else '<row Id="1" CreationDate="%s.000" UserId="%d" />' % (
        (start + dt.timedelta(hours=6 * k - rng.choice([0, 0, 700, 719, 720, 721, 900]))).isoformat(), k % 3)} for k in range(400)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for part in (3, 1, 2, 0):
            rows = [(r["line_no"], "made_up.xml", r["line"]) for r in made_up[100 * part:100 * part + 100]]
            spark.createDataFrame(rows, "line_no long, file string, line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            run_available(jobs.start_windowed_post_counts(line_stream(spark, str(tmp_path / "in")), str(tmp_path / "r"), str(tmp_path / "c")))
            # Nothing closes before the first lines are there.
            assert (tmp_path / "r" / "final").exists() == (part == 0)

        def counts(df):
            return df.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "n_rows", "n_users")
        got = rows_of(counts(jobs.windowed_post_counts_result(spark, str(tmp_path / "r"))))
        final = rows_of(counts(read_batches(spark, str(tmp_path / "r" / "final"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = [(*(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) for t in r[:2]), *r[2:]) for r in hourly_brute(made_up)]
    assert_same_rows(got, want)
    assert set(final) <= set(got) and len(final) > 100


def test_profile_merge(spark, src):
    table = tempfile.mkdtemp(prefix="flockstat-profiles-") + "/t"
    users = src["us"]
    first = merge.merge_exports(spark, users, table)
    expect = [r for r in rows_of(profiles.user_profiles_first(users)) if r[0] != ""]
    assert_same_rows([r[:3] for r in rows_of(first)], expect)
    again = merge.merge_exports(spark, users, table)
    assert_same_rows(rows_of(again), rows_of(first))
    # Re-merging one file explicitly adds nothing.
    name = users.select("file").first()[0]
    merge.merge_file(spark, table, users.where(users.file == name), 99)
    assert_same_rows(rows_of(merge.profiles(spark, table)), rows_of(first))


def test_profile_merge_resumes(spark, src):
    # Two export files made from the one test file, split at its middle line.
    users = src["us"]
    middle = users.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    two = users.withColumn("file", F.when(F.col("line_no") <= middle, F.lit("users_a.csv"))
                           .otherwise(F.lit("users_b.csv")))
    table = tempfile.mkdtemp(prefix="flockstat-profiles-resume-") + "/t"
    # A run that stopped after merging the first file.
    merge.merge_file(spark, table, two.where(F.col("file") == "users_a.csv"), 0)
    resumed = merge.merge_exports(spark, two, table)
    expect = [r for r in rows_of(profiles.user_profiles_first(users)) if r[0] != ""]
    assert_same_rows([r[:3] for r in rows_of(resumed)], expect)
    assert {r[3] for r in rows_of(resumed)} == {"users_a.csv", "users_b.csv"}
