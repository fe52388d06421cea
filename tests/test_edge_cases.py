"""Odd values in the exports, as tables of several files.  All rows are made up."""

import datetime as dt

from flockstat.sources.posts import ingest_post_history
from flockstat.sources.rejects import tweet_rejects
from flockstat.sources.tables import read_lines
from flockstat.sources.tweets import ingest_tweets
from flockstat.streaming import jobs, merge
from flockstat.streaming.source import read_batches

LINES = "line_no long, file string, line string"


def test_xml_values_keep_line_separators(spark):
    for mark in ("\u2028", "\u0085", "\r"):
        line = f'  <row Id="1" Text="a{mark}b" UserId="7" />'
        row = ingest_post_history(spark.createDataFrame([(1, "p", line)], LINES)).first()
        assert row["attrs"]["Text"] == f"a{mark}b"


def test_a_count_with_a_carriage_return_is_no_number(spark):
    tweets = spark.createDataFrame([(1, "t", "ann,hello,7\r"), (2, "t", "bob,hello,7")], LINES)
    assert {r["line_no"]: r["favs"] for r in ingest_tweets(tweets).collect()} == {1: None, 2: 7}
    assert [(r["line_no"], r["reason"]) for r in tweet_rejects(tweets).collect()] == [(1, "bad_favs")]


def _post(time, user=1):
    return f'  <row Id="1" PostHistoryTypeId="2" CreationDate="{time}" UserId="{user}" Text="x" />'


def test_streams_read_tables_of_several_files(spark, tmp_path):
    times = ["1969-12-31T23:30:00.000", "1970-01-01T00:10:00.000", "1970-03-01T00:00:00.000",
             "1970-01-15T00:00:00.000", "1970-02-10T00:00:00.000"]
    rows = spark.createDataFrame([(i, "p", _post(t)) for i, t in enumerate(times)], LINES)
    for i in range(len(times)):  # a file for each line, in order
        rows.where(f"line_no = {i}").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "post_history_lines.parquet"))
    out = jobs.run_windowed_post_counts(spark, str(tmp_path))
    # The fourth line comes 45 days late and doesn't count.
    assert sorted(r["window_start"] - dt.datetime(1970, 1, 1) for r in out.selectExpr(
        "cast(window_start as timestamp_ntz) as window_start").collect()) == [
        dt.timedelta(hours=-1), dt.timedelta(0), dt.timedelta(days=40), dt.timedelta(days=59)]


def test_profiles_merge_in_export_order(spark, tmp_path):
    lines = spark.createDataFrame([(0, "users_2.csv", "ann,A,GA,1,x"), (1, "users_10.csv", "ann,B,NV,1,x")], LINES)
    assert [r["line_no"] for r in merge.merge_exports(spark, lines, str(tmp_path / "t")).collect()] == [0]


def test_text_lines_are_counted(spark, tmp_path):
    for name, text in (("a.csv", "x\ny\n"), ("b.csv", "z\n")):
        (tmp_path / name).write_text(text)
    assert sorted(tuple(r) for r in read_lines(spark, str(tmp_path)).collect()) == [
        (0, "a.csv", "x"), (1, "a.csv", "y"), (2, "b.csv", "z")]
    assert read_batches(spark, str(tmp_path / "none"), LINES).count() == 0
