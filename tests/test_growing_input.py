"""Work that has to follow the size of the input, not its number of files or steps."""

import contextlib
import io

import pytest
from flockstat.plans.lookalikes import lookalike_handles
from flockstat.plans.models import user_location_inference
from flockstat.session import scratch_path
from flockstat.streaming import jobs, merge, replies
from flockstat.streaming.source import read_batches, run_available, table_stream

LINES = "line_no long, file string, line string"
# Made-up lines, one for each part file.
TWEETS = [f"ann,hi @bob,0,1,1970-01-0{k} 00:00:00,{k}" for k in range(1, 5)]
POSTS = [f'<row Id="{k}" PostHistoryTypeId="1" CreationDate="1970-0{k}-01T00:00:00.000" UserId="1" Text="x" />' for k in range(1, 5)]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name, lines, start, written", [
    ("post_history_lines", POSTS, jobs.start_user_post_summary, ""),
    ("tweet_lines", TWEETS, jobs.start_tweet_counts_by_handle, ""),
    ("post_history_lines", POSTS, jobs.start_post_type_counts, ""),
    ("post_history_lines", POSTS, lambda s, t, c: jobs.start_post_ingest(s, t, t + "-bad", c), ""),
    ("post_history_lines", POSTS, jobs.start_windowed_post_counts, "/lines"),
    ("tweet_lines", TWEETS, replies.start_reply_times, "/asked"),
], ids=["summary", "handles", "types", "ingest", "hours", "replies"])
def test_small_files_share_a_batch(spark, tmp_path, name, lines, start, written):
    for k, line in enumerate(lines):
        spark.createDataFrame([(k, "f", line)], LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    for size, last in ((None, 0), (1, 3)):
        stream = table_stream(spark, str(tmp_path), name, *([size] if size else []))
        table = scratch_path(spark, "out")
        run_available(start(stream, table, scratch_path(spark, "log")))
        assert read_batches(spark, table + written).agg({"batch_id": "max"}).first()[0] == last


def test_forms_of_handles_are_not_sent_to_all_tasks(spark):
    lines = spark.createDataFrame([(0, "f", "annabel,A"), (1, "f", "annabell,B")], LINES)
    found = lookalike_handles(lines)
    assert "Broadcast" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("annabel", "annabell", 1)]


def test_merged_profiles_are_not_sent_to_all_tasks(spark):
    first = spark.createDataFrame([("ann", 5), ("bob", 6)], "handle string, line_no long")
    fresh = merge.not_merged(first, spark.createDataFrame([("ann",)], "handle string"))
    assert "Broadcast" not in plan_of(fresh)
    assert [tuple(r) for r in fresh.collect()] == [("bob", 6)]


def test_words_are_gathered_once_for_the_model(spark, tmp_path):
    tweets = [(k, "f", f"h{k},word {'a' if k % 2 else 'b'},0,1,2021-01-01 00:00:00,{k}") for k in range(40)]
    users = [(k, "f", f'h{k},N,"Town, {"GA" if k % 2 else "TX"}",1,2020-01-01') for k in range(30)]
    for name, rows in (("tweets", tweets), ("users", users)):
        spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/{name}")
    found = user_location_inference(*[spark.read.parquet(f"{tmp_path}/{n}") for n in ("tweets", "users")])
    assert found.count() == 40
    assert not any(str(tmp_path) in f for f in found.inputFiles())
