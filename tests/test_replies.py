"""Answers to mentions, whatever the order in which tweet files arrive."""

import datetime as dt
import random
import re

from flockstat.session import scratch_path
from flockstat.streaming.replies import reply_times, start_reply_times
from flockstat.streaming.source import line_stream, run_available

UTC = dt.timezone.utc


def made_lines(n):
    """Tweets made up for the test, within a few days, among a few handles."""
    rng = random.Random(2)
    lines = ["Handle,Tweet,Retweets,Favs,Posted,TweetId", "", "ann,@bob too few,1"]
    for i in range(n):
        at = dt.datetime(2021, 12, 30) + dt.timedelta(seconds=rng.choice([60, 3600, 43_200]) * rng.randrange(1, 60))
        asked = " ".join("@" + rng.choice(["ann", "bob", "Bob", "cy"]) for _ in range(rng.randrange(4)))
        shape = rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"] * 5 + ["%Y-%m-%d"])
        lines.append(f"{rng.choice(['ann', 'bob', 'Bob', 'cy', ''])},hi, {asked}!,0,0,{at.strftime(shape)},{i % 7}")
    return list(enumerate(lines))


def expected(lines):
    asked = []
    for line_no, line in lines:
        f = line.split(",")
        if len(f) >= 6 and f[0] and re.fullmatch(r"\d{4}-\d\d-\d\d[ T][\d:]{8}Z?", f[-2]):
            at = dt.datetime.fromisoformat(f[-2].rstrip("Z"))
            asked += [(line_no, f[0], b, at) for b in set(re.findall("@([A-Za-z0-9_]+)", "".join(f[1:-4]))) if b != f[0]]
    out = []
    for line_no, a, b, at in asked:
        answers = [(t, n) for n, x, y, t in asked if (x, y) == (b, a) and at < t <= at + dt.timedelta(1)]
        when, by = min(answers, default=(None, None))
        out.append((line_no, a, b, at, by, when, when and int((when - at).total_seconds())))
    return out


def test_answers_don_t_depend_on_file_order_or_restarts(spark, tmp_path):
    lines = made_lines(700)
    table, checkpoint, landing = scratch_path(spark, "replies"), scratch_path(spark, "replies-log"), tmp_path / "landing"
    parts = [lines[k::5] for k in range(4, -1, -1)]
    for k, part in enumerate(parts):
        rows = spark.createDataFrame([(n, "f", line) for n, line in part], "line_no long, file string, line string")
        rows.coalesce(1).write.mode("append").parquet(str(landing))
        if k in (0, 3, 4):  # stops and starts again in between
            run_available(start_reply_times(line_stream(spark, str(landing)), table, checkpoint))
    out = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in reply_times(spark, table).collect()]
    assert sorted(out, key=lambda r: r[:3]) == sorted(expected(lines), key=lambda r: r[:3])
    assert len({r[0] for r in out if r[4] is not None}) > 50


def test_no_answers_before_the_first_batch(spark):
    assert reply_times(spark, scratch_path(spark, "none")).count() == 0
