"""Handles over spans of days and shared between tags, and posts by period, against plain sets and lists."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, product

from flockstat.plans import audiences, post_periods
from flockstat.session import scratch_path


def table(spark, lines):
    return spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_no long, file string, line string")


def test_active_handles_over_any_span(spark):
    rng, start = random.Random(1), dt.date(2020, 12, 20)
    uses = [(f"u{rng.randrange(60)}", start + dt.timedelta(int(rng.triangular(0, 120, 10)))) for _ in range(300)]
    uses += [("late", start + dt.timedelta(200)), ("gone", start)]
    lines = [f"{h},x,0,0,{day},1" for h, day in uses + uses[:50]]
    lines += [",x,0,0,2020-01-01,1", "a,x,0,0,2020-13-01,1", "Handle,Tweet,Retweets,Favs,Posted,TweetId", "", "a,2020-01-01,1"]
    path = scratch_path(spark, "daily")
    audiences.write_daily_handles(table(spark, lines), path)
    daily = spark.read.parquet(path)

    def between(first, last):
        return len({h for h, day in uses if first <= day <= last})

    want = []
    for k in range(-5, 201):
        day = start + dt.timedelta(k)
        if counts := between(day - dt.timedelta(27), day):
            want.append((day, between(day, day), counts))
    assert sorted(map(tuple, audiences.rolling_active_handles(daily).collect())) == want
    for first, last in ((start, start + dt.timedelta(400)), (start + dt.timedelta(3), start + dt.timedelta(50)), (start, start - dt.timedelta(1))):
        assert audiences.handles_between(daily, first, last) == between(first, last)
    audiences.write_daily_handles(table(spark, [""]), path + "-none")
    assert audiences.rolling_active_handles(spark.read.parquet(path + "-none")).count() == 0


def test_handles_that_tags_share(spark):
    rng, users = random.Random(2), defaultdict(set)
    lines = ["x,#few,1", ",#Small #x,0,0,,1"]
    for tag, size in (("small", 40), ("été", 3000), ("Big_1", 30_000), ("other", 25_000), ("rare", 2)):
        for h in rng.sample(range(40_000), size):
            lines += [f"h{h},a #{rng.choice([tag, tag.upper()])} b,0,0,no date,1"] * rng.choice([1, 1, 2])
            users[tag.lower()].add(h)
    out = audiences.tag_audience_overlap(audiences.tag_audiences(table(spark, lines)), top=4).collect()
    assert {(r.tag_a, r.tag_b) for r in out} == set(combinations(sorted(set(users) - {"rare"}), 2))
    for r in out:
        a, b = users[r.tag_a], users[r.tag_b]
        assert (r.n_a, r.n_b) == (len(a), len(b)) and 0 <= r.n_both_approx <= min(len(a), len(b))
        assert abs(r.n_both_approx - len(a & b)) <= 0.02 * len(a | b)


def post(kind, day, user=None, number=1, text=None):
    parts = [f'PostHistoryTypeId="{kind}"' if kind else "", f'PostId="{number}"' if number else "", f'CreationDate="{day}T23:59:59.5"',
             f'UserId="{user}"' if user else "", f'Text="{text}"' if text is not None else "", 'ContentLicense="x"']
    return f"  <row {' '.join(p for p in parts if p)} />"


def test_length_quantiles_of_a_month(spark):
    rng, lengths, lines = random.Random(3), defaultdict(list), ["<posthistory>", post(2, "2021-02-30", text="no")]
    for _ in range(6000):
        day, n = dt.date(2021, rng.choice([1, 1, 1, 3]), rng.randrange(1, 32)), int(rng.paretovariate(1))
        lengths[day.replace(day=1)].append(min(n, 3000))
        lines.append(post(2, day, text="'" * 3 + "é" * min(n, 3000)))
    daily = post_periods.daily_post_lengths(table(spark, lines + [post(2, "2021-05-01")]))
    out = post_periods.post_length_quantiles(daily).collect()
    assert {r.month: r.n for r in out} == {m: len(x) for m, x in lengths.items()}
    for r in out:
        for q, found in ((0.5, r.median_length), (0.99, r.p99_length)):
            every = lengths[r.month]
            assert found in every and sum(x < found for x in every) <= (q + 0.005) * r.n
            assert sum(x <= found for x in every) >= (q - 0.005) * r.n


def test_activity_with_all_subtotals(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["1", "2", "02"]), f"2021-0{rng.randrange(1, 4)}-15", rng.choice([None, "7", "8", "-1"]), rng.choice([None, 1, 2, 3]))
            for _ in range(80)]
    lines = [post(*r) for r in rows + rows[:20]] + [post(None, "2021-01-15"), post(2, "2021-13-15"), ""]
    groups = defaultdict(list)
    for kind, day, user, number in rows + rows[:20]:
        values = kind, dt.date.fromisoformat(day).replace(day=1), "registered" if user else "unregistered"
        for taken in product((True, False), repeat=3):
            groups[tuple(v if t else None for v, t in zip(values, taken))].append((user, number))
    want = {k: (len(v), len({n for _, n in v} - {None}), len({u for u, _ in v} - {None})) for k, v in groups.items()}
    out = post_periods.activity_cube(table(spark, lines)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in out} == want and len(out) == len(want)
    assert post_periods.activity_cube(table(spark, [""])).count() == 0
