"""Plan shapes: no Python in the hot path, no Cartesian products, top-k as
a bounded sort, filters and columns pushed to the scan."""

import contextlib
import io

import pytest

from conftest import data_dir
from flockstat.plans import activity, locations, words
from flockstat.plans.common import tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, str(data_dir() / "sf0.001"), "tweet_lines", "user_lines",
                  "post_history_lines", "history_types")


def test_top_k_is_a_bounded_sort(t):
    tw, us, _, _ = t
    plan = plan_of(activity.top_users_by_favs(tw))
    assert "TakeOrderedAndProject" in plan
    plan = plan_of(locations.top_locations(locations.location_counts(tw, us), ties="rows"))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(t):
    tw, _, _, _ = t
    plan = plan_of(words.word_match_count(tw))
    assert "ReadSchema: struct<line:string>" in plan


def test_pre_aggregation_before_join(t):
    tw, us, _, _ = t
    plan = plan_of(locations.location_counts(tw, us))
    # tweets are counted per handle (partial and final) before the join
    assert plan.count("HashAggregate") >= 4


def test_per_location_top_words_limited_before_shuffle(t):
    tw, us, _, _ = t
    plan = plan_of(locations.top_words_by_location(tw, us))
    assert "WindowGroupLimit" in plan and "Partial" in plan
