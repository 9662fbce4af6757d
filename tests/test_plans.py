"""Plan shape: filters reach the scan, top-k uses partial limits, no Python
rows or cartesian products in the hot queries."""

import re

from marquee.plans import batch
from marquee.plans import inputs as I


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommend_plan(spark, sf001):
    plan = _plan(batch.recommend(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalogue_scan_prunes_columns(spark, sf001):
    plan = _plan(batch.release_distribution(spark, sf001))
    assert "ReadSchema: struct<ingest_seq:bigint,msg_time:timestamp,value:binary>" in plan


def test_ratings_filter_pushed_down(spark, sf001):
    plan = _plan(batch.user_rating_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)" in plan


def test_similarity_has_no_film_pairs(spark, sf001):
    plan = _plan(batch.similar_movies_by_genre(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_similarity_pairs_only_signatures_of_many_genres(spark, sf001):
    plan = batch.similar_movies_by_genre(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    by_genre = [line for line in plan.splitlines() if "Join Inner, (genre#" in line]
    assert len(by_genre) == 2 and "Join Inner, (common#" in plan


def test_cards_are_put_together_once_for_each_list_of_genres(spark, sf001):
    plan = batch.recommendation_lists(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[seed_genres#\d+\], \[.*min\(", plan)


def test_catalogue_versions_are_shuffled_once(spark, sf001):
    """All columns move by id only; deliveries are counted on two narrow columns."""
    plan = _plan(I.catalogue(spark, sf001))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), 8\)", plan)
    assert sorted(re.sub(r"#\w+", "", k) for k in keys) == ["id", "sent_id", "sent_id, ingest_seq"]
    assert "sent_id" not in _plan(batch.release_distribution(spark, sf001))
