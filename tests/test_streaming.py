"""Streams equal their batch twins, also when the topic arrives in two parts
with a stop and restart in between."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalogue as cat
from marquee.operators import messages as msg
from marquee.sources import topics
from marquee.sources.keyed import read_keyed
from marquee.sources.tables import read_table
from marquee.streaming import pipelines as P

from .helpers import rows_of


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marquee-test-")


def _split_topic(spark, folder, name, dest):
    """Write the topic as two files: deliveries up to the middle offset, then the rest."""
    messages = read_table(spark, folder, name)
    mid = messages.agg(F.percentile_approx("offset", 0.5)).collect()[0][0]
    messages.where(F.col("offset") <= mid).coalesce(1).write.parquet(f"{dest}/part1")
    messages.where(F.col("offset") > mid).coalesce(1).write.parquet(f"{dest}/part2")
    os.makedirs(f"{dest}/topic")
    return messages


def _deliver(src, dest):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dest, os.path.basename(src) + "-" + f))


def test_stream_movies_restart_no_loss_or_repeat(spark, sf001, scratch):
    messages = _split_topic(spark, sf001, "movie_messages", scratch)
    src = topics.TopicSource(path=f"{scratch}/topic")
    _deliver(f"{scratch}/part1", f"{scratch}/topic")
    P.stream_movies(spark, src, f"{scratch}/movie", f"{scratch}/ck").awaitTermination()
    first = spark.read.parquet(f"{scratch}/movie").count()
    _deliver(f"{scratch}/part2", f"{scratch}/topic")
    P.stream_movies(spark, src, f"{scratch}/movie", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/movie")
    expected = msg.stream_movie_rows(messages)
    assert 0 < first < got.count()
    cols = ["ingest_seq", "id", "title", "genre_ids", "release_date", "description"]
    assert rows_of(got, cols) == rows_of(expected, cols)


def test_upsert_and_counts_across_batches(spark, sf001, scratch):
    movies = _split_topic(spark, sf001, "movie_messages", f"{scratch}/m")
    reviews = _split_topic(spark, sf001, "review_messages", f"{scratch}/r")
    msrc, rsrc = topics.TopicSource(path=f"{scratch}/m/topic"), topics.TopicSource(path=f"{scratch}/r/topic")
    for part in ("part1", "part2"):
        _deliver(f"{scratch}/m/{part}", f"{scratch}/m/topic")
        _deliver(f"{scratch}/r/{part}", f"{scratch}/r/topic")
        P.stream_upsert_movies(spark, msrc, f"{scratch}/cat", f"{scratch}/ck1").awaitTermination()
        P.stream_review_counts(spark, rsrc, f"{scratch}/counts", f"{scratch}/ck2").awaitTermination()
    expected = cat.latest_movies(msg.stream_movie_rows(movies))
    got = P.keyed_catalogue(spark, f"{scratch}/cat")
    cols = ["id", "title", "popularity", "overview", "first_seen", "first_seq", "deliveries"]
    assert rows_of(got, cols) == rows_of(expected, cols)
    rows = msg.stream_review_rows(reviews).where("movie_id IS NOT NULL")
    exp_counts = rows.groupBy("movie_id").agg(F.count("*").alias("review_rows"),
                                              F.count_distinct("ingest_seq").alias("messages"))
    assert rows_of(read_keyed(spark, f"{scratch}/counts")) == rows_of(exp_counts)


def test_run_streams_counts(spark, sf001):
    from marquee.plans import streams
    got = {r["table"]: (r["rows"], r["messages"]) for r in streams.run_streams(spark, sf001).collect()}
    movies = read_table(spark, sf001, "movie_messages")
    reviews = read_table(spark, sf001, "review_messages")
    assert got["movie"] == (msg.stream_movie_rows(movies).count(), movies.select("ingest_seq").distinct().count())
    assert got["review"] == (msg.stream_review_rows(reviews).count(), reviews.select("ingest_seq").distinct().count())


def test_stream_recommend_equals_batch(spark, sf001):
    from marquee.plans import batch, streams
    cols = ["request_id", "genre_pos", "hit_rank", "id", "backdrop_url"]
    assert rows_of(streams.stream_recommend(spark, sf001), cols) == rows_of(batch.recommend(spark, sf001), cols)


def test_windowed_rating_counts_equals_batch(spark, sf001):
    from marquee.functions.dates import utc_day_of_epoch_seconds
    from marquee.plans import streams
    r = read_table(spark, sf001, "ratings").where(F.col("rating").between(1, 5))
    exp = r.groupBy(utc_day_of_epoch_seconds(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))
    assert rows_of(streams.windowed_rating_counts(spark, sf001)) == rows_of(exp)


def test_equal_offsets_of_two_partitions_are_different_messages(spark):
    rows = [("Movies", p, o, b"movie", b"{}") for p in (0, 1, 300) for o in (0, 5, 2 ** 40)]
    df = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset bigint, key binary, value binary")
    got = topics.broker_rows(df.withColumn("timestamp", F.lit("2024-01-01").cast("timestamp"))).dropDuplicates(["ingest_seq"])
    ordered = [(r["partition"], r["offset"]) for r in got.orderBy("ingest_seq").collect()]
    assert ordered == sorted({(p, o) for _, p, o, _, _ in rows})


def test_a_limit_that_cannot_be_kept_is_refused(spark, odd_dir):
    source = topics.TopicSource(path=f"{odd_dir}/movie_messages.parquet")
    with pytest.raises(ValueError, match="segment_size"):
        topics.read_topic_stream(spark, source, limit=10)


def test_a_bounded_batch_is_not_spread_over_many_tasks(spark, sf001, scratch):
    messages = read_table(spark, sf001, "movie_messages").limit(300).coalesce(1)
    messages.write.option("maxRecordsPerFile", 100).parquet(f"{scratch}/topic")
    source = topics.TopicSource(path=f"{scratch}/topic", segment_size=100)
    query = P.throttled_movie_ingest(spark, source, f"{scratch}/movie", f"{scratch}/ck", limit=100)
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert [p.numInputRows for p in batches] == [100, 100, 100]
    assert {p.stateOperators[0].numShufflePartitions for p in batches} == {1}
