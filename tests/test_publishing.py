"""The feed and the indices as streams equal their batch twins for any cut into batches, across restarts."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import feed as fd
from marquee.operators import messages as msg
from marquee.plans import streams
from marquee.sources.tables import read_table
from marquee.streaming import publishing

from .helpers import rows_of

FILMS = ["id", "title", "release_date", "genre_ids", "description", "normalized_vote_average", "reviews", "avg_rating"]


def _json(text):
    """Parsed JSON with numbers as 32-bit floats and without null members."""
    def simple(x):
        if isinstance(x, dict):
            return {k: simple(v) for k, v in x.items() if v is not None}
        if isinstance(x, list):
            return [simple(v) for v in x]
        return float(np.float32(x)) if isinstance(x, (int, float)) and not isinstance(x, bool) else x
    return json.dumps(simple(json.loads(text)), sort_keys=True)


def _messages(df):
    return sorted((r["line_no"], r["topic"], r["key"] or "", _json(r["value"])) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_feed_in_parts_with_a_stop_after_each(spark, odd_dir, tmp_path, parts):
    lines = read_table(spark, odd_dir, "feed_lines").toPandas()
    base, source = str(tmp_path / "out"), str(tmp_path / "in")
    for part in range(parts):
        # Each delivery after the first begins with copies of the very first lines.
        rows = lines[part::parts] if part == 0 else lines[:5]._append(lines[part::parts])
        spark.createDataFrame(rows, schemas.FEED_LINES).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.FEED_LINES).option("maxFilesPerTrigger", 1).parquet(source)
        loaded = publishing.load_feed(stream, base)
    stored = spark.createDataFrame(lines, schemas.FEED_LINES)
    judged = fd.classify_feed_lines(stored).cache()
    expected = fd.published_messages(judged)
    assert _messages(publishing.published(spark, base)) == _messages(expected)
    assert rows_of(publishing.rejects(spark, base)) == rows_of(fd.feed_rejects(judged))

    def topic(name):
        return expected.where(F.col("topic") == name).select(
            F.col("line_no").alias("ingest_seq"), F.current_timestamp().alias("msg_time"),
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))

    films = fd.loaded_films(msg.parse_movie_messages(topic("Movies")), msg.parse_review_messages(topic("Reviews")))
    assert films.count() > 0
    assert rows_of(loaded, FILMS) == rows_of(films, FILMS)


def test_loaded_films_take_their_last_line(spark):
    """Rows made up for the test."""
    movies = spark.createDataFrame([(3, 7, "new"), (1, 7, "old"), (2, 8, "other"), (4, None, "none")], "ingest_seq long, id int, title string").select(
        "*", F.lit(None).cast("date").alias("release_date"), F.array(F.lit(1)).alias("genre_ids"),
        F.lit("d").alias("description"), F.lit(0.5).alias("normalized_vote_average"))
    reviews = spark.createDataFrame([(7, 4.0), (7, None), (7, 8.0), (None, 1.0), (9, 1.0)], "movie_id int, rating double").select(
        "movie_id", F.struct("rating").alias("author_details"))
    got = {r["id"]: (r["title"], r["reviews"], r["avg_rating"]) for r in fd.loaded_films(movies, reviews).collect()}
    assert got == {7: ("new", 3, 6.0), 8: ("other", 0, None)}


def test_a_key_keeps_all_digits_of_a_long_id(spark):
    """Lines made up for the test."""
    ids = ["12345678901234567890123", "7", "7.0", '"7"', "-3"]
    lines = spark.createDataFrame([(i, f'{{"movie": {{"id": {x}, "release_date": "2001-1-2"}}}}') for i, x in enumerate(ids)], schemas.FEED_LINES)
    keys = [r["key"] for r in fd.classify_feed_lines(lines).orderBy("line_no").collect()]
    assert keys == ["12345678901234567890123", "7", None, None, "-3"]


@pytest.mark.parametrize("sink_format", ["parquet", "json", "orc"])
def test_documents_in_any_format(spark, odd_dir, sink_format):
    def documents(rows, index, pos):
        members = [c for c in rows.columns if c not in ("ingest_seq", "pos", "msg_time")]
        return [(index, r["ingest_seq"], r["pos"], _json(r["doc"])) for r in rows.select(
            "ingest_seq", pos.alias("pos"), F.to_json(F.struct(*members)).alias("doc")).collect()]

    movies = msg.stream_movie_rows(read_table(spark, odd_dir, "movie_messages"))
    reviews = msg.stream_review_rows(read_table(spark, odd_dir, "review_messages"))
    expected = documents(movies, "movie", F.lit(0)) + documents(reviews, "review", F.col("pos"))
    got = streams.index_documents(spark, odd_dir, sink_format).collect()
    assert sorted((r["index"], r["ingest_seq"], r["pos"], _json(r["doc"])) for r in got) == sorted(expected)
