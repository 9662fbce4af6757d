"""Movie and review message parsing against a brute-force json-module reader."""

from pyspark.sql import functions as F
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marquee.operators import messages as msg
from marquee.sources.tables import read_table, table_path

from . import bruteforce as ref
from .helpers import norm, rows_of, rows_of_pandas

MOVIE_COLS = ["ingest_seq", "adult", "backdrop_path", "genre_ids", "id", "original_language", "original_title",
              "overview", "popularity", "poster_path", "release_date", "title", "video", "vote_average",
              "vote_count", "description", "normalized_vote_average"]


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf" else odd_dir


def test_stream_movies_matches_bruteforce(spark, folder):
    got = msg.stream_movie_rows(read_table(spark, folder, "movie_messages"))
    expected = ref.stream_movies(pq.read_table(table_path(folder, "movie_messages")).to_pandas())
    assert rows_of(got, MOVIE_COLS) == rows_of_pandas(expected, MOVIE_COLS)


def test_movie_quarantine_is_exactly_the_null_id_rows(spark, folder):
    messages = read_table(spark, folder, "movie_messages")
    quarantined = {r[0] for r in msg.movie_quarantine(messages).select("ingest_seq").collect()}
    null_ids = {r[0] for r in msg.stream_movie_rows(messages).where("id IS NULL").select("ingest_seq").collect()}
    assert quarantined == null_ids


def test_stream_reviews_matches_bruteforce(spark, folder):
    got = msg.stream_review_rows(read_table(spark, folder, "review_messages"))
    expected = pd.DataFrame(ref.review_rows(pq.read_table(table_path(folder, "review_messages")).to_pandas()))
    cols = ["ingest_seq", "pos", "movie_id", "author", "author_details", "content", "created_at", "id",
            "updated_at", "url"]
    assert rows_of(got, cols) == rows_of_pandas(expected, cols)


def _parse_one(spark, values):
    rows = [(i, None if v is None else v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ingest_seq bigint, value binary").selectExpr(
        "ingest_seq", "timestamp'2024-01-01 00:00:00' AS msg_time", "value")
    return {r["ingest_seq"]: r for r in msg.parse_movie_messages(df).collect()}


def test_malformed_movie_messages(spark):
    got = _parse_one(spark, ['{"id":"7","title":"A"}', '{"id":1,"genre_ids":28,"title":"A"}',
                             '{"id":1,"release_date":"01-Jan-1995"}', '{"id":1,"release_date":" 1995 "}',
                             "junk", None, '[{"id":1}]', '{"id":1,"title":5}', '{"id":1,"popularity":NaN}',
                             '{"id":1.0}', '{"id":3000000000}', '{"id":2,"genre_ids":[3,null,3]}',
                             '{"id":2,"release_date":"2023-02-30"}', '{"id":2,"release_date":"2023-2"}'])
    assert got[0]["id"] is None and got[0]["title"] == "A"
    assert got[1]["id"] == 1 and got[1]["genre_ids"] is None
    assert got[2]["release_date"] is None
    assert str(got[3]["release_date"]) == "1995-01-01"
    for i in (4, 5, 6, 8):
        assert all(got[i][c] is None for c in ["id", "title", "genre_ids", "popularity"])
    assert got[7]["title"] is None
    assert got[9]["id"] is None and got[10]["id"] is None
    assert got[11]["genre_ids"] == [3, None, 3]
    assert got[12]["release_date"] is None
    assert str(got[13]["release_date"]) == "2023-02-01"


def test_malformed_review_messages(spark):
    values = ['[{"id":"a"},{"id":"b"}]', '[{"id":"a"},null]', '{"id":"a"}', '[]', "junk", None,
              '{"userId":"1","rating":"3"}']
    rows = [(i, b"12", None if v is None else v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ingest_seq bigint, key binary, value binary")
    got = msg.parse_review_messages(df).collect()
    per = {}
    for r in got:
        per.setdefault(r["ingest_seq"], []).append(r)
    assert len(per[0]) == 2 and len(per[1]) == 2 and len(per[2]) == 1
    assert per[1][1]["id"] is None or per[1][0]["id"] is None
    assert 3 not in per and 4 not in per and 5 not in per
    assert len(per[6]) == 1 and per[6][0]["id"] is None
    assert all(r["movie_id"] == 12 for r in got)


def test_review_keys(spark):
    rows = [(0, b"15", b"[]"), (1, b"review", b"[]"), (2, None, b"[]"), (3, b"99999999999", b"[]"), (4, b"-3", b"[]")]
    df = spark.createDataFrame(rows, "ingest_seq bigint, key binary, value binary")
    got = {r[0]: r[1] for r in df.select("ingest_seq", msg.key_movie_id(df["key"])).collect()}
    assert got == {0: 15, 1: None, 2: None, 3: None, 4: -3}


def test_a_body_is_exactly_one_json_value(spark):
    """Deliberately broken bodies, made up for the test."""
    from marquee.functions import jsonfields as J

    cases = {'{"a":1}': True, ' [1, 2] ': True, "null": True, '{"a":1,"a":2}': True, '{"a":1} x': False, "1,2": False,
             "1],[2": False, "": False, "NaN": False, '{"a":': False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", J.parse_json_text(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == cases


def test_a_key_with_a_line_feed_names_no_movie(spark):
    from marquee.operators.messages import key_movie_id

    df = spark.createDataFrame([("12",), ("12\n",), ("x",)], "k string")
    assert [r[0] for r in df.select(key_movie_id(F.col("k").cast("binary"))).collect()] == [12, None, None]
