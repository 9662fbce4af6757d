"""Six invented movies, delivered in order, with hand-computed answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics as ana
from marquee.operators import catalogue as cat
from marquee.operators import messages as msg
from marquee.operators import recommend as rec
from marquee.operators import requests as req
from marquee.operators import search as srch

# Made-up catalogue for the test, in arrival order.
MOVIES = [
    '{"id":1,"title":"Alpha","overview":"First.","genre_ids":[28,12],"original_language":"en","popularity":100.0,"vote_average":7.5,"vote_count":200,"release_date":"2023-01-05","backdrop_path":"/a.jpg"}',
    '{"id":2,"title":"Alpine Road","overview":"Second.","genre_ids":[12],"original_language":"fr","popularity":50.0,"vote_average":5.0,"vote_count":300,"release_date":"2023-06-01","backdrop_path":"/b.jpg"}',
    '{"id":3,"title":"Beta","overview":"","genre_ids":[28],"original_language":"en","popularity":50.0,"vote_average":10.0,"vote_count":1,"release_date":"2022-12-31","backdrop_path":"/c.jpg"}',
    '{"id":4,"title":"Gamma","overview":null,"genre_ids":[],"original_language":"de","popularity":0.0,"vote_average":0.0,"vote_count":0,"release_date":"2022-03-01","backdrop_path":"/d.jpg"}',
    '{"id":5,"title":"Alpha","overview":"Remake.","genre_ids":[18],"original_language":"en","popularity":25.0,"vote_average":2.5,"vote_count":10,"release_date":"2024-02-29","backdrop_path":"/e.jpg"}',
    '{"id":6,"title":"Delta","overview":"No art.","genre_ids":[18],"original_language":"es","popularity":75.0,"vote_average":7.5,"vote_count":200,"release_date":"2024-07-04","backdrop_path":null}',
]


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(i, dt.datetime(2024, 1, 1, 0, i), m.encode()) for i, m in enumerate(MOVIES)]
    messages = spark.createDataFrame(rows, "ingest_seq bigint, msg_time timestamp, value binary")
    return cat.latest_movies(msg.stream_movie_rows(messages)).cache()


def _requests(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "request_id bigint, film_name string")


def _ids(df):
    return [r["id"] for r in df.orderBy("request_id", "genre_pos", "hit_rank").collect()]


def test_recommend(spark, catalogue):
    assert _ids(rec.recommend(_requests(spark, ["Alpha"]), catalogue)) == [1, 3, 1, 2]
    assert _ids(rec.recommend(_requests(spark, ["Alpha"]), catalogue, k=1)) == [1, 1]
    delta = rec.recommend(_requests(spark, ["Delta"]), catalogue).orderBy("hit_rank").collect()
    assert [r["id"] for r in delta] == [5, 6] and delta[1]["backdrop_url"] is None
    assert delta[0]["backdrop_url"] == rec.DEFAULT_IMAGE_BASE + "/e.jpg"


def test_status(spark, catalogue):
    bodies = [(0, "/recommend", '{"film_name":"alpha"}'), (1, "/recommend", '{"film_name":" Gamma\\t"}'),
              (2, "/recommend", '{"film_name":"  "}'), (3, "/recommend", '{"film_name":"Alpha"}')]
    parsed = req.parse_requests(spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), r, b) for i, r, b in bodies],
        "request_id bigint, received_at timestamp, route string, body string"))
    got = {r["request_id"]: (r["status"], r["seed_id"], r["hits"]) for r in rec.recommend_status(parsed, catalogue).collect()}
    assert got == {0: ("not_found", None, 0), 1: ("no_recommendations", 4, 0), 2: ("empty_request", None, 0),
                   3: ("ok", 1, 4)}


def test_autocomplete(spark, catalogue):
    reqs = spark.createDataFrame([(0, "ALP"), (1, "")], "request_id bigint, prefix string")
    got = sorted(r["title"] for r in srch.autocomplete(reqs, catalogue, [3]).collect())
    assert got == ["Alpha", "Alpha", "Alpine Road"]


def test_enrichment(catalogue):
    rows = {r["id"]: r for r in catalogue.collect()}
    assert rows[1]["description"] == "Alpha - First." and rows[3]["description"] == "Beta - "
    assert rows[4]["description"] is None
    assert [rows[i]["normalized_vote_average"] for i in range(1, 7)] == [0.75, 0.5, 1.0, 0.0, 0.25, 0.75]


def test_dashboards(catalogue):
    assert sorted(map(tuple, ana.release_distribution(catalogue).collect())) == [(2022, 2), (2023, 2), (2024, 2)]
    assert {r[0]: r[1] for r in ana.avg_rating_per_genre(catalogue).collect()} == {12: 6.25, 18: 5.0, 28: 8.75}
    assert {r[0]: r[1] for r in ana.language_distribution(catalogue).collect()} == {"en": 3, "de": 1, "es": 1, "fr": 1}
    assert {r[0]: r[1] for r in ana.rating_distribution(catalogue).collect()} == {0.0: 1, 2.0: 1, 5.0: 1, 7.0: 2, 10.0: 1}
    assert [r["id"] for r in ana.top_popular(catalogue).orderBy("rank").collect()] == [1, 6, 2, 3, 5, 4]
    assert [r["id"] for r in ana.top_voted(catalogue).orderBy("rank").collect()] == [2, 1, 6, 5, 3, 4]
    norm = {r["id"]: r["norm_popularity"] for r in ana.normalize_popularity(catalogue).collect()}
    assert [norm[i] for i in range(1, 7)] == [1.0, 0.5, 0.5, 0.0, 0.25, 0.75]
    assert ana.explode_genres(catalogue).count() == 6
    assert ana.explode_genres(catalogue).where(F.col("id") == 4).count() == 0
