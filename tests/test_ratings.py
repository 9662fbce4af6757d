"""Rating jobs and request parsing against DuckDB statements over the same tables."""

import duckdb
import pytest

from marquee.operators import feed, ratings, requests
from marquee.plans import batch
from marquee.sources.tables import table_path

from .helpers import norm, rows_of

CASES = [
    ("validate_ratings", ratings.VALIDATE_RATINGS_SQL),
    ("rating_rejects", ratings.RATING_REJECTS_SQL),
    ("movie_rating_summary", ratings.MOVIE_RATING_SUMMARY_SQL),
    ("top_rated_movies", ratings.TOP_RATED_MOVIES_SQL),
    ("user_rating_summary", ratings.USER_RATING_SUMMARY_SQL),
    ("genre_rating_summary", ratings.GENRE_RATING_SUMMARY_SQL),
    ("occupation_genre_preferences", ratings.OCCUPATION_GENRE_PREFERENCES_SQL),
    ("age_gender_ratings", ratings.AGE_GENDER_RATINGS_SQL),
    ("ratings_per_month", ratings.RATINGS_PER_MONTH_SQL),
    ("also_rated", ratings.ALSO_RATED_SQL),
    ("genres_from_flags", ratings.GENRES_FROM_FLAGS_SQL),
    ("store_users", feed.STORE_USERS_SQL),
    ("parse_requests", requests.PARSE_REQUESTS_SQL),
    ("popular_requested_titles", requests.POPULAR_REQUESTED_TITLES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["ratings", "rated_movies", "raters", "api_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, duck, name, sql):
    got = getattr(batch, name)(spark, folder)
    rel = duck.sql(sql)
    cols = got.columns
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols]
    expected = sorted((tuple(norm(v) for v in row) for row in rel.fetchall()), key=repr)
    assert rows_of(got, cols) == expected


def test_rejects_and_clean_add_up(spark, folder):
    total = spark.read.parquet(table_path(folder, "ratings")).count()
    clean = batch.validate_ratings(spark, folder).count()
    rejected = sum(r["rows"] for r in batch.rating_rejects(spark, folder).collect())
    assert clean + rejected == total


def test_rating_model_beats_film_means(spark, folder):
    r = batch.rating_prediction_eval(spark, folder).collect()[0]
    if r["n"]:
        assert r["rmse"] <= r["baseline_rmse"]


def test_approx_top_requested_titles_bounds(spark, folder):
    import collections
    names = [r[0] for r in batch.parse_requests(spark, folder)
             .where("route = '/recommend' AND NOT blank").select("film_name").collect()]
    n = len(names)
    f = collections.Counter(names)
    got = {r["film_name"]: r["requests"] for r in batch.approx_top_requested_titles(spark, folder).collect()}
    for name, cnt in f.items():
        if cnt >= 0.01 * n:
            assert name in got
        if cnt < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert f[name] <= est <= f[name] + 0.005 * n
