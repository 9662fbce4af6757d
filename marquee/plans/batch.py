"""Batch jobs.  Each function takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs whose purpose includes storing a result (the catalogue, clean ratings,
topic folders, exports) return the stored rows read back.  Where such a job takes
a path, it replaces the table there; otherwise it writes to a fresh folder in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import query_tokens
from ..operators import analytics as ana
from ..operators import catalogue as cat
from ..operators import feed as fd
from ..operators import health
from ..operators import learning as ml
from ..operators import messages as msg
from ..operators import neighbours as nb
from ..operators import pages as pg
from ..operators import ratings as rat
from ..operators import recommend as rec
from ..operators import requests as req
from ..operators import reviews as rev
from ..operators import search as srch
from ..operators import similarity as sim
from ..operators import sketches as sk
from ..operators import suggestions as sug
from ..session import work_dir
from ..sources import topics
from ..sources.tables import read_table, write_table
from . import inputs as I

# Default search text for the word-search jobs (words common in the stored overviews and reviews).
DEFAULT_QUERY = "Brape, woum!"


# ----------------------------------------------------------------- catalogue

def latest_movies(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge movie versions into the catalogue and store it keyed by id."""
    path = path or work_dir(spark, "catalogue")
    write_table(I.catalogue(spark, data_dir), path)
    return spark.read.parquet(path)


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.replay_topic(I.movie_messages(spark, data_dir))


def replay_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.replay_topic(I.review_messages(spark, data_dir))


def movie_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "movie_quarantine")
    write_table(msg.movie_quarantine(I.movie_messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "review_quarantine")
    write_table(msg.review_quarantine(I.review_messages(spark, data_dir)), path)
    return spark.read.parquet(path)


def apply_movie_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the catalogue and store the result as a new catalogue version."""
    patched = cat.apply_movie_patches(I.catalogue(spark, data_dir), read_table(spark, data_dir, "movie_patches"))
    path = work_dir(spark, "catalogue_patched")
    write_table(patched, path)
    return spark.read.parquet(path)


def get_movies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.get_movies_by_id(I.catalogue(spark, data_dir), read_table(spark, data_dir, "movie_patches"))


def export_movie_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the catalogue as documents in one folder per release year."""
    path = path or work_dir(spark, "movie_documents")
    write_table(cat.export_documents(I.catalogue(spark, data_dir)), path, partition_by=["release_year"])
    back = spark.read.parquet(path)
    return back.select("id", "title", "genre_ids", "original_language", "popularity", "vote_average",
                       "vote_count", "release_date", "description", F.col("release_year").cast("int"))


def ingest_pages(spark: SparkSession, data_dir: str, from_page: int = 1, store: str | None = None) -> DataFrame:
    """Movie rows of the newest fetch of each page from ``from_page`` on.

    With a ``store`` of earlier runs, only what is new since then is taken in.
    """
    store = store or work_dir(spark, "pages")
    pg.ingest_pages(read_table(spark, data_dir, "discover_pages"), store, from_page)
    return pg.ingested_movies(spark, store)


# ------------------------------------------------------------------- reviews

def latest_reviews(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge re-sent reviews and store one current row per review id."""
    path = path or work_dir(spark, "reviews")
    write_table(I.current_reviews(spark, data_dir), path)
    return spark.read.parquet(path)


def attach_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.attach_reviews(I.catalogue(spark, data_dir), I.current_reviews(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.orphan_reviews(I.current_reviews(spark, data_dir), I.catalogue(spark, data_dir))


def movie_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.movie_review_summary(I.current_reviews(spark, data_dir))


def review_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_volume_daily(I.current_reviews(spark, data_dir))


def search_reviews(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    return rev.search_reviews(I.current_reviews(spark, data_dir), query_tokens(q))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.approx_distinct_reviewers(I.review_rows(spark, data_dir))


# ---------------------------------------------------------------- dashboards

def release_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.release_distribution(I.catalogue(spark, data_dir))


def avg_rating_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.avg_rating_per_genre(I.catalogue(spark, data_dir))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.language_distribution(I.catalogue(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    return ana.rating_distribution(I.catalogue(spark, data_dir), width)


def field_average(spark: SparkSession, data_dir: str, field: str = "vote_average") -> DataFrame:
    return ana.field_average(I.catalogue(spark, data_dir), field)


def top_popular(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ana.top_popular(I.catalogue(spark, data_dir), k)


def top_voted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ana.top_voted(I.catalogue(spark, data_dir), k)


def normalize_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.normalize_popularity(I.catalogue(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.explode_genres(I.catalogue(spark, data_dir))


def genre_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.genre_year_counts(I.catalogue(spark, data_dir))


def language_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.language_genre_counts(I.catalogue(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.genre_cooccurrence(I.catalogue(spark, data_dir))


def similar_movies_by_genre(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return sim.similar_movies_by_genre(I.catalogue(spark, data_dir), n)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.approx_rating_quantiles(I.catalogue(spark, data_dir))


# -------------------------------------------------------- search and lookup

def first_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.first_per_title(I.catalogue(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.title_collisions(I.catalogue(spark, data_dir))


def movies_in_genre(spark: SparkSession, data_dir: str, genre_id: int = 3) -> DataFrame:
    return srch.movies_in_genre(I.catalogue(spark, data_dir), genre_id)


def search_overview(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    return srch.search_overview(I.catalogue(spark, data_dir), query_tokens(q))


def first_k_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return rec.first_k_per_genre(I.catalogue(spark, data_dir), k).select("genre_id", "hit_rank", "id", "title")


def match_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.match_title(req.named_requests(I.parsed_requests(spark, data_dir)), I.catalogue(spark, data_dir))


def autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    prefixes = req.autocomplete_requests(I.parsed_requests(spark, data_dir))
    return srch.autocomplete(prefixes, I.catalogue(spark, data_dir), srch.prefix_lengths_of(prefixes))


def prefix_suggestion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prefixes = req.autocomplete_requests(I.parsed_requests(spark, data_dir))
    hits = srch.autocomplete(prefixes, I.catalogue(spark, data_dir), srch.prefix_lengths_of(prefixes))
    return srch.prefix_suggestion_counts(prefixes, hits)


# ---------------------------------------------------------- recommendations

def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parsed_requests(spark, data_dir)


def recommend(spark: SparkSession, data_dir: str, k: int = 10, image_base: str = rec.DEFAULT_IMAGE_BASE) -> DataFrame:
    named = req.named_requests(I.parsed_requests(spark, data_dir))
    return rec.recommend(named, I.catalogue(spark, data_dir), k, image_base)


def recommend_status(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    parsed = req.recommend_requests(I.parsed_requests(spark, data_dir))
    return rec.recommend_status(parsed, I.catalogue(spark, data_dir), k)


def recommendation_lists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ordered cards of each answered request.

    They depend on the genres of the film asked for alone, so they are put together
    once for each list of genres, for the first request that leads to it.
    """
    parsed = I.parsed_requests(spark, data_dir)
    catalogue = I.catalogue(spark, data_dir)
    ok = rec.recommend_status(req.recommend_requests(parsed), catalogue, k).where(F.col("status") == "ok").select("request_id", "film_name")
    asked = ok.join(rec.seeds(catalogue).select("seed_title", "seed_genres"), F.col("film_name") == F.col("seed_title"))
    first = asked.groupBy("seed_genres").agg(F.min(F.struct("request_id", "film_name")).alias("first")).select("seed_genres", "first.*")
    lists = rec.recommendation_lists(rec.recommend(first.select("request_id", "film_name"), catalogue, k))
    by_genres = first.select("seed_genres", "request_id").join(lists.select("request_id", "cards"), "request_id").drop("request_id")
    return asked.join(by_genres, "seed_genres", "left").select(
        "request_id", "film_name", F.coalesce("cards", F.array().cast(lists.schema["cards"].dataType)).alias("cards"))


def awaited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests turned away because their film was not offered yet, and when it came."""
    return req.awaited_titles(I.parsed_requests(spark, data_dir), msg.parse_movie_messages(I.movie_messages(spark, data_dir)))


def did_you_mean(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The catalogue titles closest to each requested name that is none of them."""
    return sug.did_you_mean(req.named_requests(I.parsed_requests(spark, data_dir)), I.catalogue(spark, data_dir), k)


def request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = req.recommend_requests(I.parsed_requests(spark, data_dir))
    return rec.request_outcomes_daily(rec.recommend_status(parsed, I.catalogue(spark, data_dir)), parsed)


def popular_requested_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return req.popular_requested_titles(I.parsed_requests(spark, data_dir), k)


def approx_top_requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    names = req.named_requests(I.parsed_requests(spark, data_dir))
    return sk.approx_top_names(names, "film_name", min_share=0.01, error=0.005)


# ------------------------------------------------------------------ ratings

def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean ratings and the refused rows with their reason."""
    classified = rat.classify_ratings(*I.rating_tables(spark, data_dir))
    base = work_dir(spark, "ratings")
    write_table(classified, f"{base}/classified")
    stored = spark.read.parquet(f"{base}/classified")
    write_table(rat.clean_from_classified(stored), f"{base}/clean")
    write_table(rat.rejects_from_classified(stored), f"{base}/rejects")
    return spark.read.parquet(f"{base}/clean")


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.rating_rejects(*I.rating_tables(spark, data_dir))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, movies, _ = I.rating_tables(spark, data_dir)
    return rat.movie_rating_summary(I.clean_ratings(spark, data_dir), movies)


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 20) -> DataFrame:
    return rat.top_rated_movies(movie_rating_summary(spark, data_dir), k, min_ratings)


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.user_rating_summary(I.clean_ratings(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, movies, _ = I.rating_tables(spark, data_dir)
    return rat.genre_rating_summary(I.clean_ratings(spark, data_dir), movies)


def occupation_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    _, movies, users = I.rating_tables(spark, data_dir)
    return rat.occupation_genre_preferences(I.clean_ratings(spark, data_dir), movies, users)


def age_gender_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, users = I.rating_tables(spark, data_dir)
    return rat.age_gender_ratings(I.clean_ratings(spark, data_dir), users)


def ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.ratings_per_month(I.clean_ratings(spark, data_dir))


def also_rated(spark: SparkSession, data_dir: str, movie: int = 1, k: int = 20) -> DataFrame:
    _, movies, _ = I.rating_tables(spark, data_dir)
    return rat.also_rated(I.clean_ratings(spark, data_dir), movies, movie, k)


def genres_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.genres_from_flags(read_table(spark, data_dir, "rated_movies"))


def _stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Store a table in ranges of ``key``, so that a lookup reads few of its files."""
    path = work_dir(df.sparkSession, name)
    write_table(df.repartitionByRange(key).sortWithinPartitions(key), path)
    return df.sparkSession.read.parquet(path)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """A table that several steps read, worked out once."""
    path = work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _stored_similar_films(rated: DataFrame, n: int = 10) -> DataFrame:
    # Stored first as it comes, since ranges are drawn from a sample of the rows.
    return _stored_by(_stored(nb.similar_films(rated, n), "similar_films"), "movieId", "similar_movies")


def similar_movies_by_ratings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every rated film, the films that the same raters rated most alike, stored for lookup by film."""
    return _stored_similar_films(_stored(nb.one_rating_per_film(I.clean_ratings(spark, data_dir)), "rated_films"), n)


def recommend_for_raters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Films for each rater, found through the similar films of those they rated, stored for lookup by rater."""
    _, movies, _ = I.rating_tables(spark, data_dir)
    rated = _stored(nb.one_rating_per_film(I.clean_ratings(spark, data_dir)), "rated_films")
    films = _stored(nb.recommend_films(rated, _stored_similar_films(rated), k), "recommended_films")
    titled = films.join(movies.select("movieId", "title"), "movieId").select("userId", "rank", "movieId", "title", "score")
    return _stored_by(titled, "userId", "rater_recommendations")


def recommendation_eval(spark: SparkSession, data_dir: str, cut: str = "2023-01-01", k: int = 10) -> DataFrame:
    """Whether personal recommendations find the films that raters go on to rate."""
    return nb.evaluate_recommendations(_stored(I.clean_ratings(spark, data_dir), "clean_ratings"), cut, k)


def als_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    _, movies, _ = I.rating_tables(spark, data_dir)
    return ml.als_recommendations(I.clean_ratings(spark, data_dir), movies, k)


def rating_prediction_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.rating_prediction_eval(I.clean_ratings(spark, data_dir))


# --------------------------------------------------------------------- feed

def build_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the envelopes and write them as JSON lines (NULLs kept as null)."""
    envelopes = fd.build_feed(*I.rating_tables(spark, data_dir))
    path = work_dir(spark, "feed")
    fd.feed_json_lines(envelopes).write.mode("overwrite").text(path)
    return spark.read.schema(fd.ENVELOPE_SCHEMA).json(path)


def crawl_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Turn downloaded pages and reviews into feed lines, written as text, one JSON object per line.

    With the ``store`` of earlier runs, only pages that are new since then give lines.
    """
    store = store or work_dir(spark, "crawl")
    run = pg.take_new_fetches(read_table(spark, data_dir, "discover_pages"), store)
    lines = fd.crawled_feed(pg.taken_fetches(spark, store, run), I.review_rows(spark, data_dir))
    write_table(lines, f"{store}/lines/run={run}")
    stored = spark.read.parquet(f"{store}/lines/run={run}")
    stored.select("line").write.mode("overwrite").text(f"{store}/feed/run={run}")
    pg.finish_run(spark, store, run)
    return stored


def store_users(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "users")
    write_table(fd.store_users(*I.rating_tables(spark, data_dir)), path)
    return spark.read.parquet(path)


def _classified_feed(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    base = work_dir(spark, "publish")
    write_table(fd.classify_feed_lines(read_table(spark, data_dir, "feed_lines")), f"{base}/classified")
    return base, spark.read.parquet(f"{base}/classified")


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted envelopes to the movie and review topic folders and
    quarantine rejected lines with their reason."""
    base, classified = _classified_feed(spark, data_dir)
    messages = fd.published_messages(classified)
    for topic, folder in (("Movies", "movies_topic"), ("Reviews", "reviews_topic")):
        topics.write_topic(messages.where(F.col("topic") == topic), f"{base}/{folder}", "key", "value", topic)
    write_table(fd.feed_rejects(classified), f"{base}/rejects")
    return messages


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.feed_rejects(fd.classify_feed_lines(read_table(spark, data_dir, "feed_lines")))


def publish_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue-shaped films from the rating feed, published as movie and
    review messages keyed by movie id, with reject counts stored."""
    films, rejected = fd.publish_rating_feed(*I.rating_tables(spark, data_dir))
    base = work_dir(spark, "rating_feed")
    write_table(films, f"{base}/films")
    stored = spark.read.parquet(f"{base}/films")
    key = F.col("id").cast("string")
    topics.write_topic(stored, f"{base}/movies_topic", key,
                       F.to_json(F.struct("id", "title", "release_date", "genre_ids")), "Movies")
    topics.write_topic(stored, f"{base}/reviews_topic", key, F.to_json("reviews"), "Reviews")
    write_table(rejected, f"{base}/reject_counts")
    return stored


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films released per year, quarter and month."""
    return ana.release_calendar(I.catalogue(spark, data_dir))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every movie version with its interval as a table, and return the table."""
    path = f"{work_dir(spark, 'catalogue_history')}/history"
    write_table(cat.catalogue_history(I.movie_rows(spark, data_dir)), path)
    return spark.read.parquet(path)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, replayed and late messages in each partition of the movie log."""
    return health.topic_health(read_table(spark, data_dir, "movie_log"))
