"""The rating feed and the producer's date gate.

``build_feed`` joins rating events with their film and rater into nested
envelopes of text fields.  ``classify_feed_lines`` applies the producer's
gate to JSON envelope lines: a line is published only when ``movie`` is an
object whose ``release_date`` is an exact ``yyyy-M-d`` text naming a real
day.  Every line is either published or rejected with its first failing
reason, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.dates import dmy_date, review_time, ymd_date
from ..functions.genres import genre_positions

MOVIE_TEXT = ["movieId", "title", "release_date", "video_release_date", "IMDb_URL"]
REVIEW_TEXT = ["userId", "movieId", "rating", "timestamp"]
USER_TEXT = ["userId", "age", "gender", "occupation", "zipcode"]
ENVELOPE_SCHEMA = ", ".join(f"{part} STRUCT<{', '.join(f'{n}: STRING' for n in names)}>"
                            for part, names in (("movie", MOVIE_TEXT), ("review", REVIEW_TEXT), ("user", USER_TEXT)))


def _text_struct(prefix: str, names: list[str]):
    return F.struct(*[F.col(f"{prefix}{n}").cast("string").alias(n) for n in names])


def build_feed(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """One envelope per rating with a known film and rater; every field as text."""
    m = movies.select(*[F.col(c).alias(f"m_{c}") for c in MOVIE_TEXT])
    u = users.select(*[F.col(c).alias(f"u_{c}") for c in USER_TEXT])
    r = ratings.select(*[F.col(c).alias(f"r_{c}") for c in REVIEW_TEXT])
    joined = (r.join(m, F.col("r_movieId") == F.col("m_movieId"))
              .join(u, F.col("r_userId") == F.col("u_userId")))
    return joined.select(_text_struct("m_", MOVIE_TEXT).alias("movie"),
                         _text_struct("r_", REVIEW_TEXT).alias("review"),
                         _text_struct("u_", USER_TEXT).alias("user"))


def feed_json_lines(envelopes: DataFrame) -> DataFrame:
    """The envelopes as JSON text, NULL fields written as ``null``."""
    return envelopes.select(F.to_json(F.struct("movie", "review", "user"),
                                      {"ignoreNullFields": "false"}).alias("value"))


def store_users(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct user records of the feed.

    Rater ids are unique, so the distinct user structs of the feed are the
    raters with at least one rating of a known film; two semi-joins find them
    without materialising the feed.
    """
    rated = ratings.select("userId", "movieId").join(movies.select("movieId"), "movieId", "left_semi")
    present = users.join(rated.select("userId"), "userId", "left_semi")
    return present.select(*[F.col(c).cast("string").alias(c) for c in USER_TEXT])


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line as :func:`gate_feed_lines` judges it."""
    return gate_feed_lines(lines.dropDuplicates(["line_no"]))


def gate_feed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its gate outcome and the messages it publishes.

    Columns: ``line_no``, ``line``, ``reason`` (NULL when accepted), ``key``
    (movie id text when it is a JSON integer), ``movie_value`` (movie JSON
    with the date rewritten as ``yyyy-MM-dd``) and ``review_value`` (the
    review member's JSON, NULL when there is no such member).
    """
    v = J.parse_json_text(F.col("line"))
    movie = J.member(F.when(J.is_object(v), v), "movie")
    movie_obj = F.when(J.is_object(movie), movie)
    date_member = J.member(movie_obj, "release_date")
    date_text = J.as_string(date_member)
    parsed = ymd_date(date_text)
    reason = (F.when(~F.coalesce(J.is_object(v), F.lit(False)), "bad_json")
              .when(movie_obj.isNull(), "missing_movie")
              .when(date_member.isNull() | (J.json_kind(date_member) == "VOID"), "missing_date")
              .when(parsed.isNull(), "bad_date"))
    movie_map = F.call_function("try_variant_get", movie_obj, F.lit("$"), F.lit("map<string,variant>"))
    fixed_date = F.call_function("parse_json", F.concat(F.lit('"'), F.date_format(parsed, "yyyy-MM-dd"), F.lit('"')))
    rewritten = F.transform_values(movie_map, lambda k, x: F.when(k == "release_date", fixed_date).otherwise(x))
    review = J.member(F.when(J.is_object(v), v), "review")
    return lines.select("line_no", "line", reason.alias("reason"),
                        J.integer_text(J.member(movie_obj, "id")).alias("key"),
                        F.to_json(rewritten).alias("movie_value"), F.to_json(review).alias("review_value"))


def published_messages(classified: DataFrame) -> DataFrame:
    """Accepted lines as (line_no, topic, key, value) messages."""
    ok = classified.where(F.col("reason").isNull())
    movies = ok.select("line_no", F.lit("Movies").alias("topic"), "key", F.col("movie_value").alias("value"))
    reviews = ok.where(F.col("review_value").isNotNull()).select(
        "line_no", F.lit("Reviews").alias("topic"), "key", F.col("review_value").alias("value"))
    return movies.unionByName(reviews)


def feed_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")


def crawled_feed(fetches: DataFrame, review_rows: DataFrame) -> DataFrame:
    """``(page, pos, line)``: a feed line for each film of a downloaded page, with the film's current reviews.

    ``fetches`` holds one ``(page, movies)`` row per page.  Values stay as they were downloaded, dates included.
    """
    members = ["author", "author_details", "content", "created_at", "id", "updated_at", "url"]
    at = review_time(F.col("updated_at")).alias("at")
    current = (review_rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("review_id"))
               .agg(F.max_by(F.struct("movie_id", F.struct(at, F.col("id").alias("by_id"), F.struct(*members).alias("review")).alias("placed")),
                             F.struct(at, "ingest_seq", "pos")).alias("now")))
    lists = current.where(F.col("now.movie_id").isNotNull()).groupBy(F.col("now.movie_id").alias("movie_id")).agg(
        F.array_sort(F.collect_list("now.placed"), _by_time_and_id).alias("placed"))
    films = fetches.select("page", F.posexplode("movies").alias("pos", "movie")).where(F.col("movie").isNotNull())
    joined = films.join(lists, F.col("movie.id") == F.col("movie_id"), "left")
    reviews = F.coalesce(F.transform("placed", lambda p: p["review"]), F.array().cast(f"array<{_type_of(review_rows, members)}>"))
    return joined.select("page", F.col("pos").cast("int").alias("pos"), F.to_json(F.struct("movie", reviews.alias("review"))).alias("line"))


def _type_of(df: DataFrame, columns: list[str]) -> str:
    return f"struct<{', '.join(f'{c}: {df.schema[c].dataType.simpleString()}' for c in columns)}>"


def _by_time_and_id(a: F.Column, b: F.Column) -> F.Column:
    """Reviews by time of update, those without one first, then by id."""
    x, y = (F.struct(p["at"], p["by_id"]) for p in (a, b))
    return F.when(x < y, -1).when(x > y, 1).otherwise(0)


def loaded_films(movie_rows: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Every stored film of the feed with its reviews counted and their mean rating.

    A film's columns come from its last line, the one with the greatest ``ingest_seq``.
    """
    columns = ["title", "release_date", "genre_ids", "description", "normalized_vote_average"]
    films = (movie_rows.where(F.col("id").isNotNull()).groupBy("id")
             .agg(*[F.max_by(c, "ingest_seq").alias(c) for c in columns]))
    reviewed = review_rows.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("reviews"), F.avg("author_details.rating").alias("avg_rating"))
    return films.join(reviewed, F.col("id") == F.col("movie_id"), "left").select(
        "id", *columns, F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "avg_rating")


def rating_feed_date(text) -> F.Column:
    """Release date accepted by the rating-feed gate: ``yyyy-M-d`` or ``d-MMM-yyyy``."""
    return F.coalesce(ymd_date(text), dmy_date(text))


def publish_rating_feed(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue-shaped films from the rating feed, and rejected envelope counts.

    Returns ``(films, reject_counts)``.  A film is emitted once, with genre ids
    from its flags and its accepted ratings as reviews ordered by time and
    author.  Films are keyed by id downstream, so the review list of a film is
    assembled by one aggregation keyed on the film.
    """
    flags = movies.select(F.col("movieId").alias("f_movieId"), genre_positions().alias("genre_ids"))
    env = build_feed(ratings, movies, users)
    env = env.select("movie", "review", rating_feed_date(F.col("movie.release_date")).alias("rd"))
    accepted = env.where(F.col("rd").isNotNull())
    rejected = (env.where(F.col("rd").isNull())
                .select(F.when(F.col("movie.release_date").isNull(), "missing_date").otherwise("bad_date").alias("reason"))
                .groupBy("reason").count())
    review = F.struct(F.col("review.timestamp").cast("bigint").alias("timestamp"),
                      F.col("review.userId").alias("author"),
                      F.col("review.rating").cast("double").alias("rating"))
    films = (accepted.groupBy(F.col("movie.movieId").alias("mid"))
             .agg(F.first("movie.title").alias("title"), F.first("rd").alias("release_date"),
                  F.sort_array(F.collect_list(review)).alias("rs")))
    films = films.join(flags, F.col("mid").cast("bigint") == F.col("f_movieId"), "left")
    out = films.select(
        F.col("mid").cast("int").alias("id"), "title", "release_date", "genre_ids",
        F.transform("rs", lambda r: F.struct(r["author"].alias("author"), r["rating"].alias("rating"),
                                             r["timestamp"].alias("timestamp"))).alias("reviews"))
    return out, rejected


# DuckDB statement over the stored tables (views ratings, rated_movies, raters)
# stating the user table of the feed.
STORE_USERS_SQL = """
SELECT CAST(userId AS VARCHAR) AS userId, CAST(age AS VARCHAR) AS age, gender, occupation, zipcode
FROM raters
WHERE userId IN (SELECT r.userId FROM ratings r JOIN rated_movies m ON r.movieId = m.movieId)"""
