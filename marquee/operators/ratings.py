"""Rating-file cleaning and rating analytics.

``classify_ratings`` labels every input row once: ``bad_rating`` (NULL or
outside 1-5), ``unknown_movie``, ``unknown_user``, and for valid rows the
number of exact copies.  Clean ratings are the distinct valid rows; every
further copy is a ``repeat``.  The film and rater lookups are plain joins, so
adaptive execution broadcasts them when their measured size allows and
otherwise splits the hot movie's and hot rater's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day_of_epoch_seconds
from ..functions.genres import GENRE_FLAGS, genre_names

ROW_KEY = ["userId", "movieId", "rating", "timestamp"]


def classify_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct rating rows with ``reason`` (NULL when valid) and ``copies``."""
    movie_keys = movies.select(F.col("movieId").alias("m_id"), F.lit(True).alias("m_ok"))
    user_keys = users.select(F.col("userId").alias("u_id"), F.lit(True).alias("u_ok"))
    flagged = (ratings.join(movie_keys, F.col("movieId") == F.col("m_id"), "left")
               .join(user_keys, F.col("userId") == F.col("u_id"), "left"))
    reason = (F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "bad_rating")
              .when(F.col("m_ok").isNull(), "unknown_movie")
              .when(F.col("u_ok").isNull(), "unknown_user"))
    return (flagged.select(*ROW_KEY, reason.alias("reason"))
            .groupBy(*ROW_KEY, "reason").agg(F.count("*").alias("copies")))


def clean_from_classified(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select(*ROW_KEY, F.timestamp_seconds("timestamp").alias("rated_at")))


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    """Rejected rows with their reason and how many input rows they stand for."""
    bad = classified.where(F.col("reason").isNotNull()).select(*ROW_KEY, "reason", F.col("copies").alias("rows"))
    repeats = (classified.where(F.col("reason").isNull() & (F.col("copies") > 1))
               .select(*ROW_KEY, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("rows")))
    return bad.unionByName(repeats)


def validate_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Clean ratings: each valid rating event once, with ``rated_at`` (UTC)."""
    valid = ratings.where(F.col("rating").between(1, 5))
    valid = valid.join(movies.select("movieId"), "movieId", "left_semi").join(users.select("userId"), "userId", "left_semi")
    return (valid.select(*ROW_KEY).dropDuplicates(ROW_KEY)
            .select(*ROW_KEY, F.timestamp_seconds("timestamp").alias("rated_at")))


def rating_rejects(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of refused input rows by reason; with the clean count they add up to the input."""
    return (rejects_from_classified(classify_ratings(ratings, movies, users))
            .groupBy("reason").agg(F.sum("rows").cast("bigint").alias("rows")))


def movie_rating_summary(clean: DataFrame, movies: DataFrame) -> DataFrame:
    stats = (clean.groupBy("movieId")
             .agg(F.count("*").alias("ratings"), F.count_distinct("userId").alias("raters"),
                  F.avg("rating").alias("avg_rating")))
    return stats.join(movies.select("movieId", "title"), "movieId").select(
        "movieId", "title", "ratings", "raters", "avg_rating")


def top_rated_movies(summary: DataFrame, k: int = 10, min_ratings: int = 20) -> DataFrame:
    top = (summary.where(F.col("ratings") >= min_ratings)
           .orderBy(F.desc("avg_rating"), F.desc("ratings"), F.asc("movieId")).limit(k))
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("avg_rating"), F.desc("ratings"), F.asc("movieId"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "title", "ratings", "avg_rating")


def user_rating_summary(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("userId")
            .agg(F.count("*").alias("ratings"), F.count_distinct("movieId").alias("movies"),
                 F.avg("rating").alias("avg_rating"), F.min("rated_at").alias("first_at"),
                 F.max("rated_at").alias("last_at")))


def ratings_with_genres(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per clean rating and genre its film carries."""
    flags = movies.select("movieId", genre_names().alias("genres"))
    return clean.join(flags, "movieId").select("userId", "movieId", "rating", F.explode("genres").alias("genre"))


def genre_rating_summary(clean: DataFrame, movies: DataFrame) -> DataFrame:
    return (ratings_with_genres(clean, movies).groupBy("genre")
            .agg(F.count("*").alias("ratings"), F.count_distinct("movieId").alias("movies"),
                 F.avg("rating").alias("avg_rating"))
            .select("genre", "ratings", "movies", "avg_rating"))


def occupation_genre_preferences(clean: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    from ..functions.dates import strip_outer_space

    occ = users.select("userId", F.lower(strip_outer_space(F.col("occupation"))).alias("occupation")).where(
        F.col("occupation").isNotNull())
    return (ratings_with_genres(clean, movies).join(occ, "userId")
            .groupBy("occupation", "genre").agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))


def age_gender_ratings(clean: DataFrame, users: DataFrame) -> DataFrame:
    from ..functions.dates import strip_outer_space

    people = users.select(
        "userId",
        F.when(F.col("age").between(1, 120), (F.floor(F.col("age") / 10) * 10).cast("int")).alias("age_band"),
        F.upper(strip_outer_space(F.col("gender"))).alias("gender"))
    people = people.where(F.col("age_band").isNotNull() & F.col("gender").isNotNull())
    return (clean.join(people, "userId").groupBy("age_band", "gender")
            .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))


def ratings_per_month(clean: DataFrame) -> DataFrame:
    month = F.trunc(utc_day_of_epoch_seconds(F.col("timestamp")), "month")
    return clean.groupBy(month.alias("month")).agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))


def also_rated(clean: DataFrame, movies: DataFrame, movie: int = 1, k: int = 20) -> DataFrame:
    """Films most often rated by the raters of ``movie``: distinct shared raters, top k."""
    from pyspark.sql import Window

    pairs = clean.select("userId", "movieId").distinct()
    audience = pairs.where(F.col("movieId") == movie).select("userId")
    shared = (pairs.where(F.col("movieId") != movie).join(audience, "userId", "left_semi")
              .groupBy("movieId").agg(F.count("*").alias("shared")))
    top = shared.orderBy(F.desc("shared"), F.asc("movieId")).limit(k)
    w = Window.orderBy(F.desc("shared"), F.asc("movieId"))
    return (top.join(movies.select("movieId", "title"), "movieId", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "title", "shared"))


def genres_from_flags(movies: DataFrame) -> DataFrame:
    return movies.select("movieId", "title", genre_names().alias("genres"))


def flag_columns() -> list[str]:
    return [c for c, _ in GENRE_FLAGS]


# DuckDB statements over the stored tables, stating what the rating jobs return.
# Views: ratings, rated_movies, raters.
_CLEAN_RATINGS_CTE = """
clean AS (
  SELECT DISTINCT r.userId, r.movieId, r.rating, r.timestamp, to_timestamp(r.timestamp) AS rated_at
  FROM ratings r
  WHERE r.rating BETWEEN 1 AND 5
    AND r.movieId IN (SELECT movieId FROM rated_movies)
    AND r.userId IN (SELECT userId FROM raters))"""

VALIDATE_RATINGS_SQL = f"WITH {_CLEAN_RATINGS_CTE} SELECT * FROM clean"

RATING_REJECTS_SQL = """
WITH flagged AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamp,
         CASE WHEN r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
              WHEN m.movieId IS NULL THEN 'unknown_movie'
              WHEN u.userId IS NULL THEN 'unknown_user' END AS reason
  FROM ratings r
  LEFT JOIN rated_movies m ON r.movieId = m.movieId
  LEFT JOIN raters u ON r.userId = u.userId),
valid AS (
  SELECT userId, movieId, rating, timestamp, count(*) AS n FROM flagged WHERE reason IS NULL
  GROUP BY userId, movieId, rating, timestamp)
SELECT reason, count(*) AS rows FROM flagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'repeat' AS reason, sum(n - 1) AS rows FROM valid HAVING sum(n - 1) > 0"""

MOVIE_RATING_SUMMARY_SQL = f"""
WITH {_CLEAN_RATINGS_CTE}
SELECT c.movieId, m.title, count(*) AS ratings, count(DISTINCT c.userId) AS raters,
       avg(c.rating)::DOUBLE AS avg_rating
FROM clean c JOIN rated_movies m ON c.movieId = m.movieId
GROUP BY c.movieId, m.title"""

TOP_RATED_MOVIES_SQL = f"""
WITH s AS ({MOVIE_RATING_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, movieId ASC)::INTEGER AS rank,
       movieId, title, ratings, avg_rating
FROM s WHERE ratings >= 20
ORDER BY avg_rating DESC, ratings DESC, movieId ASC LIMIT 10"""

USER_RATING_SUMMARY_SQL = f"""
WITH {_CLEAN_RATINGS_CTE}
SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS movies, avg(rating)::DOUBLE AS avg_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM clean GROUP BY userId"""

# The 19 genre flag columns and the genre names they stand for.
_GENRE_UNPIVOT = """
flags AS (
  SELECT movieId, CASE flag WHEN 'Film_Noir' THEN 'Film-Noir' WHEN 'Sci_Fi' THEN 'Sci-Fi' ELSE flag END AS genre
  FROM (UNPIVOT rated_movies
        ON unknown, Action, Adventure, Animation, Children, Comedy, Crime, Documentary, Drama, Fantasy,
           Film_Noir, Horror, Musical, Mystery, Romance, Sci_Fi, Thriller, War, Western
        INTO NAME flag VALUE v)
  WHERE v = 1)"""

GENRE_RATING_SUMMARY_SQL = f"""
WITH {_CLEAN_RATINGS_CTE}, {_GENRE_UNPIVOT}
SELECT f.genre, count(*) AS ratings, count(DISTINCT c.movieId) AS movies, avg(c.rating)::DOUBLE AS avg_rating
FROM clean c JOIN flags f ON c.movieId = f.movieId
GROUP BY f.genre"""

OCCUPATION_GENRE_PREFERENCES_SQL = f"""
WITH {_CLEAN_RATINGS_CTE}, {_GENRE_UNPIVOT},
people AS (
  SELECT userId, lower(regexp_replace(occupation, '^\\s+|\\s+$', '', 'g')) AS occupation
  FROM raters WHERE occupation IS NOT NULL)
SELECT p.occupation, f.genre, count(*) AS ratings, avg(c.rating)::DOUBLE AS avg_rating
FROM clean c JOIN flags f ON c.movieId = f.movieId JOIN people p ON c.userId = p.userId
GROUP BY p.occupation, f.genre"""

AGE_GENDER_RATINGS_SQL = f"""
WITH {_CLEAN_RATINGS_CTE},
people AS (
  SELECT userId, (floor(age / 10) * 10)::INTEGER AS age_band,
         upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender
  FROM raters WHERE age BETWEEN 1 AND 120 AND gender IS NOT NULL)
SELECT p.age_band, p.gender, count(*) AS ratings, avg(c.rating)::DOUBLE AS avg_rating
FROM clean c JOIN people p ON c.userId = p.userId
GROUP BY p.age_band, p.gender"""

RATINGS_PER_MONTH_SQL = f"""
WITH {_CLEAN_RATINGS_CTE}
SELECT date_trunc('month', (timezone('UTC', rated_at))::DATE)::DATE AS month, count(*) AS ratings,
       avg(rating)::DOUBLE AS avg_rating
FROM clean GROUP BY 1"""

ALSO_RATED_SQL = f"""
WITH {_CLEAN_RATINGS_CTE},
audience AS (SELECT DISTINCT userId FROM clean WHERE movieId = 1),
shared AS (
  SELECT c.movieId, count(DISTINCT c.userId) AS shared
  FROM clean c WHERE c.movieId <> 1 AND c.userId IN (SELECT userId FROM audience)
  GROUP BY c.movieId)
SELECT row_number() OVER (ORDER BY s.shared DESC, s.movieId ASC)::INTEGER AS rank, s.movieId, m.title, s.shared
FROM shared s LEFT JOIN rated_movies m ON s.movieId = m.movieId
ORDER BY s.shared DESC, s.movieId ASC LIMIT 20"""

GENRES_FROM_FLAGS_SQL = """
SELECT movieId, title,
       list_filter([
         CASE WHEN unknown = 1 THEN 'unknown' END, CASE WHEN Action = 1 THEN 'Action' END,
         CASE WHEN Adventure = 1 THEN 'Adventure' END, CASE WHEN Animation = 1 THEN 'Animation' END,
         CASE WHEN Children = 1 THEN 'Children' END, CASE WHEN Comedy = 1 THEN 'Comedy' END,
         CASE WHEN Crime = 1 THEN 'Crime' END, CASE WHEN Documentary = 1 THEN 'Documentary' END,
         CASE WHEN Drama = 1 THEN 'Drama' END, CASE WHEN Fantasy = 1 THEN 'Fantasy' END,
         CASE WHEN Film_Noir = 1 THEN 'Film-Noir' END, CASE WHEN Horror = 1 THEN 'Horror' END,
         CASE WHEN Musical = 1 THEN 'Musical' END, CASE WHEN Mystery = 1 THEN 'Mystery' END,
         CASE WHEN Romance = 1 THEN 'Romance' END, CASE WHEN Sci_Fi = 1 THEN 'Sci-Fi' END,
         CASE WHEN Thriller = 1 THEN 'Thriller' END, CASE WHEN War = 1 THEN 'War' END,
         CASE WHEN Western = 1 THEN 'Western' END], lambda x: x IS NOT NULL) AS genres
FROM rated_movies"""
