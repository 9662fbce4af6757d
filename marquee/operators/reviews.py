"""Current reviews and what is built from them.

Reviews are re-sent with the same id and a later ``updated_at``; the current
row of a review id has the greatest parsed update time (NULL lowest), then
the greatest ``ingest_seq``, then the greatest position in its message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import review_time, utc_day
from ..functions.text import tokens

REVIEW_COLUMNS = ["movie_id", "author", "username", "rating", "content", "created_at", "updated_at", "url"]


def latest_reviews(review_rows: DataFrame) -> DataFrame:
    """One current row per review id, times parsed as UTC, with ``versions``
    (the id's rows among the deduplicated review rows)."""
    rows = review_rows.where(F.col("id").isNotNull()).select(
        "id", "movie_id", "author", F.col("author_details.username").alias("username"),
        F.col("author_details.rating").alias("rating"), "content",
        review_time(F.col("created_at")).alias("created_at"),
        review_time(F.col("updated_at")).alias("updated_at"), "url", "ingest_seq", "pos")
    merged = (rows.groupBy("id")
              .agg(F.max_by(F.struct(*REVIEW_COLUMNS), F.struct("updated_at", "ingest_seq", "pos")).alias("cur"),
                   F.count("*").alias("versions")))
    return merged.select("id", *[F.col(f"cur.{c}").alias(c) for c in REVIEW_COLUMNS], "versions")


def attach_reviews(catalogue: DataFrame, current_reviews: DataFrame) -> DataFrame:
    """Each catalogue film with the ordered list of its current reviews ([] when none)."""
    card = F.struct("updated_at", "id", "author", "rating", "content")
    lists = (current_reviews.where(F.col("movie_id").isNotNull())
             .groupBy("movie_id")
             .agg(F.sort_array(F.collect_list(card)).alias("rs")))
    joined = catalogue.select("id", "title").join(lists, F.col("id") == F.col("movie_id"), "left")
    reviews = F.transform(F.coalesce(F.col("rs"), F.array()),
                          lambda r: F.struct(r["id"].alias("id"), r["author"].alias("author"),
                                             r["rating"].alias("rating"), r["content"].alias("content"),
                                             r["updated_at"].alias("updated_at")))
    return joined.select("id", "title", reviews.alias("reviews"))


def orphan_reviews(current_reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current reviews that name no movie (``no_movie_key``) or an unknown one."""
    ids = catalogue.select(F.col("id").alias("cat_id"), F.lit(True).alias("known"))
    joined = current_reviews.select("id", "movie_id").join(ids, F.col("movie_id") == F.col("cat_id"), "left")
    reason = F.when(F.col("movie_id").isNull(), "no_movie_key").when(F.col("known").isNull(), "unknown_movie")
    return joined.select("id", "movie_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def movie_review_summary(current_reviews: DataFrame) -> DataFrame:
    return (current_reviews.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("*").alias("reviews"), F.count("rating").alias("rated"),
                 F.avg("rating").alias("avg_rating"), F.max("updated_at").alias("last_updated")))


def review_volume_daily(current_reviews: DataFrame) -> DataFrame:
    return (current_reviews.where(F.col("created_at").isNotNull())
            .groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")))


def search_reviews(current_reviews: DataFrame, query_tokens: list[str]) -> DataFrame:
    """Current reviews whose content shares at least one token with the query."""
    q = F.array(*[F.lit(t) for t in query_tokens]).cast("array<string>")
    matched = F.size(F.array_intersect(tokens(F.col("content")), q))
    return (current_reviews.where(F.col("content").isNotNull())
            .select("id", "movie_id", matched.cast("int").alias("matched"))
            .where(F.col("matched") > 0))


def approx_distinct_reviewers(review_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewer usernames per movie.

    ``rsd`` 0.02 uses 4,096 registers per movie: a standard error near 1.6%,
    so 5% is over three standard errors, while small counts are exact-ish
    through the sketch's sparse mode.
    """
    return (review_rows.where(F.col("movie_id").isNotNull() & F.col("author_details.username").isNotNull())
            .groupBy("movie_id")
            .agg(F.approx_count_distinct("author_details.username", rsd).cast("bigint").alias("reviewers")))
