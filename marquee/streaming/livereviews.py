"""Current reviews with their film's title, whichever of the two arrives first.

Two keyed tables are kept: the films with their current titles, and the reviews.
After each micro-batch the reviews concerned are the ones that came and the stored
ones whose film came; both get the title that the film has now.  A review without a
film simply waits in the table, so nothing has to be held back in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import review_time
from ..operators import messages as msg
from ..sources import topics
from ..sources.keyed import read_keyed, upsert

FILM = "id INT, title STRING, version STRUCT<msg_time: TIMESTAMP, ingest_seq: BIGINT>"
REVIEW = ("id STRING, movie_id INT, author STRING, rating DOUBLE, content STRING, "
          "version STRUCT<updated_at: TIMESTAMP, ingest_seq: BIGINT, pos: INT>")
REVIEWS_WITH_FILMS = f"{REVIEW}, film_known BOOLEAN, title STRING"


def film_versions(movie_rows: DataFrame) -> DataFrame:
    return movie_rows.where(F.col("id").isNotNull()).select("id", "title", F.struct("msg_time", "ingest_seq").alias("version"))


def review_versions(review_rows: DataFrame) -> DataFrame:
    return review_rows.where(F.col("id").isNotNull()).select(
        "id", "movie_id", "author", F.col("author_details.rating").alias("rating"), "content",
        F.struct(review_time(F.col("updated_at")).alias("updated_at"), "ingest_seq", "pos").alias("version"))


def newest(rows: DataFrame, order: str = "version") -> DataFrame:
    """The row of each id with the greatest ``order``."""
    others = [c for c in rows.columns if c not in ("id", order)]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*others, order), order).alias("best"))
    return best.select("id", *[F.col(f"best.{c}").alias(c) for c in rows.columns if c != "id"])


def _newest_or_refreshed(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The newest version of each review; of equal ones that which has just got its title."""
    both = stored.withColumn("fresh", F.lit(0)).unionByName(incoming.withColumn("fresh", F.lit(1)))
    return newest(both.withColumn("order", F.struct("version", "fresh")), "order").drop("order", "fresh")


def live_reviews(spark: SparkSession, movies: topics.TopicSource, reviews: topics.TopicSource, base: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep ``films`` and ``reviews`` under ``base`` up to date with both topics after every micro-batch."""
    films_path, reviews_path = f"{base}/films", f"{base}/reviews"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        films = newest(batch.where("film is not null").select("film.*"))
        upsert(films, batch_id, films_path, "id", lambda stored, new: newest(stored.unionByName(new)))
        came = newest(batch.where("review is not null").select("review.*"))
        stored = read_keyed(session, reviews_path)
        if stored is not None:
            waiting = stored.select(*came.columns).join(films.select(F.col("id").alias("film_id")), F.col("movie_id") == F.col("film_id"), "left_semi")
            came = newest(came.unionByName(waiting))
        known = read_keyed(session, films_path)
        known = known if known is not None else session.createDataFrame([], FILM)
        titles = known.select(F.col("id").alias("film_id"), "title", F.lit(True).alias("known"))
        titled = came.join(titles, F.col("movie_id") == F.col("film_id"), "left").select(
            *came.columns, F.coalesce("known", F.lit(False)).alias("film_known"), "title")
        upsert(titled, batch_id, reviews_path, "id", _newest_or_refreshed)

    films = film_versions(msg.parse_movie_messages(topics.read_topic_stream(spark, movies)))
    versions = review_versions(msg.parse_review_messages(topics.read_topic_stream(spark, reviews)))
    rows = films.select(F.struct(*films.columns).alias("film")).unionByName(
        versions.select(F.struct(*versions.columns).alias("review")), allowMissingColumns=True)
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/_checkpoint").queryName("live reviews")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_live_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The current reviews as of the last batch."""
    rows = read_keyed(spark, f"{base}/reviews")
    rows = rows if rows is not None else spark.createDataFrame([], REVIEWS_WITH_FILMS)
    return rows.select("id", "movie_id", "film_known", "title", "author", "rating", "content",
                       F.col("version.updated_at").alias("updated_at"))
