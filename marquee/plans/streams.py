"""Streaming jobs over stored topics.

Each job runs its stream with an ``availableNow`` trigger until the stored
topic is drained, then returns what the sink holds.  The checkpoint and
tables live in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import work_dir
from ..sources import topics
from ..sources.keyed import read_keyed
from ..sources.tables import read_table, stream_location, table_path, write_table
from ..streaming import dashboards, indexing, livereviews, publishing, syncing
from ..streaming import pipelines as P
from . import inputs as I

RECOMMEND_ROWS = ("request_id BIGINT, film_name STRING, genre_pos INT, genre_id INT, hit_rank INT, id INT, "
                  "title STRING, original_language STRING, overview STRING, backdrop_url STRING")


def _parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def topic_source(data_dir: str, name: str) -> topics.TopicSource:
    return topics.TopicSource(path=table_path(data_dir, name))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed as a stream of lines."""
    folder, opts = stream_location(spark, table_path(data_dir, "feed_lines"))
    return spark.readStream.schema(schemas.FEED_LINES).options(**opts).parquet(folder)


def stream_publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed as it arrives; returns the messages of both topics."""
    base = work_dir(spark, "stream_publish_feed")
    with P.state_partitions(spark, _parallelism(spark)):
        publishing.publish_feed(feed_lines(spark, data_dir), base).awaitTermination()
    return publishing.published(spark, base)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the feed through both topics into the film and review tables; returns the stored films."""
    with P.state_partitions(spark, _parallelism(spark)):
        return publishing.load_feed(feed_lines(spark, data_dir), work_dir(spark, "load_feed"))


def index_documents(spark: SparkSession, data_dir: str, sink_format: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Stream both topics into two indices; returns their documents.

    Without ``options``, the indices are folders of files in ``sink_format``.
    """
    base = work_dir(spark, "indices")
    sink = indexing.IndexSink(sink_format, options or {"path": f"{base}/{{index}}"})
    with P.state_partitions(spark, _parallelism(spark)):
        P.finish_all(indexing.index_topics(spark, topic_source(data_dir, "movie_messages"),
                                           topic_source(data_dir, "review_messages"), sink, f"{base}/_checkpoints"))
    return indexing.read_documents(spark, sink)


def stream_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_movies")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_movies(spark, topic_source(data_dir, "movie_messages"), f"{base}/movie", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/movie")


def stream_broker_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the stored movie log, which has the partitions and columns of a broker."""
    base = work_dir(spark, "stream_broker_movies")
    source = topics.TopicSource(path=table_path(data_dir, "movie_log"), broker_columns=True)
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_broker_movies(spark, source, f"{base}/movie", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/movie")


def stream_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_reviews")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_reviews(spark, topic_source(data_dir, "review_messages"), f"{base}/review", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/review")


def run_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams on one session; report rows written and messages read per table."""
    base = work_dir(spark, "run_streams")
    with P.state_partitions(spark, _parallelism(spark)):
        tables = P.run_streams(spark, topic_source(data_dir, "movie_messages"),
                               topic_source(data_dir, "review_messages"), base)
    movie_msgs = I.movie_messages(spark, data_dir).agg(F.count_distinct("ingest_seq").alias("messages"))
    review_msgs = I.review_messages(spark, data_dir).agg(F.count_distinct("ingest_seq").alias("messages"))
    movie = spark.read.parquet(tables["movie"]).agg(F.count("*").alias("rows")).crossJoin(movie_msgs)
    review = spark.read.parquet(tables["review"]).agg(F.count("*").alias("rows")).crossJoin(review_msgs)
    return (movie.select(F.lit("movie").alias("table"), "rows", "messages")
            .unionByName(review.select(F.lit("review").alias("table"), "rows", "messages")))


def stream_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_movie_genres")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_movie_genres(spark, topic_source(data_dir, "movie_messages"), f"{base}/genres",
                                  f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/genres")


def stream_upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_upsert_movies")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_upsert_movies(spark, topic_source(data_dir, "movie_messages"), f"{base}/catalogue",
                                   f"{base}/_checkpoint")
    q.awaitTermination()
    out = P.keyed_catalogue(spark, f"{base}/catalogue")
    if out is None:
        cols = ", ".join(f.strip() for f in schemas.MOVIE_ROW.split(",")[2:])
        return spark.createDataFrame([], cols + ", first_seen TIMESTAMP, first_seq BIGINT, deliveries BIGINT")
    return out


def stream_dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_dedupe")
    sources = {"Movies": topic_source(data_dir, "movie_messages"), "Reviews": topic_source(data_dir, "review_messages")}
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_dedupe_deliveries(spark, sources, f"{base}/deliveries", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/deliveries")


def live_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures kept current by the movie stream, as they stand when the topic is drained."""
    base = work_dir(spark, "live_dashboards")
    with P.state_partitions(spark, _parallelism(spark)):
        dashboards.live_dashboards(spark, topic_source(data_dir, "movie_messages"), f"{base}/figures",
                                   f"{base}/_checkpoint").awaitTermination()
    return dashboards.read_dashboards(spark, f"{base}/figures")


def sync_catalogue(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the catalogue up to date from both topics, the downloaded pages and the patches.

    With a ``store`` of earlier runs, only what is new since then is read.
    """
    store = store or work_dir(spark, "sync_catalogue")

    def growing(name: str) -> DataFrame:
        folder, opts = stream_location(spark, table_path(data_dir, name))
        return spark.readStream.schema(read_table(spark, data_dir, name).schema).options(**opts).parquet(folder)

    log = topics.TopicSource(path=table_path(data_dir, "movie_log"), broker_columns=True)
    with P.state_partitions(spark, _parallelism(spark)):
        syncing.sync_catalogue(spark, topic_source(data_dir, "movie_messages"), log, growing("discover_pages"),
                               growing("movie_patches"), f"{store}/catalogue", f"{store}/_checkpoint").awaitTermination()
    return syncing.synced_catalogue(spark, f"{store}/catalogue")


def live_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews with their film's title, kept by both topics' streams."""
    base = work_dir(spark, "live_reviews")
    livereviews.live_reviews(spark, topic_source(data_dir, "movie_messages"), topic_source(data_dir, "review_messages"),
                             base).awaitTermination()
    return livereviews.read_live_reviews(spark, base)


def stream_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "stream_review_counts")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.stream_review_counts(spark, topic_source(data_dir, "review_messages"), f"{base}/counts",
                                   f"{base}/_checkpoint")
    q.awaitTermination()
    out = read_keyed(spark, f"{base}/counts")
    return out if out is not None else spark.createDataFrame([], "movie_id INT, review_rows BIGINT, messages BIGINT")


def windowed_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "windowed_rating_counts")
    folder, opts = stream_location(spark, table_path(data_dir, "ratings"))
    stream = spark.readStream.schema(schemas.RATINGS).options(**opts).parquet(folder)
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.windowed_rating_counts(stream, f"{base}/daily", f"{base}/_checkpoint")
    q.awaitTermination()
    out = P.read_keyed_table(spark, f"{base}/daily")
    return out if out is not None else spark.createDataFrame([], "day DATE, ratings BIGINT, avg_rating DOUBLE")


def enrich_reviews_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "enrich_reviews")
    write_table(I.catalogue(spark, data_dir), f"{base}/catalogue")
    catalogue = spark.read.parquet(f"{base}/catalogue")
    with P.state_partitions(spark, _parallelism(spark)):
        q = P.enrich_reviews_with_titles(spark, topic_source(data_dir, "review_messages"), catalogue,
                                         f"{base}/reviews", f"{base}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/reviews")


def stream_recommend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    base = work_dir(spark, "stream_recommend")
    write_table(I.catalogue(spark, data_dir), f"{base}/catalogue")
    folder, opts = stream_location(spark, table_path(data_dir, "api_requests"))
    requests = spark.readStream.schema(schemas.API_REQUESTS).options(**opts).parquet(folder)
    with P.state_partitions(spark, _parallelism(spark)):
        P.stream_recommend(spark, requests, f"{base}/catalogue", base, k).awaitTermination()
    return spark.read.schema(RECOMMEND_ROWS).parquet(f"{base}/answers")
