"""Structured Streaming pipelines.

Every pipeline reads a source with a fixed schema, applies the same row-wise
transforms as the batch jobs, and writes through a checkpointed sink, so a
stopped query resumes from its recorded offsets without loss or repeat.

Replayed deliveries (same ``ingest_seq``) are dropped however late they come: the
numbers seen so far are kept as merged intervals (see ``seen``).  No message is
dropped for being late.

Sinks:

* append tables use Spark's file sink, whose metadata log makes appends
  exactly-once across restarts;
* keyed tables (the upserted catalogue, running counts) are written from
  ``foreachBatch``, which rewrites only the folders that a batch's keys fall in
  (see ``sources.keyed``);
* small tables of totals are written as whole versions named by batch id, so a
  batch that is re-run after a failure rewrites the same version.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas
from ..operators import catalogue as cat
from ..operators import messages as msg
from ..operators import recommend as rec
from ..operators import requests as req
from ..sources import topics
from ..sources.keyed import read_keyed, upsert
from ..sources.tables import ensure_table, write_table
from .seen import drop_seen


# Message bodies may be long, and a Python worker holds several batches of them at once.
ROWS_A_PYTHON_BATCH = 1000
# What one task of a small micro-batch takes in.
MESSAGES_A_PARTITION = 5000


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle (and state) partitions, and small batches for Python, while a query is started.

    The number of state partitions is fixed when a checkpoint is created, so
    it is chosen for the stream rather than inherited from batch settings.
    Without ``n``, that of the session is used.
    """
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": ROWS_A_PYTHON_BATCH}
    if n:
        settings["spark.sql.shuffle.partitions"] = n
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def movie_stream(spark: SparkSession, source: topics.TopicSource, limit: int | None = None) -> DataFrame:
    """Parsed, enriched movie rows of a movie topic, one per delivery."""
    return msg.parse_movie_messages(drop_seen(topics.read_topic_stream(spark, source, limit), "ingest_seq"))


def review_stream(spark: SparkSession, source: topics.TopicSource, limit: int | None = None) -> DataFrame:
    """Review rows of a review topic: each delivery once, arrays exploded."""
    return msg.parse_review_messages(drop_seen(topics.read_topic_stream(spark, source, limit), "ingest_seq"))


def append_to_table(df: DataFrame, table_path: str, checkpoint: str, ddl: str | StructType | None = None,
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with a checkpoint (exactly-once file sink)."""
    spark = df.sparkSession
    if ddl:
        ensure_table(spark, table_path, ddl)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_movies(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                  limit: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Consume the movie topic and append enriched movies to the movie table."""
    return append_to_table(movie_stream(spark, source, limit), table_path, checkpoint, schemas.MOVIE_ROW,
                           available_now, "movies")


def stream_broker_movies(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                         limit: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the movies of a topic with several partitions, each row with its partition and offset."""
    rows = movie_stream(spark, source, limit)
    partition, offset = topics.broker_position(F.col("ingest_seq"))
    placed = rows.select(partition.alias("partition"), offset.alias("offset"), "msg_time", *schemas.CATALOGUE_COLUMNS)
    return append_to_table(placed, table_path, checkpoint, None, available_now, "broker movies")


def throttled_movie_ingest(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                           limit: int = 1000, available_now: bool = True) -> StreamingQuery:
    """The movie stream with at most ``limit`` messages read per micro-batch.

    On Kafka this is ``maxOffsetsPerTrigger``; on a stored topic folder of
    offset segments it is a file bound (see ``TopicSource``).  The bound only
    changes how the backlog is cut into batches, never the rows written.  Batches
    are small, so a few state partitions do: each costs every batch some time.
    """
    with state_partitions(spark, -(-limit // MESSAGES_A_PARTITION)):
        return stream_movies(spark, source, table_path, checkpoint, limit=limit, available_now=available_now)


def stream_reviews(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                   limit: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Consume the review topic and append one row per review element."""
    return append_to_table(review_stream(spark, source, limit), table_path, checkpoint, schemas.REVIEW_ROW,
                           available_now, "reviews")


def await_all(queries: list[StreamingQuery]) -> list[BaseException | None]:
    """Wait until every query has finished; a failing query does not stop the others.

    Returns the exception of each query (None when it ended cleanly).
    """
    errors: list[BaseException | None] = []
    for q in queries:
        try:
            q.awaitTermination()
            errors.append(None)
        except Exception as e:  # the other queries keep running
            errors.append(e)
    return errors


def finish_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query, then raise the first failure, if any."""
    for error in await_all(queries):
        if error is not None:
            raise error


def run_streams(spark: SparkSession, movie_source: topics.TopicSource, review_source: topics.TopicSource,
                base: str, available_now: bool = True) -> dict[str, str]:
    """Run the movie and review streams together on one session.

    Each has its own checkpoint under ``base``; neither stops the session or
    the other stream.  Returns the table folders.
    """
    tables = {"movie": f"{base}/movie", "review": f"{base}/review"}
    qs = [stream_movies(spark, movie_source, tables["movie"], f"{base}/_checkpoints/movie",
                        available_now=available_now),
          stream_reviews(spark, review_source, tables["review"], f"{base}/_checkpoints/review",
                         available_now=available_now)]
    if available_now:
        finish_all(qs)
    return tables


def stream_movie_genres(spark: SparkSession, source: topics.TopicSource, table_path: str,
                        checkpoint: str) -> StreamingQuery:
    """Append one row per genre entry of every movie delivery with an id."""
    rows = movie_stream(spark, source).where(F.col("id").isNotNull())
    out = rows.select("ingest_seq", F.posexplode("genre_ids").alias("pos", "genre_id"), "id", "msg_time").select(
        "ingest_seq", F.col("pos").cast("int").alias("pos"), "id", "genre_id", "msg_time")
    return append_to_table(out, table_path, checkpoint, query_name="movie_genres")


def stream_dedupe_deliveries(spark: SparkSession, sources: dict[str, topics.TopicSource], table_path: str,
                             checkpoint: str) -> StreamingQuery:
    """Union the topics and drop replayed deliveries per (topic, ingest_seq)."""
    streams = [topics.read_topic_stream(spark, s).withColumn("topic", F.coalesce("topic", F.lit(name)))
               for name, s in sources.items()]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    deduped = drop_seen(union, "ingest_seq", "topic")
    out = deduped.select("topic", "ingest_seq", "partition", "offset", "msg_time", "key", "value")
    return append_to_table(out, table_path, checkpoint, query_name="deliveries")


# ------------------------------------------------------------ keyed tables

def version_path(table_path: str, batch_id: int) -> str:
    """Folder of the version that a batch writes."""
    return f"{table_path}/version={batch_id:012d}"


def latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version of a versioned keyed table."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        n = int(name.split("=", 1)[1])
        if before is not None and n >= before:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        if best is None or n > best[0]:
            best = (n, status.getPath().toString())
    return best[1] if best else None


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    path = latest_version(spark, table_path)
    return spark.read.parquet(path) if path else None


def stream_upsert_movies(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep a keyed catalogue current: each micro-batch merges its newer versions.

    A batch's deliveries are merged among themselves, then with the stored rows of
    the folders that their ids fall in; the rest of the table stays as it is.  Late
    deliveries never replace a newer version because versions compare on
    ``(msg_time, ingest_seq)``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(cat.latest_movies_with_version(batch), batch_id, table_path, "id", cat.merge_catalogue_versions)

    writer = (movie_stream(spark, source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
              .queryName("catalogue"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def keyed_catalogue(spark: SparkSession, table_path: str) -> DataFrame | None:
    df = read_keyed(spark, table_path)
    if df is None:
        return None
    return df.select("id", *[c for c in schemas.CATALOGUE_COLUMNS if c != "id"], "first_seen", "first_seq",
                     "deliveries")


def write_complete_output(table_path: str):
    """foreachBatch writer for complete-mode aggregates: one whole version per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(table_path, batch_id))
    return write


def stream_review_counts(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running review rows and messages per movie, kept in a keyed table.

    Each delivery yields rows with positions 0, 1, ...; a message that gives
    a movie at least one row has exactly one row at position 0, so messages
    are counted without a distinct aggregate.
    """
    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("movie_id").agg(F.sum("review_rows").alias("review_rows"), F.sum("messages").alias("messages"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        ones = batch.where(F.col("movie_id").isNotNull()).select(
            "movie_id", F.lit(1).alias("review_rows"), (F.col("pos") == 0).cast("int").alias("messages"))
        upsert(add_up(ones), batch_id, table_path, "movie_id", lambda stored, new: add_up(stored.unionByName(new)))

    writer = (review_stream(spark, source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
              .queryName("review_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def windowed_rating_counts(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Daily counts and mean rating by event time (UTC day of ``timestamp``).

    Late events keep counting in their own day: the per-day state is small
    (one row per day), so no watermark closes a day.
    """
    from ..functions.dates import utc_day_of_epoch_seconds

    valid = ratings_stream.where(F.col("rating").between(1, 5))
    daily = (valid.groupBy(utc_day_of_epoch_seconds(F.col("timestamp")).alias("day"))
             .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating")))
    writer = (daily.writeStream.outputMode("complete").foreachBatch(write_complete_output(table_path))
              .option("checkpointLocation", checkpoint).queryName("daily_ratings"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def enrich_reviews_with_titles(spark: SparkSession, source: topics.TopicSource, catalogue: DataFrame,
                               table_path: str, checkpoint: str) -> StreamingQuery:
    """Stream-static left join: each review row gets its film's title (NULL when unknown)."""
    rows = review_stream(spark, source)
    titles = catalogue.select(F.col("id").alias("cat_id"), "title")
    out = (rows.join(titles, rows["movie_id"] == titles["cat_id"], "left")
           .select("ingest_seq", "pos", F.col("id").alias("review_id"), "movie_id", "title"))
    return append_to_table(out, table_path, checkpoint, query_name="reviews_with_titles")


def stream_recommend(spark: SparkSession, requests_stream: DataFrame, catalogue_path: str, base: str,
                     k: int = 10, image_base: str = rec.DEFAULT_IMAGE_BASE, available_now: bool = True) -> StreamingQuery:
    """Append the answers to a stream of requests to ``{base}/answers``.

    The catalogue is ranked once, when the stream starts: the film that each title names and the first ``k`` films
    of each genre are stored, and every micro-batch is only joined with them.
    """
    catalogue = spark.read.parquet(catalogue_path)
    write_table(rec.seeds(catalogue), f"{base}/seeds")
    write_table(rec.first_k_per_genre(catalogue, k), f"{base}/genre_hits")
    named = req.named_requests(req.parse_requests(requests_stream))
    answers = rec.answer(named, spark.read.parquet(f"{base}/seeds"), spark.read.parquet(f"{base}/genre_hits"), image_base)
    return append_to_table(answers, f"{base}/answers", f"{base}/_checkpoint", answers.schema, available_now, "recommend")
