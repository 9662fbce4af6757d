"""Publishing the feed as it arrives, and carrying it on into the film and review tables.

One stream of feed lines supplies several outputs.  Each micro-batch is judged
once and written down; its messages and refused lines then go to folders named by
the batch, which a repeated batch overwrites.  Lines that were seen before are
dropped, however late they come again.  A message broker in place of the topic
folders may get a repeated batch's messages twice, and consumers drop them by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import feed as fd
from ..sources import topics
from ..sources.tables import ensure_table, write_table
from . import pipelines as P
from .seen import drop_seen

TOPIC_FOLDERS = {"Movies": "movies_topic", "Reviews": "reviews_topic"}
REJECTS = "line_no BIGINT, reason STRING, line STRING"
# Batches lie in folders of their own, whose names are no columns.
BATCH_FOLDERS = {"recursiveFileLookup": "true"}


def publish_feed(lines: DataFrame, base: str, kafka_servers: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish a stream of ``(line_no, line)`` to the movie and review topics under ``base``.

    Refused lines go to ``rejects`` with their reason.  With ``kafka_servers`` the
    messages go to the broker's topics instead of folders.
    """
    spark = lines.sparkSession
    for folder in TOPIC_FOLDERS.values():
        ensure_table(spark, f"{base}/{folder}", schemas.MESSAGES)
    ensure_table(spark, f"{base}/rejects", REJECTS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch-{batch_id:012d}"
        write_table(fd.gate_feed_lines(batch), f"{base}/judged/{folder}")
        judged = batch.sparkSession.read.parquet(f"{base}/judged/{folder}")
        messages = fd.published_messages(judged)
        for topic, name in TOPIC_FOLDERS.items():
            topics.write_topic(messages.where(F.col("topic") == topic), f"{base}/{name}/{folder}", "key", "value", topic,
                               "overwrite", kafka_servers, number="line_no")
        write_table(fd.feed_rejects(judged), f"{base}/rejects/{folder}")

    writer = (drop_seen(lines.select("line_no", "line"), "line_no").writeStream.foreachBatch(publish)
              .option("checkpointLocation", f"{base}/_checkpoints/publish").queryName("publish feed"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published(spark: SparkSession, base: str) -> DataFrame:
    """The messages of both topic folders, as ``(line_no, topic, key, value)``."""
    folders = [f"{base}/{name}" for name in TOPIC_FOLDERS.values()]
    rows = spark.read.schema(schemas.MESSAGES).options(**BATCH_FOLDERS).parquet(*folders)
    return rows.select(F.col("ingest_seq").alias("line_no"), "topic", topics.decode("key").alias("key"),
                       topics.decode("value").alias("value"))


def rejects(spark: SparkSession, base: str) -> DataFrame:
    """The refused lines with their reasons."""
    return spark.read.schema(REJECTS).options(**BATCH_FOLDERS).parquet(f"{base}/rejects")


def load_feed(lines: DataFrame, base: str) -> DataFrame:
    """Publish the feed, store what both topics then hold, and report every stored film.

    Each of the three streams has a checkpoint under ``base`` and reads what the one
    before it wrote, so a run that was stopped anywhere goes on from there.
    """
    spark = lines.sparkSession
    publish_feed(lines, base).awaitTermination()
    sources = [topics.TopicSource(path=f"{base}/{name}", options=BATCH_FOLDERS) for name in TOPIC_FOLDERS.values()]
    tables = P.run_streams(spark, *sources, base)
    return fd.loaded_films(spark.read.parquet(tables["movie"]), spark.read.parquet(tables["review"]))
