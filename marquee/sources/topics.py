"""Topics: Kafka, or topic dumps stored as Parquet folders with the same columns.

A topic row carries ``ingest_seq`` (delivery order; equal values are replayed
copies of one delivery), ``topic``, ``partition``, ``offset``, ``msg_time``,
``key`` and ``value`` (bytes).  Kafka is the production source; stored
folders are the tested default and keep the exact same column layout, so the
pipelines do not care which one feeds them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


@dataclass
class TopicSource:
    """Where a topic is read from.

    ``path`` is a Parquet folder or file of messages.  With ``kafka_servers``
    the topic ``name`` is read from Kafka instead.  ``max_files_per_trigger``
    bounds a micro-batch for stored folders.  ``segment_size`` says that no file
    of the folder holds more messages than that, copies included, which turns a
    message bound into a file bound.  ``broker_columns`` says that the stored
    messages have the columns of a broker.
    """

    path: str | None = None
    name: str | None = None
    kafka_servers: str | None = None
    max_files_per_trigger: int | None = None
    segment_size: int | None = None
    broker_columns: bool = False
    options: dict[str, str] = field(default_factory=dict)


def delivery_number(partition: F.Column, offset: F.Column) -> F.Column:
    """One number for each message of a topic, rising by partition and then offset.

    Partitions use the same offsets for different messages, so the partition
    takes the upper 15 bits of the number and the offset the lower 48.
    """
    return F.shiftleft(partition.cast("bigint"), 48).bitwiseOR(offset.cast("bigint"))


def broker_position(ingest_seq: F.Column) -> tuple[F.Column, F.Column]:
    """The partition and offset behind a :func:`delivery_number`."""
    return F.shiftright(ingest_seq, 48).cast("int"), ingest_seq.bitwiseAND(F.lit(2 ** 48 - 1))


def broker_rows(df: DataFrame) -> DataFrame:
    """Rows as a broker delivers them, in the columns of a topic row."""
    return df.select(
        delivery_number(F.col("partition"), F.col("offset")).alias("ingest_seq"), "topic", "partition", "offset",
        F.col("timestamp").alias("msg_time"), "key", "value")


def read_topic_batch(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Bounded read of every stored message, earliest to latest."""
    if source.kafka_servers:
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", source.kafka_servers)
              .option("subscribe", source.name).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest").options(**source.options).load())
        return broker_rows(df)
    return spark.read.schema(schemas.MESSAGES).parquet(source.path)


def read_topic_stream(spark: SparkSession, source: TopicSource, limit: int | None = None) -> DataFrame:
    """Streaming read of a topic with a fixed schema.

    ``limit`` bounds the messages per micro-batch: ``maxOffsetsPerTrigger`` on
    Kafka; on stored folders it becomes a file bound, each file being one
    offset segment of at most ``limit`` messages.
    """
    if source.kafka_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source.kafka_servers)
                  .option("subscribe", source.name).option("startingOffsets", "earliest")
                  .options(**source.options))
        if limit:
            reader = reader.option("maxOffsetsPerTrigger", str(limit))
        return broker_rows(reader.load())
    from .tables import stream_location

    folder, opts = stream_location(spark, source.path)
    schema = schemas.BROKER_MESSAGES if source.broker_columns else schemas.MESSAGES
    reader = spark.readStream.schema(schema).options(**opts).options(**source.options)
    max_files = source.max_files_per_trigger
    if limit:
        if not source.segment_size or source.segment_size > limit:
            raise ValueError("a message limit needs topic files of at most that many messages (segment_size)")
        max_files = max(1, limit // source.segment_size)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stored = reader.parquet(folder)
    return broker_rows(stored) if source.broker_columns else stored


def decode(c) -> F.Column:
    """Message bytes as UTF-8 text; NULL stays NULL."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def replay_topic(messages: DataFrame) -> DataFrame:
    """Every delivery once, key and value decoded, nothing parsed or filtered."""
    return (messages.dropDuplicates(["ingest_seq"])
            .select("ingest_seq", "partition", "offset", "msg_time",
                    decode("key").alias("key"), decode("value").alias("value")))


def write_topic(df: DataFrame, path: str, key: F.Column | str, value: F.Column | str, topic: str,
                mode: str = "append", kafka_servers: str | None = None, number: str | None = None) -> None:
    """Publish rows as (key, value) messages on a topic, or to a topic folder.

    The folder form keeps the columns a consumer reads (key and value as
    bytes).  With ``number``, a column of distinct whole numbers, it has all
    columns of a topic row, so that a stream can read it.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    message = [key_col.cast("binary").alias("key"), value_col.cast("binary").alias("value")]
    if kafka_servers:
        df.select(*message).write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        return
    place = [] if number is None else [F.col(number).alias("ingest_seq"), F.lit(0).alias("partition"),
                                       F.col(number).alias("offset"), F.current_timestamp().alias("msg_time")]
    df.select(*message, F.lit(topic).alias("topic"), *place).write.mode(mode).parquet(path)
