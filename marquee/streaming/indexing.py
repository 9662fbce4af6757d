"""Documents for a search service: both topics streamed into an index each.

The caller chooses the sink by its data source format and options, for example
Parquet folders or a search service's connector.  An index is created with the
declared type of each field before the first document comes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..sources.topics import TopicSource
from . import pipelines as P

PLACE = "ingest_seq BIGINT, pos INT"
MOVIE_DOCUMENT = ", ".join(f"{n} {t.upper()}" for n, t in schemas.MOVIE_FIELDS) + ", description STRING, normalized_vote_average DOUBLE"
REVIEW_DOCUMENT = (f"movie_id INT, author STRING, author_details {schemas.AUTHOR_DETAILS}, content STRING, created_at STRING, "
                   "id STRING, updated_at STRING, url STRING")
INDICES = {"movie": MOVIE_DOCUMENT, "review": REVIEW_DOCUMENT}


@dataclass(frozen=True)
class IndexSink:
    """A data source by format and options; ``{index}`` in an option stands for the name of the index."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def options_for(self, index: str) -> dict[str, str]:
        return {name: value.replace("{index}", index) for name, value in self.options.items()}


def index_fields(index: str) -> str:
    """The fields of an index and their types: the place of a document in its topic, then its members."""
    return f"{PLACE}, {INDICES[index]}"


def create_index(spark: SparkSession, sink: IndexSink, index: str) -> None:
    """Create an index with its field types unless it exists."""
    spark.createDataFrame([], index_fields(index)).write.format(sink.format).options(**sink.options_for(index)).mode("ignore").save()


def start_indexing(documents: DataFrame, sink: IndexSink, index: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream of documents to an index."""
    create_index(documents.sparkSession, sink, index)
    columns = documents.sparkSession.createDataFrame([], index_fields(index)).columns
    writer = (documents.select(*columns).writeStream.format(sink.format).outputMode("append").options(**sink.options_for(index))
              .option("checkpointLocation", checkpoint).queryName(f"{index} index"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def index_topics(spark: SparkSession, movies: TopicSource, reviews: TopicSource, sink: IndexSink, checkpoints: str,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Stream the movie topic and the review topic into their indices, each with its own checkpoint."""
    streams = {"movie": P.movie_stream(spark, movies).withColumn("pos", F.lit(0)), "review": P.review_stream(spark, reviews)}
    return [start_indexing(rows, sink, index, f"{checkpoints}/{index}", available_now) for index, rows in streams.items()]


def read_documents(spark: SparkSession, sink: IndexSink) -> DataFrame:
    """``(index, ingest_seq, pos, doc)`` for every document of both indices, ``doc`` as JSON text."""
    def documents(index: str) -> DataFrame:
        stored = spark.read.format(sink.format).schema(index_fields(index)).options(**sink.options_for(index)).load()
        members = [c for c in stored.columns if c not in ("ingest_seq", "pos")]
        return stored.select(F.lit(index).alias("index"), "ingest_seq", "pos", F.to_json(F.struct(*members)).alias("doc"))

    return documents("movie").unionByName(documents("review"))
