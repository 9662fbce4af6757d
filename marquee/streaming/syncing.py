"""One catalogue kept from every source of films, run by run.

Film versions come from two topics and from downloaded pages, partial updates from a
table of patches.  All are read as streams under one checkpoint, which records how far
each was read.  A batch leaves one row per film: the newest version, the number of
versions, and the newest patch of each field.  Such rows merge in any order, so it does
not matter how the sources are cut into runs, nor whether a patch comes before its film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.catalogue import PATCH_FIELDS, pages_to_movies
from ..operators.messages import enrich_movies, parse_movie_messages
from ..schemas import CATALOGUE_COLUMNS, MOVIE_FIELDS
from ..sources.keyed import read_keyed, upsert
from ..sources.topics import TopicSource, read_topic_stream
from .seen import drop_seen

_FIELD_TYPES = {name: kind for name, kind in MOVIE_FIELDS if name != "id"}
_PATCHES = [f"patched_{name}" for name in PATCH_FIELDS]
_STORED = ", ".join([
    "id bigint, versions bigint, newest struct<seen_at: timestamp, preference: bigint, place: bigint, part: int, source: string",
    *[f"{name}: {kind}" for name, kind in _FIELD_TYPES.items()]]) + ">, " + ", ".join(
    f"patched_{name} struct<patch_seq: bigint, value: {_FIELD_TYPES[name]}>" for name in PATCH_FIELDS)


# Of versions with equal times, the one from the source named last here is the newest.
_SOURCES = ["page", "log", "topic"]


def _versions(rows: DataFrame, time: str, place: str, part: Column) -> DataFrame:
    """Films of rows with their ``source`` as ``(id, versions, newest)``."""
    preference = F.array_position(F.array(*map(F.lit, _SOURCES)), F.col("source"))
    film = [F.col(name).cast(kind).alias(name) for name, kind in _FIELD_TYPES.items()]
    return rows.where("id is not null").select(
        F.col("id").cast("bigint").alias("id"), F.lit(1).cast("bigint").alias("versions"),
        F.struct(F.col(time).alias("seen_at"), preference.alias("preference"), F.col(place).cast("bigint").alias("place"),
                 part.cast("int").alias("part"), "source", *film).alias("newest"))


def _patch(name: str) -> Column:
    value = F.col(name).cast(_FIELD_TYPES[name])
    return F.when(F.col(name).isNotNull(), F.struct("patch_seq", value.alias("value"))).alias(f"patched_{name}")


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.sum("versions").alias("versions"), *[F.max(c).alias(c) for c in ["newest", *_PATCHES]])


def sync_catalogue(spark: SparkSession, topic: TopicSource, log: TopicSource, pages: DataFrame, patches: DataFrame,
                   path: str, checkpoint: str) -> StreamingQuery:
    """Take in what is new in the sources since the last run with this ``checkpoint``.

    ``pages`` and ``patches`` are streams.  A page that was fetched again is another
    version of its films; a copy of a fetch or of a message counts once.
    """
    messages = read_topic_stream(spark, topic).withColumn("source", F.lit("topic")).unionByName(
        read_topic_stream(spark, log).withColumn("source", F.lit("log")))
    sent = parse_movie_messages(drop_seen(messages, "ingest_seq", "source"), "source")
    fetched = pages_to_movies(pages.dropDuplicates(["page", "fetched_at"])).withColumn("source", F.lit("page"))
    films = [_versions(sent, "msg_time", "ingest_seq", F.lit(0)), _versions(fetched, "fetched_at", "page", F.col("pos"))]
    news = patches.select(F.col("id").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("versions"),
                          *[_patch(name) for name in PATCH_FIELDS])
    for versions in films:
        news = news.unionByName(versions, allowMissingColumns=True)

    def fold(batch: DataFrame, batch_id: int) -> None:
        upsert(_merged(batch), batch_id, path, "id", lambda stored, new: _merged(stored.unionByName(new)))

    return (news.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).queryName("catalogue sync")
            .trigger(availableNow=True).start())


def synced_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """One row per film with its newest version, patched.

    Patches whose film has not come yet are kept in the table and give no row.
    """
    stored = read_keyed(spark, path)
    if stored is None:  # no source has had a film or patch so far
        stored = spark.createDataFrame([], _STORED)
    films = stored.where("newest is not null").select(
        F.col("id").cast("int").alias("id"), "newest.source", "newest.seen_at", "versions",
        *[F.coalesce(F.col(f"patched_{name}.value"), F.col(f"newest.{name}")).alias(name) if name in PATCH_FIELDS
          else F.col(f"newest.{name}") for name in _FIELD_TYPES])
    return enrich_movies(films).select("id", "source", "seen_at", "versions", *CATALOGUE_COLUMNS[1:])
