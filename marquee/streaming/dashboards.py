"""Dashboard figures that stay current while movie messages stream in.

Every film counts with its current version only.  State holds, for each film, which
version that is and what it added to the charts.  A newer version takes that back
and adds its own share; an older one changes nothing.  The few changes of a batch
are then added to the stored figures, so neither the catalogue nor earlier messages
are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import messages as msg
from ..sources import topics
from . import pipelines as P

SHARE = "charts map<string,array<string>>, vote double"
FIGURES = "chart STRING, bucket STRING, movies BIGINT, votes BIGINT, vote_sum DOUBLE"


def chart_shares(rows: DataFrame) -> DataFrame:
    """What each movie version adds to the charts: its bucket or buckets in each, and its vote."""
    def one(value: Column) -> Column:
        return F.array_compact(F.array(value.cast("string")))

    charts = F.create_map(
        F.lit("year"), one(F.year("release_date")), F.lit("language"), one(F.col("original_language")),
        F.lit("vote"), one(F.floor("vote_average")),
        F.lit("genre"), F.coalesce(F.array_distinct(F.array_compact("genre_ids")), F.array().cast("array<int>")).cast("array<string>"))
    share = F.struct(charts.alias("charts"), F.col("vote_average").cast("double").alias("vote"))
    return rows.where(F.col("id").isNotNull()).select(
        "id", F.unix_micros("msg_time").alias("time"), "ingest_seq", F.to_json(share).alias("share"))


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = state.get if state.exists else None
    now = max((tuple(row) for frame in frames for row in frame[["time", "ingest_seq", "share"]].itertuples(index=False)), default=None)
    if now and (before is None or now[:2] > tuple(before[:2])):
        state.update(now)
        taken_back = [(-1, before[2])] if before else []
        yield pd.DataFrame([*taken_back, (1, now[2])], columns=["sign", "share"])


def share_changes(shares: DataFrame) -> DataFrame:
    """``(sign, share)``: a film's old share with -1 and its new one with 1 whenever its current version changes."""
    return shares.groupBy("id").applyInPandasWithState(
        _changes, "sign int, share string", "time long, ingest_seq long, share string", "append", GroupStateTimeout.NoTimeout)


def _figures(changes: DataFrame) -> DataFrame:
    entries = changes.select("sign", F.from_json("share", SHARE).alias("share")).select(
        "sign", "share.vote", F.explode("share.charts").alias("chart", "buckets"))
    return entries.select("chart", F.explode("buckets").alias("bucket"), F.col("sign").cast("bigint").alias("movies"),
                          F.when(F.col("vote").isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("votes"),
                          F.coalesce(F.col("sign") * F.col("vote"), F.lit(0.0)).alias("vote_sum"))


def live_dashboards(spark: SparkSession, source: topics.TopicSource, table_path: str, checkpoint: str,
                    limit: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Bring the stored figures up to date after every micro-batch of the movie topic.

    Each batch writes a version of the small table, named by the batch, from the one
    before it, so a repeated batch counts nothing twice.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = P.latest_version(session, table_path, before=batch_id)
        stored = session.read.parquet(before) if before else session.createDataFrame([], FIGURES)
        total = stored.unionByName(_figures(batch)).groupBy("chart", "bucket").agg(
            *[F.sum(c).alias(c) for c in ("movies", "votes", "vote_sum")])
        total.where("movies > 0").write.mode("overwrite").parquet(P.version_path(table_path, batch_id))

    rows = msg.parse_movie_messages(topics.read_topic_stream(spark, source, limit))
    writer = (share_changes(chart_shares(rows)).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint).queryName("dashboards"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_dashboards(spark: SparkSession, table_path: str) -> DataFrame:
    """``(chart, bucket, movies, avg_vote)`` as of the last batch."""
    path = P.latest_version(spark, table_path)
    figures = spark.read.parquet(path) if path else spark.createDataFrame([], FIGURES)
    return figures.select("chart", "bucket", "movies", F.try_divide("vote_sum", "votes").alias("avg_vote"))
