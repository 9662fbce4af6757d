"""Audit of a topic's partitions: missing, replayed and late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def topic_health(messages: DataFrame, range_size: int = 1_000_000) -> DataFrame:
    """One row per partition of ``(partition, offset, timestamp)`` rows, copies included.

    A message is late when one with a smaller offset has a later time.  Times are
    compared within ranges of ``range_size`` offsets, after the latest time of all
    ranges before, so that no task holds a whole partition.
    """
    once = messages.groupBy("partition", "offset").agg(F.min("timestamp").alias("time"), F.count("*").alias("rows"))
    ranged = once.withColumn("range", F.floor(F.col("offset") / range_size))
    earlier = Window.partitionBy("partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("partition", "range").agg(F.max("time").alias("latest")).select(
        "partition", "range", F.max("latest").over(earlier).alias("latest_before"))
    within = Window.partitionBy("partition", "range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("latest_within", F.max("time").over(within)).join(ranges, ["partition", "range"])
    delay = F.unix_micros(F.greatest("latest_within", "latest_before")) - F.unix_micros("time")
    delayed = seen.withColumn("late_s", F.when(delay > 0, delay / 1e6))
    return delayed.groupBy("partition").agg(
        F.count("*").alias("messages"), F.sum(F.col("rows") - 1).alias("repeats"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count("late_s").alias("late"), F.coalesce(F.max("late_s"), F.lit(0.0)).alias("max_late_s"))
