"""Heavily requested names by Spark's frequency sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch overestimates a count by at most this share of all rows for each item it tracks.
_ERROR_TIMES_ITEMS = 3.5


def approx_top_names(names: DataFrame, column: str, min_share: float = 0.01, error: float = 0.005) -> DataFrame:
    """``(name, requests, share)`` for every name with a share of at least ``min_share``.

    Counts are never too low and at most ``error`` of all rows too high, so no name
    below ``min_share - error`` is listed.
    """
    tracked = 2 ** int(2 * _ERROR_TIMES_ITEMS / error).bit_length()
    most = int(1 / (min_share - error)) + 1  # no more names can reach the limit
    known = names.where(F.col(column).isNotNull())
    sketch = known.agg(F.count("*").alias("total"), F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"))
    share = (F.col("count") / F.col("total")).alias("share")
    return sketch.select("total", F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("requests"), share).where(
        F.col("share") >= min_share)
