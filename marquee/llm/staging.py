"""Helpers the operators share: written intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

# White space that separates words: space and the control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"

# Whether Spark removes the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A lookup side of at most this many rows is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 20_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The written table cuts the lineage and survives the loss of executors, so the
    shuffle files behind it are removed at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored lookup table for broadcast, but only when a count proves it small."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def text_hash() -> Column:
    """With ``doc_id``, tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def by_document(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` with ``keys`` on ``doc_id`` and ``text_hash`` without sorting the texts.

    ``how`` is ``left_semi`` or ``left_anti``; the columns of ``documents`` are kept as they are.
    """
    keyed = keys.select(F.col("doc_id").alias("key id"), F.col("text_hash").alias("key hash"))
    return documents.join(keyed.hint("shuffle_hash"), documents["doc_id"].eqNullSafe(F.col("key id"))
                          & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == F.col("key hash")), how)
