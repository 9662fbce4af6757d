"""Tables with one row per key that are brought up to date a batch at a time.

Rows lie in folders by a hash of their key.  A batch reads and rewrites only the
folders that its keys fall in, by Spark's dynamic partition overwrite.  The rows to
be written are stored apart first, under the number of their batch.  A batch that
is repeated after a failure finds them there and writes the same rows again, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

BUCKETS = 64


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a keyed table; None before its first batch."""
    return spark.read.parquet(path).drop("bucket") if path_exists(spark, path) else None


def _pending(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows that an earlier attempt at this batch stored completely."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.parquet(path)
    return rows if rows.where(F.col("batch") == batch_id).limit(1).count() else None


def upsert(incoming: DataFrame, batch_id: int, path: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
           buckets: int = BUCKETS) -> None:
    """Fold ``incoming``, one row per key, into the table at ``path``.

    ``merge(stored, incoming)`` gives one row per key from the rows of the folders concerned.
    """
    spark = incoming.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    # The last two batches are kept, so that a failed write leaves the one before it whole.
    attempt = f"{path}_pending/{batch_id % 2}"
    pending = _pending(spark, attempt, batch_id)
    if pending is None:
        incoming = incoming.persist()
        touched = [r[0] for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
        if touched:
            stored = spark.read.parquet(path).where(F.col("bucket").isin(touched)).drop("bucket") if path_exists(spark, path) else None
            merged = merge(stored, incoming) if stored is not None else incoming
            merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(attempt)
        incoming.unpersist()
        if not touched:
            return
        pending = spark.read.parquet(attempt)
    (pending.drop("batch").withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
