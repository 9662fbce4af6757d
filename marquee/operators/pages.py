"""Taking in downloaded pages run by run.

A store keeps the movie rows of each run and, written last, the list of the fetches
that the run took in.  The next run takes pages that are not listed yet and pages
that were fetched again since.  A run that failed has no list, so the next one takes
its number and overwrites its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import path_exists
from .catalogue import newest_fetches, pages_to_movies


def ingested_fetches(spark: SparkSession, store: str) -> DataFrame:
    """``(page, fetched_at, run)``: all fetches that complete runs took in."""
    path = f"{store}/fetches"
    schema = "page BIGINT, fetched_at TIMESTAMP, run INT"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def resume_point(spark: SparkSession, store: str) -> int:
    """The highest page taken in so far; 0 before the first run."""
    return ingested_fetches(spark, store).agg(F.coalesce(F.max("page"), F.lit(0))).first()[0]


def take_new_fetches(pages: DataFrame, store: str, from_page: int = 1) -> int:
    """Set aside new pages, and pages fetched again, for the next run; returns its number."""
    spark = pages.sparkSession
    before = ingested_fetches(spark, store)
    run = before.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    latest = before.groupBy("page").agg(F.max("fetched_at").alias("known_at")).withColumnRenamed("page", "known_page")
    new = (newest_fetches(pages, from_page).join(latest, F.col("page") == F.col("known_page"), "left")
           .where(F.col("known_at").isNull() | (F.col("fetched_at") > F.col("known_at"))))
    new.select("page", "fetched_at", "movies").write.mode("overwrite").parquet(f"{store}/taken/run={run}")
    return run


def taken_fetches(spark: SparkSession, store: str, run: int) -> DataFrame:
    """``(page, fetched_at, movies)`` of the pages set aside for a run."""
    return spark.read.parquet(f"{store}/taken/run={run}")


def finish_run(spark: SparkSession, store: str, run: int) -> None:
    """List the fetches of a run as taken in, once all its output is written."""
    taken_fetches(spark, store, run).select("page", "fetched_at").write.mode("overwrite").parquet(f"{store}/fetches/run={run}")


def ingest_pages(pages: DataFrame, store: str, from_page: int = 1) -> None:
    """Add the movie rows of new pages, and of pages fetched again, to the store."""
    spark = pages.sparkSession
    run = take_new_fetches(pages, store, from_page)
    pages_to_movies(taken_fetches(spark, store, run)).write.mode("overwrite").parquet(f"{store}/movie/run={run}")
    finish_run(spark, store, run)


def ingested_movies(spark: SparkSession, store: str) -> DataFrame:
    """The movie rows of the newest fetch of each page in the store."""
    newest = ingested_fetches(spark, store).groupBy("page").agg(F.max("fetched_at").alias("fetched_at"))
    rows = spark.read.parquet(f"{store}/movie").drop("run")
    return rows.join(newest, ["page", "fetched_at"], "left_semi").select(*rows.columns)
