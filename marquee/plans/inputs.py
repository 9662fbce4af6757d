"""Shared inputs of the jobs, derived from the stored tables with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import catalogue as cat
from ..operators import messages as msg
from ..operators import ratings as rat
from ..operators import requests as req
from ..operators import reviews as rev
from ..sources.tables import read_table


def movie_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_messages")


def review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_messages")


def movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.stream_movie_rows(movie_messages(spark, data_dir))


def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.stream_review_rows(review_messages(spark, data_dir))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue, merged straight from parsed messages (copies are harmless to the merge)."""
    return cat.latest_movies(msg.parse_movie_messages(movie_messages(spark, data_dir)))


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.latest_reviews(review_rows(spark, data_dir))


def rating_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "ratings", schemas.RATINGS),
            read_table(spark, data_dir, "rated_movies", schemas.RATED_MOVIES),
            read_table(spark, data_dir, "raters", schemas.RATERS))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rat.validate_ratings(*rating_tables(spark, data_dir))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.parse_requests(read_table(spark, data_dir, "api_requests"))
