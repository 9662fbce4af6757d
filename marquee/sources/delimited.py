"""The rating files in their original delimited form.

Ratings are tab-separated, the film list and raters pipe-separated; none has
a header, and the film list is Latin-1.  Explicit schemas keep zip codes as
text (leading zeros matter) and avoid a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=schemas.RATINGS, sep="\t", header=False, mode="PERMISSIVE")


def read_items(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=schemas.RATED_MOVIES, sep="|", header=False,
                          encoding="ISO-8859-1", mode="PERMISSIVE")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=schemas.RATERS, sep="|", header=False, mode="PERMISSIVE")
