"""Suggestions for prefixes that many requests and titles share."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import search as srch


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_request_gets_every_film(spark):
    """More rows than a list holds, on both sides, with copies of a request and of a film."""
    requests = spark.range(1100).selectExpr("id % 1099 as request_id", "if(id % 2 = 0, 'a', 'A') as prefix")
    films = spark.range(600).selectExpr("cast(id % 599 as int) as id", "'Alpha' as title")
    got = srch.autocomplete(requests, films, [1])
    assert got.count() == 1100 * 600
    assert got.distinct().count() == 1100 * 599  # request 0 came as 'a' and as 'A'


def test_suggestions_take_little_space(spark, tmp_path, no_broadcast):
    requests = spark.range(40).selectExpr("id as request_id", "'a' as prefix")
    films = spark.range(40000).select(F.col("id").cast("int").alias("id"), F.concat(F.lit("A"), "id").alias("title"))
    srch.autocomplete(requests, films, [1]).write.parquet(f"{tmp_path}/suggestions")
    assert spark.read.parquet(f"{tmp_path}/suggestions").count() == 1600000
    assert sum(f.stat().st_size for f in tmp_path.glob("suggestions/*.parquet")) < 1600000
