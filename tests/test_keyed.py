"""Keyed tables rewrite only what a batch touches, and live figures equal those of the whole catalogue."""

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import analytics as ana
from marquee.operators import catalogue as cat
from marquee.operators import messages as msg
from marquee.sources import topics
from marquee.sources.keyed import read_keyed, upsert
from marquee.sources.tables import read_table
from marquee.streaming.dashboards import live_dashboards, read_dashboards

from .helpers import rows_of


def _add(stored, new):
    return stored.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))


def test_a_batch_rewrites_the_folders_of_its_keys(spark, tmp_path):
    table = str(tmp_path / "table")

    def put(batch_id, ids):
        upsert(spark.createDataFrame([(i, 1) for i in ids], "id int, n long"), batch_id, table, "id", _add, buckets=8)

    def files():
        return {f.parent.name: f.name for f in (tmp_path / "table").glob("bucket=*/*.parquet")}

    assert read_keyed(spark, table) is None
    put(0, range(100))
    before = files()
    put(1, [7])
    after = files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    for _ in range(2):  # the batch is repeated after a failure
        put(1, [7])
    put(2, [])
    put(3, [7, 200])
    assert rows_of(read_keyed(spark, table)) == sorted([(i, 1 + 2 * (i == 7)) for i in [*range(100), 200]], key=repr)


def _dashboards(catalogue):
    charts = {"year": F.array(F.year("release_date")), "language": F.array("original_language"),
              "vote": F.array(F.floor("vote_average")), "genre": F.array_distinct("genre_ids")}
    parts = [catalogue.select(F.lit(chart).alias("chart"), F.explode(values.cast("array<string>")).alias("bucket"), "vote_average")
             .where("bucket is not null").groupBy("chart", "bucket").agg(F.count("*").alias("movies"), F.avg(F.col("vote_average").cast("double")).alias("avg_vote"))
             for chart, values in charts.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


@pytest.mark.parametrize("files", [1, 6])
def test_live_figures_after_every_stop(spark, odd_dir, tmp_path, files):
    """The topic comes in stored order, then once more from the end, so that old versions arrive late."""
    messages = read_table(spark, odd_dir, "movie_messages").toPandas()
    topic, figures = str(tmp_path / "topic"), str(tmp_path / "figures")
    size, read = -(-len(messages) // files), []
    for at in [*range(0, len(messages), size), 0]:
        read.append(spark.createDataFrame(messages[at:at + size], schemas.MESSAGES))
        read[-1].coalesce(1).write.mode("append").parquet(topic)
        source = topics.TopicSource(path=topic, max_files_per_trigger=1)
        live_dashboards(spark, source, figures, str(tmp_path / "checkpoint")).awaitTermination()
    catalogue = cat.latest_movies(msg.stream_movie_rows(spark.read.schema(schemas.MESSAGES).parquet(topic)))
    got = read_dashboards(spark, figures)
    assert rows_of(got) == rows_of(_dashboards(catalogue))
    years = {str(r["year"]): r["movies"] for r in ana.release_distribution(catalogue).toDF("year", "movies").collect() if r["year"] is not None}
    assert {r["bucket"]: r["movies"] for r in got.where("chart = 'year'").collect()} == years
