"""Versions, release periods, broker partitions and topic health, against plain Python."""

import datetime
import tempfile
from collections import Counter, defaultdict

from marquee.operators import catalogue as cat
from marquee.operators import messages as msg
from marquee.operators.analytics import release_calendar
from marquee.operators.health import topic_health
from marquee.sources import topics
from marquee.sources.tables import read_table
from marquee.streaming import pipelines as P


def test_versions_follow_each_other_without_gaps(spark, odd_dir):
    rows = msg.stream_movie_rows(read_table(spark, odd_dir, "movie_messages"))
    by_id = defaultdict(list)
    for r in cat.catalogue_history(rows).collect():
        by_id[r["id"]].append(r)
    assert sum(map(len, by_id.values())) == rows.where("id is not null").count()
    current = {r["id"]: r for r in cat.latest_movies(rows).collect()}
    for movie, versions in by_id.items():
        versions.sort(key=lambda r: r["version"])
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [(r["valid_from"], r["ingest_seq"]) for r in versions] == sorted((r["valid_from"], r["ingest_seq"]) for r in versions)
        assert [r["valid_to"] for r in versions] == [r["valid_from"] for r in versions[1:]] + [None]
        assert all(versions[-1][c] == current[movie][c] for c in ("title", "popularity", "description"))


def test_release_periods(spark):
    days = [datetime.date(2020, 1, 5), datetime.date(2020, 3, 31), datetime.date(2020, 12, 1), None]
    got = {(r["unit"], str(r["period"])): r["movies"] for r in release_calendar(
        spark.createDataFrame([(d,) for d in days], "release_date date")).collect()}
    assert got == {("year", "2020-01-01"): 3, ("quarter", "2020-01-01"): 2, ("quarter", "2020-10-01"): 1,
                   ("month", "2020-01-01"): 1, ("month", "2020-03-01"): 1, ("month", "2020-12-01"): 1}


def test_topic_health_in_small_ranges(spark, odd_dir):
    log = read_table(spark, odd_dir, "movie_log")
    rows = Counter((r["partition"], r["offset"], r["timestamp"]) for r in log.select("partition", "offset", "timestamp").collect())
    expected = set()
    for partition in {p for p, _, _ in rows}:
        ordered = sorted((o, t) for p, o, t in rows if p == partition)
        copies = sum(n - 1 for (p, _, _), n in rows.items() if p == partition)
        latest, delays = ordered[0][1], []
        for _, time in ordered:
            if time < latest:
                delays.append((latest - time).total_seconds())
            latest = max(latest, time)
        first, last = ordered[0][0], ordered[-1][0]
        expected.add((partition, len(ordered), copies, first, last, last - first + 1 - len(ordered), len(delays), max(delays, default=0.0)))
    assert {tuple(r) for r in topic_health(log, range_size=7).collect()} == expected


def test_broker_stream_keeps_each_message_of_each_partition(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="marquee-test-")
    source = topics.TopicSource(path=f"{odd_dir}/movie_log.parquet", broker_columns=True)
    P.stream_broker_movies(spark, source, f"{base}/movie", f"{base}/ck").awaitTermination()
    got = Counter((r["partition"], r["offset"]) for r in spark.read.parquet(f"{base}/movie").collect())
    stored = read_table(spark, odd_dir, "movie_log").select("partition", "offset").distinct().collect()
    assert got == Counter((r["partition"], r["offset"]) for r in stored)
