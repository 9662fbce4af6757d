"""The synced catalogue equals a plain Python merge of all sources, however they grow between runs."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalogue as cat
from marquee.operators import messages as msg
from marquee.plans.streams import sync_catalogue
from marquee.sources.tables import read_table
from marquee.sources.topics import broker_rows

from .helpers import norm, rows_of

TABLES = ("movie_messages", "movie_log", "discover_pages", "movie_patches")
PLAIN = ["title", "original_title", "original_language", "overview", "genre_ids", "popularity", "vote_average",
         "vote_count", "release_date", "adult", "video", "backdrop_path", "poster_path"]


def _expected(spark, data_dir):
    topic, log, pages, patches = (read_table(spark, data_dir, t) for t in TABLES)
    versions = defaultdict(list)
    for source, preference, rows in (("topic", 2, msg.stream_movie_rows(topic)), ("log", 1, msg.stream_movie_rows(broker_rows(log)))):
        for r in rows.where("id is not null").collect():
            versions[r["id"]].append(((r["msg_time"], preference, r["ingest_seq"], 0), source, r))
    for r in cat.pages_to_movies(pages).where("id is not null").collect():
        versions[r["id"]].append(((r["fetched_at"], 0, r["page"], r["pos"]), "page", r))
    patched = defaultdict(dict)
    for p in sorted(patches.collect(), key=lambda p: p["patch_seq"]):
        patched[p["id"]] |= {f: p[f] for f in cat.PATCH_FIELDS if p[f] is not None}
    out = []
    for movie, found in versions.items():
        order, source, r = max(found, key=lambda v: v[0])
        film = {c: r[c] for c in PLAIN} | patched[movie]
        about = None if film["title"] is None or film["overview"] is None else f"{film['title']} - {film['overview']}"
        vote = None if film["vote_average"] is None else film["vote_average"] / 10
        out.append((movie, source, order[0], len(found), *film.values(), about, vote))
    return sorted((tuple(_close(norm(v)) for v in row) for row in out), key=repr)


def _close(value):
    return round(value, 4) if isinstance(value, float) else value


def _got(df):
    return sorted((tuple(_close(v) for v in row) for row in rows_of(df)), key=repr)


def test_all_sources_in_one_run(spark, odd_dir):
    assert _got(sync_catalogue(spark, odd_dir)) == _expected(spark, odd_dir)


@pytest.mark.parametrize("backwards", [False, True])
def test_runs_over_growing_tables(spark, odd_dir, tmp_path, backwards):
    parts = 3
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    for part in sorted(range(parts), reverse=backwards):
        for table in TABLES:
            rows = read_table(spark, odd_dir, table)
            first = F.xxhash64(rows.columns[0]) if table != "movie_log" else F.xxhash64("partition", "offset")
            rows.where(F.pmod(first, F.lit(parts)) == part).write.mode("append").parquet(f"{data}/{table}.parquet")
        assert _got(sync_catalogue(spark, data, store)) == _expected(spark, data)
    assert _got(sync_catalogue(spark, data, store)) == _expected(spark, odd_dir)


def test_empty_sources(spark, odd_dir, tmp_path):
    for table in TABLES:
        read_table(spark, odd_dir, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    synced = sync_catalogue(spark, str(tmp_path))
    assert synced.count() == 0
    assert synced.schema == sync_catalogue(spark, odd_dir).schema
