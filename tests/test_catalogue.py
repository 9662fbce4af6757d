"""Catalogue, search and recommendation jobs against brute-force pandas versions."""

import collections

import pandas as pd
import pyarrow.parquet as pq
import pytest

from marquee.plans import batch
from marquee.sources.tables import table_path

from . import bruteforce as ref
from .helpers import norm, rows_of, rows_of_pandas


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, "sf0.01" if request.param == "sf" else "odd")


@pytest.fixture(scope="module")
def cat(folder):
    return ref.catalogue(pq.read_table(table_path(folder, "movie_messages")).to_pandas())


@pytest.fixture(scope="module")
def requests_pd(folder):
    df = pq.read_table(table_path(folder, "api_requests")).to_pandas()
    parsed = [ref.parse_request(r, b) for r, b in zip(df["route"], df["body"])]
    df["film_name"] = [p[0] for p in parsed]
    df["prefix"] = [p[1] for p in parsed]
    df["blank"] = [p[2] for p in parsed]
    return df


CAT_COLS = ["id", "title", "genre_ids", "popularity", "vote_count", "release_date", "description",
            "first_seen", "first_seq", "deliveries"]


def test_latest_movies(spark, folder, cat):
    assert rows_of(batch.latest_movies(spark, folder), CAT_COLS) == rows_of_pandas(cat, CAT_COLS)


def test_first_k_per_genre(spark, folder, cat):
    got = collections.defaultdict(list)
    for r in batch.first_k_per_genre(spark, folder).orderBy("genre_id", "hit_rank").collect():
        got[r["genre_id"]].append(r["id"])
    assert dict(got) == ref.first_k_per_genre(cat)


def _seed_table(cat):
    order = cat.sort_values(["first_seen", "first_seq", "id"])
    seeds = {}
    for mid, title, genres in zip(order["id"], order["title"], order["genre_ids"]):
        if title is not None and title not in seeds:
            seeds[title] = (int(mid), [] if genres is None else list(genres))
    return seeds


def test_recommend_and_status(spark, folder, cat, requests_pd):
    hits = ref.first_k_per_genre(cat)
    seeds = _seed_table(cat)
    expected, status = [], {}
    for rid, route, name, blank in zip(requests_pd["request_id"], requests_pd["route"],
                                       requests_pd["film_name"], requests_pd["blank"]):
        if route != "/recommend":
            continue
        if blank:
            status[rid] = ("empty_request", None, 0)
            continue
        if name not in seeds:
            status[rid] = ("not_found", None, 0)
            continue
        sid, genres = seeds[name]
        n = 0
        for pos, g in enumerate(genres):
            for rank, mid in enumerate(hits.get(g, []) if g is not None else [], start=1):
                expected.append((int(rid), pos, g, rank, mid))
                n += 1
        status[rid] = ("no_recommendations" if not genres else "ok", sid, n)
    got = rows_of(batch.recommend(spark, folder), ["request_id", "genre_pos", "genre_id", "hit_rank", "id"])
    assert got == sorted(expected, key=repr)
    got_status = {r[0]: (r[1], r[2], r[3]) for r in
                  batch.recommend_status(spark, folder).select("request_id", "status", "seed_id", "hits").collect()}
    assert got_status == status
    lists = batch.recommendation_lists(spark, folder).collect()
    assert {r["request_id"] for r in lists} == {k for k, v in status.items() if v[0] == "ok"}
    assert all(len(r["cards"]) == status[r["request_id"]][2] for r in lists)


def test_autocomplete(spark, folder, cat, requests_pd):
    expected = []
    titles = [(int(i), t) for i, t in zip(cat["id"], cat["title"]) if t is not None]
    for rid, route, prefix in zip(requests_pd["request_id"], requests_pd["route"], requests_pd["prefix"]):
        if route != "/autocomplete" or not prefix:
            continue
        for mid, t in titles:
            if t.lower().startswith(prefix.lower()):
                expected.append((int(rid), mid))
    got = rows_of(batch.autocomplete(spark, folder), ["request_id", "id"])
    assert got == sorted(expected, key=repr)
    counts = {r[0]: r[1] for r in batch.prefix_suggestion_counts(spark, folder).select("request_id", "suggestions").collect()}
    n_auto = int((requests_pd["route"] == "/autocomplete").sum())
    assert len(counts) == n_auto
    assert sum(counts.values()) == len(expected)


def test_match_title(spark, folder, cat, requests_pd):
    by_title = collections.defaultdict(list)
    for mid, t in zip(cat["id"], cat["title"]):
        if t is not None:
            by_title[t].append(int(mid))
    expected = [(int(rid), mid) for rid, route, name, blank in
                zip(requests_pd["request_id"], requests_pd["route"], requests_pd["film_name"], requests_pd["blank"])
                if route == "/recommend" and not blank for mid in by_title.get(name, [])]
    assert rows_of(batch.match_title(spark, folder), ["request_id", "id"]) == sorted(expected, key=repr)


def test_search_overview(spark, folder, cat):
    import regex
    q = "Brape, WOUM! glör"
    qt = set(regex.findall(r"[\p{L}\p{N}]+", q.lower()))
    expected = []
    for mid, ov in zip(cat["id"], cat["overview"]):
        if ov:
            n = len(qt & set(regex.findall(r"[\p{L}\p{N}]+", ov.lower())))
            if n:
                expected.append((int(mid), n))
    assert rows_of(batch.search_overview(spark, folder, q), ["id", "matched"]) == sorted(expected, key=repr)


def _genre_sets(cat):
    return {int(m): frozenset(x for x in g if x is not None) for m, g in zip(cat["id"], cat["genre_ids"])
            if g is not None and any(x is not None for x in g)}


def test_similar_movies_by_genre(spark, folder, cat):
    sets = _genre_sets(cat)
    expected = []
    for a, ga in sets.items():
        cands = [(-len(ga & gb) / len(ga | gb), b) for b, gb in sets.items() if b != a and ga & gb]
        for rank, (negj, b) in enumerate(sorted(cands)[:5], start=1):
            expected.append((a, rank, b, round(-negj, 9)))
    assert rows_of(batch.similar_movies_by_genre(spark, folder), ["id", "rank", "other_id", "jaccard"]) == \
        sorted(expected, key=repr)


def test_genre_cooccurrence(spark, folder, cat):
    c = collections.Counter()
    for s in _genre_sets(cat).values():
        for a in s:
            for b in s:
                if a < b:
                    c[(a, b)] += 1
    assert rows_of(batch.genre_cooccurrence(spark, folder)) == sorted(((a, b, n) for (a, b), n in c.items()), key=repr)


def test_title_collisions(spark, folder, cat):
    groups = collections.defaultdict(set)
    for mid, t in zip(cat["id"], cat["title"]):
        if t is not None:
            groups[t.strip().lower()].add(int(mid))
    expected = [(k, tuple(sorted(v)), len(v)) for k, v in groups.items() if len(v) >= 2]
    assert rows_of(batch.title_collisions(spark, folder)) == sorted(expected, key=repr)


def test_apply_movie_patches(spark, folder, cat):
    patches = pq.read_table(table_path(folder, "movie_patches")).to_pandas().sort_values("patch_seq")
    fields = ["title", "overview", "popularity", "vote_average", "vote_count", "backdrop_path"]
    expected = []
    for _, row in cat.iterrows():
        cur = {f: ref.nan_to_none(row[f]) for f in fields}
        mine = patches[patches["id"] == int(row["id"])]
        for _, p in mine.iterrows():
            for f in fields:
                v = ref.nan_to_none(p[f])
                if v is not None:
                    cur[f] = v
        expected.append((int(row["id"]), *[cur[f] for f in fields], len(mine)))
    got = rows_of(batch.apply_movie_patches(spark, folder), ["id", *fields, "patches"])
    exp = sorted((tuple(norm(ref.f32(x) if i in (3, 4) and x is not None else x) for i, x in enumerate(e))
                  for e in expected), key=repr)
    assert got == exp


def test_dashboards(spark, folder, cat):
    years = collections.Counter(d.year for d in cat["release_date"] if d is not None)
    assert rows_of(batch.release_distribution(spark, folder)) == sorted(years.items(), key=repr)
    langs = collections.Counter(x for x in cat["original_language"] if x is not None)
    assert rows_of(batch.language_distribution(spark, folder)) == sorted(langs.items(), key=repr)
    pops = [(int(i), p) for i, p in zip(cat["id"], cat["popularity"]) if p is not None and p == p]
    top = sorted(pops, key=lambda x: (-x[1], x[0]))[:10]
    assert [(r["id"]) for r in batch.top_popular(spark, folder).orderBy("rank").collect()] == [i for i, _ in top]
    norm_rows = batch.normalize_popularity(spark, folder).collect()
    vals = [r["norm_popularity"] for r in norm_rows if r["norm_popularity"] is not None]
    assert min(vals) == 0.0 and max(vals) == 1.0


def test_approximate_quantiles_within_rank_error(spark, folder, cat):
    per = collections.defaultdict(list)
    for g, v in zip(cat["genre_ids"], cat["vote_average"]):
        if g is None or v is None or v != v:
            continue
        for x in set(x for x in g if x is not None):
            per[x].append(v)
    got = batch.approx_rating_quantiles(spark, folder).collect()
    assert {r["genre_id"] for r in got} == set(per)
    for r in got:
        vals = per[r["genre_id"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x > v for x in vals) <= (1 - q + 0.01) * n
