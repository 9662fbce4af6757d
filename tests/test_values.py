"""Review, lookup and dashboard jobs against plain Python over the stored messages."""

import json
import os
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from marquee import schemas
from marquee.plans import batch, streams
from marquee.sources import topics
from marquee.sources.tables import ensure_table, read_table, table_path
from marquee.streaming.livereviews import live_reviews, read_live_reviews

from . import bruteforce as ref
from .helpers import norm, rows_of


def _table(folder, name):
    return pq.read_table(table_path(folder, name)).to_pandas()


def _sorted(rows):
    return sorted((tuple(norm(x) for x in row) for row in rows), key=repr)


def _mean(values):
    values = [v for v in values if v is not None]
    return fmean(values) if values else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def films(folder):
    rows = ref.catalogue(_table(folder, "movie_messages")).to_dict("records")
    return {r["id"]: {k: norm(v) if k != "genre_ids" else v for k, v in r.items()} for r in rows}


@pytest.fixture(scope="module")
def review_rows(folder):
    return ref.review_rows(_table(folder, "review_messages"))


@pytest.fixture(scope="module")
def reviews(review_rows):
    """The current row of each review id, with its number of versions."""
    versions = defaultdict(list)
    for r in review_rows:
        if r["id"] is not None:
            at = norm(ref.review_time(r["updated_at"]))
            versions[r["id"]].append(((at is not None, at or 0, r["ingest_seq"], r["pos"]), r | {
                "updated": at, "created": norm(ref.review_time(r["created_at"])),
                "username": (r["author_details"] or (None,) * 4)[1], "rating": (r["author_details"] or (None,) * 4)[3]}))
    return {i: max(rows, key=lambda x: x[0])[1] | {"versions": len(rows)} for i, rows in versions.items()}


def test_current_reviews(spark, folder, reviews):
    columns = ["id", "movie_id", "author", "username", "rating", "content", "created", "updated", "url", "versions"]
    assert rows_of(batch.latest_reviews(spark, folder)) == _sorted([r[c] for c in columns] for r in reviews.values())


def test_reviews_per_film(spark, folder, films, reviews):
    by_film = defaultdict(list)
    for r in reviews.values():
        by_film[r["movie_id"]].append(r)
    summary = [(m, len(rs), sum(r["rating"] is not None for r in rs), _mean(r["rating"] for r in rs),
                max((r["updated"] for r in rs if r["updated"]), default=None)) for m, rs in by_film.items() if m is not None]
    assert rows_of(batch.movie_review_summary(spark, folder)) == _sorted(summary)
    orphans = [(i, r["movie_id"], "no_movie_key" if r["movie_id"] is None else "unknown_movie")
               for i, r in reviews.items() if r["movie_id"] not in films]
    assert rows_of(batch.orphan_reviews(spark, folder)) == _sorted(orphans)
    got = {r["id"]: (r["title"], [x["id"] for x in r["reviews"]]) for r in batch.attach_reviews(spark, folder).collect()}
    in_order = {m: [r["id"] for r in sorted(rs, key=lambda r: (r["updated"] is not None, r["updated"] or 0, r["id"]))] for m, rs in by_film.items()}
    assert got == {i: (f["title"], in_order.get(i, [])) for i, f in films.items()}


def test_reviews_by_day_word_and_reviewer(spark, folder, reviews, review_rows):
    days = defaultdict(list)
    for r in reviews.values():
        if r["created"]:
            days[r["created"].date()].append(r["rating"])
    assert rows_of(batch.review_volume_daily(spark, folder)) == _sorted((d, len(x), _mean(x)) for d, x in days.items())
    wanted = {"brape", "woum"}
    found = [(i, r["movie_id"], len(wanted & set(re.findall(r"[^\W_]+", r["content"].lower())))) for i, r in reviews.items() if r["content"]]
    expected = _sorted(x for x in found if x[2])
    assert rows_of(batch.search_reviews(spark, folder)) == rows_of(batch.search_reviews(spark, folder, "WOUM brape")) == expected
    names = defaultdict(set)
    for r in review_rows:
        if r["movie_id"] is not None and r["author_details"] and r["author_details"][1] is not None:
            names[r["movie_id"]].add(r["author_details"][1])
    got = {r["movie_id"]: r["reviewers"] for r in batch.approx_distinct_reviewers(spark, folder).collect()}
    assert got.keys() == names.keys() and all(abs(got[m] - len(n)) <= 0.05 * len(n) + 1 for m, n in names.items())


def test_reviews_with_titles(spark, folder, films, review_rows):
    expected = [(r["ingest_seq"], r["pos"], r["id"], r["movie_id"], films.get(r["movie_id"], {}).get("title")) for r in review_rows]
    assert rows_of(streams.enrich_reviews_with_titles(spark, folder)) == _sorted(expected)


def test_review_quarantine(spark, folder):
    expected = []
    for _, m in _table(folder, "review_messages").drop_duplicates("ingest_seq").iterrows():
        body, valid = ref.load_json(m["value"])
        key = None if m["key"] is None else m["key"].decode()
        good_key = key is not None and re.fullmatch(r"-?[0-9]+", key) and -2**31 <= int(key) < 2**31
        reason = ("null_value" if m["value"] is None else "bad_json" if not valid else "bad_shape" if not isinstance(body, (list, dict))
                  else None if good_key else "bad_key")
        if reason:
            expected.append((m["ingest_seq"], reason, key, None if m["value"] is None else m["value"].decode()))
    assert rows_of(batch.review_quarantine(spark, folder)) == _sorted(expected)


@pytest.mark.parametrize("name, job", [("movie_messages", batch.replay_topic), ("review_messages", batch.replay_review_topic)])
def test_replay(spark, folder, name, job):
    rows = _table(folder, name).drop_duplicates("ingest_seq")
    text = [[None if x is None else x.decode() for x in rows[c]] for c in ("key", "value")]
    expected = zip(rows["ingest_seq"], rows["partition"], rows["offset"], rows["msg_time"], *text, strict=True)
    assert rows_of(job(spark, folder)) == _sorted(expected)


def _genres(film):
    return [] if film["genre_ids"] is None else [g for g in dict.fromkeys(film["genre_ids"]) if g is not None]


def test_films_by_genre_year_and_language(spark, folder, films):
    years = Counter((g, f["release_date"].year) for f in films.values() if f["release_date"] for g in _genres(f))
    assert rows_of(batch.genre_year_counts(spark, folder)) == _sorted((*k, n) for k, n in years.items())
    languages = Counter((f["original_language"], g) for f in films.values() if f["original_language"] is not None for g in _genres(f))
    assert rows_of(batch.language_genre_counts(spark, folder)) == _sorted((*k, n) for k, n in languages.items())
    assert {r["id"] for r in batch.movies_in_genre(spark, folder, 3).collect()} == {i for i, f in films.items() if 3 in _genres(f)}
    votes = [f["vote_average"] for f in films.values() if f["vote_average"] is not None]
    assert batch.field_average(spark, folder).first()[0] == pytest.approx(fmean(votes))


def test_lookups_and_export(spark, folder, films, tmp_path):
    titles = defaultdict(list)
    for i, f in films.items():
        if f["title"] is not None:
            titles[f["title"]].append((f["first_seen"], f["first_seq"], i))
    assert rows_of(batch.first_per_title(spark, folder)) == _sorted((t, min(x)[2], len(x)) for t, x in titles.items())
    wanted = set(_table(folder, "movie_patches")["id"]) & films.keys()
    columns = ["id", "title", "overview", "popularity", "vote_average", "vote_count", "release_date"]
    assert rows_of(batch.get_movies_by_id(spark, folder)) == _sorted([films[i][c] for c in columns] for i in wanted)
    path = str(tmp_path / "documents")
    for _ in range(2):  # the second export replaces the first
        exported = batch.export_movie_documents(spark, folder, path)
    expected = [(i, f["title"], f["description"], f["release_date"].year if f["release_date"] else None) for i, f in films.items()]
    assert rows_of(exported, ["id", "title", "description", "release_year"]) == _sorted(expected)


def test_a_stored_table_is_replaced(spark, data_root, tmp_path):
    for job in (batch.latest_movies, batch.latest_reviews):
        path = str(tmp_path / job.__name__)
        job(spark, f"{data_root}/sf0.01", path)
        assert rows_of(job(spark, f"{data_root}/odd", path), ["id"]) == rows_of(job(spark, f"{data_root}/odd"), ["id"])


def test_genre_stream_and_daily_outcomes(spark, folder):
    expected = [(m["ingest_seq"], pos, m["id"], g, m["msg_time"]) for m in ref.stream_movies(_table(folder, "movie_messages")).to_dict("records")
                if m["id"] == m["id"] and m["id"] is not None and m["genre_ids"] is not None for pos, g in enumerate(m["genre_ids"])]
    got = streams.stream_movie_genres(spark, folder).select("ingest_seq", "pos", "id", "genre_id", "msg_time")
    assert rows_of(got) == _sorted((s, p, int(i), g, t) for s, p, i, g, t in expected)
    days = {r.request_id: norm(r.received_at).date() for r in _table(folder, "api_requests").itertuples()}
    outcomes = Counter((days[r["request_id"]], r["status"]) for r in batch.recommend_status(spark, folder).collect())
    assert rows_of(batch.request_outcomes_daily(spark, folder)) == _sorted((*k, n) for k, n in outcomes.items())


def test_awaited_titles(spark, folder):
    offered = defaultdict(list)
    for m in ref.stream_movies(_table(folder, "movie_messages")).to_dict("records"):
        if m["id"] == m["id"] and m["id"] is not None and m["title"] is not None:
            offered[m["title"]].append((norm(m["msg_time"]), m["ingest_seq"], int(m["id"])))
    expected = []
    for r in _table(folder, "api_requests").itertuples():
        name, _, blank = ref.parse_request(r.route, r.body)
        at, first = norm(r.received_at), min(offered.get(name, []), default=(None,) * 3)
        if r.route == "/recommend" and not blank and (first[0] is None or first[0] > at):
            expected.append((r.request_id, name, at, first[0], first[2]))
    assert expected and rows_of(batch.awaited_titles(spark, folder)) == _sorted(expected)


def test_crawled_feed(spark, folder, reviews, review_rows, tmp_path):
    store = str(tmp_path / "store")
    lines = {(r["page"], r["pos"]): json.loads(r["line"]) for r in batch.crawl_feed(spark, folder, store).collect()}
    rows = batch.ingest_pages(spark, folder).select("page", "pos", "id", "title", "vote_count").collect()
    assert {k: tuple(v["movie"].get(c) for c in ("id", "title", "vote_count")) for k, v in lines.items()} == {
        (r["page"], r["pos"]): tuple(r)[2:] for r in rows}
    by_film = defaultdict(list)
    for r in reviews.values():
        by_film[r["movie_id"]].append(r)
    for line in lines.values():
        film = line["movie"].get("id")
        expected = [] if film is None else sorted(by_film[film], key=lambda r: (r["updated"] is not None, r["updated"] or 0, r["id"]))
        assert [(r.get("id"), r.get("content"), r.get("updated_at")) for r in line["review"]] == [
            (r["id"], r["content"], r["updated_at"]) for r in expected]
    assert sorted(json.loads(r[0])["movie"].get("id") or 0 for r in spark.read.text(f"{store}/feed").select("value").collect()) == sorted(
        v["movie"].get("id") or 0 for v in lines.values())
    assert batch.crawl_feed(spark, folder, store).count() == 0  # nothing is new


@pytest.mark.parametrize("films_first", [True, False])
def test_live_reviews_in_either_order(spark, folder, films, reviews, tmp_path, films_first):
    """One topic comes whole before the other; then both come again."""
    base, sources = str(tmp_path / "live"), {}
    for name in ("movie_messages", "review_messages"):
        sources[name] = topics.TopicSource(path=str(tmp_path / name))
        ensure_table(spark, sources[name].path, schemas.MESSAGES)
    for name in sorted(sources, reverse=not films_first) * 2:
        part = read_table(spark, folder, name)
        part.coalesce(1).write.mode("append").parquet(sources[name].path)
        live_reviews(spark, *sources.values(), base).awaitTermination()
    expected = [(i, r["movie_id"], r["movie_id"] in films, films.get(r["movie_id"], {}).get("title"), r["author"], r["rating"],
                 r["content"], r["updated"]) for i, r in reviews.items()]
    assert rows_of(read_live_reviews(spark, base)) == _sorted(expected)
