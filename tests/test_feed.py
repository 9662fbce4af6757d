"""Feed building, the producer's date gate and the rating feed."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from marquee.operators import feed as fd
from marquee.plans import batch
from marquee.sources.tables import table_path

from . import bruteforce as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


def _gate(line):
    obj, ok = ref.load_json(line)
    if not ok or not isinstance(obj, dict):
        return "bad_json", None
    movie = obj.get("movie")
    if not isinstance(movie, dict):
        return "missing_movie", None
    if movie.get("release_date") is None:
        return "missing_date", None
    d = movie["release_date"]
    if not (isinstance(d, str) and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", d)):
        return "bad_date", None
    y, m, day = (int(x) for x in d.split("-"))
    try:
        return None, dt.date(y, m, day)
    except ValueError:
        return "bad_date", None


def test_publish_and_rejects_match_bruteforce(spark, folder):
    lines = pq.read_table(table_path(folder, "feed_lines")).to_pandas().drop_duplicates("line_no")
    expected_rejects, expected_msgs = {}, {}
    for no, line in zip(lines["line_no"], lines["line"]):
        reason, date = _gate(line)
        if reason:
            expected_rejects[int(no)] = reason
            continue
        obj = json.loads(line)
        movie = dict(obj["movie"])
        movie["release_date"] = date.isoformat()
        mid = movie.get("id")
        key = str(mid) if ref.is_int(mid) else None
        expected_msgs[(int(no), "Movies")] = (key, movie)
        if "review" in obj:
            expected_msgs[(int(no), "Reviews")] = (key, obj["review"])
    got_rejects = {r["line_no"]: r["reason"] for r in batch.feed_rejects(spark, folder).collect()}
    assert got_rejects == expected_rejects
    got = {(r["line_no"], r["topic"]): (r["key"], json.loads(r["value"])) for r in batch.publish_feed(spark, folder).collect()}
    assert got == expected_msgs
    published = {k[0] for k in got}
    assert not (published & set(got_rejects)) and published | set(got_rejects) == set(int(x) for x in lines["line_no"])


def test_build_feed_counts_and_text(spark, folder):
    r = pq.read_table(table_path(folder, "ratings")).to_pandas()
    m = pq.read_table(table_path(folder, "rated_movies")).to_pandas()
    u = pq.read_table(table_path(folder, "raters")).to_pandas()
    known = r[r["movieId"].isin(set(m["movieId"])) & r["userId"].isin(set(u["userId"]))]
    env = batch.build_feed(spark, folder)
    assert env.count() == len(known)
    z = {row["userId"]: row["zipcode"] for row in env.select("user.*").distinct().collect()}
    expected = {str(a): b for a, b in zip(u["userId"], u["zipcode"]) if a in set(known["userId"])}
    assert z == expected


def test_date_gate_golden(spark):
    # Invented envelope lines covering each gate outcome.
    lines = [(1, '{"movie":{"id":1,"release_date":"2023-01-05"},"review":[]}'),
             (2, '{"movie":{"id":2,"release_date":"2023-1-5"}}'),
             (3, '{"movie":{"id":3,"release_date":"2023-02-30"}}'),
             (4, '{"movie":{"id":4,"release_date":"01-Jan-1995"}}'),
             (5, '{"movie":{"id":5,"release_date":" 2023-01-05"}}'),
             (6, '{"movie":{"id":6}}'), (7, '{"movie":{"id":7,"release_date":null}}'),
             (8, 'NaN'), (9, '[{"movie":{}}]'), (10, '{"review":[]}'), (11, '{"movie":{"id":1,"release_date":"2023"}}'),
             (12, '{"movie":{"id":"x","release_date":"2024-2-29"}}')]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    c = {r["line_no"]: r for r in fd.classify_feed_lines(df).collect()}
    assert [c[i]["reason"] for i in range(1, 13)] == [None, None, "bad_date", "bad_date", "bad_date", "missing_date",
                                                      "missing_date", "bad_json", "bad_json", "missing_movie",
                                                      "bad_date", None]
    assert json.loads(c[2]["movie_value"])["release_date"] == "2023-01-05"
    assert c[12]["key"] is None and c[1]["key"] == "1"
    assert c[1]["review_value"] == "[]" and c[2]["review_value"] is None


def test_publish_rating_feed_bruteforce(spark, folder):
    r = pq.read_table(table_path(folder, "ratings")).to_pandas()
    m = pq.read_table(table_path(folder, "rated_movies")).to_pandas()
    u = set(pq.read_table(table_path(folder, "raters")).to_pandas()["userId"])
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

    def parse(d):
        if not isinstance(d, str):
            return None
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", d):
            y, mo, da = (int(x) for x in d.split("-"))
        elif re.fullmatch(r"[0-9]{1,2}-(%s)-[0-9]{4}" % "|".join(months), d):
            da, mo, y = d.split("-")
            da, mo, y = int(da), months.index(mo) + 1, int(y)
        else:
            return None
        try:
            return dt.date(y, mo, da)
        except ValueError:
            return None

    movies = {int(i): (t, parse(d)) for i, t, d in zip(m["movieId"], m["title"], m["release_date"])}
    reviews = collections.defaultdict(list)
    for uid, mid, rating, ts in zip(r["userId"], r["movieId"], r["rating"], r["timestamp"]):
        if int(mid) in movies and uid in u and movies[int(mid)][1] is not None:
            reviews[int(mid)].append((int(ts), str(uid), None if rating != rating else float(rating)))
    got = {row["id"]: row for row in batch.publish_rating_feed(spark, folder).collect()}
    assert set(got) == set(reviews)
    for mid, rs in reviews.items():
        row = got[mid]
        assert row["release_date"] == movies[mid][1]
        exp = sorted(rs, key=lambda x: (x[0], x[1], -1 if x[2] is None else x[2]))
        assert [(x["timestamp"], x["author"], x["rating"]) for x in row["reviews"]] == exp
