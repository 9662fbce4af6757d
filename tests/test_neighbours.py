"""Similar films, recommendations and their evaluation against plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from marquee.plans import batch
from marquee.plans import inputs as I

CUT = datetime(2023, 1, 1, tzinfo=timezone.utc).timestamp()


def _last_ratings(clean):
    last = defaultdict(dict)
    for user, film, rating, at, *_ in sorted(clean, key=lambda r: (r[3], r[2])):
        last[user][film] = rating
    return last


def _similar(last, n=10):
    product, shared, squares = Counter(), Counter(), Counter()
    for films in last.values():
        for a, x in films.items():
            squares[a] += x * x
            for b, y in films.items():
                if a != b:
                    product[a, b] += x * y
                    shared[a, b] += 1
    near = defaultdict(list)
    for (a, b), p in product.items():
        near[a].append((-round(p / (math.sqrt(squares[a]) * math.sqrt(squares[b])), 6), b, shared[a, b]))
    return {a: [(r, b, -c, s) for r, (c, b, s) in enumerate(sorted(found)[:n], 1)] for a, found in near.items()}


def _recommended(last, similar, k=10):
    out = {}
    for user, films in last.items():
        score = Counter()
        for film, rating in films.items():
            for _, other, cosine, _ in similar.get(film, []):
                if other not in films:
                    score[other] += round(cosine * 1e6) * rating
        out[user] = [(f, w / 1e6) for f, w in sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]]
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def stored(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, [tuple(r) for r in I.clean_ratings(spark, data_dir).collect()]


def test_similar_films_and_recommendations(spark, stored):
    data_dir, clean = stored
    last = _last_ratings(clean)
    similar = _similar(last)
    got = defaultdict(list)
    for r in batch.similar_movies_by_ratings(spark, data_dir).orderBy("movieId", "rank").collect():
        got[r["movieId"]].append(tuple(r)[1:])
    assert got == similar
    shown = defaultdict(list)
    for r in batch.recommend_for_raters(spark, data_dir).orderBy("userId", "rank").collect():
        shown[r["userId"]].append((r["movieId"], r["score"]))
    assert shown == {u: films for u, films in _recommended(last, similar).items() if films}


def test_evaluation(spark, stored):
    data_dir, clean = stored
    known = _last_ratings([r for r in clean if r[3] < CUT])
    new = defaultdict(set)
    for user, film, _, at, *_ in clean:
        if at >= CUT and user in known and film not in known[user]:
            new[user].add(film)
    ranking = [f for f, _ in sorted(Counter(f for films in known.values() for f in films).items(), key=lambda x: (-x[1], x[0]))]
    shown = {"similar": {u: {f for f, _ in films} for u, films in _recommended(known, _similar(known)).items()},
             "popular": {u: set([f for f in ranking if f not in films][:10]) for u, films in known.items()}}
    films = sum(map(len, new.values()))
    expected = {}
    for method, lists in shown.items():
        hits = [len(new[u] & lists[u]) for u in new]
        expected[method] = (len(new), films, sum(hits), sum(h > 0 for h in hits), sum(hits) / films if films else None)
    assert {r["method"]: tuple(r)[1:] for r in batch.recommendation_eval(spark, data_dir).collect()} == expected
