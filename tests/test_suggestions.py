"""Suggested titles against a comparison of every name with every title."""

import random
from collections import Counter

import pytest

from marquee.operators import requests as req
from marquee.operators.suggestions import did_you_mean
from marquee.plans import batch
from marquee.plans import inputs as I


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(names, titles, k=3):
    titles = {t for t in titles if t is not None}
    forms = [(t.strip().lower(), t) for t in titles]
    out = []
    for name, requests in Counter(names).items():
        if name in titles:
            continue
        form = name.strip().lower()
        allowed = 0 if len(form) <= 2 else 1 if len(form) <= 5 else 2
        near = sorted((_distance(form, f), t) for f, t in forms if abs(len(f) - len(form)) <= allowed)
        out += [(name, r, t, d, requests) for r, (d, t) in enumerate([x for x in near if x[0] <= allowed][:k], 1)]
    return sorted(out)


def test_made_up_names(spark):
    """Short and long names made up for the test, with up to three edits at any place."""
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choices("abcAB é中😀", k=n)).strip() or "x"

    titles = [text(rng.choice([1, 2, 3, 5, 6, 9, 23, 24, 25, 40])) for _ in range(250)]
    names = []
    for title in titles:
        for edits in range(4):
            name = list(title)
            for _ in range(edits):
                at = rng.randint(0, len(name))
                name[at:at + rng.choice([0, 1, 1])] = rng.choice(["", "a", "é"])
            names.append("".join(name))
    named = spark.createDataFrame([(i, n) for i, n in enumerate(names) if n], "request_id long, film_name string")
    catalogue = spark.createDataFrame([(t,) for t in [*titles, None, titles[0]]], "title string")
    expected = _expected([n for n in names if n], titles)
    assert len(expected) > 300
    assert sorted(map(tuple, did_you_mean(named, catalogue).collect())) == expected
    assert did_you_mean(named, catalogue.limit(0)).count() == did_you_mean(named.limit(0), catalogue).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_requests(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    names = [r["film_name"] for r in req.named_requests(I.parsed_requests(spark, data_dir)).collect()]
    titles = {r["title"] for r in I.catalogue(spark, data_dir).select("title").collect()}
    suggested = batch.did_you_mean(spark, data_dir)
    assert sorted(map(tuple, suggested.collect())) == _expected(names, titles)
    plan = suggested._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_deletion_keys_are_not_broadcast(spark):
    """Texts made up for the test, few enough for Spark to broadcast either side."""
    named = spark.createDataFrame([(1, "abcdefgh")], "request_id long, film_name string")
    catalogue = spark.createDataFrame([("abcdefxh",)], "title string")
    plan = did_you_mean(named, catalogue)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
