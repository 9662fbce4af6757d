"""Vector codes against a plain search over all codebook entries, on vectors made up for the test."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _nearest(book, part):
    return min((sum((a - b) ** 2 for a, b in zip(entry, part, strict=True)), i) for i, entry in enumerate(book))


def _expected(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(8)], label) for i, v, label in kept]
    books = [[parts[p] for _, parts, _ in cut[:16]] for p in range(8)]
    for _ in range(6):
        for p, book in enumerate(books):
            near = defaultdict(list)
            for _, parts, _ in cut:
                near[_nearest(book, parts[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(near[e]) for c in zip(*near[e], strict=True)] if e in near else entry for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, [_nearest(b, part) for b, part in zip(books, parts, strict=True)], label) for i, parts, label in cut]
    by_label = defaultdict(int)
    for _, found, label in coded:
        by_label[label] += sum(d for d, _ in found)
    return sorted((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), by_label[label], digest)
                  for i, found, label in coded)


def _rows(n, width=16):
    rng = random.Random(n)
    rows = [(i, [float(np.float32(rng.choice([rng.gauss(0, 0.2), 0.25, -0.25]))) for _ in range(width)],
             rng.choice([1, 2, None]), "own") for i in range(n)]
    odd = [(n, None, 1, "own"), (n + 1, [None] * width, 1, "own"), (n + 2, [math.nan] * width, 2, "own"),
           (n + 3, [math.inf] * width, 2, "own")]
    return [*rows, *rows[-3:], *odd]  # repeated rows are encoded each


@pytest.mark.parametrize("n", [1, 9, 300])
def test_codes_equal_a_plain_search(spark, n):
    rows = _rows(n)
    got = vectorcodes.compress(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == _expected(rows)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectorcodes.compress(empty).count() == 0
    assert vectorcodes.compress(spark.createDataFrame([(1, None, 2, "own")], SCHEMA)).count() == 0


def test_candidates_hold_every_entry_within_the_radius():
    rng = np.random.default_rng(4)
    entries, points = rng.integers(-50, 50, (64, 3)), rng.integers(-60, 60, (500, 3))
    radius = rng.integers(0, 60, 500)
    masks = vectorcodes.SlicedBook(entries).candidates(points, radius)
    inside = (np.abs(points[:, None] - entries[None]) <= radius[:, None, None]).all(axis=2)
    assert [[bool(int(m) >> e & 1) for e in range(64)] for m in masks] == inside.tolist()
