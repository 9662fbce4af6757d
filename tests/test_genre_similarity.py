"""Similar films by genre sets, against a comparison of every film with every other."""

import random

from marquee.operators.similarity import similar_movies_by_genre


def test_small_and_large_genre_sets(spark):
    """Genre sets made up for the test: of 1 to 4 and of up to 12 genres, with repeated and missing ids."""
    rng = random.Random(3)
    films = [(i, rng.choices([None, *range(14)], k=rng.choice([0, 1, 2, 3, 4, 12, 20]))) for i in range(250)]
    sets = {i: set(g) - {None} for i, g in films}
    expected = []
    for a, x in sets.items():
        near = sorted((-len(x & y) / len(x | y), b) for b, y in sets.items() if b != a and x & y)
        expected += [(a, rank, b, -j) for rank, (j, b) in enumerate(near[:4], 1)]
    catalogue = spark.createDataFrame(films, "id int, genre_ids array<int>")
    assert sorted(map(tuple, similar_movies_by_genre(catalogue, 4).collect())) == expected
