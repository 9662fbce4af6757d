"""Genre flags of the rating files' film list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 genre flag columns, in file order, with the genre name each stands for.
GENRE_FLAGS = [
    ("unknown", "unknown"),
    ("Action", "Action"),
    ("Adventure", "Adventure"),
    ("Animation", "Animation"),
    ("Children", "Children"),
    ("Comedy", "Comedy"),
    ("Crime", "Crime"),
    ("Documentary", "Documentary"),
    ("Drama", "Drama"),
    ("Fantasy", "Fantasy"),
    ("Film_Noir", "Film-Noir"),
    ("Horror", "Horror"),
    ("Musical", "Musical"),
    ("Mystery", "Mystery"),
    ("Romance", "Romance"),
    ("Sci_Fi", "Sci-Fi"),
    ("Thriller", "Thriller"),
    ("War", "War"),
    ("Western", "Western"),
]


def genre_names(flag_col=lambda c: F.col(f"`{c}`")) -> Column:
    """Names of the flags equal to 1, in column order; no flag set gives []."""
    return F.array_compact(F.array(*[F.when(flag_col(c) == 1, F.lit(name)) for c, name in GENRE_FLAGS]))


def genre_positions(flag_col=lambda c: F.col(f"`{c}`")) -> Column:
    """Positions 0-18 of the flags equal to 1, in column order, as genre ids."""
    return F.array_compact(F.array(*[F.when(flag_col(c) == 1, F.lit(i)) for i, (c, _) in enumerate(GENRE_FLAGS)]))


def distinct_genres(genre_ids: Column) -> Column:
    """Sorted set of the non-null ids of a genre list (NULL list gives [])."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(genre_ids, F.array().cast("array<int>")),
                                                  lambda g: g.isNotNull())))
