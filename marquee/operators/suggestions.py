"""Suggestions for film names that the catalogue does not know.

Two texts within two edits of each other become equal when at most two characters
are deleted from each.  Names and titles therefore meet in an equi-join on the
texts that deletions leave of their beginnings, and only those that meet are
compared in full.  The beginning has a fixed length, so a long title gives no more
rows than a medium one, and no two within reach of each other are missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm_title

# Deletions are made among this many leading characters.
BEGINNING = 24
MOST_EDITS = 2


def allowed_edits(name: Column) -> Column:
    """Short names leave less room for mistakes."""
    return F.when(F.length(name) <= 2, 0).when(F.length(name) <= 5, 1).otherwise(MOST_EDITS)


def _places(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))


def deletion_keys(text: Column, edits: Column) -> Column:
    """Hashes of what is left of a text's beginning after up to ``edits`` deletions (at most two)."""
    start = F.substring(text, 1, BEGINNING)
    size = F.length(start)
    one = F.transform(_places(F.lit(1), size), lambda i: _without(start, i))
    two = F.flatten(F.transform(_places(F.lit(1), size), lambda i: F.transform(
        _places(i, size - 1), lambda j: _without(_without(start, i), j))))
    left = F.concat(F.array(start), F.when(edits >= 1, one).otherwise(F.array().cast("array<string>")),
                    F.when(edits >= 2, two).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.transform(left, lambda t: F.xxhash64(t)))


def did_you_mean(named: DataFrame, catalogue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` closest titles for each requested name that is no title, with how often it was requested.

    Texts are compared without outer white space and without regard to case.
    """
    titles = catalogue.select("title").where(F.col("title").isNotNull()).distinct()
    asked = named.groupBy("film_name").agg(F.count("*").alias("requests"))
    unknown = asked.join(titles, F.col("film_name") == F.col("title"), "left_anti").withColumn("name", norm_title(F.col("film_name")))
    forms = titles.withColumn("form", norm_title(F.col("title")))
    name_keys = unknown.select("name").distinct().select("name", F.explode(deletion_keys(F.col("name"), allowed_edits(F.col("name")))).alias("key"))
    form_keys = forms.select("form").distinct().select("form", F.explode(deletion_keys(F.col("form"), F.lit(MOST_EDITS))).alias("key"))
    # Their number is many times that of the texts, so neither side is ever gathered in one place for the join.
    met = (name_keys.hint("merge").join(form_keys.hint("merge"), "key")
           .where(F.abs(F.length("name") - F.length("form")) <= allowed_edits(F.col("name"))).select("name", "form").distinct())
    close = met.withColumn("distance", F.levenshtein("name", "form", MOST_EDITS)).where(
        F.col("distance").between(0, allowed_edits(F.col("name"))))
    ranked = unknown.join(close, "name").join(forms, "form").withColumn(
        "rank", F.row_number().over(Window.partitionBy("film_name").orderBy("distance", "title")))
    return ranked.where(F.col("rank") <= k).select("film_name", "rank", "title", "distance", "requests")
