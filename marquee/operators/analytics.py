"""Dashboard aggregates over the catalogue.

All are hash aggregations with partial aggregation before the shuffle; the
top-k reports compile to ``TakeOrderedAndProject`` (a per-partition top-k
followed by a k-row merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.genres import distinct_genres


def release_distribution(catalogue: DataFrame) -> DataFrame:
    return (catalogue.where(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").cast("int").alias("year")).agg(F.count("*").alias("movies")))


def _film_genres(catalogue: DataFrame, *cols: str) -> DataFrame:
    return catalogue.select(*cols, F.explode(distinct_genres(F.col("genre_ids"))).alias("genre_id"))


def avg_rating_per_genre(catalogue: DataFrame) -> DataFrame:
    return (_film_genres(catalogue, "id", "vote_average").groupBy("genre_id")
            .agg(F.avg(F.col("vote_average").cast("double")).alias("avg_vote"), F.count("*").alias("movies")))


def language_distribution(catalogue: DataFrame) -> DataFrame:
    return (catalogue.where(F.col("original_language").isNotNull())
            .groupBy("original_language").agg(F.count("*").alias("movies")))


def rating_distribution(catalogue: DataFrame, width: float = 1.0) -> DataFrame:
    bucket = F.floor(F.col("vote_average").cast("double") / F.lit(float(width))) * F.lit(float(width))
    return (catalogue.where(F.col("vote_average").isNotNull())
            .groupBy(bucket.cast("double").alias("bucket")).agg(F.count("*").alias("movies")))


def field_average(catalogue: DataFrame, field: str = "vote_average") -> DataFrame:
    return catalogue.agg(F.avg(F.col(field).cast("double")).alias("avg_value"), F.count(field).alias("n"))


def _top(catalogue: DataFrame, column: str, k: int) -> DataFrame:
    top = catalogue.where(F.col(column).isNotNull()).orderBy(F.desc(column), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc(column), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "title", column)


def top_popular(catalogue: DataFrame, k: int = 10) -> DataFrame:
    return _top(catalogue, "popularity", k)


def top_voted(catalogue: DataFrame, k: int = 10) -> DataFrame:
    return _top(catalogue, "vote_count", k)


def normalize_popularity(catalogue: DataFrame) -> DataFrame:
    """Min-max rescaled popularity.

    Both bounds come from one scalar subquery (a one-row aggregate that Spark
    evaluates once and inlines), so no join or single-partition window is
    needed to attach them to every film.
    """
    bounds = catalogue.select(F.struct(F.min("popularity").cast("double").alias("lo"),
                                       F.max("popularity").cast("double").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    p = F.col("popularity").cast("double")
    norm = F.when(p.isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise((p - lo) / (hi - lo))
    return catalogue.select("id", "popularity", norm.cast("double").alias("norm_popularity"))


def explode_genres(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("id", F.posexplode("genre_ids").alias("pos", "genre_id")).select(
        "id", F.col("pos").cast("int").alias("pos"), "genre_id")


def genre_year_counts(catalogue: DataFrame) -> DataFrame:
    return (_film_genres(catalogue.where(F.col("release_date").isNotNull()), "id", "release_date")
            .groupBy("genre_id", F.year("release_date").cast("int").alias("year"))
            .agg(F.count("*").alias("movies")))


def language_genre_counts(catalogue: DataFrame) -> DataFrame:
    return (_film_genres(catalogue.where(F.col("original_language").isNotNull()), "id", "original_language")
            .groupBy("original_language", "genre_id").agg(F.count("*").alias("movies")))


def genre_cooccurrence(catalogue: DataFrame) -> DataFrame:
    """Films per unordered pair of distinct genres they carry (a < b).

    The pairs come from each film's own small genre set, never from pairing
    films with each other.
    """
    g = distinct_genres(F.col("genre_ids"))
    pairs = F.flatten(F.transform(g, lambda a, i: F.transform(F.slice(g, i + 2, F.greatest(F.size(g), F.lit(1))),
                                                              lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (catalogue.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count("*").alias("movies")))


def approx_rating_quantiles(catalogue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of vote average per genre (rank error 1/accuracy)."""
    rows = _film_genres(catalogue.where(F.col("vote_average").isNotNull()), "id", "vote_average")
    q = F.percentile_approx("vote_average", [0.5, 0.9], accuracy)
    return (rows.groupBy("genre_id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("genre_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def release_calendar(catalogue: DataFrame) -> DataFrame:
    """Films released per year, quarter and month, each named by its first day."""
    by_day = catalogue.where(F.col("release_date").isNotNull()).groupBy("release_date").agg(F.count("*").alias("n"))
    periods = F.explode(F.array(*[F.struct(F.lit(unit).alias("unit"), F.trunc("release_date", unit).alias("period"))
                                  for unit in ("year", "quarter", "month")]))
    return by_day.select(periods.alias("p"), "n").groupBy("p.unit", "p.period").agg(F.sum("n").alias("movies"))
