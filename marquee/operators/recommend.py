"""Genre-based recommendations.

A request names a seed film by exact title.  The seed is the first film in
arrival order ``(first_seen, first_seq)`` with that title.  For each position
of the seed's genre list, the answer is the first ``k`` films of that genre
in arrival order, the hit list a per-genre search returns.

Plan shape: the per-genre hit lists are a ranking window limited to ``k``
rows, which Spark evaluates with a partial ``WindowGroupLimit`` before the
shuffle, so even a genre holding most of the catalogue ships only ``k`` rows
per input partition.  The hit table is bounded by ``k`` times the number of
genres; it joins the requests on ``genre_id`` and adaptive execution
broadcasts it after measuring it.  Seeds are resolved per title with one
aggregation, then joined to requests on the title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["first_seen", "first_seq", "id"]

# Image host prefix the service puts before a backdrop path.
DEFAULT_IMAGE_BASE = "https://image.tmdb.org/t/p/original/"


def first_per_title(catalogue: DataFrame) -> DataFrame:
    """Per exact title: the film a title lookup resolves to, and how many share it."""
    return (catalogue.where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.min_by("id", F.struct(*ARRIVAL)).alias("id"), F.count("*").alias("copies")))


def seeds(catalogue: DataFrame) -> DataFrame:
    """Per exact title: seed id and the seed's genre list (NULL as [])."""
    return (catalogue.where(F.col("title").isNotNull())
            .groupBy(F.col("title").alias("seed_title"))
            .agg(F.min_by(F.struct(F.col("id").alias("seed_id"), "genre_ids"), F.struct(*ARRIVAL)).alias("s"))
            .select("seed_title", "s.seed_id", F.coalesce("s.genre_ids", F.array().cast("array<int>")).alias("seed_genres")))


def genre_memberships(catalogue: DataFrame) -> DataFrame:
    """One row per film and distinct non-NULL genre it carries."""
    return (catalogue.select("id", "title", "original_language", "overview", "backdrop_path",
                             "first_seen", "first_seq",
                             F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
            .where(F.col("genre_id").isNotNull()))


def first_k_per_genre(catalogue: DataFrame, k: int = 10) -> DataFrame:
    """For every genre, the first ``k`` films in arrival order with ``hit_rank`` from 1."""
    w = Window.partitionBy("genre_id").orderBy(*ARRIVAL)
    return (genre_memberships(catalogue)
            .withColumn("hit_rank", F.row_number().over(w))
            .where(F.col("hit_rank") <= k)
            .withColumn("hit_rank", F.col("hit_rank").cast("int")))


def genre_sizes(catalogue: DataFrame) -> DataFrame:
    return genre_memberships(catalogue).groupBy("genre_id").agg(F.count("*").alias("films"))


def recommend(named: DataFrame, catalogue: DataFrame, k: int = 10,
              image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Recommendation rows: per request, seed genre position and hit rank."""
    return answer(named, seeds(catalogue), first_k_per_genre(catalogue, k), image_base)


def answer(named: DataFrame, seed_table: DataFrame, hits: DataFrame, image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Recommendation rows from the :func:`seeds` and the :func:`first_k_per_genre` of a catalogue.

    Only joins are left to do, so ``named`` may be a stream.
    """
    slots = named.join(seed_table, F.col("film_name") == F.col("seed_title")).select(
        "request_id", "film_name", F.posexplode("seed_genres").alias("genre_pos", "genre_id"))
    return slots.join(hits, "genre_id").select(
        "request_id", "film_name", F.col("genre_pos").cast("int").alias("genre_pos"), "genre_id", "hit_rank",
        "id", "title", "original_language", "overview",
        F.concat(F.lit(image_base), F.col("backdrop_path")).alias("backdrop_url"))


def recommend_status(parsed_recommend: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Status of every recommendation request, with its seed and hit count.

    The hit count of a seed is the sum over its genre positions of
    ``min(k, films in that genre)``, exactly the number of recommendation
    rows, computed from per-genre counts instead of the rows themselves.
    """
    sizes = genre_sizes(catalogue)
    seed_table = seeds(catalogue)
    seed_hits = (seed_table.select("seed_title", F.posexplode("seed_genres").alias("genre_pos", "genre_id"))
                 .join(sizes, "genre_id", "left")
                 .groupBy("seed_title")
                 .agg(F.sum(F.least(F.coalesce(F.col("films"), F.lit(0)), F.lit(k))).alias("hits")))
    seed_table = seed_table.join(seed_hits, "seed_title", "left")
    joined = parsed_recommend.select("request_id", "film_name", "blank").join(
        seed_table, (F.col("film_name") == F.col("seed_title")) & ~F.col("blank"), "left")
    status = (F.when(F.col("blank"), "empty_request")
              .when(F.col("seed_id").isNull(), "not_found")
              .when(F.size("seed_genres") == 0, "no_recommendations")
              .otherwise("ok"))
    return joined.select("request_id", "film_name", status.alias("status"),
                         F.when(~F.col("blank"), F.col("seed_id")).alias("seed_id"),
                         F.when(status == "ok", F.coalesce(F.col("hits"), F.lit(0))).otherwise(F.lit(0))
                         .cast("bigint").alias("hits"))


def recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """One ordered card list per answered request (repeats kept)."""
    card = F.struct("genre_pos", "hit_rank", F.struct("title", "original_language", "overview",
                                                      "backdrop_url").alias("card"))
    return (recommendations.groupBy("request_id", "film_name")
            .agg(F.sort_array(F.collect_list(card)).alias("cs"))
            .select("request_id", "film_name", F.transform("cs", lambda c: c["card"]).alias("cards")))


def request_outcomes_daily(statuses: DataFrame, parsed_recommend: DataFrame) -> DataFrame:
    from ..functions.dates import utc_day

    days = parsed_recommend.select("request_id", utc_day(F.col("received_at")).alias("day"))
    return (statuses.join(days, "request_id").groupBy("day", "status").agg(F.count("*").alias("requests")))
