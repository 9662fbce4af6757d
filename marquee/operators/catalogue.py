"""The catalogue: one current row per movie id, merged from movie versions.

Movies are re-sent over time with new popularity, votes or overview.  The
current version of an id is its delivery with the greatest
``(msg_time, ingest_seq)``, so a late delivery never replaces a newer one.
Versions are merged before the shuffle as well as after it, so an id that is
re-sent everywhere is a few rows by the time it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CATALOGUE_COLUMNS
from .messages import enrich_movies


def latest_movies(movie_rows: DataFrame) -> DataFrame:
    """Merge parsed movie rows into the catalogue.

    Replayed copies of a delivery may still be present: they are identical,
    so they cannot change the chosen version or the arrival.  Each column is
    merged by itself, so a job that reads a few columns parses, aggregates and
    shuffles only those.  The description is put together after the merge.
    """
    order = F.struct("msg_time", "ingest_seq")
    derived = ["description", "normalized_vote_average"]
    values = [c for c in CATALOGUE_COLUMNS if c not in ("id", *derived)]
    known = movie_rows.where(F.col("id").isNotNull())
    merged = known.groupBy("id").agg(*[F.max_by(c, order).alias(c) for c in values], F.min(order).alias("first"))
    # Distinct deliveries are counted apart, since all columns would otherwise be shuffled by delivery first.
    sent = known.select(F.col("id").alias("sent_id"), "ingest_seq").distinct().groupBy("sent_id").agg(F.count("*").alias("deliveries"))
    return enrich_movies(merged).join(sent, F.col("id") == F.col("sent_id"), "left").select(
        *CATALOGUE_COLUMNS, F.col("first.msg_time").alias("first_seen"), F.col("first.ingest_seq").alias("first_seq"), "deliveries")


def merge_catalogue_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fold already-merged catalogue rows with newly merged ones (same columns).

    Used by the streaming upsert: versions are compared on
    ``(msg_time, ingest_seq)`` of the current row, arrival on
    ``(first_seen, first_seq)``, and delivery counts add up because each
    delivery is counted in exactly one micro-batch.
    """
    both = current.unionByName(incoming)
    order = F.struct("last_time", "last_seq")
    value_cols = [c for c in CATALOGUE_COLUMNS if c != "id"]
    merged = (both.groupBy("id")
              .agg(F.max_by(F.struct(*value_cols, "last_time", "last_seq"), order).alias("cur"),
                   F.min(F.struct("first_seen", "first_seq")).alias("first"),
                   F.sum("deliveries").alias("deliveries")))
    return merged.select("id", *[F.col(f"cur.{c}").alias(c) for c in value_cols],
                         F.col("first.first_seen").alias("first_seen"),
                         F.col("first.first_seq").alias("first_seq"),
                         F.col("deliveries").cast("bigint").alias("deliveries"),
                         F.col("cur.last_time").alias("last_time"), F.col("cur.last_seq").alias("last_seq"))


def latest_movies_with_version(movie_rows: DataFrame) -> DataFrame:
    """Catalogue rows that also keep the ``(msg_time, ingest_seq)`` of their
    current version, so that later batches can be merged in."""
    order = F.struct("msg_time", "ingest_seq")
    value_cols = [c for c in CATALOGUE_COLUMNS if c != "id"]
    merged = (movie_rows.where(F.col("id").isNotNull())
              .groupBy("id")
              .agg(F.max_by(F.struct(*value_cols, F.col("msg_time").alias("last_time"),
                                     F.col("ingest_seq").alias("last_seq")), order).alias("cur"),
                   F.min(order).alias("first"),
                   F.count("*").alias("deliveries")))
    return merged.select("id", *[F.col(f"cur.{c}").alias(c) for c in value_cols],
                         F.col("first.msg_time").alias("first_seen"),
                         F.col("first.ingest_seq").alias("first_seq"), "deliveries",
                         F.col("cur.last_time").alias("last_time"), F.col("cur.last_seq").alias("last_seq"))


PATCH_FIELDS = ["title", "overview", "popularity", "vote_average", "vote_count", "backdrop_path"]


def apply_movie_patches(catalogue: DataFrame, patches: DataFrame) -> DataFrame:
    """Partial updates: each field takes its newest non-NULL patch value.

    Patches are ordered by ``patch_seq``.  NULL means "not set"; empty text
    and -1 are values.  Patches for unknown ids add no rows.  Description and
    normalised vote are recomputed from the patched fields.
    """
    per_id = (patches.groupBy(F.col("id").cast("bigint").alias("pid"))
              .agg(*[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("patch_seq"))).alias(f"p_{f}")
                     for f in PATCH_FIELDS],
                   F.count("*").alias("patches")))
    joined = catalogue.join(per_id, catalogue["id"].cast("bigint") == per_id["pid"], "left")
    out = joined.select(
        "id",
        *[F.coalesce(F.col(f"p_{f}"), catalogue[f]).cast(catalogue.schema[f].dataType).alias(f)
          for f in PATCH_FIELDS],
        F.coalesce(F.col("patches"), F.lit(0)).cast("bigint").alias("patches"))
    out = (out.withColumn("description", F.concat(F.col("title"), F.lit(" - "), F.col("overview")))
              .withColumn("normalized_vote_average", F.col("vote_average").cast("double") / F.lit(10.0)))
    return out.select("id", *PATCH_FIELDS, "description", "normalized_vote_average", "patches")


def get_movies_by_id(catalogue: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Catalogue rows whose id is numerically equal to a requested id (each once)."""
    wanted = ids.select(F.col(id_col).cast("bigint").alias("wanted_id")).where(F.col("wanted_id").isNotNull())
    return (catalogue.join(wanted, catalogue["id"].cast("bigint") == wanted["wanted_id"], "left_semi")
            .select("id", "title", "overview", "popularity", "vote_average", "vote_count", "release_date"))


def export_documents(catalogue: DataFrame) -> DataFrame:
    """Catalogue documents with their release year, ready to write by year."""
    return catalogue.select("id", "title", "genre_ids", "original_language", "popularity", "vote_average",
                            "vote_count", "release_date", "description",
                            F.year("release_date").cast("int").alias("release_year"))


def newest_fetches(pages: DataFrame, from_page: int = 1) -> DataFrame:
    """``(page, fetched_at, movies)``: the newest fetch of each page from ``from_page`` on."""
    return (pages.where(F.col("page") >= F.lit(from_page)).groupBy("page")
            .agg(F.max_by(F.struct("fetched_at", "movies"), F.col("fetched_at")).alias("p"))
            .select("page", "p.fetched_at", "p.movies"))


def pages_to_movies(fetches: DataFrame) -> DataFrame:
    """Movie rows of downloaded pages: each non-NULL element of a page's list with its 0-based ``pos``."""
    from ..functions.dates import lenient_release_date

    rows = fetches.select("page", "fetched_at", F.posexplode("movies").alias("pos", "m")).where(F.col("m").isNotNull())
    return enrich_movies(rows.select(
        "page", F.col("pos").cast("int").alias("pos"), "fetched_at",
        *[F.col(f"m.{c}").alias(c) for c in ["id", "title", "original_title", "original_language", "overview",
                                              "genre_ids", "popularity", "vote_average", "vote_count"]],
        lenient_release_date(F.col("m.release_date")).alias("release_date"),
        *[F.col(f"m.{c}").alias(c) for c in ["adult", "video", "backdrop_path", "poster_path"]]))


def catalogue_history(movie_rows: DataFrame) -> DataFrame:
    """Every version of each movie with the interval in which it was current.

    ``movie_rows`` holds each delivery once.  Versions follow each other by producer
    time, so a late delivery takes its place among them; the last one has no end.
    They are put in order day by day, each day after the versions of all days before,
    so that no task sorts all versions of a movie that is re-sent all the time.
    """
    day = F.coalesce(F.floor(F.unix_micros("msg_time") / 86_400_000_000), F.lit(-2 ** 62)).alias("_day")
    known = movie_rows.where(F.col("id").isNotNull())
    days = known.groupBy("id", day).agg(F.count("*").alias("_versions"), F.min("msg_time").alias("_first"))
    by_day = Window.partitionBy("id").orderBy("_day")
    days = days.select("id", "_day", F.lead("_first").over(by_day).alias("_next"), F.coalesce(
        F.sum("_versions").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    by_time = Window.partitionBy("id", "_day").orderBy("msg_time", "ingest_seq")
    ordered = known.select("*", day).withColumn("_place", F.row_number().over(by_time)).withColumn(
        "_until", F.lead("msg_time").over(by_time))
    return ordered.join(days, ["id", "_day"]).select(
        "id", (F.col("_before") + F.col("_place")).cast("int").alias("version"), F.col("msg_time").alias("valid_from"),
        F.coalesce("_until", "_next").alias("valid_to"), "ingest_seq", *[c for c in CATALOGUE_COLUMNS if c != "id"])
