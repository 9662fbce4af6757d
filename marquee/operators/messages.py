"""Parsing of movie and review messages, and the quarantine of bad ones.

The same row-wise transforms serve batch reads of a stored topic and
Structured Streaming: they only use column expressions, never state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.dates import lenient_release_date
from ..schemas import MOVIE_FIELDS

_MOVIE_READERS = {
    "boolean": J.as_boolean,
    "string": J.as_string,
    "int": J.as_int,
    "float": J.as_float,
    "array<int>": J.as_int_array,
}

INT32_TEXT = r"^-?[0-9]+\z"


def parse_movie_values(df: DataFrame, source: str, keep: list[str]) -> DataFrame:
    """The 14 movie columns from VARIANT column ``source`` (all NULL unless it is an object)."""
    names = [n for n, _ in MOVIE_FIELDS]
    staged = J.with_members(df, source, names, keep=keep)
    cols = []
    for name, spark_type in MOVIE_FIELDS:
        if name == "release_date":
            cols.append(lenient_release_date(J.typed(f"_m_{name}", "string")).alias(name))
        else:
            cols.append(J.typed(f"_m_{name}", spark_type).alias(name))
    return staged.select(*keep, *cols)


def enrich_movies(df: DataFrame) -> DataFrame:
    """Add ``description`` (title - overview, NULL if either is NULL) and
    ``normalized_vote_average`` (vote_average / 10 as a double, unclamped)."""
    return (df.withColumn("description", F.concat(F.col("title"), F.lit(" - "), F.col("overview")))
              .withColumn("normalized_vote_average", F.col("vote_average").cast("double") / F.lit(10.0)))


def parse_movie_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """One movie row per message: typed fields, strict release date, enrichment; columns named in ``keep`` stay.

    Junk (NULL, non-JSON or non-object bodies) gives a row whose 14 movie
    columns are all NULL, so no message is lost; ``movie_quarantine`` says why.
    """
    kept = ["ingest_seq", "msg_time", *keep]
    parsed = messages.select(*kept, J.parse_json_text(F.col("value").cast("string")).alias("_v"))
    return enrich_movies(parse_movie_values(parsed, "_v", kept))


def stream_movie_rows(messages: DataFrame) -> DataFrame:
    """Batch form of the movie stream: each delivery once, parsed and enriched."""
    return parse_movie_messages(messages.dropDuplicates(["ingest_seq"]))


def movie_quarantine(messages: DataFrame) -> DataFrame:
    """Movie deliveries that cannot yield a movie, with the first failing reason."""
    text = F.col("value").cast("string")
    v = J.parse_json_text(text)
    id_member = J.member(F.when(J.is_object(v), v), "id")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(v.isNull(), "bad_json")
              .when(~J.is_object(v), "not_object")
              .when(J.as_int(id_member).isNull(), "bad_id"))
    return (messages.select("ingest_seq", reason.alias("reason"), text.alias("value"))
            .where(F.col("reason").isNotNull()).dropDuplicates(["ingest_seq"]))


def key_movie_id(key: Column) -> Column:
    """Movie id carried by a review message key: UTF-8 decimal text within 32 bits, else NULL."""
    text = key.cast("string")
    return F.when(text.rlike(INT32_TEXT), text.try_cast("int"))


REVIEW_STRINGS = ["author", "content", "created_at", "id", "updated_at", "url"]
DETAIL_STRINGS = ["name", "username", "avatar_path"]


def parse_review_values(df: DataFrame, source: str, keep: list[str]) -> DataFrame:
    """Review columns from VARIANT column ``source`` (all NULL unless it is an object)."""
    staged = J.with_members(df, source, REVIEW_STRINGS + ["author_details"], keep=keep)
    reviews = staged.select(*keep, *[J.typed(f"_m_{n}", "string").alias(n) for n in REVIEW_STRINGS],
                            "_m_author_details")
    details = J.with_members(reviews, "_m_author_details", DETAIL_STRINGS + ["rating"], prefix="_d_",
                             keep=keep + REVIEW_STRINGS)
    author_details = F.when(F.col("_d_is_object"), F.struct(
        *[J.typed(f"_d_{n}", "string").alias(n) for n in DETAIL_STRINGS],
        J.typed("_d_rating", "double").alias("rating")))
    return details.select(*keep, "author", author_details.alias("author_details"),
                          *[c for c in REVIEW_STRINGS if c != "author"])


def parse_review_messages(messages: DataFrame) -> DataFrame:
    """One row per review element: an array gives one row per element (pos
    from 0), a bare object one row at pos 0; [], NULL and junk give none."""
    parsed = messages.select("ingest_seq", key_movie_id(F.col("key")).alias("movie_id"),
                             J.parse_json_text(F.col("value").cast("string")).alias("_v"))
    kinds = parsed.select("ingest_seq", "movie_id", "_v", J.json_kind(F.col("_v")).alias("_k"))
    elements = (F.when(F.col("_k").startswith("ARRAY"), J.as_variant_array(F.col("_v")))
                .when(F.col("_k").startswith("OBJECT"), F.array(F.col("_v"))))
    exploded = kinds.select("ingest_seq", "movie_id", F.posexplode(elements).alias("pos", "_e"))
    exploded = exploded.select("ingest_seq", F.col("pos").cast("int").alias("pos"), "movie_id", "_e")
    return parse_review_values(exploded, "_e", ["ingest_seq", "pos", "movie_id"])


def stream_review_rows(messages: DataFrame) -> DataFrame:
    """Batch form of the review stream: each delivery once, exploded."""
    return parse_review_messages(messages.dropDuplicates(["ingest_seq"]))


def review_quarantine(messages: DataFrame) -> DataFrame:
    """Review deliveries whose body cannot be read or whose key names no movie."""
    text = F.col("value").cast("string")
    v = J.parse_json_text(text)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(v.isNull(), "bad_json")
              .when(~(J.is_array(v) | J.is_object(v)), "bad_shape")
              .when(key_movie_id(F.col("key")).isNull(), "bad_key"))
    return (messages.select("ingest_seq", reason.alias("reason"), F.col("key").cast("string").alias("key"),
                            text.alias("value"))
            .where(F.col("reason").isNotNull()).dropDuplicates(["ingest_seq"]))
