"""Title lookup, autocomplete, word search and genre filters over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm_title, tokens

LIST_ROWS = 512


def match_title(named: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every film whose title equals the request's name exactly (case and spaces kept)."""
    films = catalogue.select("id", "title").where(F.col("title").isNotNull())
    return (named.join(films, F.col("film_name") == F.col("title"))
            .select("request_id", "film_name", "id", "title"))


def _listed(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """The ``columns`` of each key's rows in lists of at most ``LIST_ROWS``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*columns))
    return (rows.select(key, *columns, F.floor((place - 1) / LIST_ROWS).alias("_list"))
            .groupBy(key, "_list").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("_list"))


def autocomplete(prefix_requests: DataFrame, catalogue: DataFrame, prefix_lengths: list[int]) -> DataFrame:
    """Every film whose lower-cased title starts with the lower-cased prefix.

    An equi-join: each title contributes its lower-cased leading substrings of
    the lengths that requests actually use (``prefix_lengths``, the distinct
    lengths of the lower-cased prefixes), and requests join on the whole
    lower-cased prefix.  No title-by-request comparison is made, and
    ``%``/``_`` stay literal because no pattern matching is involved.

    Many requests share a prefix, and each gets all its films.  So both sides join as
    lists, and pairs of lists are spread over the tasks before they are written out.
    Each film then comes with the same run of requests as the film before it, which
    columnar files store in a small part of the space.
    """
    reqs = (prefix_requests.where(F.col("prefix").isNotNull() & (F.col("prefix") != ""))
            .withColumn("pkey", F.lower("prefix")))
    if not prefix_lengths:
        return reqs.select("request_id", "prefix", F.lit(None).cast("int").alias("id"),
                           F.lit(None).cast("string").alias("title")).where(F.lit(False))
    lengths = F.array(*[F.lit(int(n)) for n in sorted(set(prefix_lengths))])
    low = F.lower(F.col("title"))
    films = (catalogue.select("id", "title").where(F.col("title").isNotNull())
             .select("id", "title", F.explode(F.transform(F.filter(lengths, lambda n: n <= F.length(low)),
                                                          lambda n: F.substring(low, 1, n))).alias("pkey")))
    pairs = (_listed(reqs, "pkey", ["prefix", "request_id"], "asked")
             .join(_listed(films, "pkey", ["id", "title"], "films"), "pkey").repartition("asked", "films"))
    return (pairs.select("asked", F.inline("films")).select(F.inline("asked"), "id", "title")
            .select("request_id", "prefix", "id", "title"))


def prefix_lengths_of(prefix_requests: DataFrame) -> list[int]:
    """Distinct lengths of the lower-cased non-empty prefixes (a small set)."""
    rows = (prefix_requests.where(F.col("prefix").isNotNull() & (F.col("prefix") != ""))
            .select(F.length(F.lower("prefix")).alias("n")).distinct().collect())
    return [r["n"] for r in rows]


def prefix_suggestion_counts(prefix_requests: DataFrame, suggestions: DataFrame) -> DataFrame:
    counts = suggestions.groupBy(F.col("request_id").alias("rid")).agg(F.count("*").alias("suggestions"))
    return (prefix_requests.join(counts, F.col("request_id") == F.col("rid"), "left")
            .select("request_id", "prefix", F.coalesce("suggestions", F.lit(0)).cast("bigint").alias("suggestions")))


def search_overview(catalogue: DataFrame, query_tokens: list[str]) -> DataFrame:
    """Films whose overview shares a token with the query; ``matched`` distinct shared tokens."""
    q = F.array(*[F.lit(t) for t in query_tokens]).cast("array<string>")
    matched = F.size(F.array_intersect(tokens(F.col("overview")), q))
    return (catalogue.where(F.col("overview").isNotNull())
            .select("id", "title", matched.cast("int").alias("matched")).where(F.col("matched") > 0))


def movies_in_genre(catalogue: DataFrame, genre_id: int = 3) -> DataFrame:
    return catalogue.where(F.array_contains("genre_ids", genre_id)).select("id", "title", "genre_ids")


def title_collisions(catalogue: DataFrame) -> DataFrame:
    """Normalised titles (trimmed, lower-cased) shared by at least two films."""
    return (catalogue.where(F.col("title").isNotNull())
            .groupBy(norm_title(F.col("title")).alias("norm_title"))
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .select("norm_title", "ids", F.size("ids").cast("bigint").alias("n"))
            .where(F.col("n") >= 2))


def search_field(df: DataFrame, field: str, query: str, mode: str = "keyword") -> DataFrame:
    """``field:value`` search over any table.

    ``keyword`` fields match the whole value exactly (case kept); ``text``
    fields match when they share at least one lower-cased token with the
    query.  Results are unranked.
    """
    if mode == "keyword":
        return df.where(F.col(field) == F.lit(query))
    if mode == "text":
        from ..functions.text import query_tokens

        q = F.array(*[F.lit(t) for t in query_tokens(query)]).cast("array<string>")
        return df.where(F.size(F.array_intersect(tokens(F.col(field)), q)) > 0)
    raise ValueError(f"unknown search mode: {mode}")
