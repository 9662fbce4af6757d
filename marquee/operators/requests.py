"""Service requests: raw JSON bodies to cleaned film names and prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.dates import strip_outer_space

RECOMMEND_ROUTE = "/recommend"
AUTOCOMPLETE_ROUTE = "/autocomplete"


def parse_requests(requests: DataFrame) -> DataFrame:
    """``film_name`` (trimmed) for recommendations, ``prefix`` (untrimmed) for
    autocomplete, and ``blank`` when the cleaned value is empty.  A missing,
    NULL, non-text or unparsable member counts as ''."""
    v = J.parse_json_text(F.col("body"))
    obj = F.when(J.is_object(v), v)
    name = strip_outer_space(F.coalesce(J.as_string(J.member(obj, "film_name")), F.lit("")))
    prefix = F.coalesce(J.as_string(J.member(obj, "prefix")), F.lit(""))
    route = F.col("route")
    film_name = F.when(route == RECOMMEND_ROUTE, name)
    prefix_col = F.when(route == AUTOCOMPLETE_ROUTE, prefix)
    blank = (F.when(route == RECOMMEND_ROUTE, name == "")
             .when(route == AUTOCOMPLETE_ROUTE, prefix == "")
             .otherwise(F.lit(True)))
    return requests.select("request_id", "received_at", "route", film_name.alias("film_name"),
                           prefix_col.alias("prefix"), blank.alias("blank"))


def recommend_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("route") == RECOMMEND_ROUTE)


def named_requests(parsed: DataFrame) -> DataFrame:
    """Recommendation requests with a non-blank film name."""
    return parsed.where((F.col("route") == RECOMMEND_ROUTE) & ~F.col("blank")).select("request_id", "film_name")


def autocomplete_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("route") == AUTOCOMPLETE_ROUTE).select("request_id", "prefix")


def awaited_titles(parsed: DataFrame, movie_rows: DataFrame) -> DataFrame:
    """Requests for films that were not offered yet, with the film and time at which each title first came.

    All versions of a film count.  Only the first time of a title matters: a request
    at or after it was answered, an earlier one had to wait for it.
    """
    first = F.min(F.struct("msg_time", "ingest_seq", "id")).alias("first")
    offered = movie_rows.where(F.col("id").isNotNull() & F.col("title").isNotNull()).groupBy("title").agg(first)
    asked = recommend_requests(parsed).where(~F.col("blank")).select("request_id", "film_name", "received_at")
    return (asked.join(offered, F.col("film_name") == F.col("title"), "left")
            .where(F.col("first").isNull() | (F.col("first.msg_time") > F.col("received_at")))
            .select("request_id", "film_name", "received_at", F.col("first.msg_time").alias("available_at"), F.col("first.id").alias("id")))


def popular_requested_titles(parsed: DataFrame, k: int = 20) -> DataFrame:
    from pyspark.sql import Window

    counts = named_requests(parsed).groupBy("film_name").agg(F.count("*").alias("requests"))
    top = counts.orderBy(F.desc("requests"), F.asc("film_name")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("film_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "film_name", "requests")


# DuckDB statements over the stored api_requests table stating the parsed requests.
PARSE_REQUESTS_SQL = """
WITH j AS (
  SELECT request_id, received_at, route, doc, json_type(doc) = 'OBJECT' AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM api_requests)),
v AS (
  SELECT request_id, received_at, route,
         CASE WHEN is_obj AND json_type(doc, '$.film_name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.film_name') ELSE '' END AS raw_name,
         CASE WHEN is_obj AND json_type(doc, '$.prefix') = 'VARCHAR'
              THEN json_extract_string(doc, '$.prefix') ELSE '' END AS raw_prefix
  FROM j)
SELECT request_id, received_at, route,
       CASE WHEN route = '/recommend' THEN regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g') END AS film_name,
       CASE WHEN route = '/autocomplete' THEN raw_prefix END AS prefix,
       CASE WHEN route = '/recommend' THEN regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g') = ''
            WHEN route = '/autocomplete' THEN raw_prefix = ''
            ELSE TRUE END AS blank
FROM v"""

POPULAR_REQUESTED_TITLES_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
c AS (SELECT film_name, count(*) AS requests FROM p WHERE route = '/recommend' AND NOT blank GROUP BY film_name)
SELECT row_number() OVER (ORDER BY requests DESC, film_name ASC)::INTEGER AS rank, film_name, requests
FROM c ORDER BY requests DESC, film_name ASC LIMIT 20"""
