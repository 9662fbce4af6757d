"""Schemas of the engine's inputs and tables, as Spark DDL strings."""

from __future__ import annotations

from .functions.genres import GENRE_FLAGS

# Rating files (headerless delimited text in their original form).
RATINGS = "userId BIGINT, movieId BIGINT, rating INT, timestamp BIGINT"
RATED_MOVIES = ("movieId BIGINT, title STRING, release_date STRING, video_release_date STRING, IMDb_URL STRING, "
                + ", ".join(f"`{c}` INT" for c, _ in GENRE_FLAGS))
RATERS = "userId BIGINT, age INT, gender STRING, occupation STRING, zipcode STRING"

# Topic messages as a consumer receives them.
MESSAGES = ("ingest_seq BIGINT, topic STRING, partition INT, offset BIGINT, msg_time TIMESTAMP, "
            "key BINARY, value BINARY")

# The 14 members of a movie object and their column types.
MOVIE_FIELDS = [
    ("adult", "boolean"),
    ("backdrop_path", "string"),
    ("genre_ids", "array<int>"),
    ("id", "int"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "float"),
    ("poster_path", "string"),
    ("release_date", "date"),
    ("title", "string"),
    ("video", "boolean"),
    ("vote_average", "float"),
    ("vote_count", "int"),
]

MOVIE_ROW = ("ingest_seq BIGINT, msg_time TIMESTAMP, "
             + ", ".join(f"{n} {t.upper()}" for n, t in MOVIE_FIELDS)
             + ", description STRING, normalized_vote_average DOUBLE")

AUTHOR_DETAILS = "STRUCT<name: STRING, username: STRING, avatar_path: STRING, rating: DOUBLE>"
REVIEW_ROW = (f"ingest_seq BIGINT, pos INT, movie_id INT, author STRING, author_details {AUTHOR_DETAILS}, "
              "content STRING, created_at STRING, id STRING, updated_at STRING, url STRING")

# Messages in the columns that a broker delivers.
BROKER_MESSAGES = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT, "
                   "key BINARY, value BINARY")

CATALOGUE_COLUMNS = ["id", "title", "original_title", "original_language", "overview", "genre_ids",
                     "popularity", "vote_average", "vote_count", "release_date", "adult", "video",
                     "backdrop_path", "poster_path", "description", "normalized_vote_average"]

API_REQUESTS = "request_id BIGINT, received_at TIMESTAMP, route STRING, body STRING"
FEED_LINES = "line_no BIGINT, line STRING"
