"""Text helpers: tokens for word search, normalised titles, request names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import strip_outer_space

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Distinct lower-cased tokens of a text; NULL text gives NULL."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)))


def query_tokens(q: str) -> list[str]:
    """Tokens of a search text, computed the same way on the driver for a parameter."""
    import regex

    return sorted(set(regex.findall(r"[\p{L}\p{N}]+", q.lower())))


def norm_title(title: Column) -> Column:
    """Title with outer white space trimmed and Unicode lower case."""
    return F.lower(strip_outer_space(title))
