"""Date and time parsing rules.

Spark's ``try_to_date`` rejects impossible days such as February 30 but its
month names are matched without regard to case, and it accepts some loose
shapes, so every rule first checks the exact text shape with a regular
expression and only then asks Spark for a calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, as written in dd-Mon-yyyy dates.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DMY_SHAPE = rf"^[0-9]{{1,2}}-({MONTH_ABBREVIATIONS})-[0-9]{{4}}$"
PARTIAL_YMD_SHAPE = r"^[0-9]{4}(-[0-9]{1,2}){0,2}$"

# White space at either end, in the Unicode sense.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(c: Column) -> Column:
    """Trim white space (spaces, tabs, newlines, Unicode spaces) from both ends."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def ymd_date(text: Column) -> Column:
    """Date of an exact ``yyyy-M-d`` (or ``yyyy-MM-dd``) text naming a real day, else NULL."""
    return F.when(text.rlike(YMD_SHAPE), F.call_function("try_to_date", text, F.lit("yyyy-M-d")))


def dmy_date(text: Column) -> Column:
    """Date of an exact ``d-MMM-yyyy`` text (``05-Mar-1996``) naming a real day, else NULL."""
    return F.when(text.rlike(DMY_SHAPE), F.call_function("try_to_date", text, F.lit("d-MMM-yyyy")))


def lenient_release_date(text: Column) -> Column:
    """Release dates as the movie stream reads them.

    After trimming outer white space, ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``
    naming a real date, with a missing month or day taken as 1.
    """
    t = strip_outer_space(text)
    dashes = F.length(t) - F.length(F.regexp_replace(t, "-", ""))
    full = F.when(dashes == 0, F.concat(t, F.lit("-1-1"))).when(dashes == 1, F.concat(t, F.lit("-1"))).otherwise(t)
    return F.when(t.rlike(PARTIAL_YMD_SHAPE), F.call_function("try_to_date", full, F.lit("yyyy-M-d")))


def review_time(text: Column) -> Column:
    """UTC instant of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` or ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"),
                 F.call_function("try_to_timestamp", text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    plain = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                   F.call_function("try_to_timestamp", F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    return F.coalesce(iso, plain)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.call_function("date_from_unix_date",
                           F.floor(F.call_function("unix_micros", ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_epoch_seconds(seconds: Column) -> Column:
    return F.call_function("date_from_unix_date", F.floor(seconds / F.lit(86_400)).cast("int"))


def utc_year(d: Column) -> Column:
    return F.year(d)
