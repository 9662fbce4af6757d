"""Strict extraction of typed fields from JSON text.

Message bodies are parsed once into a VARIANT with ``try_parse_json``, which
rejects malformed or truncated text and the non-standard ``NaN`` token.  A
field is only taken when its JSON type fits the target column; Spark's
``from_json`` would instead turn a number into text for a string column, or
accept ``"NaN"`` for a float.  The JSON type of a member is read with
``schema_of_variant``, which names scalars ``STRING``, ``BIGINT`` (any JSON
integer), ``DECIMAL(p,s)`` and ``DOUBLE`` (JSON fractions), ``BOOLEAN`` and
``VOID`` (JSON null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END_MARK = "end of message body"


def parse_json_text(text: Column) -> Column:
    """VARIANT for text that is one JSON value, SQL NULL for null or invalid text.

    The parser stops after the first complete value, so the text is wrapped in an
    array with an end mark: anything after the value then breaks the array.
    """
    def only_value(wrapped: Column) -> Column:
        end = F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("string"))
        return F.when(end == _END_MARK, F.call_function("variant_get", wrapped, F.lit("$[0]")))

    wrapped = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    # Both members are read inside the function of a one-element array, since an expression used twice is parsed twice.
    return F.get(F.transform(F.array(wrapped), only_value), F.lit(0))


def member(v: Column, name: str) -> Column:
    """The VARIANT value of an object member; SQL NULL when missing or v is not an object."""
    return F.call_function("variant_get", v, F.lit(f"$.{name}"))


def json_kind(v: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    return json_kind(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return json_kind(v).startswith("ARRAY")


def _get(v: Column, spark_type: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(spark_type))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_kind(v) == "STRING", _get(v, "string"))


def as_boolean(v: Column) -> Column:
    return F.when(json_kind(v) == "BOOLEAN", _get(v, "boolean"))


def as_int(v: Column) -> Column:
    """A JSON integer within 32 bits, else NULL (fractions such as 1.0 are not integers)."""
    return F.when(json_kind(v) == "BIGINT", _get(v, "int"))


def as_bigint(v: Column) -> Column:
    return F.when(json_kind(v) == "BIGINT", _get(v, "bigint"))


def integer_text(v: Column) -> Column:
    """The decimal digits of a JSON integer of up to 38 digits, else NULL.

    Integers beyond 64 bits have at least 19 digits; shorter decimals without a scale were written as ``7.0``.
    """
    whole = json_kind(v).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    return F.when(whole, _get(v, "decimal(38,0)").cast("string"))


def _is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def as_float(v: Column) -> Column:
    """Any JSON number as FLOAT; strings such as "7.5" or "NaN" are not numbers."""
    return F.when(_is_number(json_kind(v)), _get(v, "float"))


def as_double(v: Column) -> Column:
    return F.when(_is_number(json_kind(v)), _get(v, "double"))


def as_int_array(v: Column) -> Column:
    """A JSON array whose elements are integers (nulls allowed), kept in order."""
    kind = json_kind(v)
    return F.when((kind == "ARRAY<BIGINT>") | (kind == "ARRAY<VOID>"), _get(v, "array<int>"))


def as_variant_array(v: Column) -> Column:
    return F.when(is_array(v), _get(v, "array<variant>"))


def to_json_text(v: Column) -> Column:
    """Compact JSON text of a VARIANT (object keys come out sorted)."""
    return F.to_json(v)


def with_members(df, source: str, names: list[str], prefix: str = "_m_", keep: list[str] | None = None):
    """Stage the members of a VARIANT object column into their own columns.

    Adds ``{prefix}is_object``, ``{prefix}{name}`` (the member's VARIANT,
    NULL unless ``source`` is an object having it) and
    ``{prefix}{name}_kind`` (its JSON type).  Each
    step is its own projection, so the object test and every member lookup
    run once per row instead of once per use (Catalyst does not merge
    projections that would repeat such expressions).
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != source])
    obj = df.select(*keep, F.when(is_object(F.col(source)), F.col(source)).alias("_obj"))
    members = obj.select(*keep, F.col("_obj").isNotNull().alias(f"{prefix}is_object"),
                         *[member(F.col("_obj"), n).alias(f"{prefix}{n}") for n in names])
    return members.select(*keep, f"{prefix}is_object", *[F.col(f"{prefix}{n}") for n in names],
                          *[json_kind(F.col(f"{prefix}{n}")).alias(f"{prefix}{n}_kind") for n in names])


def typed(member_col: str, spark_type: str) -> Column:
    """Typed value of a staged member (see ``with_members``): NULL unless its JSON type fits."""
    m, kind = F.col(member_col), F.col(f"{member_col}_kind")
    number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    fits = {
        "string": kind == "STRING",
        "boolean": kind == "BOOLEAN",
        "int": kind == "BIGINT",
        "bigint": kind == "BIGINT",
        "float": number,
        "double": number,
        "array<int>": (kind == "ARRAY<BIGINT>") | (kind == "ARRAY<VOID>"),
    }[spark_type]
    return F.when(fits, _get(m, spark_type))
