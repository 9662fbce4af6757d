"""Chat formatting with typed content parts.

A turn holds a list of parts: text, or an attachment (image, audio, document)
with a reference and a size.  Formatting flattens the parts in order: text is
escaped, an attachment becomes a placeholder, and its reference and the number
of tokens that the placeholder will expand to are recorded.  Every control string
and placeholder begins with ``<|``.  Escaping puts a backslash after each ``<``
of a text, so that no text, nor several in a row, can form one, and the output
can be parsed back without loss.

Defined cases: null text, role or part counts as empty; an unknown kind is
treated as a document; a missing size counts as one unit.  Turns are ordered
by turn number, and equal numbers by role and text.  A conversation is one
output row, so it is gathered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Tokens per unit of an attachment: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:double>>"


def text_part(text: Column) -> Column:
    """A part list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS_TYPE)


def escape(text: Column) -> Column:
    """Put a backslash after each ``<``; escaping parts gives the same as escaping the whole."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    """Take back :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _escape_role(role: Column) -> Column:
    """A role is one line: percent signs and line feeds are written as codes."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _attachment_kind(part: Column) -> Column:
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("document")


def _is_text(part: Column) -> Column:
    return part.isNull() | part["kind"].isNull() | (part["kind"] == "text")


def _flatten(part: Column) -> Column:
    return F.when(_is_text(part), escape(part["text"])).otherwise(F.concat(F.lit("<|"), _attachment_kind(part), F.lit("|>")))


def _attachment(part: Column) -> Column:
    kind = _attachment_kind(part)
    per_unit = F.coalesce(*[F.when(kind == k, F.lit(n)) for k, n in TOKENS_PER_UNIT.items()])
    return F.struct(kind.alias("kind"), part["ref"].alias("ref"),
                    F.ceil(F.coalesce(part["units"], F.lit(1.0)) * per_unit).cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows, one output row per conversation.

    ``segments`` is the formatted text in pieces, each with a flag that says
    whether a model is trained on it; ``formatted`` is their concatenation.
    ``attachments`` lists the references in order with their token counts.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform("parts", _flatten), "").alias("body"),
        F.transform(F.filter("parts", lambda p: ~_is_text(p)), _attachment).alias("attachments"))
    rows = rows.withColumn("body", F.coalesce("body", F.lit("")))
    grouped = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attachments"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), _escape_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), (t["role"] == trained_role).alias("loss")),
        F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("loss")))))
    attachments = F.flatten(F.transform("turns", lambda t: F.coalesce(t["attachments"], F.array().cast(
        "array<struct<kind:string,ref:string,tokens:bigint>>"))))
    out = grouped.select("conv_id", segments.alias("segments"), attachments.alias("attachments"))
    return out.select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def _parse_parts(body: Column) -> Column:
    """The texts and attachment kinds of a turn in order; neighbouring texts come back as one."""
    chunks = F.split(body, r"<\|")  # all but the first begin with a placeholder's kind

    def part(kind: Column, text: Column) -> Column:
        return F.struct(kind.alias("kind"), text.alias("text"))

    def attachment_and_text(chunk: Column) -> Column:
        kind = F.substring_index(chunk, "|>", 1)
        return F.array(part(kind, F.lit(None).cast("string")),
                       part(F.lit("text"), unescape(F.substr(chunk, F.length(kind) + 3))))

    first = F.array(part(F.lit("text"), unescape(chunks[0])))
    rest = F.transform(F.slice(chunks, 2, F.size(chunks)), attachment_and_text)
    return F.filter(F.concat(first, F.flatten(rest)), lambda p: (p["kind"] != "text") | (p["text"] != ""))


def parse_turns(formatted: Column) -> Column:
    """Read ``array<struct<role, text, parts>>`` back from a formatted conversation.

    ``text`` is all text of the turn; ``parts`` also tells where attachments stand.
    """
    chunks = F.split(formatted, r"<\|im_start\|>")

    def turn(chunk: Column) -> Column:
        head = F.substring_index(chunk, "\n", 1)
        body_chars = F.length(chunk) - F.length(head) - F.lit(len(TURN_END) + 2)
        parts = _parse_parts(F.substr(chunk, F.length(head) + 2, body_chars))
        texts = F.transform(F.filter(parts, lambda p: p["kind"] == "text"), lambda p: p["text"])
        return F.struct(_unescape_role(head).alias("role"), F.array_join(texts, "").alias("text"), parts.alias("parts"))

    return F.transform(F.filter(chunks, lambda c: c != ""), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, to compare with their source.

    Everything is read back from the output: the turns from the formatted text,
    the trained text from the segments under the loss mask.
    """
    read = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
