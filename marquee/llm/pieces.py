"""Encoding texts to word pieces, and back, with a prefix table.

Byte-pair merging gives every prefix of a text one last token.  An automaton
finds all vocabulary pieces that end at a character; the one among them that
merging would leave beside the last token of the prefix before it is the last
token of the longer prefix.  The table of last tokens is filled from left to
right, in time that grows with the text's length however long its words are,
and the ids are read from it backwards.

Whether two pieces can stand beside each other is tested by merging the two of
them alone, and remembered.  Texts are cut where no piece of the vocabulary can
reach across, and common parts are remembered too.

Defined cases: a null text is empty and has the closing id only.  A character
outside the vocabulary is written as its bytes.  Repeated rows are encoded each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .memo import Memo

# How the vocabulary writes a space.
SPACE_MARK = "▁"
_PAIRS, _PARTS = 300_000, 400_000
_ROWS_AT_ONCE = 200


@lru_cache(2)
def load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class PrefixTable:
    """Encodes texts as merging by score, then from the left, would."""

    def __init__(self, processor: SentencePieceProcessor):
        usable = [i for i in range(processor.vocab_size())
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.pieces = {i: processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in usable}
        self.scores = {piece: processor.get_score(i) for i, piece in self.pieces.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.beside = Memo(self._stay_apart, _PAIRS)
        self.parts = Memo(self._encode_part, _PARTS)
        self.cut = re.compile(self._uncrossed())

    def _uncrossed(self) -> str:
        """A pattern for the parts of a text that no piece reaches across."""
        longer = [p for p in self.pieces.values() if len(p) > 1]
        alone = "".join(c for c in "\n\t" if not any(c in p for p in longer))
        if any(" " in p.lstrip(" ") for p in longer):
            return f"[{alone}]|[^{alone}]+" if alone else "(?s:.+)"
        return f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +"

    def _merge(self, text: str) -> list[str]:
        """Join neighbours into the piece with the highest score, leftmost first, until none is left."""
        parts = list(text)
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, pair: tuple[int | None, int]) -> bool:
        """Whether merging leaves the two pieces as they are; without a first one, whether it makes the second."""
        expected = [self.pieces[i] for i in pair if i is not None]
        joined = "".join(expected)
        return (len(expected) == 1 or joined not in self.scores) and self._merge(joined) == expected

    def last_tokens(self, text: str) -> list[tuple[int, int] | None]:
        """The last token of each prefix with its length; none where the last character is unknown."""
        last: list[tuple[int, int] | None] = [None] * len(text)
        beside = self.beside
        for end, token in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - token[1]] if end >= token[1] else None
                if beside[before and before[0], token[0]]:
                    last[end] = token
        return last

    def _encode_part(self, text: str) -> bytes:
        last, ids, at = self.last_tokens(text), [], len(text)
        while at:
            if token := last[at - 1]:
                ids.append(token[0])
                at -= token[1]
            else:
                at -= 1
                ids.extend(self.byte_ids[b] for b in reversed(text[at].encode()))
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers.  The vocabulary puts a space before each text."""
        if not text:
            return b""
        return b"".join(map(self.parts.__getitem__, self.cut.findall(" " + text.replace(SPACE_MARK, " "))))


@lru_cache(1)
def prefix_table(model: bytes) -> PrefixTable:
    """The table of a vocabulary; kept for the next task of this worker."""
    return PrefixTable(load(model))


Batches = Iterator[pa.RecordBatch]


def _small_batches(batches: Batches) -> Batches:
    """The same rows a few at a time, since ids take several times the room of their text."""
    for batch in batches:
        yield from (batch.slice(at, _ROWS_AT_ONCE) for at in range(0, batch.num_rows, _ROWS_AT_ONCE))


def _encoded(batches: Batches, model: bytes) -> Batches:
    """Replace the column ``text`` by ``ids``."""
    table, closing = prefix_table(model), np.array([load(model).eos_id()], np.int32).tobytes()
    for batch in batches:
        encoded = [table.encode(t.as_py()) + closing for t in batch.column("text")]
        offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32))
        kept = batch.drop_columns("text")
        yield pa.record_batch([*kept.columns, ids], [*kept.schema.names, "ids"])


def _decoded(batches: Batches, model: bytes) -> Batches:
    """Add the column ``text`` that ``ids`` stand for."""
    for batch in batches:
        texts = [load(model).decode(ids.as_py()) if ids.is_valid else None for ids in batch.column("ids")]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every document row: the ids of its whole text and the closing id."""
    model = Path(model_path).read_bytes()
    return _texts(documents).mapInArrow(lambda batches: _encoded(_small_batches(batches), model),
                                        f"{_fields(documents.select('doc_id'))}, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each row's ids stand for; none for null ids."""
    model = Path(model_path).read_bytes()
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(lambda batches: _decoded(_small_batches(batches), model), f"{_fields(rows)}, text string")


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """What :func:`decode` gives for :func:`encode`, in one pass through the workers."""
    model = Path(model_path).read_bytes()
    return _texts(documents).mapInArrow(lambda batches: _decoded(_encoded(_small_batches(batches), model), model),
                                        f"{_fields(documents.select('doc_id'))}, ids array<int>, text string")


def piece_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids and of the text they decode to."""
    return round_trip(documents, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
