"""Token counts and ids with a whole-token shortcut.

Most words of a text are tokens of their own.  Which vocabulary strings encode
alone as one token is proved once by encoding all of them; a word among them
needs no merging.  Other words are merged by the tokenizer's own model and
remembered in a bounded cache, so each worker merges a rare word about once.

Words are cut at ASCII white space, which this kind of vocabulary never merges
across.  Anything but plain letters with closing punctuation goes through the
whole tokenizer, special strings included.  A null text is empty.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .memo import Memo

# Letters whose lower case and normal form are single letters, then closing ASCII punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# A worker's memory of words and of their parts; each word is parsed once while it stays in use.
_CACHED_WORDS, _CACHED_PARTS = 500_000, 500_000


def read_vocabulary(path: str) -> str:
    """The tokenizer's definition as text, to send to the workers."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(2)
def load(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


_BYTE_LETTERS = byte_letters()


@lru_cache(2)
def whole_tokens(vocabulary: str) -> dict[str, int]:
    """Every plain word of the vocabulary that encodes alone as one token, with its id."""
    tokenizer = load(vocabulary)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = sorted({t.removesuffix(suffix) for t in tokenizer.get_vocab() if t.endswith(suffix)})
    candidates = [c for c in candidates if c.isascii() and c.isalpha() and c == c.lower()]
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return {word: e.ids[0] for word, e in zip(candidates, encoded, strict=True) if len(e.ids) == 1}


class WordIds:
    """UTF-8 word to what ``value`` makes of its token ids; words and their parts are remembered for a while."""

    def __init__(self, vocabulary: str, whole: dict[str, int], value: Callable[[list[int]], object], join: Callable):
        self.tokenizer, self.value, self.join = load(vocabulary), value, join
        self.whole = {word: value([i]) for word, i in whole.items()}
        self.parts = Memo(self._merge_part, _CACHED_PARTS)
        self.words = Memo(self._encode, _CACHED_WORDS)

    def _merge_part(self, part: str):
        """The value of one run of letters or of punctuation that is no token of its own."""
        letters = "".join(map(_BYTE_LETTERS.__getitem__, part.encode()))
        return self.value([t.id for t in self.tokenizer.model.tokenize(letters)])

    def _encode(self, word: bytes):
        text = word.decode("utf-8", "replace")
        plain = _PLAIN.fullmatch(text)
        if not plain:
            return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)
        letters, closing = plain[1].lower(), plain[2]
        found = self.whole.get(letters) or self.parts[letters]
        return self.join(found, self.whole.get(closing) or self.parts[closing]) if closing else found


_word_ids: dict[str, WordIds] = {}


def word_counts(vocabulary: str, whole: dict[str, int]) -> WordIds:
    """Word to its number of tokens; kept for the next task of this worker."""
    if "counts" not in _word_ids:
        _word_ids["counts"] = WordIds(vocabulary, whole, len, int.__add__)
    return _word_ids["counts"]


def word_id_bytes(vocabulary: str, whole: dict[str, int]) -> WordIds:
    """Word to its ids as little-endian 32-bit numbers; kept for the next task of this worker."""
    if "bytes" not in _word_ids:
        _word_ids["bytes"] = WordIds(vocabulary, whole, lambda ids: struct.pack(f"<{len(ids)}I", *ids), bytes.__add__)
    return _word_ids["bytes"]


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document row."""
    vocabulary = read_vocabulary(vocabulary_path)
    whole = whole_tokens(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_counts(vocabulary, whole).words.__getitem__
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                pa.array((sum(map(tokens, t.split())) for t in texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
