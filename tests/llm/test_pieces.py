"""The prefix-table encoder against the library, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import pieces
from marquee.llm.memo import Memo
from marquee.llm.queries import PIECES, vocabulary_path

ALPHABET = [*"abcdeghilnorstu ABC  \n\t\r;(){}=-/01", "▁", "é", "ß", "中", "国", "Σ", "́", "😀", "\x00", " ",
            "<0x41>", "<s>", "</s>", "ing", "the", "�", "   "]


@pytest.fixture(scope="module")
def model():
    with open(vocabulary_path(PIECES), "rb") as file:
        return file.read()


def _texts():
    rng = random.Random(11)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(5000)]
    return [*texts, "", " ", " " * 50 + "x" + " " * 33, "a" * 3000, "ab c" * 9, "中国" * 200, "the cat\nthe cat"]


def test_ids_are_those_of_the_library(model):
    table, library = pieces.PrefixTable(pieces.load(model)), pieces.load(model)
    for text in _texts():
        assert np.frombuffer(table.encode(text), np.int32).tolist() == library.encode(text)


def test_last_tokens_are_those_of_every_prefix(model):
    table, library = pieces.PrefixTable(pieces.load(model)), pieces.load(model)
    text = "  unbelievable;\r encyclopaedias"
    last = table.last_tokens(" " + text)
    assert [t[0] for t in last[1:]] == [library.encode(text[:i])[-1] for i in range(1, len(text) + 1)]


def test_digests(spark, model):
    """Null and repeated rows, a column name that the operator uses itself, and an empty table."""
    texts = [None, *_texts()[-300:], "same text", "same text"]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, ids string")
    library = pieces.load(model)

    def expected(doc_id, text):
        ids = library.encode(text or "") + [library.eos_id()]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        return doc_id, len(ids), *digests

    path = vocabulary_path(PIECES)
    assert sorted(map(tuple, pieces.piece_digests(docs.repartition(3), path).collect())) == sorted(
        expected(i, t) for i, t, _ in [*rows, rows[-1]])
    assert pieces.piece_digests(docs.limit(0), path).count() == 0
    encoded = pieces.encode(docs, path)
    texts = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, path).collect()}
    assert texts == {i: library.decode(library.encode(t or "")) for i, t, _ in rows}
    assert pieces.decode(encoded.select("doc_id", F.lit(None).cast("array<int>").alias("ids")), path).where("text is null").count() == len(rows) + 1


def test_memo_keeps_recent_keys():
    computed = []
    memo = Memo(lambda key: computed.append(key) or key.upper(), 3, longest=4)
    assert [memo[k] for k in "abcdaea"] == list("ABCDAEA")
    assert computed == list("abcde")
    assert [memo["longer"], memo["longer"]] == ["LONGER"] * 2 and computed[5:] == ["longer"] * 2
    assert len([memo[f"{k}"] for k in range(100)]) == 100 and len(memo) + len(memo.older) <= 6
