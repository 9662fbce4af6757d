"""Removing passages that occur more than once, over all documents and exactly.

Every byte that lies in a window of 200 bytes which also starts anywhere else is
removed.  Windows never cross documents, and are judged on the input.

1. Equal texts collapse to one; a text with copies is repeated as a whole.
2. Each window takes the smallest hash among its 100-byte pieces as its key.
   Equal windows have equal keys, so windows with a key of their own are unique
   and most texts leave here.
3. Consecutive windows with one key form a snippet.  Equal snippets collapse;
   those that differ but share a key are searched together by a run-length
   index (see ``runindex``).  A key with more snippets than one index should hold
   is settled by counting the hashes of its windows instead.
4. The repeated windows return to their texts and are cut out.

Defined cases: a null text is empty; repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .runindex import repeated_windows
from .staging import staged

WINDOW = 200
PIECE = 100
# Snippets of one key that one index holds, and the bytes of snippets that make up one index.
INDEX_SNIPPETS, INDEX_BYTES = 4000, 2_000_000
_RANDOM = np.random.default_rng(5)
_BYTE_HASHES = _RANDOM.integers(0, 2 ** 63, 256, np.uint64)
_FACTORS = _RANDOM.integers(0, 2 ** 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def _piece_hashes(text: bytes) -> np.ndarray:
    hashes, width = _BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
    for factor in _FACTORS:
        step = min(width, PIECE - width)
        if not step:
            break
        hashes = hashes[:len(hashes) - step] * factor + hashes[step:]
        width += step
    hashes ^= hashes >> np.uint64(29)
    return (hashes * _FACTORS[-1]).view(np.int64)


def key_places(text: bytes) -> np.ndarray:
    """The window keys of a text, one for each place where the piece behind a key stands."""
    if len(text) < WINDOW:
        return np.empty(0, np.int64)
    pieces, width = _piece_hashes(text), WINDOW - PIECE + 1
    least = np.iinfo(np.int64).min
    around = np.pad(_slide(pieces, width, np.minimum), width - 1, constant_values=least)
    return pieces[pieces == _slide(around, width, np.maximum)]


def window_keys(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows with one key: the keys and the start of the first window of each run."""
    least = _slide(_piece_hashes(text), WINDOW - PIECE + 1, np.minimum)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[starts], starts.astype(np.int32)


def _with_row_key(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64(text, "doc_id").alias("row_key"), text.alias("text"))


def _keys(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([key_places(t.as_py()) for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("row_key"), keys], ["row_key", "keys"])

    texts = _with_row_key(documents).select("row_key", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, "row_key long, keys array<long>")


def _snippets(texts: DataFrame) -> DataFrame:
    """One row per run whose key is shared: ``(row_key, key, start, digest, snippet)``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_key, text, shared in zip(*(batch.column(c) for c in ("row_key", "text", "shared")), strict=True):
                text, wanted = text.as_py(), set(shared.as_py())
                keys, starts = window_keys(text)
                ends = np.r_[starts[1:], len(text) - WINDOW + 1] + WINDOW - 1
                at = [i for i, k in enumerate(keys.tolist()) if k in wanted]
                parts = [text[starts[i]:ends[i]] for i in at]
                yield pa.record_batch([
                    pa.array([row_key.as_py()] * len(at), pa.int64()), pa.array(keys[at], pa.int64()),
                    pa.array(starts[at], pa.int32()), pa.array([xxhash.xxh3_128_digest(p) for p in parts], pa.binary()),
                    pa.array(parts, pa.binary())], ["row_key", "key", "start", "digest", "snippet"])

    return texts.select("row_key", F.col("text").cast("binary").alias("text"), "shared").mapInArrow(
        cut, "row_key long, key long, start int, digest binary, snippet binary")


def _spans(hits: np.ndarray) -> list[list[int]]:
    """Runs of true values as pairs of first and last position."""
    edges = np.flatnonzero(np.diff(np.r_[False, hits, False].astype(np.int8)))
    return [[int(a), int(b) - 1] for a, b in edges.reshape(-1, 2)]


def _search_index(group: pd.DataFrame) -> pd.DataFrame:
    hits = repeated_windows(group["snippet"].to_list(), WINDOW)
    return pd.DataFrame({"key": group["key"], "digest": group["digest"], "spans": [_spans(h) for h in hits]})


def _window_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            at = range(len(row.snippet) - WINDOW + 1)
            yield pd.DataFrame({"key": row.key, "digest": row.digest, "at": at,
                                "window": [xxhash.xxh3_128_digest(row.snippet[i:i + WINDOW]) for i in at]})


def repeated_spans(snippets: DataFrame) -> DataFrame:
    """``(row_key, first, last)``: starts of repeated windows, from stored snippets with shared keys."""
    kinds = snippets.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.first("snippet").alias("snippet"))
    kinds = staged(kinds, "snippet-kinds")
    whole = kinds.where("copies > 1").select("key", "digest", F.array(F.array(
        F.lit(0), F.octet_length("snippet") - WINDOW)).alias("spans"))
    sizes = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum(F.octet_length("snippet")).alias("bytes"), F.max("copies").alias("copies")
                                    ).where("kinds > 1 or copies = 1")  # a single snippet can repeat itself
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    mixed = kinds.join(sizes.select("key", "kinds"), "key")
    n_groups = int(total // INDEX_BYTES) + 1
    groups = F.pmod(F.xxhash64("key"), F.lit(n_groups))
    found = "key long, digest binary, spans array<array<int>>"
    indexed = mixed.where(F.col("kinds") <= INDEX_SNIPPETS).select(groups.alias("group"), "key", "digest", "snippet").repartition(
        n_groups, "group").groupBy("group").applyInPandas(_search_index, found)
    windows = mixed.where(F.col("kinds") > INDEX_SNIPPETS).select("key", "digest", "snippet").mapInPandas(
        _window_hashes, "key long, digest binary, at int, window binary")
    common = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.join(common, "window", "left_semi").select("key", "digest", F.array(F.array("at", "at")).alias("spans"))
    spans = whole.unionByName(indexed).unionByName(counted).select("key", "digest", F.explode("spans").alias("span"))
    return snippets.select("row_key", "start", "key", "digest").join(spans, ["key", "digest"]).select(
        "row_key", (F.col("start") + F.col("span")[0]).alias("first"), (F.col("start") + F.col("span")[1]).alias("last"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row_key, text, spans in zip(*(batch.column(c) for c in ("row_key", "text", "spans")), strict=True):
            text, kept, at, runs = text.as_py(), [], 0, 0
            for span in sorted(spans.as_py(), key=lambda s: s["first"]):
                if span["first"] > at or not runs:
                    kept.append(text[at:span["first"]])
                    runs += 1
                at = max(at, span["last"] + WINDOW)
            rest = b"".join([*kept, text[at:]])
            rows.append((row_key.as_py(), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                              ["row_key", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_texts(documents: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(row_key, n_removed, n_spans, kept_sha256, kept)`` for single texts that hold a repeated window."""
    single = addresses.groupBy("sha256").agg(F.min("row_key").alias("row_key"))
    runs = staged(_keys(documents).join(single.select("row_key").hint("shuffle_hash"), "row_key", "left_semi")
                  .dropDuplicates(["row_key"]), "window-keys")
    keys = runs.select("row_key", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = keys.join(shared, "key", "left_semi").groupBy("row_key").agg(F.collect_set("key").alias("shared"))
    texts = staged(_with_row_key(documents).join(wanted.hint("shuffle_hash"), "row_key").dropDuplicates(["row_key"]), "shared-texts")
    spans = repeated_spans(staged(_snippets(texts), "snippets")).groupBy("row_key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.select("row_key", F.col("text").cast("binary").alias("text")).join(spans, "row_key").mapInArrow(
        _cut_out, "row_key long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def removed_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every document row."""
    addresses = staged(_with_row_key(documents).select(
        "doc_id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")), "text-addresses")
    cuts = cut_texts(documents, addresses).drop("kept")
    copied = addresses.where(F.col("n_bytes") >= WINDOW).groupBy("sha256").agg(F.count("*").alias("copies")).where("copies > 1")
    joined = addresses.join(copied, "sha256", "left").join(cuts, "row_key", "left")
    whole = F.col("copies").isNotNull()
    return joined.select(
        "doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
