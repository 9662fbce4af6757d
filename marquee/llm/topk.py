"""Exact top-k inner-product search with a bit-sliced index.

Components are quantised to integers.  A block of vectors stores each attribute
as bit slices: one bitmap over the rows per binary digit.  For a query, the
slices of all attributes are added with bitmap arithmetic, weighted by the
digits of the query, which gives the slices of every row's score.  The best rows
are then selected from the most significant slice downward, and rows that tie at
the boundary are resolved by their exact score and id.

Defined cases: vectors that are null, or hold a null or non-finite component,
take no part; missing trailing components count as zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

SCALE = 1024
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 512
# Queries whose slices are added together.
_AT_ONCE = 16


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, attributes)`` with whole-number components, for vectors that are complete and finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull()).where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("attributes"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _slices(values: np.ndarray) -> np.ndarray:
    """``[digit, attribute, word]`` bitmaps over the rows of ``[row, attribute]`` non-negative numbers."""
    digits = max(1, int(values.max(initial=0)).bit_length())
    words = -(-len(values) // 64)
    padded = np.zeros((words * 64, values.shape[1]), np.int64)
    padded[:len(values)] = values
    bits = (padded[None] >> np.arange(digits)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").view(np.uint64)


def _add(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    """Add two bit-sliced numbers, least significant slice first."""
    if len(a) < len(b):
        a, b = b, a
    out, carry = [], None
    for i, x in enumerate(a):
        y = b[i] if i < len(b) else None
        if y is None and carry is None:
            out.append(x)
        elif y is None or carry is None:
            other = carry if y is None else y
            out.append(x ^ other)
            carry = x & other
        else:
            half = x ^ y
            out.append(half ^ carry)
            carry = x & y | half & carry
    return out if carry is None else [*out, carry]


def _sum_attributes(slices: list[np.ndarray]) -> list[np.ndarray]:
    """Add up the attributes of ``[query, attribute, word]`` slices, pair by pair."""
    while slices[0].shape[1] > 1:
        half = slices[0].shape[1] // 2
        odd = [s[:, 2 * half:] for s in slices]
        slices = _add([s[:, :half] for s in slices], [s[:, half:2 * half] for s in slices])
        if odd[0].shape[1]:
            slices = [np.concatenate([s, odd[i] if i < len(odd) else np.zeros_like(odd[0])], axis=1) for i, s in enumerate(slices)]
    return [s[:, 0] for s in slices]


def _score_slices(rising: np.ndarray, falling: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """``[query, word]`` slices of the sum over attributes of ``|query| * (distance from the attribute's worst value)``."""
    signs = (queries < 0)[:, :, None]
    weights, total = np.abs(queries), [np.zeros((len(queries), rising.shape[2]), np.uint64)]
    oriented = [np.where(signs, f, r) for r, f in zip(rising, falling, strict=True)]
    for digit in range(int(weights.max(initial=0)).bit_length()):
        mask = np.where(weights >> digit & 1, np.uint64(2 ** 64 - 1), np.uint64(0))[:, :, None]
        part = _sum_attributes([s & mask for s in oriented])
        total = total[:digit] + _add(total[digit:], part) if len(total) > digit else total + [
            np.zeros_like(total[0])] * (digit - len(total)) + part
    return total


def _select_top(slices: list[np.ndarray], present: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the ``k`` highest, from the most significant slice downward; ties at the end included."""
    sure, open_rows = np.zeros_like(present), present
    for s in reversed(slices):
        high = sure | open_rows & s
        if np.bitwise_count(high).sum() > k:
            open_rows = open_rows & s
        else:
            sure, open_rows = high, open_rows & ~s
    return np.flatnonzero(np.unpackbits((sure | open_rows).view(np.uint8), bitorder="little"))


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query, as ``(query_id, vec_id, score)``."""
    out = []
    if len(rows) and len(queries):
        width = max(rows["attributes"].map(len).max(), queries["attributes"].map(len).max(), 1)
        values, wanted = _matrix(rows["attributes"], width), _matrix(queries["attributes"], width)
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        low, high = values.min(axis=0), values.max(axis=0)
        rising, falling = _slices(values - low), _slices(high - values)
        everyone = np.packbits(np.arange(rising.shape[2] * 64) < len(rows), bitorder="little").view(np.uint64)
        places = pd.Series(np.arange(len(ids)), ids)
        for at in range(0, len(wanted), _AT_ONCE):
            scores = _score_slices(rising, falling, wanted[at:at + _AT_ONCE])
            for i, query_id in enumerate(query_ids[at:at + _AT_ONCE]):
                present = everyone.copy()
                if query_id in places.index:
                    for own in np.atleast_1d(places.loc[query_id]):
                        present[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                found = _select_top([s[i] for s in scores], present, k)
                exact = values[found] @ wanted[at + i]
                best = np.lexsort((ids[found], -exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of each query, ties to the smaller id.

    Both sides are ``(vec_id, attributes)``.  Queries and candidates are dealt into
    blocks of bounded size, and each pair of blocks is searched by one task.
    """
    rows = max(1, -(-candidates.count() // BLOCK_ROWS))
    asked = max(1, -(-queries.count() // BLOCK_QUERIES))
    own = F.xxhash64("vec_id")
    left = candidates.withColumn("block", F.pmod(own, F.lit(rows))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    right = queries.withColumn("part", F.pmod(own, F.lit(asked)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long"))))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """Search all vectors for the neighbours of those whose id is divisible by ``every``."""
    complete = staged(quantised(vectors), "quantised-vectors")
    return top_k(complete.where(F.col("vec_id") % every == 0), complete, k)
