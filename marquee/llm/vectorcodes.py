"""Vector compression: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found exactly by slicing and intersecting.  A codebook keeps,
for each dimension, its entries' coordinates in order, and for each place in that
order a mask of the entries before it.  The distance to any entry gives a radius
within which the nearest one must lie.  In each dimension, the masks at both ends
of that range leave the entries inside it; what all dimensions have in common are
the only entries whose distances are computed.

The codebooks are refined in rounds over all vectors.  A round sends the codebooks
to the tasks and returns sums for their entries, whose number does not depend on
the number of vectors.

Defined cases: vectors that are null, or hold a null or non-finite component,
take no part.  So do vectors of another length than that with the smallest id.
Components are clipped to what 28 bits hold, 32768 before scaling.  Repeated rows
are encoded each.  Fewer vectors than entries give a smaller codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import small_side, staged

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
_LARGEST = 2**27


class SlicedBook:
    """A codebook of up to 64 entries with prefix masks for each dimension."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries, axis=0, kind="stable")
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.entries, self.order = entries, order
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        self.masks = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point, a mask of the entries within ``radius`` of it in every dimension."""
        inside = np.full(len(points), 2**64 - 1, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, side="left")
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, side="right")
            inside &= self.masks[high, d] ^ self.masks[low, d]
        return inside

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry, the lowest of equally near ones, and its squared distance."""
        beside = np.searchsorted(self.coordinates[:, self.widest], points[:, self.widest]).clip(max=len(self.entries) - 1)
        guess = self.entries[self.order[beside, self.widest]]
        radius = np.sqrt(((points - guess) ** 2).sum(axis=1)).astype(np.int64) + 1
        inside = self.candidates(points, radius)
        point, entry = np.nonzero(inside[:, None] >> np.arange(len(self.entries), dtype=np.uint64) & np.uint64(1))
        distances = np.full((len(points), len(self.entries)), np.iinfo(np.int64).max)
        distances[point, entry] = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        index = distances.argmin(axis=1)
        return index, distances[np.arange(len(points)), index]


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, components)`` with whole-number components, for vectors that are complete and finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))).cast("int"))
    return vectors.where(F.col("embedding").isNotNull()).where(finite).select("vec_id", "label", scaled.alias("components"))


def _matrix(components: pa.ListArray) -> np.ndarray:
    return components.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(components), -1)


def _assign(books: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance for each row and part."""
    pieces = np.array_split(rows, len(books), axis=1)
    found = [SlicedBook(book).nearest(piece) for book, piece in zip(books, pieces, strict=True)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the floored mean of the parts nearest to it; an unused entry stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]  # sums, then the number of parts
        for batch in batches:
            rows = _matrix(batch.column("components"))
            index, _ = _assign(books, rows)
            for total, entry, piece in zip(totals, index.T, np.array_split(rows, len(books), axis=1), strict=True):
                np.add.at(total, entry, np.column_stack([piece, np.ones(len(piece), np.int64)]))
        for part, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(np.full(total.size, part)), pa.array(entry), pa.array(place), pa.array(total.ravel())],
                                  ["part", "entry", "place", "total"])

    sums = (vectors.select("components").mapInArrow(add_up, "part long, entry long, place long, total long")
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")))
    totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
    for row in sums.collect():
        totals[row["part"]][row["entry"], row["place"]] = row["total"]
    return [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for b, t in zip(books, totals, strict=True)]


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, started from the vectors with the smallest ids and refined over all vectors."""
    first = vectors.orderBy("vec_id", "components").limit(entries).collect()
    books = np.array_split(np.array([r["components"] for r in first], np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits for each part, and the squared distance to the vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, distance = _assign(books, _matrix(batch.column("components")))
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                                   pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    kept = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return vectors.mapInArrow(run, f"{kept}, code string, error long")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def compress(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for every vector that takes part."""
    vectors = staged(whole_vectors(embeddings), "whole-vectors")
    first = vectors.orderBy("vec_id", "components").select(F.size("components")).limit(1).collect()
    vectors = vectors.where(F.size("components") == (first[0][0] if first else 0))
    books = train_codebooks(vectors) if first else []
    coded = staged(encode(vectors, books), "vector-codes") if first else encode(vectors, books)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "known label")
    return coded.join(small_side(by_label), F.col("label").eqNullSafe(F.col("known label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
