"""Packing documents into training sequences by a linear program over the length histogram.

Tokenized documents are cut into pieces that fit one sequence.  Only the
histogram of piece lengths reaches the driver; it has at most as many bins as a
sequence has tokens, whatever the corpus.  A configuration is a set of lengths
that fit one sequence.  Multiplicative weights solve the linear program over
configurations: each round prices the lengths, a knapsack finds the most
valuable configuration, and lengths that are covered become cheaper.

At the first prices a length is worth its share of a sequence, so every
configuration without room left is a most valuable one.  Many are taken from
that pricing, each for other lengths and a whole number of times, which places
nearly all pieces of a common corpus.  Further rounds price what is left; their
solution is rounded down, and the last pieces are packed best-fit from the
longest down.  The plan names lengths and ranks, and the pieces look up their
places by their rank among pieces of equal length.

Defined cases: a null text is empty; every document ends with the closing id,
so an empty one has one token; repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged
from .tokens import read_vocabulary, whole_tokens, word_id_bytes

CAPACITY = 4096
CLOSING_ID = 1

Pattern = tuple[tuple[int, int], ...]  # (length, how many), longest first


def token_pieces(documents: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and a closing id, cut at ``capacity``."""
    vocabulary = read_vocabulary(vocabulary_path)
    whole = whole_tokens(vocabulary)
    closing = CLOSING_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_id_bytes(vocabulary, whole).words.__getitem__
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = memoryview(b"".join(map(ids_of, text.as_py().split())) + closing)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(columns[0], batch.column("doc_id").type), pa.array(columns[1], pa.int32()),
                                   *[pa.array(c, pa.int64()) for c in columns[2:]]],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long")


def _bundles(lengths: np.ndarray, need: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """``(index, copies)`` whose sums give every number of copies of a length that fits and is in demand."""
    bundles = []
    for i, most in enumerate(np.minimum(capacity // lengths, need).astype(int).tolist()):
        copies = 1
        while most:
            bundles.append((i, min(copies, most)))
            most -= bundles[-1][1]
            copies *= 2
    return bundles


def _dearest_configuration(lengths: np.ndarray, bundles: list[tuple[int, int]], prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each length fit the capacity together at the highest total price (knapsack)."""
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(bundles), capacity + 1), bool)
    for row, (i, copies) in zip(taken, bundles, strict=True):
        size = copies * int(lengths[i])
        other = best[:capacity + 1 - size] + copies * prices[i]
        np.greater(other, best[size:], out=row[size:])
        np.maximum(best[size:], other, out=best[size:])
    counts, room = np.zeros(len(lengths), int), capacity
    for row, (i, copies) in zip(taken[::-1], reversed(bundles), strict=True):
        if row[room]:
            counts[i] += copies
            room -= copies * int(lengths[i])
    return counts


def full_configurations(demand: Counter, capacity: int, group: int = 64, reserve: int = 1024) -> list[tuple[Pattern, int]]:
    """Configurations that leave no room, with whole multiplicities; together they use no more than there is.

    The lengths are dealt to groups of about ``group``, each with long and short ones.  The longest of a
    group is completed by its knapsack, or else by one over the ``reserve`` shortest lengths, with as few
    pieces as possible, so that short ones remain for later.  A length that nothing completes is left out.
    """
    lengths = np.array(sorted(demand, reverse=True), int)
    left = np.array([demand[int(x)] for x in lengths], np.int64)
    found, ready = [], left > 0
    while ready.any():
        groups = max(1, int(ready.sum()) // group)
        for dealt in [np.flatnonzero(ready)[g::groups] for g in range(groups)]:
            dealt = dealt[ready[dealt]]
            if not len(dealt):
                continue
            longest = dealt[0]
            room = capacity - int(lengths[longest])
            shortest = np.flatnonzero(ready)[-reserve:]
            for among in (dealt, np.append(longest, shortest[shortest > longest])):
                spare = left[among] - (among == longest)
                # The small deduction for each piece never outweighs a token of room.
                prices = lengths[among] - 1 / (capacity + 1)
                counts = _dearest_configuration(lengths[among], _bundles(lengths[among], spare, room), prices, room)
                if counts @ lengths[among] == room:
                    break
            else:
                ready[longest] = False
                continue
            counts = counts + (among == longest)
            among, counts = among[counts > 0], counts[counts > 0]
            times = int((left[among] // counts).min())
            left[among] -= times * counts
            ready[among] = left[among] > 0
            found.append((tuple(zip(lengths[among].tolist(), counts.tolist(), strict=True)), times))
    return found


def solve_configurations(demand: Counter, capacity: int, least_rounds: int = 60, rate: float = 2.0,
                         tolerance: float = 0.005) -> list[tuple[Pattern, int]]:
    """Configurations with whole multiplicities that together use no more of any length than there is.

    The prices of a round bound the number of sequences from below.  Rounds end
    when the configurations cover every length within ``tolerance`` of the bound.
    """
    lengths = np.array(sorted(demand), int)
    need = np.array([demand[int(x)] for x in lengths], float)
    bundles = _bundles(lengths, need, capacity)
    covered, used, bound = np.zeros(len(lengths)), Counter(), 0.0
    rounds = max(least_rounds, 20_000 // max(1, len(lengths)))  # a round is cheap when lengths are few
    for _ in range(rounds if need.sum() > len(need) else 0):
        ratio = covered / need
        # Only the ratios of prices matter, so the least covered length keeps its full price.
        prices = lengths / capacity * np.exp(-rate * (ratio - ratio.min()))
        counts = _dearest_configuration(lengths, bundles, prices, capacity)
        bound = max(bound, need @ prices / (counts @ prices))
        chosen = np.flatnonzero(counts)
        amount = (need[chosen] / counts[chosen]).min()
        covered += amount * counts
        used[tuple((int(lengths[i]), int(counts[i])) for i in chosen[::-1])] += amount
        if used.total() <= (1 + tolerance) * bound * (covered / need).min():
            break
    excess = max(1.0, float((covered / np.maximum(need, 1)).max(initial=0)))
    return [(pattern, n) for pattern, amount in used.items() if (n := int(amount / excess)) > 0]


def best_fit(demand: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Pack the histogram longest first, each length where it leaves the least room; equal sequences are one entry."""
    by_room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    open_room = np.zeros(capacity + 1, bool)
    for length in sorted(demand, reverse=True):
        left = demand[length]
        while left:
            fits = np.flatnonzero(open_room[length:])
            room = int(fits[0]) + length if len(fits) else capacity
            pattern, count = by_room[room].pop() if len(fits) else ((), left)
            each = min(room // length, left)
            filled = min(count, left // each)
            if count > filled and len(fits):
                by_room[room].append((pattern, count - filled))
            open_room[room] = bool(by_room[room])
            rest = room - each * length
            by_room[rest].append(((*pattern, (length, each)), filled))
            open_room[rest] = True
            left -= filled * each
    return [entry for entries in by_room.values() for entry in entries]


def _unplaced(demand: Counter, chosen: list[tuple[Pattern, int]]) -> Counter:
    left = Counter(demand)
    for pattern, count in chosen:
        for length, each in pattern:
            left[length] -= each * count
    return +left


def packing_plan(demand: Counter, capacity: int = CAPACITY) -> pd.DataFrame:
    """Places by rank: ``(length, first_rank, each, sequence_id, offset)``, sorted by length and rank.

    The piece of ``length`` with rank ``r`` from ``first_rank`` on goes to sequence
    ``sequence_id + (r - first_rank) // each``.
    """
    chosen = full_configurations(demand, capacity)
    chosen += solve_configurations(_unplaced(demand, chosen), capacity)
    chosen += best_fit(_unplaced(demand, chosen), capacity)
    plain = best_fit(demand, capacity)
    if sum(count for _, count in plain) < sum(count for _, count in chosen):
        chosen = plain
    rows, sequence, rank = [], 0, Counter()
    for pattern, count in chosen:
        offset = 0
        for length, each in pattern:
            rows.append((length, rank[length], each, sequence, offset))
            rank[length] += each * count
            offset += length * each
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first_rank", "each", "sequence_id", "offset"]).sort_values(
        ["length", "first_rank"], ignore_index=True)


def rank_by_length(pieces: DataFrame, total: int, bucket_rows: int = 500_000) -> DataFrame:
    """Add ``rank``, from 0 among the pieces of equal length.

    A common length is ranked in hashed buckets of bounded size, each after the
    pieces of the buckets before it.
    """
    buckets = max(1, -(-total // bucket_rows)) * 8
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32", "start")
    return (dealt.withColumn("place", F.row_number().over(within)).join(first, ["length", "bucket"])
            .withColumn("rank", F.col("first") + F.col("place") - 1).drop("bucket", "place", "first"))


def pack(documents: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document."""
    pieces = staged(token_pieces(documents, vocabulary_path, capacity), "token-pieces")
    demand = Counter({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})
    plan = packing_plan(demand, capacity)
    keys = plan["length"].to_numpy(np.int64) << 48 | plan["first_rank"].to_numpy(np.int64)
    first, each, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("first_rank", "each", "sequence_id", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(np.int64), batch["rank"].to_numpy(np.int64)
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            turn = rank - first[at]
            yield batch.drop(columns="rank").assign(sequence_id=sequence[at] + turn // each[at],
                                                    offset=offset[at] + turn % each[at] * length)

    ranked = rank_by_length(pieces, demand.total())
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "rank").mapInPandas(place, f"{fields}, sequence_id long, offset long")
