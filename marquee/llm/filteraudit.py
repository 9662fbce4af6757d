"""How text filters interact: what each one removes in every order in which they can be applied.

Each document is judged once by every filter, on its whole text.  Only the letters
of the filters that it fails go on; they are counted per language, and the counts
of the few possible letter sets give the report for all orders.

The filters, each stated as its failure:

* ``A``: under 100 words.
* ``B``: fewer than 80 distinct words among 100.
* ``C``: more than 10 capitals A-Z among 100 characters.
* ``D``: a character of ``#$%&*|``.
* ``E``: the same text as a document with a smaller id.

Defined cases: a null text is empty, and a null language is the empty string.
Rows that repeat one id and text count each; none of them is a copy of another.
A document is labelled when any of its label rows says so.  Without documents
there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .wordscan import scan

FILTERS = "ABCDE"
COPY_FILTER = "E"
COUNTS = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
# Texts are scanned together up to about this many bytes; a longer one is scanned alone.
_SCANNED_BYTES = 1_000_000


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of neighbouring texts of about equal size."""
    run = np.cumsum(sizes) // _SCANNED_BYTES
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    yield from zip(edges, edges[1:], strict=False)


def text_counts(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, digest)`` of every document row with the counts of one pass over its text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            kept = batch.select(["doc_id", "part", "digest"])
            for start, end in _runs(np.array([len(t) for t in texts])) if texts else ():
                counts = scan(texts[start:end])
                yield pa.record_batch([*kept.slice(start, end - start).columns, *[pa.array(counts[c], pa.int64()) for c in COUNTS]],
                                      [*kept.schema.names, *COUNTS])

    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                            text.alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {doc_id}, part string, digest string, {', '.join(f'{c} long' for c in COUNTS)}")


def failed_by_text(counted: DataFrame) -> DataFrame:
    """Replace the counts by ``fails``: the letters of the filters that the text itself fails."""
    conditions = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }
    letters = [F.when(failure, F.lit(letter)).otherwise("") for letter, failure in conditions.items()]
    return counted.withColumn("fails", F.concat(*letters)).drop(*COUNTS)


def failure_sets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, documents, good, toxic)``: how many documents fail exactly these filters.

    Copies of one text are counted per language and label before they meet, so a
    text that makes up much of the table is a few rows.  Among them, all but those
    with the smallest id fail the copy filter.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_by_text(text_counts(documents)).join(marked, "doc_id", "left")
    kind = ["digest", "part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    same_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    alike = same_id.groupBy("digest", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(smallest), F.col("first.n")).otherwise(0)
    split = alike.withColumn("originals", originals).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("fails").alias("fails"), F.col("originals").alias("n")),
        F.struct(F.concat("fails", F.lit(COPY_FILTER)).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))))
    return split.where("n > 0").groupBy("part", "fails").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def filter_interactions(sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Apply the filters in every order to the counts of :func:`failure_sets`.

    One row per part, order and step: ``kept`` and ``removed`` at this step,
    ``redundant`` if removed before, ``unique_fails`` of this filter alone, the
    labelled documents lost here, and ``shapley``, the filter's removals in all orders.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = sets.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "(?!$)")).alias("place", "letter"))
    before = F.substr("filter_order", F.lit(1), F.col("place"))
    passed = F.call_function("translate", before, F.col("fails"), F.lit("")) == before
    fails = F.contains("fails", "letter")

    def total(condition: F.Column, count: str = "documents") -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0)).cast("long")

    report = steps.groupBy("part", "filter_order", (F.col("place") + 1).cast("int").alias("step"), "letter").agg(
        total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"), total(~passed & fails).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"), total(passed & fails, "good").alias("good_lost"),
        total(passed & fails, "toxic").alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the five filters on ``documents``, per language."""
    return filter_interactions(failure_sets(documents, labels))
