"""Mixing sources to target weights by Poisson replication.

A source whose share should grow is repeated, one whose share should shrink is
thinned.  Each document draws its number of copies from a Poisson distribution
whose mean is the repetition rate of its source.  The draw inverts the
distribution at a uniform number hashed from the document, so a rerun or a lost
executor gives the same copies.  The result is shuffled globally by another hash.

Defined cases: a null source is a source of its own; a source without text keeps
rate one; rows that are equal in id and text draw the same number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import small_side, staged

_SOURCE, _CDF, _COPIES, _COPY, _PLACE = "mix source", "mix cdf", "mix copies", "mix copy", "mix place"


def repetition_rates(documents: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """``(source, rate)`` for target weights proportional to the bytes of a source to the power ``smoothing``.

    The rates keep the expected size of the mixture equal to that of the input.
    """
    sizes = documents.select(F.coalesce("source", F.lit("")).alias("source"), F.octet_length("text").alias("bytes")).groupBy(
        "source").agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("double").alias("bytes"))
    totals = sizes.agg(F.sum("bytes").alias("all"), F.sum(F.pow("bytes", F.lit(smoothing))).alias("weights")).first()
    share = F.pow("bytes", F.lit(smoothing)) / F.lit(totals["weights"] or 1.0)
    return sizes.select("source", F.when(F.col("bytes") > 0, share * F.lit(totals["all"] or 0.0) / F.col("bytes"))
                        .otherwise(1.0).alias("rate"))


def poisson_cdf(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... until the rest is negligible."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.ln(rate / k)
        return F.struct(log_p.alias("log_p"), F.concat(
            acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["cdf"])).otherwise(
        F.array(F.lit(1.0)))


def _uniform(*parts: Column) -> Column:
    """A number from 0 to below 1, hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 7) -> DataFrame:
    """The mixture: every column of ``documents``, one row per drawn copy, in random order."""
    spark = documents.sparkSession
    cdfs = small_side(staged(rates.select(F.col("source").alias(_SOURCE), poisson_cdf(F.col("rate")).alias(_CDF)), "mix-rates"))
    draw = _uniform(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), F.coalesce("text", F.lit("")))
    drawn = documents.withColumn(_SOURCE, F.coalesce("source", F.lit(""))).join(cdfs, _SOURCE).withColumn(
        _COPIES, F.transform(F.array(draw), lambda u: F.size(F.filter(_CDF, lambda c: c <= u)))[0])
    copies = drawn.where(F.col(_COPIES) > 0).withColumn(_COPY, F.explode(F.sequence(F.lit(1), F.col(_COPIES))))
    placed = copies.withColumn(_PLACE, F.xxhash64(F.lit(seed + 1), "doc_id", _COPY))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, _PLACE).sortWithinPartitions(_PLACE).select(*[F.col(f"`{c}`") for c in documents.columns])


def mix_sources(documents: DataFrame, smoothing: float = 0.5, seed: int = 7) -> DataFrame:
    """Mix ``documents`` to the smoothed target weights."""
    return replicate(documents, repetition_rates(documents, smoothing), seed)
