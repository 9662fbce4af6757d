"""Near duplicates by an exact metric-space join on Jaccard distance.

Documents link when their five-word shingle sets have a similarity of at least
0.8, that is a distance of at most 0.2.

1. Equal sets collapse to the document with the smallest id.
2. A partner lacks at most a fifth of a document's shingles.  Over a fixed sample
   of all hashes, a document with more shingles that nobody shares has no partner
   and leaves; so does one whose rarest shingles in full show it.
3. Each shared shingle names a pivot, the most typical document that holds it.
   The documents that hold it form the region of the pivot, and every linked
   pair lies in a region together.
4. Each document is compared with its pivots.  Documents within 0.2 of a pivot
   are in one component, so pairs among them need no comparison.
5. What lies outside is compared with its region in blocks.  By the triangle
   inequality only documents whose distances to the pivot differ by at most 0.2
   can link, and only pairs in different components matter.

Defined cases: a null or blank text links with nothing; repeated rows link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .shingles import shingle_set
from .staging import by_document, staged, text_hash

# Linked when PERCENT * union <= 100 * intersection.
PERCENT = 80
WINDOW = 1 - PERCENT / 100
# The part of all hashes, from the least, over which every document is tested for shared shingles.
SAMPLED = 0.28
# Documents of one region that a task compares at once.
OUTER_BLOCK, MEMBER_BLOCK = 256, 2048


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def summarize_sets(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, digest, sample)``; sample holds the shingles in the sampled part of all hashes."""
    limit = int(2 ** 64 * SAMPLED) - 2 ** 63

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(map(len, sets), pa.int64()),
                pa.array((xxhash.xxh3_128_digest(s.tobytes()) for s in sets), pa.binary()),
                pa.array([s[:np.searchsorted(s, limit)] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "digest", "sample"])

    return _texts(documents).mapInArrow(
        summarize, "doc_id long, text_hash long, n_shingles long, digest binary, sample array<long>")


def _full_sets(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return _texts(documents).mapInArrow(read, "doc_id long, shingles array<long>")


def _sharing(keys: DataFrame) -> DataFrame:
    """Shingles ``(shingle, held)`` that more than one document of ``(doc_id, shingle)`` holds."""
    return keys.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")


def possible_partners(summary: DataFrame) -> DataFrame:
    """``(doc_id, text_hash)`` of the documents that share enough sampled shingles to have a partner."""
    sized = summary.select("doc_id", "text_hash", "n_shingles", F.size("sample").alias("sampled"), "sample")
    lacking = F.col("sampled") - (F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100))
    sized = sized.withColumn("needed", lacking)
    keys = sized.where("needed > 0").select("doc_id", "n_shingles", "needed", F.explode("sample").alias("shingle"))
    everyone = summary.select(F.explode("sample").alias("shingle"))
    shared = keys.join(_sharing(everyone), "shingle", "left_semi").groupBy("doc_id", "n_shingles", "needed").count()
    enough = shared.where("count >= needed").select("doc_id", "n_shingles")
    return sized.join(enough, ["doc_id", "n_shingles"], "left_semi").unionByName(sized.where("needed <= 0")).select(
        "doc_id", "text_hash")


def rare_prefixes(sets: DataFrame) -> DataFrame:
    """``(doc_id, typical, shingle)``: the shared shingles in the rarest fifth of each set.

    A document whose shared shingles are too few for any partner has no row.
    ``typical`` says how common its shingles are, so the centre of a group has the most.
    """
    keys = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = keys.join(_sharing(keys), "shingle").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"), F.sum("held").alias("held"))
    needed = F.ceil(F.col("n") * PERCENT / 100)
    first = F.size("shared") - needed + 1
    return shared.where(first > 0).select("doc_id", (F.col("held") / F.col("n")).alias("typical"),
                                          F.explode(F.slice("shared", F.lit(1), first.cast("int"))).alias("s")
                                          ).select("doc_id", "typical", "s.shingle")


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links between outer documents and members of one block that are not yet in one component."""
    members, outers = block[~block["outer"]], block[block["outer"]]
    sizes = members["shingles"].map(len).to_numpy()
    pooled = np.concatenate(members["shingles"].to_list()) if len(members) else np.empty(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int)
    labels, distances, ids = (members[c].to_numpy() for c in ("label", "distance", "doc_id"))
    found = []
    for a in outers.itertuples():
        near = (labels != a.label) & (np.abs(distances - a.distance) <= WINDOW + 1e-9)
        if not near.any():
            continue
        own = np.asarray(a.shingles)
        at = np.minimum(np.searchsorted(own, pooled), len(own) - 1)
        common = np.add.reduceat((own[at] == pooled).astype(np.int64), starts)
        linked = near & (100 * common >= PERCENT * (sizes + len(own) - common))
        _, one_each = np.unique(labels[linked], return_index=True)
        found += [(a.doc_id, b) for b in ids[linked][one_each]]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def linked_documents(sets: DataFrame) -> DataFrame:
    """``(node, component)`` over ``(doc_id, shingles)`` rows with distinct, non-empty sets."""
    prefixes = staged(rare_prefixes(sets), "rare-prefixes")
    pivots = prefixes.groupBy("shingle").agg(F.max(F.struct("typical", "doc_id"))["doc_id"].alias("pivot"))
    regions = prefixes.join(pivots, "shingle").where("pivot <> doc_id").select("pivot", "doc_id").distinct()
    pivot_sets = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    together = F.size("shingles") + F.size("pivot_shingles") - F.col("common")
    measured = staged(regions.join(sets, "doc_id").join(pivot_sets, "pivot").withColumn("common", common).select(
        "pivot", "doc_id", (1 - F.col("common") / together).alias("distance"),
        (100 * F.col("common") >= PERCENT * together).alias("linked")), "pivot-distances")
    stars = measured.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    labels = components(stars)

    def labelled(df: DataFrame, node: str, name: str) -> DataFrame:
        found = labels.select(F.col("node").alias(node), F.col("component").alias(name))
        return df.join(found, node, "left").withColumn(name, F.coalesce(name, node))

    members = labelled(labelled(measured.unionByName(measured.select(
        "pivot", F.col("pivot").alias("doc_id"), F.lit(0.0).alias("distance"), F.lit(True).alias("linked")).distinct()),
        "doc_id", "label"), "pivot", "pivot_label").withColumn("outer", F.col("label") != F.col("pivot_label"))
    members = staged(members.select("pivot", "doc_id", "distance", "label", "outer"), "region-members")
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.count_if("outer") / OUTER_BLOCK).cast("int").alias("outer_blocks"),
        F.ceil(F.count("*") / MEMBER_BLOCK).cast("int").alias("member_blocks")).where("outer_blocks > 0")
    dealt = members.join(blocks, "pivot")
    spread = F.xxhash64("doc_id")
    outers = dealt.where("outer").withColumn("i", F.pmod(spread, "outer_blocks").cast("int")).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)))
    others = dealt.withColumn("outer", F.lit(False)).withColumn("j", F.pmod(spread, "member_blocks").cast("int")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)))
    columns = ["pivot", "i", "j", "doc_id", "distance", "label", "outer"]
    compared = outers.select(columns).unionByName(others.select(columns)).join(sets, "doc_id").groupBy(
        "pivot", "i", "j").applyInPandas(_compare, "a long, b long")
    return components(stars.unionByName(staged(compared, "region-links")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document row; the component is its smallest id."""
    return group_documents(documents).select("doc_id", "n_shingles", "component_id")


def group_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id)`` for every document row."""
    summary = staged(summarize_sets(documents), "shingle-sets")
    filled = summary.where("n_shingles > 0")
    groups = staged(filled.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(
        "digest", "first.doc_id", "first.text_hash"), "equal-sets")
    single = filled.join(groups.drop("digest").hint("shuffle_hash"), ["doc_id", "text_hash"], "left_semi")
    candidates = staged(possible_partners(single), "possible-partners")
    sets = staged(_full_sets(by_document(documents, candidates, "left_semi")), "candidate-sets")
    links = linked_documents(sets)
    named = groups.select("digest", F.col("doc_id").alias("node")).join(links, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return summary.join(named, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_representatives(documents: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest id, once."""
    groups = staged(group_documents(documents).select("doc_id", "text_hash", "component_id"), "document-groups")
    extra = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id", "text_hash")
    repeated = staged(groups.where(F.col("component_id") == F.col("doc_id")).groupBy("doc_id", "text_hash").count()
                      .where("count > 1").select("doc_id", "text_hash"), "repeated-rows")
    if repeated.isEmpty():
        return by_document(documents, extra, "left_anti")
    # Only rows that have copies are moved to find one of each.
    one_each = by_document(documents, repeated, "left_semi").withColumn("text hash", text_hash()).dropDuplicates(
        ["doc_id", "text hash"]).drop("text hash")
    return by_document(documents, extra.unionByName(repeated), "left_anti").unionByName(one_each)
