"""Films most alike by their genre sets (Jaccard similarity), without pairing films.

Jaccard similarity depends only on the two films' genre *sets*.  Films are
grouped by their set (the signature), and each signature keeps its ``n + 1``
lowest film ids (one spare in case the film itself is among them).

Signatures are not paired either.  Those that have the genres ``s`` in common with
a film and are of one size are equally similar to it, or more if they share further
genres.  So the ``n + 1`` lowest ids for each group of genres and each size are all
that can be among the best, and signatures meet them through their own groups of
genres.  Only signatures of many genres, which have too many groups, are compared
with the others one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.genres import distinct_genres


# Signatures with more genres than this are compared one by one.
MOST_GENRES = 8


def _groups(genres: Column) -> Column:
    """All non-empty subsets of a genre set, each in the order of the set."""
    none = F.array(F.array().cast("array<int>"))
    subsets = F.aggregate(genres, none, lambda found, g: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(g)))))
    return F.filter(subsets, lambda s: F.size(s) > 0)


def similar_movies_by_genre(catalogue: DataFrame, n: int = 5) -> DataFrame:
    films = (catalogue.select("id", distinct_genres(F.col("genre_ids")).alias("g"))
             .where(F.size("g") > 0)
             .withColumn("sig", F.array_join(F.col("g").cast("array<string>"), ",")))
    # Lowest n + 1 film ids of each signature.
    w_sig = Window.partitionBy("sig").orderBy("id")
    sig_top = (films.select("sig", "id").withColumn("r", F.row_number().over(w_sig))
               .where(F.col("r") <= n + 1).select(F.col("sig").alias("sig_b"), F.col("id").alias("other_id")))
    sigs = films.select("sig", "g").dropDuplicates(["sig"])
    # Lowest n + 1 film ids for each group of genres and each size of signature.
    small = sigs.where(F.size("g") <= MOST_GENRES).select("sig", F.size("g").alias("size"), F.explode(_groups(F.col("g"))).alias("common"))
    w_group = Window.partitionBy("common", "size_b").orderBy("other_id")
    group_top = (small.select(F.col("sig").alias("sig_b"), F.col("size").alias("size_b"), "common").join(sig_top, "sig_b")
                 .withColumn("r", F.row_number().over(w_group)).where(F.col("r") <= n + 1).select("common", "size_b", "other_id"))
    shared = F.size("common")
    met = small.join(group_top, "common").select(
        "sig", "other_id", (shared.cast("double") / (F.col("size") + F.col("size_b") - shared).cast("double")).alias("jaccard"))
    # Pairs of signatures, one of them with many genres, that share at least one.
    members = sigs.select("sig", "g", F.explode("g").alias("genre"))
    b = members.select(F.col("sig").alias("sig_b"), F.col("g").alias("g_b"), "genre")
    large, large_b = F.size("g") > MOST_GENRES, F.size("g_b") > MOST_GENRES
    pairs = members.where(large).join(b, "genre").unionByName(members.where(~large).join(b.where(large_b), "genre"))
    inter = F.size(F.array_intersect("g", "g_b"))
    union = F.size(F.array_union("g", "g_b"))
    compared = (pairs.dropDuplicates(["sig", "sig_b"]).select("sig", "sig_b", (inter.cast("double") / union.cast("double")).alias("jaccard"))
                .join(sig_top, "sig_b").select("sig", "other_id", "jaccard"))
    # Candidate list per signature: best n + 1 films by (jaccard desc, id asc).  A film met in several groups counts by the largest.
    w_cand = Window.partitionBy("sig").orderBy(F.desc("jaccard"), F.asc("other_id"))
    cands = (met.unionByName(compared).groupBy("sig", "other_id").agg(F.max("jaccard").alias("jaccard"))
             .withColumn("r", F.row_number().over(w_cand)).where(F.col("r") <= n + 1).select("sig", "other_id", "jaccard"))
    w_film = Window.partitionBy("id").orderBy(F.desc("jaccard"), F.asc("other_id"))
    return (films.select("id", "sig").join(cands, "sig")
            .where(F.col("other_id") != F.col("id"))
            .withColumn("rank", F.row_number().over(w_film).cast("int"))
            .where(F.col("rank") <= n)
            .select("id", "rank", "other_id", "jaccard"))
