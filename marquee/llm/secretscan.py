"""Secret scanning with an incremental ledger of scanned texts.

Every distinct text is a blob, addressed by its SHA-256.  The ledger holds one
row per blob and rule version.  A run scans only the pairs that the ledger
lacks, appends them, and joins the findings back to every document that holds
the blob, so copies and unchanged versions are never scanned again.

Defined cases: a null text is an empty blob; repeated rows each get the
findings; positions are code points with an exclusive end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import path_exists

# Kinds in the order that breaks ties between findings with one start.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "jwt", "private_key")
RULE_VERSION = "2"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "github": re.compile(r"gh[opsu]_[A-Za-z0-9]{36,}"),
    "jwt": re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
}
_MIN_ASSIGNED = 12

FINDINGS = "array<struct<start:int,kind_no:int,end:int>>"


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of every finding, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= _MIN_ASSIGNED]
    for no, kind in enumerate(KINDS[1:], 1):
        found += [(m.start(), no, m.end()) for m in _PATTERNS[kind].finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"blob": batch["blob"], "rule_version": RULE_VERSION,
                            "findings": [[dict(zip(("start", "kind_no", "end"), f, strict=True)) for f in find_secrets(t)]
                                         for t in batch["text"]]})


def with_blob(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, blob)``: each document with the address of its text."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("blob"))


def scan_new_blobs(documents: DataFrame, ledger_path: str) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, append it, and return the ledger of this rule version.

    One document is chosen for each unseen blob by its narrow address columns;
    only the texts of the chosen documents are moved and scanned.
    """
    spark = documents.sparkSession
    docs = with_blob(documents)
    chosen = docs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if path_exists(spark, ledger_path):
        seen = spark.read.parquet(ledger_path).where(F.col("rule_version") == RULE_VERSION)
        chosen = chosen.join(seen.select("blob"), "blob", "left_anti")
    match = (F.col("d.blob") == F.col("c.blob")) & F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
    unseen = docs.alias("d").join(chosen.hint("shuffle_hash").alias("c"), match, "left_semi").select("blob", "text")
    scanned = unseen.mapInPandas(_scan, f"blob string, rule_version string, findings {FINDINGS}")
    scanned.write.mode("append").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path).where(F.col("rule_version") == RULE_VERSION)
    return ledger.dropDuplicates(["blob"])


def findings_by_document(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """``(doc_id, blob, findings)`` for every document row; findings is empty where nothing was found."""
    ledger_path = ledger_path or work_dir(documents.sparkSession, "secret-ledger")
    ledger = scan_new_blobs(documents, ledger_path).where(F.size("findings") > 0)
    paths = with_blob(documents).select("doc_id", "blob")
    joined = paths.join(ledger.select("blob", "findings"), "blob", "left")
    return joined.select("doc_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def _spans(findings: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", F.get(kinds, f["kind_no"]), f["start"].cast("string"), f["end"].cast("string"))), ",")


def secret_report(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans, for every document."""
    found = findings_by_document(documents, ledger_path)
    def count(no: int) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind_no"] == no)).cast("long")

    base = F.filter("findings", lambda f: f["kind_no"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(no).alias(f"n_{kind}") for no, kind in enumerate(BASE_KINDS)],
                        F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("findings")).alias("spans"))


def mask_secrets(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """Replace every finding in ``text``; overlapping findings share one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, f: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, F.greatest(f["start"] - acc["at"], F.lit(0)))
        fresh = f["start"] >= acc["at"]
        return F.struct(F.when(fresh, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"),
                        F.greatest(acc["at"], f["end"]).alias("at"))

    masked = F.aggregate(findings, start, step, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def masked(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """All documents with every secret masked; ``n_chars`` follows the text if there is such a column."""
    found = findings_by_document(documents, ledger_path).where(F.size("findings") > 0).select(
        F.col("doc_id").alias("found id"), F.col("blob").alias("found blob"), F.col("findings").alias("found findings")).distinct()
    match = documents["doc_id"].eqNullSafe(F.col("found id")) & (
        F.sha2(F.coalesce(documents["text"], F.lit("")), 256) == F.col("found blob"))
    out = documents.join(found.hint("shuffle_hash"), match, "left").withColumn(
        "text", F.when(F.col("found blob").isNull(), F.col("text")).otherwise(mask_secrets(F.col("text"), F.col("found findings"))))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("found blob").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])
