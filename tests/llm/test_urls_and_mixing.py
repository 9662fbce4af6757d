"""Mined URL rules, their verdicts, and the copies drawn by mixing, against plain Python."""

import math
import random
from collections import Counter
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing, urls

SUPPORT, CONFIDENCE = 0.02, 0.8


def _tokens(url):
    host, _, path = url.partition("://")[2].partition("/")
    segments = ["".join("0" if c.isdigit() else c for c in s) for s in path.split("/") if s]
    while any("00" in s for s in segments):
        segments = [s.replace("00", "0") for s in segments]
    return {*(f"host:{x}" for x in host.split(".")), *(f"path:{s}" for s in segments)}


def _mined(labelled):
    """Support and confidence of every set of frequent tokens, counted one by one."""
    frequent = {t for t, n in Counter(chain.from_iterable(tokens for tokens, _ in labelled)).items() if n >= SUPPORT * len(labelled)}
    seen, agreed = Counter(), Counter()
    for tokens, verdict in labelled:
        known = sorted(tokens & frequent)
        for subset in chain.from_iterable(combinations(known, n) for n in range(1, len(known) + 1)):
            seen[subset] += 1
            agreed[subset, verdict] += 1
    return {(subset, verdict): (n / seen[subset], n / len(labelled)) for (subset, verdict), n in agreed.items()
            if n >= SUPPORT * len(labelled) and n >= CONFIDENCE * seen[subset]}


def test_mined_rules_and_verdicts(spark):
    """URLs made up for the test; in some, the deciding token is the twentieth of the path."""
    rng = random.Random(9)

    def rare(n):
        return ["".join(rng.choices("abcdefgh", k=9)) for _ in range(n)]

    made = []
    for _ in range(600):
        bad = rng.random() < 0.5
        deep = [*rare(19), "spam" if bad else "news", *rare(2)]
        flat = [rng.choice(["offer", "list12"] if bad else ["about", "list7"]), *rare(1)]
        host = rng.choice(["a.example.org", "b.example.org"]) if rng.random() < 0.6 else rng.choice(["shop.net", "www.net"])
        prefix = ["es" if bad else "fr"] if host.endswith("org") else []
        made.append(f"http://{host}/{'/'.join([*prefix, *(deep if rng.random() < 0.5 else flat)])}")
    made = sorted(set(made))
    pages = spark.createDataFrame(list(enumerate([*made, made[0], made[-1]])), "page_id long, url string")
    got = urls.judge_urls(pages, min_support=SUPPORT, min_confidence=CONFIDENCE).collect()
    labelled = [(_tokens(u), "block" if ".org/es/" in u else "allow") for u in made if ".org/" in u]
    rules = _mined(labelled)
    stored = urls.mine_rules(spark.createDataFrame([(sorted(t), v) for t, v in labelled], "tokens array<string>, verdict string"), SUPPORT, CONFIDENCE)
    assert {(tuple(r["tokens"]), r["verdict"]): (r["confidence"], r["support"]) for r in stored.collect()} == {
        k: pytest.approx(v) for k, v in rules.items()}
    assert (("path:spam",), "block") in rules

    def verdict(url):
        if ".org/" in url:
            return "block" if ".org/es/" in url else "allow"
        fits = [(c, len(t), s, " ".join(t), v) for (t, v), (c, s) in rules.items() if _tokens(url).issuperset(t)]
        return max(fits)[-1] if fits else "allow"

    by_id = dict(enumerate([*made, made[0], made[-1]]))
    assert {r["page_id"]: r["verdict"] for r in got} == {i: verdict(u) for i, u in by_id.items()}
    assert {r["verdict"] for r in got if r["rule"] is None} == {"allow", "block"}


def test_copies_invert_the_distribution(spark):
    """Documents made up for the test; the uniform number of each is read from Spark, the rest is plain Python."""
    rows = [(i, "x" * (1 + i % 50), ("big", "small", None, "empty")[0 if i % 10 else 1 + i // 10 % 3]) for i in range(2000)]
    rows = [(i, None if s == "empty" else t, s) for i, t, s in rows]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in [*rows, rows[5]]:
        sizes[source or ""] += len(text or "")
    weights = sum(math.sqrt(n) for n in sizes.values())
    rates = {s: math.sqrt(n) / weights * sum(sizes.values()) / n if n else 1.0 for s, n in sizes.items()}
    assert {r["source"]: r["rate"] for r in mixing.repetition_rates(docs).collect()} == pytest.approx(rates)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", F.coalesce("text", F.lit(""))), 11) * F.lit(2.0 ** -53)
    expected = Counter()
    for row in docs.select("doc_id", "source", uniform.alias("u")).collect():
        rate, copies = rates[row["source"] or ""], 0
        p = total = math.exp(-rate)
        while total <= row["u"]:
            copies += 1
            p *= rate / copies
            total += p
        expected[row["doc_id"]] += copies
    assert Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect()) == +expected
