"""The byte transducer and the filter report against plain Python, on texts made up for the test."""

import random
import re
from itertools import permutations

from marquee.llm import filteraudit
from marquee.llm.wordscan import scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_scan_counts():
    rng = random.Random(5)
    alphabet = [*"aAbB #$é中\n\t\x0b😀|  x", " ", "\x00"]
    batches = [["".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 50, 300]))) for _ in range(n)] for n in range(60)]
    long = "x" * 64
    batches.append([f"{long[1:]} {long} {long}y {long}y {long}z {long}", long * 4 + " " + long * 4 + " " + long * 3 + "y" * 64])
    for texts in batches:
        got = zip(*(scan([t.encode() for t in texts])[c].tolist() for c in filteraudit.COUNTS), strict=True)
        assert list(got) == [_counts(t) for t in texts]


def _fails(doc_id, text, rows):
    words, distinct, capitals, points, symbols = _counts(text)
    copy = any((other or "") == text and i < doc_id for i, other, _, _ in rows)
    return {f for f, bad in zip("ABCDE", (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points, symbols > 0, copy),
                                strict=True) if bad}


def _report(rows, labels):
    """Apply the filters one by one, in every order."""
    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    out = {}
    for part in {lang or "" for *_, lang, _ in rows}:
        docs = [(i, _fails(i, text or "", rows)) for i, text, lang, _ in rows if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                redundant = sum(f in fails for _, fails in docs) - len(gone)
                left = [(i, fails) for i, fails in left if f not in fails]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails == {f} for _, fails in docs),
                                                   sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_report_equals_plain_filtering(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]

    def prose(n, pool=words):
        return " ".join(rng.choices(pool, k=n))

    texts = [None, "", " ", *[prose(rng.choice([20, 120, 150]), rng.choice([words, words[:60]])) for _ in range(30)],
             prose(120).upper(), prose(130) + " | #", prose(3000)]
    texts += rng.choices(texts, k=25) + [texts[5]] * 10
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "own") for i, t in enumerate(rng.sample(texts, len(texts)))]
    rows += [rows[7], rows[7], rows[40]]  # repeated rows count each
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 80, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filteraudit.audit_filters(docs, marks).collect()}
    assert got == _report(rows, labels)
    assert len(got) == 120 * 5 * len({lang or "" for *_, lang, _ in rows})
    assert filteraudit.audit_filters(docs.limit(0), marks).count() == 0
    assert filteraudit.audit_filters(docs, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
