"""Quality rules: shape counts, and divergence from the usual text of a language.

Every document gets a histogram of character classes and one of the common
words of its language.  The references are the same histograms summed over all
documents of that language.  A document whose Jensen-Shannon distance to a
reference exceeds the limit is rejected, and so is one that has far fewer common
words than its language, such as a text in another language; documents too short
for a stable histogram are not judged by it.

Defined cases: a null text has no words and fails the length rule; a null
language is a language of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import SPACE, by_document, small_side, staged, text_hash, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Character classes by name, in the order in which they are taken out of a text; the rest is one more class.
CHAR_CLASSES = {
    "lower": r"\p{Ll}",
    "space": SPACE,
    "upper": r"\p{Lu}",
    "sentence": r".,;:!?'\"()\-",
    "digit": r"\p{Nd}",
}


def _repeated_word_count(word_list: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice."""
    starts_of_windows = F.sequence(F.lit(0), F.size(word_list) - 3)
    hashes = F.transform(starts_of_windows, lambda i: F.xxhash64(
        F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2)))
    may_repeat = F.transform(F.array(hashes), lambda h: F.size(F.array_distinct(h)) < F.size(h))[0]
    windows = F.transform(starts_of_windows, lambda i: F.struct(F.concat_ws(
        " ", F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2)).alias("w"), i.alias("at")))

    def repeated_starts(ordered: Column) -> Column:
        same = F.zip_with(F.slice(ordered, 1, F.size(ordered) - 1), F.slice(ordered, 2, F.size(ordered)),
                          lambda a, b: a["w"] == b["w"])
        either = F.transform(F.array(same), lambda s: F.zip_with(
            F.concat(s, F.array(F.lit(False))), F.concat(F.array(F.lit(False)), s), lambda a, b: a | b))[0]
        hits = F.filter(F.zip_with(ordered, either, lambda a, hit: F.when(hit, a["at"])), lambda at: at.isNotNull())
        return F.sort_array(hits)

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, state, lambda acc, at: F.struct(
            (acc["n"] + at + 3 - F.greatest(acc["end"], at)).alias("n"), (at + 3).alias("end")), lambda acc: acc["n"])

    # A one-element array binds a value once, so that no lambda computes it again for each element.
    exact = F.transform(F.transform(F.array(F.sort_array(windows)), repeated_starts), covered)[0]
    return F.when(F.size(word_list) < 4, 0).when(may_repeat, exact).otherwise(0).cast("long")


def common_words(documents: DataFrame, n_common: int = 24) -> DataFrame:
    """``(lang, common)``: the commonest words of each language over all documents, in lower case."""
    counts = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words(F.lower("text"))).alias("word")
                              ).groupBy("lang", "word").count()
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= n_common)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def measure(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Shape counts and both histograms, as counts, for every document row."""
    docs = documents.select("doc_id", text_hash().alias("text_hash"), F.coalesce("lang", F.lit("")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text"))
    # Each class is counted by what its removal leaves, so only the first pass sees the whole text.
    left, sizes = docs.withColumn("rest0", F.col("text")), []
    for i, char_class in enumerate(CHAR_CLASSES.values()):
        left = left.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", f"[{char_class}]+", ""))
        sizes.append(F.length(f"rest{i}") - F.length(f"rest{i + 1}"))
    rest = F.col(f"rest{len(CHAR_CLASSES)}")
    counted = left.select(
        "doc_id", "text_hash", "lang", "text", F.array(*sizes, F.length(rest)).alias("classes"),
        (F.length(rest) - F.length(F.regexp_replace(rest, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        words(F.col("text")).alias("word_list"), words(F.lower("text")).alias("lower_words"))
    listed = counted.join(common, "lang", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE}]")))
    repeated_lines = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    space = list(CHAR_CLASSES).index("space")
    return listed.select(
        "doc_id", "text_hash", "lang", F.size("word_list").cast("long").alias("n_words"),
        (F.length("text") - F.col("classes")[space]).cast("long").alias("word_chars"), "n_symbols",
        repeated_lines.cast("long").alias("n_dup_lines"),
        _repeated_word_count(F.col("word_list")).alias("n_repeat_words"), F.length("text").alias("chars"), "classes",
        F.transform("common", lambda w: F.size("lower_words") - F.size(F.array_remove("lower_words", w))).alias("common_counts"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _with_rest(shares: Column) -> Column:
    """Add the share of everything that is not listed."""
    return F.transform(F.array(shares), lambda s: F.concat(s, F.array(
        F.greatest(1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))))[0]


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, between 0 and 1) of two arrays of shares."""
    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """``(lang, class_shares, common_shares)``: the histograms of all documents of a language together."""
    def summed(name: str) -> DataFrame:
        each = measured.select("lang", F.posexplode(name).alias("at", "n")).groupBy("lang", "at").agg(F.sum("n").alias("n"))
        return each.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "n"))), lambda x: x["n"]).alias(name))

    totals = measured.groupBy("lang").agg(F.sum("chars").alias("chars"), F.sum("n_words").alias("n_words"))
    sums = totals.join(summed("classes"), "lang", "left").join(summed("common_counts"), "lang", "left")
    return sums.select("lang", _shares(F.col("classes"), F.col("chars")).alias("class_shares"),
                       _with_rest(_shares(F.col("common_counts"), F.col("n_words"))).alias("common_shares"))


def _lack_of_common_words(shares: Column, reference: Column) -> Column:
    """Distance of the common words' share, taken together, from a reference with more of them; else 0.

    It varies less between short texts than the distance over single words does.
    """
    def two(x: Column) -> Column:
        return F.array(1 - F.element_at(x, -1), F.element_at(x, -1))

    fewer = F.element_at(shares, -1) > F.element_at(reference, -1)
    return F.when(fewer, js_distance(two(shares), two(reference))).otherwise(0.0)


def judge_quality(documents: DataFrame, max_class_distance: float = 0.25, min_class_chars: int = 200,
                  max_word_distance: float = 0.45, min_word_count: int = 50, max_lack: float = 0.3) -> DataFrame:
    """Shape counts, distances and the verdict ``kept`` for every document row."""
    common = small_side(staged(common_words(documents), "common-words"))
    measured = staged(measure(documents, common), "document-measures")
    references = small_side(staged(language_references(measured), "language-references"))
    word_shares = _with_rest(_shares(F.col("common_counts"), F.col("n_words")))
    usual_shares = F.coalesce("common_shares", F.array(F.lit(1.0)))
    judged = measured.join(references, "lang", "left").select(
        *measured.columns,
        js_distance(_shares(F.col("classes"), F.col("chars")), F.col("class_shares")).alias("class_distance"),
        js_distance(word_shares, usual_shares).alias("word_distance"),
        _lack_of_common_words(word_shares, usual_shares).alias("lack"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    strange = (((F.col("chars") >= min_class_chars) & (F.col("class_distance") > max_class_distance))
               | ((F.col("n_words") >= min_word_count)
                  & ((F.col("word_distance") > max_word_distance) | (F.col("lack") > max_lack))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & ~strange).alias("kept"),
                         "class_distance", "word_distance", "text_hash")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return by_document(documents, judge_quality(documents).where("not kept"), "left_anti")
