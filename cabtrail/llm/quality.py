"""Quality rules whose cutoffs come with a guarantee about good documents.

A rule rejects a document when a measure of its text exceeds a cutoff. For each stratum
(a language) the strictest cutoff is chosen at which labelled good documents prove, by an
exact binomial test, that the rule rejects no more than a stated share of good documents.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.session import run_dir

#: White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Measures that rules test, each a share between 0 and 1 or above.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def text_measures(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: words, characters in words, symbols, lines, repeated lines and repeated words.

    A word counts as repeated if it lies in a window of three words that the text holds
    twice or more; windows are compared by a 64-bit hash. Null counts as no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    trimmed = F.trim(text, F.lit(SPACE))
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
    split = docs.select(*keep, F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"), lines.alias("lines"),
                        F.when(trimmed != "", F.split(trimmed, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>")).alias("words"))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    hashed = split.select(*keep, n.cast("long").alias("n_words"), "n_symbols",
                          F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          windows.alias("windows"))
    # Most texts repeat no window, which a hash set tells; only the others are sorted.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    same = lambda i, j: F.coalesce(F.get("windows", i).h == F.get("windows", j).h, F.lit(False))
    repeated = F.filter("windows", lambda w, i: same(i, i - 1) | same(i, i + 1))
    placed = (hashed.withColumn("windows", ordered)
              .withColumn("at", F.sort_array(F.transform(repeated, lambda w: w.at))).drop("windows"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda seen, at: F.struct(
        (seen.words + at + 3 - F.greatest(at, seen.end)).alias("words"), (at + 3).alias("end")), lambda seen: seen.words)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def _log_factorial(n: Column) -> Column:
    """Exact to double precision: a product up to 20, Stirling's series beyond."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X binomial in ``n`` trials of probability ``share``; 1 where k exceeds the mean.

    Terms are added downwards from k until they no longer change a double.
    """
    log_top = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
               + k * math.log(share) + (n - k) * math.log1p(-share))
    steps = F.least(k, (100 + 12 * F.sqrt(n)).cast("long"))
    ratio = lambda j: j / (n - j + 1) * ((1 - share) / share)
    terms = F.aggregate(F.sequence(F.lit(0).cast("long"), steps), F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
                        lambda acc, i: F.struct((acc.sum + acc.term).alias("sum"), (acc.term * ratio(k - i)).alias("term")),
                        lambda acc: acc.sum)
    return F.when(k <= n * share, F.exp(log_top) * terms).otherwise(F.lit(1.0))


def controlled_cutoffs(good: DataFrame, stratum: str = "lang", max_rejected: float = 0.05, risk: float = 0.05) -> DataFrame:
    """The strictest safe cutoff per stratum and measure, from the measures of good documents.

    With probability ``1 - risk``, all rules together reject at most ``max_rejected`` of the
    good documents of every stratum: each rule gets an equal part of that share, and each
    stratum and rule an equal part of the risk (Bonferroni). Within one rule, cutoffs are
    tested from lax to strict up to the first that fails, which costs no further risk. A
    stratum with too few good documents gets no cutoff, so its rules reject nothing.
    """
    share = max_rejected / len(MEASURES)
    rules = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.expr(e).alias("value")) for m, e in MEASURES.items()]))
    values = good.select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), rules.alias("r")).select("stratum", "r.*")
    exceeding = F.array(*[F.count_if(F.col("value") > c).alias(str(c)) for c in CUTOFFS])
    tests = (values.groupBy("stratum", "measure").agg(F.count(F.lit(1)).alias("n"), exceeding.alias("over"))
             .select("*", F.posexplode("over").alias("i", "k"))
             .withColumn("cutoff", F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("i") + 1)))
    rules_tested = values.select("stratum").distinct().agg((F.count(F.lit(1)) * len(MEASURES)).alias("n_rules"))
    safe = tests.crossJoin(F.broadcast(rules_tested)).filter(binomial_tail(F.col("k"), F.col("n"), share) <= risk / F.col("n_rules"))
    return safe.groupBy("stratum", "measure").agg(F.min("cutoff").alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its measures, whether it fails the fixed rules, and whether it is kept.

    Fixed rules reject fewer than 50 words, or more than half of the words repeated. The
    rest is kept unless a measure exceeds its stratum's controlled cutoff. ``labels`` has
    ``doc_id`` and ``quality``, 1 for good; other values and documents do not count.
    """
    stored = run_dir(docs.sparkSession, "quality")
    text_measures(docs, keep=("doc_id", "lang")).write.parquet(stored)
    measured = docs.sparkSession.read.parquet(stored)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = labels.filter("quality = 1").select("doc_id").distinct()
    cutoffs = (controlled_cutoffs(measured.filter(~failed).join(good, "doc_id", "left_semi"))
               .groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.first("cutoff")))
    limits = cutoffs.select("stratum", *[F.col(m).alias(f"max_{m}") for m in MEASURES])
    exceeds = F.greatest(*[F.coalesce(F.expr(e) > F.col(f"max_{m}"), F.lit(False)) for m, e in MEASURES.items()])
    return (measured.join(limits, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~failed & ~exceeds).alias("kept")))
