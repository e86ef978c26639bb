"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each rule rejects documents in which a measured share is above a cutoff. For every
stratum (a language, say) and rule, the cutoffs are tried from the loosest to the
strictest on all documents labelled good, and the strictest one is taken before the
first that fails an exact binomial test of "more than the allowed share of good
documents is rejected". The error level is divided by the number of rules and strata,
and the allowed share by the number of rules. So with the stated confidence, in no
stratum do all rules together reject more than ``false_rejection`` of good documents.
Nothing else is learned from the labels, so all of them serve as the holdout.

Null and empty texts have no words and fail the base rule. A stratum without enough
good documents to prove any cutoff only has the base rule; null is a stratum of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from motionframe.llm.common import let, saved, words

WINDOW = 8

#: Measured share -> cutoffs, loosest first.
RULES = {
    "symbol_share": (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "shouting_share": (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "repeated_word_share": (0.28, 0.25, 0.2, 0.15, 0.1),
}


def _repeated_words(w: Column) -> Column:
    """Words that lie in a window of eight words found at least twice."""

    def covered(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda x, i: F.coalesce(F.get(windows, i - 1)["key"] == x["key"], F.lit(False))
            | F.coalesce(F.get(windows, i + 1)["key"] == x["key"], F.lit(False)),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(
                    s,
                    lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))),
                ),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    def search(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(keys, lambda x, i: F.struct(x.alias("key"), i.alias("at")))), covered)
        )

    def joined(hashes: Column, ahead: int) -> Column:
        """Each hash combined with the one ``ahead`` places on; the last ones are of no use."""
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + ahead))))

    # Hashes of 1, 2, 4, then 8 words.
    hashes = F.transform(w, lambda x: F.xxhash64(x))
    for ahead in (1, 2, 4):
        hashes = joined(hashes, ahead)
    return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(
        let(F.slice(hashes, F.lit(1), F.size(w) - (WINDOW - 1)), search)
    )


def measures(text: Column) -> Column:
    """Struct of the counts that rules use, over the whole text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"),
        ),
    )
    return let(
        F.struct(counts.alias("w"), of_lines.alias("l")),
        lambda x: F.struct(
            x["w"]["n_words"].alias("n_words"),
            x["w"]["word_chars"].alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.greatest(F.coalesce(x["l"]["again"], F.lit(0)), F.lit(0)).cast("long").alias("n_dup_lines"),
            x["w"]["n_repeat_words"].alias("n_repeat_words"),
            F.coalesce(F.regexp_count(text, F.lit("[!?]")), F.lit(0)).cast("long").alias("n_marks"),
            F.greatest(F.coalesce(x["l"]["n"], F.lit(0)), F.lit(0)).cast("long").alias("n_lines"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Under 20 words, or over 30% of the words in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _shares(m: Column) -> dict[str, Column]:
    over = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))
    return {
        "symbol_share": over("n_symbols", "n_words"),
        "shouting_share": over("n_marks", "n_words"),
        "duplicate_line_share": over("n_dup_lines", "n_lines"),
        "repeated_word_share": over("n_repeat_words", "n_words"),
    }


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x of at least 1, by Stirling's series at x + 7."""
    y, steps = x + 7, F.lit(0.0)
    for i in range(7):
        steps = steps + F.log(x + i)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - steps


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p); 1 where k is at or above the mean.

    Sums downwards from k. Terms over 12 standard deviations further add nothing
    to a double and are left out, so large counts need few terms.
    """
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 50).cast("long")
    sums = F.aggregate(
        F.when(terms >= 1, F.sequence(F.lit(1).cast("long"), terms)).otherwise(F.array().cast("array<long>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, j: let(
            acc["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p),
            lambda t: F.struct(t.alias("term"), (acc["total"] + t).alias("total")),
        ),
        lambda acc: acc["total"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * sums))


def proven_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejection: float = 0.02,
    confidence: float = 0.95,
) -> DataFrame:
    """One row per stratum: its good documents and, per rule, the proven cutoff or null.

    ``measured`` has doc_id, the stratum and the struct ``measures``; ``labels`` has doc_id
    and quality (1 is good). A document labelled both ways is not good.
    """
    good = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("least")).where("least = 1").select("doc_id")
    )
    shares = _shares(F.col("measures"))
    passing = measured.where(~base_failed(F.col("measures")))
    counts = (
        passing.select("doc_id", F.col(stratum).alias("stratum"), *(s.alias(r) for r, s in shares.items()))
        .join(good, "doc_id")
        .groupBy("stratum")
        .agg(
            F.count("*").alias("n_good"),
            *(
                F.array(*(F.count_if(F.col(rule) > cut) for cut in cuts)).alias(rule)
                for rule, cuts in RULES.items()
            ),
        )
        .withColumn("strata", F.count("*").over(Window.partitionBy()))
    )
    allowed, level = false_rejection / len(RULES), (1 - confidence) / len(RULES)

    def strictest(rule: str, cuts: tuple[float, ...]) -> Column:
        proven = F.transform(
            F.col(rule), lambda k: binomial_tail(F.col("n_good"), k, allowed) <= level / F.col("strata")
        )
        grid = F.array(*map(F.lit, cuts))
        return let(
            F.array_position(proven, F.lit(False)).cast("int"),
            lambda first: F.get(grid, F.when(first == 0, F.lit(len(cuts) - 1)).otherwise(first - 2)),
        )

    return counts.select("stratum", "n_good", *(strictest(r, c).alias(r) for r, c in RULES.items()))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed``, ``failed_rules`` and ``kept``."""
    per_rule = cutoffs.select(F.col("stratum").alias("_of"), F.struct(*RULES).alias("_cuts"))
    shares = _shares(F.col("measures"))
    failed = F.filter(
        F.array(*(F.when(shares[r] > F.col("_cuts")[r], F.lit(r)) for r in RULES)), lambda x: x.isNotNull()
    )
    return (
        measured.join(per_rule, F.col(stratum).eqNullSafe(F.col("_of")), "left")
        .withColumn("base_failed", base_failed(F.col("measures")))
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_of", "_cuts")
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document; ``docs`` has doc_id, text and lang."""
    measured = saved(docs.select("doc_id", "lang", measures(F.col("text")).alias("measures")), "quality")
    cutoffs = saved(proven_cutoffs(measured, labels), "quality-cutoffs")
    return judge(measured, cutoffs).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
        "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept", "failed_rules",
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that every rule keeps, with the columns they came with.

    Texts are measured again for the verdict, which takes less than a written copy of all texts.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    measured = docs.select(row, "doc_id", "lang", measures(F.col("text")).alias("measures"))
    cutoffs = saved(proven_cutoffs(saved(measured.drop("row"), "quality"), labels), "quality-cutoffs")
    return judge(measured, cutoffs).where("kept").select("row.*")
