"""Quality rules that vote: weak supervision in place of filters that must all pass.

Each rule looks at one measure of a text and votes good or bad, or abstains.  Several rules of different strictness observe
each defect, so a single bad vote can be outvoted.  How far each rule can be trusted is estimated from the votes
alone: a text is either good or has one of the defects, and expectation-maximisation fits how common each of these
classes is and how every rule votes in it.  A text is kept if its votes make it more likely good than not.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\f\r"

#: For each rule the defect that it observes, its measure, and the limits between which it abstains (good up to, bad from).
RULES: dict[str, tuple[str, Callable[[Column], Column], float, float]] = {
    "symbols": ("symbols", lambda m: m["n_symbols"] / m["n_words"], 0.02, 0.1),
    "many symbols": ("symbols", lambda m: m["n_symbols"] / m["n_words"], 0.1, 0.3),
    "share of symbols": ("symbols", lambda m: m["n_symbols"] / m["word_chars"], 0.005, 0.02),
    "repetition": ("repetition", lambda m: m["n_repeat_words"] / m["n_words"], 0.1, 0.2),
    "much repetition": ("repetition", lambda m: m["n_repeat_words"] / m["n_words"], 0.2, 0.5),
    "repeated lines": ("repetition", lambda m: m["n_dup_lines"] / m["n_lines"], 0.3, 0.5),
    "capitals": ("shouting", lambda m: m["n_capitals"] / m["word_chars"], 0.15, 0.3),
    "many capitals": ("shouting", lambda m: m["n_capitals"] / m["n_words"], 0.8, 2),
    "exclamations": ("shouting", lambda m: m["n_exclamations"] / m["n_words"], 0.03, 0.1),
    "many exclamations": ("shouting", lambda m: m["n_exclamations"] / m["word_chars"], 0.02, 0.05),
    # Odd words support any defect, but are none by themselves.
    "word length": ("", lambda m: F.abs(F.log(m["word_chars"] / m["n_words"] / 5.5)), 0.5, 0.8),
}
OBSERVED = tuple(defect for defect, _, _, _ in RULES.values())
#: Texts that the first assumptions about a class are worth.
PRIOR = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def measures(text: Column) -> Column:
    """Counts of a whole text, as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(words, lambda w: let(lines, lambda ln: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(ln).cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"))))


def repeated_words(words: Column, n: int = 5) -> Column:
    """How many words lie in a run of ``n`` words that the text has twice or more; runs are told apart by 64-bit hash."""
    runs = F.slice(F.transform(words, lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(n)])),
                   F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        again = let(placed, lambda p: F.filter(p, lambda run, i: (
            F.coalesce(F.get(p, i - 1)["run"] == run["run"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["run"] == run["run"], F.lit(False)))))
        places = F.sort_array(F.transform(again, lambda run: run["at"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(n), F.coalesce(F.get(p, i + 1) - at, F.lit(n)))),
            F.lit(0), lambda total, own: total + own))

    return let(runs, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def votes(measured: Column) -> list[Column]:
    """Each rule's vote: 1 good, 0 bad, 2 where it abstains; all rules abstain on a text without words."""
    cast = []
    for _, measure, good, bad in RULES.values():
        value = measure(measured)
        cast.append(F.when(measured["n_words"] == 0, 2).when(value <= good, 1).when(value >= bad, 0).otherwise(2))
    return cast


def fit_votes(counts: dict[tuple[int, ...], int], observed: tuple[str, ...] = OBSERVED,
              rounds: int = 200) -> tuple[list[float], list[list[list[float]]]]:
    """Fit the classes to how often each combination of votes occurs.

    Class 0 holds the good texts, and each defect that rules observe has a class, in the order of ``observed``.  All that
    is assumed of them is that most texts are good and that the rules of a defect mostly vote bad on it; this counts as
    much as PRIOR texts of each class.  Returns the share of each class, and by class and rule the shares of the votes 0, 1
    and 2.
    """
    defects = [defect for defect in dict.fromkeys(observed) if defect]
    sizes = [0.8] + [0.2 / len(defects)] * len(defects)
    shares = [[[0.7, 0.1, 0.2] if own == defect else [0.05, 0.75, 0.2] for own in observed] for defect in [None, *defects]]
    assumed = [[[PRIOR * x for x in own] for own in by_rule] for by_rule in shares]
    for _ in range(rounds if counts else 0):
        totals = [PRIOR * len(defects) * size for size in sizes]
        sums = [[own.copy() for own in by_rule] for by_rule in assumed]
        for combination, count in counts.items():
            for c, likely in enumerate(class_chances(combination, sizes, shares)):
                totals[c] += count * likely
                for r, v in enumerate(combination):
                    sums[c][r][v] += count * likely
        sizes = [total / sum(totals) for total in totals]
        shares = [[[x / sum(own) for x in own] for own in by_rule] for by_rule in sums]
    return sizes, shares


def class_chances(combination: tuple[int, ...], sizes: list[float], shares: list[list[list[float]]]) -> list[float]:
    """How likely a text with these votes belongs to each class."""
    joint = [size * math.prod(own[r][v] for r, v in enumerate(combination))
             for size, own in zip(sizes, shares, strict=True)]
    return [x / sum(joint) for x in joint]


def judge_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Measure every text and judge it by the rules' votes.

    ``docs`` needs ``text``.  Returns ``doc`` (a struct of the named columns, or all), ``measures`` (see
    :func:`measures`), ``base_failed`` (fewer than ten words, or over a fifth of the words in repeated runs),
    ``p_good`` (the probability that the text is good) and ``kept``.  Null texts and texts without a word fail.
    """
    row = F.struct(*[docs[c] for c in columns or docs.columns])
    measured = stored(docs.select(row.alias("doc"), measures(docs["text"]).alias("measures")), "measured")
    names = [f"vote{i}" for i in range(len(RULES))]
    voted = measured.select("*", *[v.alias(n) for v, n in zip(votes(F.col("measures")), names, strict=True)])
    # At most three to the power of the number of rules, however many documents there are.
    counts = {tuple(row[n] for n in names): row["count"] for row in voted.groupBy(*names).count().collect()}
    fitted = fit_votes(counts)
    verdicts = [(*combination, class_chances(combination, *fitted)[0]) for combination in counts]
    table = docs.sparkSession.createDataFrame(verdicts, ", ".join(f"{n} int" for n in names) + ", p_good double")
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (voted.join(F.broadcast(table), names).drop(*names)
            .withColumn("base_failed", (words < 10) | (100 * repeated > 20 * words))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    return judge_documents(docs).where("kept").select("doc.*")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The measures and the verdict of every document of a table folder."""
    judged = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"), ["doc_id"])
    return judged.select("doc.doc_id", *[f"measures.{name}" for name in
                                         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "p_good")
