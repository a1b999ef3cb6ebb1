"""Quality filtering of texts by weak supervision.

Simple rules look at each text and vote that it is good (1) or bad (-1), or abstain (0). None is
reliable alone and none must pass. Expectation-maximisation finds, from how the rules agree with
each other over all texts, how accurate each one is, and a text's probability of being good
follows from its votes weighted by these accuracies. No labels are needed.

The model is fitted on the counts of the distinct vote patterns, of which there are at most
three to the power of the number of rules, however many texts there are.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.session import stage

# Frequent short words of English, French, German and Spanish prose.
FUNCTION_WORDS = (
    "the of and to in is that for with as on are be this "
    "le la les de des et un une que pour dans est du qui "
    "der die das und von mit den ist im zu ein nicht auf "
    "el los las en y se con por para del al su no"
).split()

# What each rule's accuracy starts from, and the bounds that keep a rule from deciding alone.
START_ACCURACY, LEAST_ACCURACY, MOST_ACCURACY = 0.8, 0.55, 0.95
MOST_ROUNDS = 25


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document as a struct ``doc`` of the columns to keep (all), and measures of its text.

    Words are stretches of characters other than ASCII white space. ``n_repeat_words`` counts
    the words in runs of three that occur twice or more in the text, which are compared by
    64-bit hashes. A null text has no words.
    """
    first = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"), F.coalesce(text, F.lit("")).alias("text")
    )
    split = first.select(
        "doc",
        "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = split.select(
        "*", F.size("words").alias("n"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    )
    # Runs of three words, by the hashes of their words.
    threes = F.arrays_zip("hashes", _from("hashes", 2), _from("hashes", 3))
    all_runs = F.slice(threes, 1, F.greatest(F.col("n") - 2, F.lit(0)))
    runs = hashed.select("*", F.transform(all_runs, lambda run: F.xxhash64(run)).alias("runs"))
    # Where the runs that occur more than once begin; most texts have none and need no sorting.
    numbered = F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))
    repeating = F.size(F.array_distinct("runs")) < F.size("runs")
    by_value = runs.drop("hashes").withColumn(
        "by_value", F.when(repeating, F.sort_array(numbered)).otherwise(F.slice(numbered, 1, 0))
    )
    neighbours = F.zip_with(
        "by_value",
        _from("by_value", 2),
        lambda one, other: F.when(one["run"] == other["run"], F.array(one["at"], other["at"])),
    )
    repeated = by_value.drop("runs").withColumn(
        "starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(neighbours))))
    )
    # A run adds three words, or fewer where the next repeated one begins within it.
    added = F.zip_with(
        "starts", _from("starts", 2), lambda at, following: F.coalesce(F.least(following - at, F.lit(3)), F.lit(3))
    )
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    plain = F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"))
    return repeated.select(
        "doc",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0), lambda total, words: total + words).cast("long").alias("n_repeat_words"),
        letters.cast("long").alias("n_letters"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        plain.cast("long").alias("n_plain_words"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, FUNCTION_WORDS)))).alias("n_function_words"),
    )


def _from(array: str, start: int) -> Column:
    return F.slice(array, start, F.greatest(F.size(array), F.lit(1)))


def rules() -> dict[str, Column]:
    """The rules' votes over the measures: 1 for good, -1 for bad, 0 to abstain.

    A rule votes for a text only where what it looks at is a mark of prose. That a text has no
    copied lines, for one, says little.
    """
    n_words, n_chars = (F.greatest(n, F.lit(1)) for n in ("n_words", "word_chars"))
    symbols, letters = F.col("n_symbols") / n_words, F.col("n_letters") / n_chars
    plain, word_length = F.col("n_plain_words") / n_words, F.col("word_chars") / n_words

    def vote(bad: Column, good: Column | None = None) -> Column:
        votes = F.when(bad, -1)
        return (votes if good is None else votes.when(good, 1)).otherwise(0)

    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "letters": vote(letters < 0.85, letters > 0.93),
        "plain_words": vote(plain < 0.7, plain > 0.9),
        "function_words": vote(F.col("n_function_words") < 2, F.col("n_function_words") >= 4),
        "word_length": vote((word_length < 3) | (word_length > 12)),
        "capitals": vote(F.col("n_capitals") > 0.3 * n_chars),
        "copied_lines": vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repetition": vote(F.col("n_repeat_words") > 0.3 * F.col("n_words")),
    }


def _log_odds(accuracy: dict[str, float], good_share: float) -> Column:
    weights = {rule: math.log(a / (1 - a)) for rule, a in accuracy.items()}
    prior = math.log(good_share / (1 - good_share))
    return reduce(add, (F.col(rule) * weight for rule, weight in weights.items()), F.lit(prior))


def _probability(accuracy: dict[str, float], good_share: float) -> Column:
    return 1 / (1 + F.exp(-_log_odds(accuracy, good_share)))


def fit(votes: DataFrame, names: list[str]) -> tuple[dict[str, float], float]:
    """Each rule's accuracy where it votes, and the share of good texts, from votes alone."""
    patterns = stage(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("texts")), "vote-patterns")
    accuracy, good_share = dict.fromkeys(names, START_ACCURACY), 0.5
    for _ in range(MOST_ROUNDS):
        expected = patterns.withColumn("good", _probability(accuracy, good_share))
        right = {rule: F.when(F.col(rule) > 0, F.col("good")).otherwise(1 - F.col("good")) for rule in names}
        found = expected.agg(
            *(
                F.try_divide(
                    F.sum(F.col("texts") * F.abs(rule) * right[rule]), F.sum(F.col("texts") * F.abs(rule))
                ).alias(rule)
                for rule in names
            ),
            F.try_divide(F.sum(F.col("texts") * F.col("good")), F.sum("texts")).alias("good_share"),
        ).first()
        before = accuracy
        accuracy = {
            rule: START_ACCURACY if found[rule] is None else min(max(found[rule], LEAST_ACCURACY), MOST_ACCURACY)
            for rule in names
        }
        good_share = min(max(found["good_share"] or 0.5, 0.05), 0.95)
        if max(abs(accuracy[rule] - before[rule]) for rule in names) < 1e-4:
            break
    return accuracy, good_share


def judged(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``measured`` with ``good``, the probability that the text is good, and ``kept``.

    A text fails outright, as ``base_failed`` says, if it has fewer than 50 words or more than
    half of them lie in repeated runs. Of the others those are kept that are more likely good
    than bad. Every input row gives one row.
    """
    votes = rules()
    # Written, not only to be read twice: a filter on the verdict would otherwise be evaluated
    # below the measures, and each of them again for every place that names it.
    rows = stage(measured(docs, text, keep).withColumns(votes), "quality-votes")
    accuracy, good_share = fit(rows, list(votes))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        rows.withColumn("good", _probability(accuracy, good_share))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("good") >= 0.5))
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, with their columns unchanged."""
    return judged(docs, text).where("kept").select("doc.*")
