"""Secrets in texts: known forms by pattern, and other random-looking strings by tests.

A string of 20 characters or more that could be hexadecimal, base 32 or base 64 is tested for
being random in the alphabet it seems to use: a chi-squared test of even symbol frequencies, a
runs test of symbols from the upper and lower half of the alphabet, and a test of the correlation
between neighbours, combined by Fisher's method. Random strings have p-values spread evenly from
0 to 1, while identifiers, paths and long words have p-values near 0. So how many random strings
there are can be read off the upper half of the p-values, and with it the share of false
discoveries above any cut. The cut is set for each class of lengths, because short strings are
harder to tell apart. Strings without a digit are not tested, so random strings of letters only are
not found unless they have a known form.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.session import stage

# Name, pattern, and least length of its first group (the value) for each known form.
KNOWN_FORMS = (
    (
        "assign",
        r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
# Characters without which a text cannot hold a form, which spares most texts the pattern.
HINTS = {"assign": "[:=]", "access": "AKIA"}
RANDOM = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])([A-Za-z0-9+/_-]{20,}+)={0,2}"

ALPHABETS = (
    ("^[0-9a-f]+$", string.digits + "abcdef"),
    ("^[0-9A-F]+$", string.digits + "ABCDEF"),
    ("^[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    ("^[A-Z0-9]+$", string.digits + string.ascii_uppercase),
    ("^[a-z0-9]+$", string.digits + string.ascii_lowercase),
    ("^[A-Za-z0-9]+$", string.digits + string.ascii_letters),
    ("[_-]", string.digits + string.ascii_letters + "_-"),
    ("", string.digits + string.ascii_letters + "+/"),
)
# Where classes of lengths begin, the p-value bins, and the share of false discoveries allowed.
LENGTH_CLASSES = (20, 28, 40, 64)
BINS = 20
FALSE_DISCOVERIES = 0.05

_SPANS = "array<struct<start:int,form:int,end:int,value:string>>"


def _spans(text: str, form: int, pattern: str, hint: str | None) -> Column:
    """All matches as (start, form, end, value), in code points, from left to right."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"),
    )

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(form).alias("form"), end.alias("end"), part["value"].alias("value"))
        return F.when(
            part["hit"].isNotNull(), F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))
        ).otherwise(so_far)

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    present = F.col(text).rlike(pattern)
    return F.when(F.col(text).rlike(hint) & present if hint else present, found).otherwise(none)


def _tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, by the logistic approximation of Bowling et al."""
    return 1 / (1 + F.exp(z * 1.5976 + z * z * z * 0.07056))


def randomness(value: Column) -> Column:
    """The combined p-value of a string being random in its alphabet."""
    alphabet = reduce(
        lambda rest, choice: F.when(value.rlike(choice[0]), choice[1]).otherwise(rest),
        reversed(ALPHABETS[:-1]),
        F.lit(ALPHABETS[-1][1]),
    )
    symbols = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c).cast("double") - 1)
    return _with(F.struct(alphabet.alias("alphabet"), symbols.alias("x")), _combined_test)


def _with(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), function)[0]


def _combined_test(s: Column) -> Column:
    x, size = s["x"], F.length(s["alphabet"])
    n = F.size(x)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    next_x = F.slice(x, 2, n - 1)
    first = F.slice(x, 1, n - 1)
    # Even frequencies: the statistic's cube root is close to normal (Wilson and Hilferty).
    squares = total(F.transform(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)), F.lit(2))))
    freedom = size - 1
    spread = F.lit(2.0) / (9 * freedom)
    uniform = _tail((F.pow((squares * size / n - n) / freedom, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
    # Runs: neighbours lie in different halves of the alphabet half of the time.
    changes = total(F.zip_with(first, next_x, lambda a, b: ((a < size / 2) != (b < size / 2)).cast("double")))
    runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    # Neighbours: the mean product of deviations from the middle, which varies by (size^2 - 1) / 12.
    middle = (size - 1) / 2
    products = total(F.zip_with(first, next_x, lambda a, b: (a - middle) * (b - middle)))
    serial = 2 * _tail(F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12))
    half = -F.log(F.greatest(uniform * runs * serial, F.lit(1e-300)))
    return F.exp(-half) * (1 + half + half * half / 2)


def _length_class(length: Column) -> Column:
    return sum(((length >= least).cast("int") for least in LENGTH_CLASSES[1:]), F.lit(0))


def random_cuts(p_values: DataFrame) -> dict[int, int]:
    """The least p-value bin per length class that keeps false discoveries within bounds.

    Takes ``(length_class, bin)`` rows. If R strings are random, R * (1 - cut) of them lie above
    a cut; the rest of what lies there is false. R is twice the count in the upper half.
    """
    counts = p_values.groupBy("length_class", "bin").agg(F.count(F.lit(1)).alias("n"))
    of_class = Window.partitionBy("length_class")
    above = F.sum("n").over(of_class.orderBy(F.desc("bin")))
    random = 2 * F.sum(F.when(F.col("bin") >= BINS // 2, F.col("n"))).over(of_class)
    true_share = random * (1 - F.col("bin") / BINS) / above
    cuts = (
        counts.select("length_class", "bin", true_share.alias("true_share"))
        .where(F.col("true_share") >= 1 - FALSE_DISCOVERIES)
        .groupBy("length_class")
        .agg(F.min("bin"))
    )
    return dict(cuts.collect())  # one entry per length class at most


def found_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document as a struct ``doc`` of the columns to keep (all) with its ``spans``.

    A span is ``(start, form, end, kind)``: code points from 0, end exclusive, in the order of
    start and then of the forms (assign, access, hex, random). Matches of a form do not overlap,
    those of different forms may; random strings are listed where no known form covers them.
    A null text has no spans. Every input row gives one row.
    """
    body = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    def long_enough(form: int) -> Column:
        kind, pattern, least = KNOWN_FORMS[form]
        return F.filter(_spans("text", form, pattern, HINTS.get(kind)), lambda s: F.length(s["value"]) >= least)

    known = F.concat(*map(long_enough, range(len(KNOWN_FORMS))))
    candidates = _spans("text", len(KNOWN_FORMS), CANDIDATE, None)
    tested = F.transform(
        candidates,
        lambda s: F.struct(
            s["start"],
            s["form"],
            s["end"],
            _length_class(F.length(s["value"])).alias("length_class"),
            F.least(F.floor(randomness(s["value"]) * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
        ),
    )
    rows = stage(body.select("doc", known.alias("known"), tested.alias("tested")), "secret-spans")
    cuts = random_cuts(rows.select(F.inline("tested")).select("length_class", "bin"))
    kinds = F.array(*(F.lit(kind) for kind, _, _ in KNOWN_FORMS), F.lit(RANDOM))

    least_bins = F.array(*(F.lit(cuts.get(length_class, BINS)) for length_class in range(len(LENGTH_CLASSES))))

    def named(span: Column) -> Column:
        return F.struct(span["start"], span["form"], span["end"], F.get(kinds, span["form"]).alias("kind"))

    def is_new(span: Column) -> Column:
        covered = F.exists("known", lambda k: (k["start"] <= span["start"]) & (k["end"] >= span["end"]))
        return (span["bin"] >= F.get(least_bins, span["length_class"])) & ~covered

    added = F.transform(F.filter("tested", is_new), named)
    spans = F.sort_array(F.concat(F.transform("known", named), added))
    return rows.select("doc", spans.alias("spans"))


def redacted(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in the text replaced by ``mask``; null texts stay null.

    Spans that overlap are masked as one. Columns and rows are otherwise unchanged.
    """
    found = found_secrets(docs, text)
    body = F.col("doc")[text]

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(body, so_far["at"] + 1, span["start"] - so_far["at"])
        new = F.concat(so_far["out"], gap, F.lit(mask))
        end = F.greatest(so_far["at"], span["end"])
        out = F.when(span["start"] >= so_far["at"], new).otherwise(so_far["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    parts = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    masked = F.concat(parts["out"], F.substring(body, parts["at"] + 1, F.length(body)))
    changed = F.when(F.size("spans") > 0, masked).otherwise(body)
    return found.select(F.col("doc").withField(text, changed).alias("doc")).select("doc.*")
