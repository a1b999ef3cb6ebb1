"""Repeated lines across documents, exactly or nearly, by an exact set-similarity join.

A line is the set of its words. Its words are ordered from rare to frequent, so two lines that are
similar enough must share one of their first few. Only these are joined, and the position of the
shared word, the sizes of the sets and a 64-bit map of each rule out nearly all chance pairs before
the sets themselves are compared. Lines with equal sets are one line from the start. The joins ask
whether a line has a match and stop at the first, so many versions of a line don't multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.session import stage

SIMILARITY_PERCENT = 90
# Words are counted by hash in this many cells, so the counts have the same size for any corpus.
COUNT_CELLS = 1 << 20
# A word's number: its count, up to 2^20, above 43 bits of its hash. Rare words come first.
_HASH_BITS = 43


def _word_hashes(line: Column) -> Column:
    words = F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _cell(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(COUNT_CELLS - 1).cast("int")


def word_counts(docs: DataFrame) -> DataFrame:
    """One row with an array of word counts by cell, over the ``text`` of all documents."""
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    cells = words.groupBy(_cell(F.xxhash64("word")).alias("cell"))
    counted = cells.agg(F.least(F.count(F.lit(1)), F.lit((1 << 20) - 1)).alias("n"))
    every = docs.sparkSession.range(COUNT_CELLS).select(F.col("id").cast("int").alias("cell"))
    filled = every.join(counted, "cell", "left").select("cell", F.coalesce("n", F.lit(0)).alias("n"))
    in_order = F.sort_array(F.collect_list(F.struct("cell", "n")))
    return filled.agg(F.transform(in_order, lambda entry: entry["n"].cast("int")).alias("counts"))


def _with_tokens(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``lines`` with ``line`` replaced by ``tokens``, its distinct words' numbers in order."""
    others = [c for c in lines.columns if c != "line"]
    hashed = lines.select(*others, _word_hashes(F.col("line")).alias("hashes"), counts.scalar().alias("counts"))

    def number(word_hash: Column) -> Column:
        rarity = F.shiftleft(F.get("counts", _cell(word_hash)).cast("long"), _HASH_BITS)
        return rarity.bitwiseOR(word_hash.bitwiseAND((1 << _HASH_BITS) - 1))

    return hashed.select(*others, F.sort_array(F.array_distinct(F.transform("hashes", number))).alias("tokens"))


def _summaries(lines: DataFrame, *others: str) -> DataFrame:
    """Size, bit map, and the words of which a line must share one with any similar line."""
    n = F.size("tokens")
    least_shared = F.ceil(n * SIMILARITY_PERCENT / 100).cast("int")
    one = F.lit(1).cast("long")

    def with_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseOR(F.call_function("shiftleft", one, token.bitwiseAND(63).cast("int")))

    return lines.select(
        *others,
        n.alias("n"),
        F.aggregate("tokens", F.lit(0).cast("long"), with_bit).alias("bits"),
        F.slice("tokens", 1, n - least_shared + 1).alias("first_tokens"),
    )


def _by_token(lines: DataFrame) -> DataFrame:
    others = [c for c in lines.columns if c != "first_tokens"]
    return lines.select(*others, F.posexplode("first_tokens").alias("place", "token"))


def _could_match(a: str, b: str) -> Column:
    """Whether two lines that share a word can be similar, by bounds on their common words."""
    return F.expr(
        f"""least(
              least({a}.place, {b}.place) + 1 + least({a}.n - {a}.place, {b}.n - {b}.place) - 1,
              {a}.n - bit_count({a}.bits & ~{b}.bits),
              {b}.n - bit_count({b}.bits & ~{a}.bits)
            ) * {100 + SIMILARITY_PERCENT} >= {SIMILARITY_PERCENT} * ({a}.n + {b}.n)"""
    )


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines of each document an earlier line says already, as ``(key, n_lines, repeated)``.

    Lines lie between line feeds and are numbered from 0 in a document; documents are in the
    order of their keys. A line is repeated if an earlier line has the same set of words, or one so
    similar that 90 % of the words in either are in both. Words lie between ASCII white space.
    ``n_lines`` counts the lines with a word and ``repeated`` lists the numbers of repeated ones.
    Documents without words, null texts and null keys give no row; rows that repeat a key are one
    document. Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    counts = stage(word_counts(docs), "line-word-counts")
    lines = docs.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    set_id = F.struct(F.xxhash64("tokens"), F.hash("tokens")).alias("set_id")
    every = _summaries(_with_tokens(lines, counts).select("*", set_id), "key", "at", "set_id")

    first = F.min(F.struct("key", "at")).alias("line")
    same = (F.first(column).alias(column) for column in ("n", "bits", "first_tokens"))
    distinct = stage(every.groupBy("set_id").agg(first, *same).drop("set_id"), "distinct-lines")
    words = _by_token(distinct)
    candidates = words.alias("a").join(
        words.alias("b"),
        (F.col("a.token") == F.col("b.token")) & (F.col("a.line") != F.col("b.line")) & _could_match("a", "b"),
        "left_semi",
    )
    places = candidates.select("line.*").groupBy("key").agg(F.collect_set("at").alias("places"))
    line = F.get(F.split("text", "\n"), F.col("at")).alias("line")
    compared = docs.join(places, "key").select("key", "text", F.explode("places").alias("at")).select("key", "at", line)
    whole = _summaries(_with_tokens(compared, counts), F.struct("key", "at").alias("line"), "tokens")
    # For the comparison itself 32 bits of each word's hash do, in half the space.
    short = F.transform("tokens", lambda token: F.shiftright(F.shiftleft(token, 32), 32).cast("int"))
    whole = _by_token(stage(whole.withColumn("tokens", short), "compared-lines"))
    # From the first word that two lines share, both hold all that they have in common.
    whole = whole.withColumn("tokens", F.slice("tokens", F.col("place") + 1, F.col("n")))
    common = F.size(F.array_intersect("a.tokens", "b.tokens"))
    similar = common * (100 + SIMILARITY_PERCENT) >= SIMILARITY_PERCENT * (F.col("a.n") + F.col("b.n"))
    near = whole.alias("a").join(
        whole.alias("b"),
        (F.col("a.token") == F.col("b.token"))
        & (F.col("b.line") < F.col("a.line"))
        & _could_match("a", "b")
        & similar,
        "left_semi",
    )
    new = distinct.join(near.select("line").distinct(), "line", "left_anti").select("line.*", F.lit(True).alias("new"))
    repeated = F.array_sort(F.collect_set(F.when(F.col("new").isNull(), F.col("at"))))
    return (
        lines.select("key", "at")
        .join(new, ["key", "at"], "left")
        .groupBy("key")
        .agg(F.count_distinct("at").alias("n_lines"), repeated.alias("repeated"))
        .withColumnRenamed("key", key)
    )


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines; rows and other columns are unchanged."""
    repeated = repeated_lines(docs, key, text).where(F.size("repeated") > 0).select(F.col(key).alias("key"), "repeated")
    whole = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key")).join(repeated, "key", "left")
    lines = F.split(F.col("doc")[text], "\n")
    kept = F.filter(lines, lambda line, at: ~F.array_contains("repeated", at))
    changed = F.when(F.col("repeated").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("doc")[text])
    return whole.select(F.col("doc").withField(text, changed).alias("doc")).select("doc.*")
