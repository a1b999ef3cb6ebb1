"""One function ``(spark, data_dir) -> DataFrame`` per corpus job over a folder of tables.

Each job applies an operator of this package to a whole table and returns one row per input
row or finding. Where an operator's result is bulky (token ids, decoded bytes), the job keeps
digests of it, by which two runs or two libraries can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import (
    bpe,
    importance,
    lexical_search,
    lexicon_bpe,
    lines,
    near_copies,
    packing,
    passages,
    quality,
    secrets,
    topk,
    toxicity,
)
from freightline.llm.tables import read_table, tokenizer_file


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text and decode it again: token count and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    digest = F.struct(
        "doc_id", F.expr("octet_length(ids) div 4 AS n_tokens"), F.sha2("ids", 256).alias("ids_sha256")
    )
    decoded = bpe.decode(encoded.select(digest.alias("doc"), "ids"), ranks, key="doc")
    return decoded.select("doc.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: where each piece of them lies."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), ranks)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product in steps of 1/64."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(topk.usable("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    )
    return topk.top_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every text and decide by weighted rules which documents are worth keeping."""
    judged = quality.judged(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every text: counts of the known forms, and where each span lies."""
    found = secrets.found_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select(
        "doc.doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, holding out the labels of a third of the documents."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.score(docs, labels.where(~held_out))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose texts are near-copies of each other."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of 50 words or more that documents share with an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of each document that an earlier line of the corpus says already."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents"))


def lexicon_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with a lexicon of the corpus's words and decode it again: token count and
    digests of the ids, as decimal numbers between commas, and of the text."""
    docs, vocabulary = read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    encoded = lexicon_bpe.encode(docs, vocabulary, lexicon_bpe.compile_lexicon(docs, vocabulary))
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",")
    digest = F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"))
    decoded = lexicon_bpe.decode(encoded.select(digest.alias("doc"), "ids"), vocabulary, key="doc")
    return decoded.select("doc.*", F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return lexical_search.ranked(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")), k=50)


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by how much its wording is like the benchmark's, and draw 5 % of them."""
    return importance.importance(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))
