"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
columns unchanged; the last returns the packed pieces. ``run`` writes each stage's result to the
shared folder and reads it back, so a stage that fails can be run again from the files before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import lines, near_copies, packing, quality, secrets
from freightline.llm.tables import read_table, tokenizer_file
from freightline.session import stage


def _with_length(docs: DataFrame) -> DataFrame:
    """Documents whose text has changed, with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules find bad."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line says already; documents left without text stay, empty."""
    return _with_length(lines.without_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return _with_length(secrets.redacted(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
