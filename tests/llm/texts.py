"""Small made-up documents for the tests, with nulls, repeats, and columns named like results."""

from __future__ import annotations

import os
import random

SCHEMA = "doc_id bigint, text string, key string, ids string, kept string, n_words string, component_id string"


def documents(spark, rows):
    """Documents of (id, text), with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "k", None, "no", "n", "c") for i, text in rows], SCHEMA).repartition(3)


def prose(seed: int, n_words: int) -> str:
    """Made-up words with a full stop now and then."""
    source = random.Random(seed)
    words = ("".join(source.choices("abdegiklmnoprstu", k=source.randint(2, 8))) for _ in range(n_words))
    return " ".join(word + "." * (at % 11 == 10) for at, word in enumerate(words))


ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, "   "),
    (4, "one"),
    (5, "a  b\n\n c\t d  e'll  don't\n"),
    (6, "x" * 50_000),
    (7, "na na " * 5_000),
    (8, "Grüße 東京 🙂 ñandú <|endoftext|> 123456"),
    (8, "Grüße 東京 🙂 ñandú <|endoftext|> 123456"),
    (None, "no key here"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
