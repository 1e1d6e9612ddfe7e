"""Small invented corpora with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, part string, found string"

ODD_TEXTS = [None, "", " \t\n ", "é", "One", "one  two\nthree", "x" * 70_000, "word " * 9_000, "\n\n\n", "Ünï côdé 文字 🙂"]


def documents(spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None, sources: list | None = None) -> DataFrame:
    """Documents with columns that have the names of the operators' own."""
    rows = [
        (ids[i] if ids else i, text, langs[i] if langs else None, sources[i] if sources else None, None, "s", "p", "f")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(draw: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


def with_copies(draw: random.Random, count: int) -> list[str | None]:
    """Texts of which many are equal, or equal but for a word or for white space; and the odd ones, twice."""
    texts = [prose(draw, draw.randint(1, 80)) for _ in range(count)]
    for text in draw.choices(texts, k=count):
        words = text.split(" ")
        words[draw.randrange(len(words))] = draw.choice(words)
        texts += [" ".join(words), text.replace(" ", "\n", 2), text]
    return texts + ODD_TEXTS * 2
