"""Language identification by compression."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents of each language that its dictionary is made of, and the most characters from each.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 1000
#: Bytes that are encoded at a time, each piece with the dictionary alone.
PIECE_BYTES = 4096
UNKNOWN = "und"
#: Greedy search for matches of 3 bytes or more, as words have short endings.
HOW = zstandard.ZstdCompressionParameters(
    compression_level=5, min_match=3, strategy=zstandard.STRATEGY_GREEDY, window_log=18, write_content_size=False
)
#: What parts words; only letters tell a language.
NOT_LETTERS = re.compile(r"[\W\d_]+")


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text for each `lang` of the rows `doc_id, text, lang`; rows without text or lang are left out.

    The sample is bounded: SAMPLE_DOCS documents a language, drawn by a hash of the doc_id, with SAMPLE_CHARS characters
    from the middle of each. It is small enough for the driver as long as there are some hundred languages at most.
    """
    texts: dict[str, list[str]] = {}
    for lang, text in _samples(labelled, 0):
        texts.setdefault(lang, []).append(_letters(text))
    return {lang: "\n".join(x).encode() for lang, x in texts.items()}


def least_score(labelled: DataFrame, dictionaries: dict[str, bytes]) -> float:
    """The score below which a margin is too narrow to tell a language, learned from a second sample of labelled documents.

    It is half the least score of those documents whose language is told rightly and with any margin, so hardly any text in a
    known language falls below it. Texts in others often do, as no dictionary suits them much better than the next.
    """
    names = sorted(dictionaries)
    coders = _coders(tuple(dictionaries[x] for x in names))
    found = [(lang, *_smallest(text, names, coders)) for lang, text in _samples(labelled, 1)]
    return min((score for lang, told, score in found if lang == told and score > 0), default=0.0) / 2


def _samples(labelled: DataFrame, number: int) -> list[tuple[str, str]]:
    """Language and text of the first (0), second (1) or a later sample, in a fixed order. No document is in two of them."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = (F.shiftright(F.xxhash64("doc_id", F.lit("sample")), 33) + (1 << 30)) / (1 << 31)
    drawn = labelled.join(F.broadcast(counts), "lang").withColumn("draw", draw)  # a row for each language
    last = (number + 1) * SAMPLE_DOCS
    drawn = drawn.where(F.col("draw") <= 2 * last / F.col("rows"))
    start = F.greatest(F.lit(1), ((F.char_length("text") - SAMPLE_CHARS) / 2).cast("int"))
    sample = F.struct("draw", "doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("sample"))
    drawn = drawn.select("lang", sample.alias("sample")).withColumn("rank", rank).where(F.col("rank").between(last - SAMPLE_DOCS + 1, last))
    return [(lang, text) for lang, _, text in sorted(drawn.select("lang", "rank", "sample.text").collect())]


def language_column(dictionaries: dict[str, bytes]):
    """A function of a string column that gives a struct `lang, score`.

    The whole text is encoded with the dictionary of each language, and the one with the smallest result is its `lang`
    (of equal ones the first by name). `score` is how much smaller that is than the next, from 0 for a tie to 1. A text
    that is null or has no letter, like any text where no language is known, gets `und` and 0.
    """
    names = sorted(dictionaries)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        coders = _coders(tuple(dictionaries[x] for x in names))
        found = [_smallest(x.as_py(), names, coders) for x in texts]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.float64()))], ["lang", "score"])

    return identify


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], least_score: float = 0.0) -> DataFrame:
    """Keep the documents whose language is told with a score above `least_score`, with all columns of `docs`."""
    found = language_column(dictionaries)(F.col("text"))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] > least_score))


@cache
def _coders(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    coders = []
    for data in dictionaries:
        raw = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=HOW)
        coders.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=HOW))
    return coders


def _letters(text: str) -> str:
    return NOT_LETTERS.sub(" ", text.lower())


def _smallest(text: str | None, names: list[str], coders: list[zstandard.ZstdCompressor]) -> tuple[str, float]:
    if not names or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = _letters(text).encode()
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(x)) for x in pieces), name) for c, name in zip(coders, names, strict=True))
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
