"""Exact duplicates by radix partitioning from the first byte on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that the first round compares; each later round compares 16 times as many.
FIRST_BYTES = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    r"""Group the documents whose texts are equal byte for byte once white space is deleted.

    White space is `[\x20\x09-\x0D]`; a null text counts as empty. `docs` needs `doc_id` and `text`. Returns one
    row per row of `docs`: `doc_id`; `keep_id`, the doc_id in its group with the most code points in the original
    text, the smallest of several; `group_size`; `kept`; `text_sha256` of the text without white space. Of rows that
    repeat a doc_id, the longest is kept; rows that repeat its length too are kept or dropped together.

    Texts are sorted into groups by their length and first bytes. A group of one, or one whose texts end within
    those bytes, is finished; the others are split by further bytes. A round counts its groups with partial sums
    and joins the counts back, so a text with a third of all rows is never gathered in one place, and only
    texts that still share a group are carried on. There are as many rounds as the longest shared text needs.
    """
    text = F.coalesce("text", F.lit(""))
    body = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary")
    rest = docs.select("doc_id", F.char_length(text).alias("points"), body.alias("body"))
    finished, width = [], FIRST_BYTES
    while True:
        groups = _by_first_bytes(rest, width).checkpoint()
        finished.append(groups.where("body is null").drop("body", "points"))
        rest = groups.where("body is not null").select("doc_id", "points", "body", "text_sha256")
        if rest.isEmpty():
            return reduce(DataFrame.union, finished)
        width *= 16


def _by_first_bytes(texts: DataFrame, width: int) -> DataFrame:
    """The texts with what is known of their groups; body stays only where further bytes must be compared."""
    if "text_sha256" not in texts.columns:
        texts = texts.withColumn("text_sha256", F.sha2("body", 256))
    texts = texts.withColumns({"bytes": F.octet_length("body"), "head": F.substring("body", 1, width)})
    best = F.min(F.struct((-F.col("points")).alias("shortness"), F.col("doc_id").isNull(), "doc_id"))
    groups = texts.groupBy("bytes", "head").agg(F.count("*").alias("group_size"), best.alias("best"))
    open_group = (F.col("group_size") > 1) & (F.col("bytes") > width)
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("points") == -F.col("best.shortness"))
    return texts.join(groups, ["bytes", "head"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256",
        F.when(open_group, F.col("body")).alias("body"), "points",
    )
