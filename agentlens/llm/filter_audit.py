"""How the filters of a corpus depend on each other: what each removes after every order of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.llm.rows import free_name, stored

WORDS = r"[\x20\x09-\x0D]+"

#: Each level of the recursion puts one more unused filter behind the orders so far, joins the cells of their part, and
#: adds what that filter does there. A cell is the number of documents that fail the same set of filters.
ORDERS = """
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
    SELECT part, '', 0L, CAST(array() AS ARRAY<STRUCT<
        kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>)
    FROM {parts}
    UNION ALL
    SELECT part, concat(filter_order, substr('{letters}', place + 1, 1)), applied | shiftleft(1L, place), array_append(steps, struct(
        {kept} AS kept, {removed} AS removed, {redundant} AS redundant, {unique} AS unique_fails, {good} AS good_lost, {toxic} AS toxic_lost))
    FROM (
        SELECT part, filter_order, applied, steps, cells, place
        FROM orders JOIN {parts} USING (part)
        LATERAL VIEW explode(filter(sequence(0, {last}), i -> applied & shiftleft(1L, i) = 0)) AS place
    )
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = {last} + 1 LIMIT ALL
"""


def text_filters(text: str = "text") -> dict[str, Column]:
    r"""Four filters on a text as conditions that it fails, by their letters. A null text counts as empty.

    A: it has fewer than 200 words (`[^\x20\x09-\x0D]+`). B: fewer than half of them are distinct. C: over 3 % of
    its characters are capitals A-Z. D: it holds one of `#$%&*|`.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(body, WORDS), "")
    count, capitals = F.size(words).cast("bigint"), F.char_length(F.regexp_replace(body, "[^A-Z]+", ""))
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * count,
        "C": 100 * capitals.cast("bigint") > 3 * F.char_length(body).cast("bigint"),
        "D": body.rlike("[#$%&*|]"),
    }


def with_failed_filters(docs: DataFrame, filters: dict[str, Column], repeated: str, name: str = "fails") -> DataFrame:
    """Add the long column `name`, whose bit i is set if a document fails the i-th of `filters`, the letter `repeated` being the last.

    A document fails `repeated` if another with a smaller doc_id has the same text; a null text equals an empty one, and
    a null doc_id is neither smaller nor greater than another. The columns of `docs` stay but for `text`; `docs` needs
    `doc_id` and `text`, and each text is read once. Equal texts meet as checksums, which are counted before they are
    dealt out, so that a text with a third of all rows is never gathered in one place.
    """
    if repeated in filters:
        raise ValueError(f"two filters have the letter {repeated}")
    key, first, several, own = (free_name(docs, x) for x in ("text_key", "first_id", "rows", "own_fails"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    mask = sum((_bit(fails, i) for i, fails in enumerate(filters.values())), F.lit(0).cast("bigint"))
    rows = stored(docs.withColumns({own: mask, key: digest}).drop("text"))
    firsts = rows.groupBy(key).agg(F.min("doc_id").alias(first), F.count("*").alias(several)).where(F.col(several) > 1).drop(several)
    fails = F.col(own) + _bit(F.col("doc_id") > F.col(first), len(filters))
    kept = [x for x in docs.columns if x not in ("text", name)]
    return rows.join(firsts, key, "left").select(*kept, fails.alias(name))


def _bit(fails: Column, place: int) -> Column:
    return F.when(fails, F.lit(1 << place)).otherwise(F.lit(0)).cast("bigint")


def filter_interactions(failed: DataFrame, letters: str) -> DataFrame:
    """Say for each order of the filters what each of them does when it comes to its turn.

    `failed` needs `part`, `fails` (bit i: the document fails the i-th of `letters`), `good` and `toxic` (booleans; null is
    false); rows with a null part are a part of their own. Returns one row for each part, `filter_order` and `step` (from
    1), with long counts of the part's documents: `kept` after the step; `removed` by it; `redundant`, which fail its
    filter but are gone; `unique_fails`, which fail no other; `good_lost` and `toxic_lost` among the removed; and
    `shapley`, what its filter removes in all orders together. A table without rows has no parts.

    The documents are counted once, by part and set of failed filters. The orders are listed from these counts alone, by
    a recursive query of one level for each filter, so only few filters (up to about seven) have a result of sensible size.
    """
    count = [F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    cells = failed.groupBy("part", "fails").agg(*count)
    # A part has at most one cell for each set of filters.
    parts = stored(cells.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells")))
    named = parts.withColumns({"name": F.col("part"), "part": F.struct("part")})

    def total(condition: str, what: str = "docs") -> str:
        return f"aggregate(filter(cells, c -> {condition}), 0L, (n, c) -> n + c.{what})"

    bit, gone = "shiftleft(1L, place)", "c.fails & applied != 0"
    removed = f"c.fails & applied = 0 AND c.fails & {bit} != 0"
    query = ORDERS.format(
        parts="{parts}", letters=letters, last=len(letters) - 1,
        kept=total(f"c.fails & (applied | {bit}) = 0"), removed=total(removed), redundant=total(f"{gone} AND c.fails & {bit} != 0"),
        unique=total(f"c.fails = {bit}"), good=total(removed, "good"), toxic=total(removed, "toxic"),
    )
    orders = parts.sparkSession.sql(query, parts=named.select("part", "cells"))
    steps = orders.select("part.part", "filter_order", F.posexplode("steps").alias("place", "found"))
    steps = steps.select("part", "filter_order", (F.col("place") + 1).alias("step"), "found.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
