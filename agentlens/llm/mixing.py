"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.llm.rows import free_name

#: Documents in a cell, on average. Running sums are taken inside cells, then over cells.
CELL_ROWS = 4096
UNTIL_HERE = (Window.unboundedPreceding, Window.currentRow)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: int = 3, seed: int = 0) -> DataFrame:
    r"""Add the struct column `mix` that says how often a mix of the sources takes each document.

    `docs` needs `doc_id`, `text` and `source`. The size of a document is its number of words `[^\x20\x09-\x0D]+` (0 for
    null). Sources in the order of their code points, null last, get the weights in turn. They share as many words as
    `docs` has; a source gives `most_passes` times its own words at most, and the others share what it can't give.

    Each source is a queue of its documents in a shuffled order, gone through again when it ends. The finish time of a
    document is the number of words that its queue has served, up to the document's middle, over the target of the
    source. The mix takes documents in the order of finish time, over all sources, until it has its words. (The middle,
    because then a source ends within half a document of its target, not always below it.)

    Fields of `mix`: `size`, `source_size`, `target` (words of the source), `copies` (times taken) and `finish` (of the
    first copy; null for a document without words). All rows and columns of `docs` stay; a column `mix` is replaced. The
    same rows and seed give the same result; rows alike in `doc_id`, `text` and `source` may change places. A source
    with a third of all rows is spread over as many tasks as it has cells.
    """
    docs = docs.drop("mix")
    names = ("size", "queue", "draw", "cell", "served", "start", "finishes")
    size, queue, draw, cell, served, start, finishes = (free_name(docs, x) for x in names)
    most_cells = 1 << 20
    cells = min(most_cells, 1 + docs.count() // CELL_ROWS)
    rows = docs.withColumns(
        {
            size: F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint"),
            queue: F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")),  # "~" comes after "="
            draw: F.xxhash64(F.lit(seed), "doc_id", "text", "source"),
        }
    ).withColumn(cell, F.shiftright((F.shiftright(draw, 43) + most_cells) * cells, 21))

    sums = rows.groupBy(F.col(queue).alias("queue"), F.col(cell).alias("cell")).agg(F.sum(size).alias("words")).checkpoint()
    sources = _targets(sums.groupBy("queue").agg(F.sum("words").alias("source_size")), weights, most_passes)
    until = Window.partitionBy("queue").orderBy("cell").rowsBetween(*UNTIL_HERE)
    starts = sums.withColumn("before", F.sum("words").over(until) - F.col("words")).join(sources, "queue")
    starts = starts.select(
        F.col("queue").alias(queue), F.col("cell").alias(cell), F.struct("before", "source_size", "target").alias(start)
    )
    in_cell = Window.partitionBy(queue, cell).orderBy(draw, size).rowsBetween(*UNTIL_HERE)
    rows = rows.withColumn(served, F.sum(size).over(in_cell)).join(starts, [queue, cell])

    middle = F.col(start)["before"] + F.col(served) - F.col(size) / 2
    each_pass = F.transform(
        F.sequence(F.lit(0), F.lit(most_passes - 1)), lambda k: (middle + k * F.col(start)["source_size"]) / F.col(start)["target"]
    )
    rows = rows.withColumn(finishes, F.when(F.col(size) > 0, each_pass).otherwise(F.array().cast("array<double>")))
    budget = sums.agg(F.sum("words")).first()[0] or 0
    cut = _last_finish(rows.select(F.col(size).alias("words"), F.explode(finishes).alias("finish")), cells, budget)
    mix = F.struct(
        F.col(size).alias("size"),
        F.col(start)["source_size"].alias("source_size"),
        F.col(start)["target"].alias("target"),
        F.size(F.filter(finishes, lambda x: x <= cut)).alias("copies"),
        F.get(finishes, F.lit(0)).alias("finish"),
    )
    return rows.select(*docs.columns, mix.alias("mix"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The documents that `mix_sources` takes, once for each copy, with the columns of `docs`, sorted by finish time."""
    mixed, columns = mix_sources(docs, **how).where("mix.copies > 0"), [x for x in docs.columns if x != "mix"]
    copy, name = free_name(mixed, "copy"), free_name(mixed, "finish")
    mixed = mixed.withColumn(copy, F.explode(F.sequence(F.lit(0), F.col("mix.copies") - 1)))
    finish = F.col("mix.finish") + F.col(copy) * F.col("mix.source_size") / F.col("mix.target")
    return mixed.withColumn(name, finish).repartitionByRange(name).sortWithinPartitions(name).select(*columns)


def _targets(sources: DataFrame, weights: tuple[float, ...], most_passes: int) -> DataFrame:
    """Add `target`: the words are poured out by weight, and each source fills up to its limit at most.

    With the sources in the order of limit over weight, the level is what the others leave over their weights, at its
    highest. There is one row for each source.
    """
    rank = F.row_number().over(Window.orderBy("queue")) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(rank, F.lit(len(weights)))))
    sources = sources.withColumn("most", most_passes * F.col("source_size"))
    onward = Window.orderBy(F.col("most") / F.col("weight"), "queue").rowsBetween(*UNTIL_HERE)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - (F.sum("most").over(onward) - F.col("most"))
    weight = F.sum("weight").over(whole) - (F.sum("weight").over(onward) - F.col("weight"))
    sources = sources.withColumn("level", left / weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(whole) * F.col("weight"))
    return sources.select("queue", "source_size", target.alias("target"))


def _last_finish(served: DataFrame, cells: int, budget: int) -> float:
    """The finish time by which documents `words, finish`, in that order, come nearest to `budget` words.

    Each unit of time serves as many words, so cells of equal time have about as many rows. The sums of cells say in
    which one the budget ends, and only that cell is sorted.
    """
    served = served.withColumn("cell", F.floor(F.col("finish") * cells))
    until = Window.orderBy("cell").rowsBetween(*UNTIL_HERE)
    sums = served.groupBy("cell").agg(F.sum("words").alias("words")).withColumn("until", F.sum("words").over(until))
    last = sums.where(F.col("until") >= budget).orderBy("cell").first()
    if last is None:
        return float("inf")
    so_far = F.sum("words").over(Window.orderBy("finish", "words").rowsBetween(*UNTIL_HERE)) + (last.until - last.words)
    inside = served.where(F.col("cell") == last.cell).select("finish", (so_far - F.col("words") / 2).alias("middle"))
    found = inside.where(F.col("middle") <= budget).agg(F.max("finish")).first()[0]
    return math.nextafter(last.cell / cells, 0) if found is None else found
