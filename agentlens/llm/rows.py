"""Helpers for tables that keep whatever columns they came with."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """`name`, or `name` with underscores before it, so that the table has no such column in any case of letters."""
    taken = {x.lower() for x in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(table: DataFrame, order: list[str], name: str) -> tuple[DataFrame, int]:
    """Number the rows from 0 in the order of the given columns, over all partitions; also returns the row count.

    The sorted rows are checkpointed, so a row keeps its number when an executor is lost. Only the row count
    of each partition comes to the driver. Rows that tie are numbered in either order.
    """
    table = table.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    place, part = F.monotonically_increasing_id(), free_name(table, "part")
    table = table.select("*", place.alias(name), F.shiftright(place, 33).alias(part))
    before, starts = 0, []
    for k, rows in sorted(table.groupBy(part).count().collect()):
        starts.append((k, before - (k << 33)))
        before += rows
    start = free_name(table, "start")
    starts = table.sparkSession.createDataFrame(starts, f"{part} bigint, {start} bigint")
    table = table.join(F.broadcast(starts), part).withColumn(name, F.col(name) + F.col(start))  # a row for each partition
    return table.drop(part, start), before


def shared_folder(spark: SparkSession) -> str:
    """A new folder inside the session's checkpoint folder, which all executors see."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{folder}/{uuid.uuid4()}"


def stored(table: DataFrame) -> DataFrame:
    """The table written and read back. Spark then knows its size, and chooses joins with it by that."""
    path = shared_folder(table.sparkSession)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
