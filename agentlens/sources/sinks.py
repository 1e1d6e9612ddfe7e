"""Where jobs write: the report table, the quarantine table and profiles.

Output locations are arguments. When a caller gives none, jobs write under
the session's shared checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is storage every executor can reach; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agentlens import config
from agentlens.sources.raw_exports import RECORD_SCHEMA, UNREADABLE


#: Measures whose sums are compared between the facts and the written report.
AUDITED = ("registrations", "deposits")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error when it names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise ValueError("no output folder given and spark.checkpoint.dir is not set")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/agentlens/{job}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with any file is stored at ``path``; a fault of the storage is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def write_report_days(report: DataFrame, path: str, start=None, end=None) -> None:
    """Replace the stored days of [start, end] (either bound optional) by the rows of ``report``, and no other day.

    A day that is stored but has no rows any more is overwritten with one empty
    row, which ``read_report`` leaves out.
    """
    spark = report.sparkSession
    if table_exists(spark, path):
        stored = _days(spark.read.schema(config.report_schema()).parquet(path), start, end).select("report_date").distinct()
        names = [n for n, _, _ in config.REPORT_COLUMNS]
        empty = [tuple(r.report_date if n == "report_date" else None for n in names) for r in stored.collect()]  # one per day
        report = report.unionByName(spark.createDataFrame(empty, config.report_schema()))
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )


def write_audited_report(report: DataFrame, path: str, start=None, end=None) -> dict:
    """``write_report_days``, and the rows and the sums of AUDITED that Spark saw while it wrote them."""
    seen = Observation("report")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in AUDITED]
    write_report_days(report.observe(seen, F.count("*").alias("rows"), *sums), path, start, end)
    return seen.get


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Write a sorted table as CSV under its own headers: one file, or for large ones several whose names have their order."""
    sheet.write.mode("overwrite").option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a written report back in the report layout, optionally for [start, end] only."""
    df = _days(spark.read.schema(config.report_schema()).parquet(path), start, end).where("product IS NOT NULL")
    return df.select(*[n for n, _, _ in config.REPORT_COLUMNS])


def _days(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col("report_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("report_date") <= F.lit(end).cast("date"))
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table in full and return it read back, so later steps start from the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parts(df: DataFrame, path: str, part: str) -> DataFrame:
    """``write_table`` with a folder for each value of the column ``part``, so that who filters on it reads only those rows."""
    df.write.mode("overwrite").partitionBy(part).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def store_records(records: DataFrame, path: str) -> DataFrame:
    """Store the records of raw files in one folder per kind, and return them read back, without the files that were unreadable.

    Those are listed in the folder ``kind=unreadable``, one row per file with the reason in ``error``.
    """
    records.write.mode("overwrite").partitionBy("kind").parquet(path)
    stored = records.sparkSession.read.schema(RECORD_SCHEMA).parquet(path)
    return stored.where(~F.col("kind").eqNullSafe(UNREADABLE)).select("content_id", "kind", "record_no", "header", "cells")


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """The files that ``store_records`` found unreadable: ``content_id`` and ``error``."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).where(F.col("kind") == UNREADABLE).select("content_id", "error")
