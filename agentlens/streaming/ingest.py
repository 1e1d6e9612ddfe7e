"""Incremental runs: admit delivered files as they land, and keep the report restated.

Deliveries are read with Structured Streaming's file source; the checkpoint
records which delivery files were consumed, and every micro-batch is written
idempotently (an anti-join on ``file_id`` against what is already stored),
so a replayed batch after a failure or restart adds nothing twice. The
``availableNow`` trigger processes everything that has landed, then stops,
which suits a scheduled job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.plans import report
from agentlens.plans.fact_store import FactStore
from agentlens.plans.pipeline import ReportPipeline
from agentlens.sources import catalog, sinks
from agentlens.sources.tables import ExportTables, load_tables, table_path

_PARTIAL = r"(?i)\.(crdownload|tmp|download)$"


def _append_new(batch: DataFrame, path: str, epoch: int) -> DataFrame:
    """Store the rows of a batch whose file_id is not stored yet, under ``<path>/epoch=<epoch>``.

    Earlier epochs are the stored state; a replay of the same epoch rewrites
    its own folder with the same rows, so the step is idempotent. Returns the
    rows stored by this epoch, read back.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["file_id"])
    if sinks.table_exists(spark, path):
        before = spark.read.parquet(path).where(F.col("epoch") != epoch).select("file_id")
        new = new.join(before, "file_id", "left_anti")
    target = f"{path}/epoch={epoch}"
    new.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("epoch")


def delivery_stream(spark: SparkSession, deliveries: str, schema) -> DataFrame:
    """A stream of delivered-file records from the Parquet table at ``deliveries``, be it one file or a folder.

    All files that wait are taken in one batch, as each batch recomputes what it touches.
    """
    # A path may only name a single file as a pattern, so the last letter is written as a choice of one.
    return spark.readStream.schema(schema).parquet(f"{deliveries[:-1]}[{deliveries[-1]}]")


def admitted_files(batch: DataFrame) -> DataFrame:
    """Catalog files of a batch of deliveries, partial downloads excluded, with their kind."""
    name = catalog.file_name_sql("path")
    keep = f"{catalog.is_data_file_sql('path')} AND NOT ({name} RLIKE {cells.rx(_PARTIAL)})"
    return batch.where(F.expr(keep)).select(
        "file_id", "path", "modified_at", F.expr(catalog.kind_sql("path", "header")).alias("admitted_kind")
    )


def incremental_file_ingest(
    spark: SparkSession, deliveries: str, schema, output_dir: str
) -> DataFrame:
    """Admit each newly delivered data file once into ``<output_dir>/catalog``; return the catalog.

    Restarting with the same ``output_dir`` resumes from the checkpoint; a
    file already admitted is never admitted again.
    """
    target = f"{output_dir}/catalog"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _append_new(admitted_files(batch), target, epoch)

    q = (
        delivery_stream(spark, deliveries, schema)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], "file_id bigint, path string, modified_at timestamp, admitted_kind string")
    return _stored(spark, target).select("file_id", "path", "modified_at", "admitted_kind")


def restate_report(
    spark: SparkSession,
    tables: ExportTables,
    deliveries: str,
    output_dir: str,
    cfg: config.ReportConfig | None = None,
) -> DataFrame:
    """Keep ``<output_dir>/report`` equal to the range report over the current delivery of every export.

    Each micro-batch appends its deliveries and re-derives which delivery of
    each identity is current. Lines of new files are typed and stored once; then
    only the facts of days that a new or superseded file touches, or on which a
    name means another agent now, are renewed (``FactStore``). The report is
    written again from the first of these days on, as its running figures look
    back; days that lost all their rows are emptied. The result does not depend
    on how deliveries were batched.
    """
    delivered_path = f"{output_dir}/deliveries"
    report_path = f"{output_dir}/report"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _append_new(batch, delivered_path, epoch)
        delivered = _stored(spark, delivered_path)
        current = catalog.export_versions(delivered).where("is_current")
        delivered_tables = tables.with_tables(export_files=delivered.select(*tables.export_files.columns))
        store = FactStore(ReportPipeline(delivered_tables, cfg), f"{output_dir}/facts")
        if days := store.update(current, run=epoch):
            sinks.write_report_days(report.range_agent_report(store.facts(), days[0]), report_path, days[0])

    q = (
        delivery_stream(spark, deliveries, tables.export_files.schema)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not sinks.table_exists(spark, report_path):
        return report.empty_report(spark)
    return sinks.read_report(spark, report_path)


def restate_from_folder(spark: SparkSession, source_dir: str, output_dir: str, cfg: config.ReportConfig | None = None) -> DataFrame:
    """``restate_report`` with deliveries read from the landing folder's ``export_files`` table."""
    return restate_report(spark, load_tables(spark, source_dir), table_path(source_dir, "export_files"), output_dir, cfg)
