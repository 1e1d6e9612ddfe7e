"""Loading the landed back-office tables.

The exports arrive as Parquet tables: one file-catalog table
(``export_files``), the site and task dimensions, two fixed lookups and seven
row tables whose cells are still text. ``ExportTables`` bundles them so that
operators can be composed without threading a dozen arguments around.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

ROW_TABLES = (
    "agent_report_rows",
    "ops_rows",
    "daily_user_rows",
    "retention_rows",
    "fpltv_rows",
    "platform_ltv_rows",
    "ad_cost_rows",
)
DIMENSION_TABLES = ("export_files", "site_list", "export_tasks", "fx_rates", "dept_lookup")


@dataclass(frozen=True)
class ExportTables:
    export_files: DataFrame
    site_list: DataFrame
    export_tasks: DataFrame
    fx_rates: DataFrame
    dept_lookup: DataFrame
    agent_report_rows: DataFrame
    ops_rows: DataFrame
    daily_user_rows: DataFrame
    retention_rows: DataFrame
    fpltv_rows: DataFrame
    platform_ltv_rows: DataFrame
    ad_cost_rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.export_files.sparkSession

    def row_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ROW_TABLES}

    def with_tables(self, **tables: DataFrame) -> "ExportTables":
        return replace(self, **tables)

    def only_files(self, file_ids: DataFrame) -> "ExportTables":
        """The same tables with every file and row outside ``file_ids`` (a ``file_id`` column) removed."""
        keep = file_ids.select("file_id").distinct()
        changed = {name: getattr(self, name).join(keep, "file_id", "left_semi") for name in ROW_TABLES}
        changed["export_files"] = self.export_files.join(keep, "file_id", "left_semi")
        return replace(self, **changed)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, source_dir: str) -> ExportTables:
    """Open every table of a landing folder (``<source_dir>/<name>.parquet``) lazily."""
    names = [f.name for f in fields(ExportTables)]
    return ExportTables(**{n: spark.read.parquet(table_path(source_dir, n)) for n in names})
