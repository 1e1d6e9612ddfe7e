"""Build small landing folders (all twelve tables) from Python rows for tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

SCHEMAS = {
    "export_files": "file_id bigint, path string, size_bytes bigint, modified_at timestamp, header string",
    "site_list": "site_id bigint, product string, platform string, system string, region string, department string, enabled boolean",
    "export_tasks": "task_id bigint, site_id bigint, position int, task_text string, success_badge boolean, seen_at timestamp",
    "fx_rates": "region string, rate double, priority int",
    "dept_lookup": "platform_key string, department string",
    "agent_report_rows": "row_id bigint, file_id bigint, line_no int, date_text string, agent_id_text string, channel_name string, "
    "registrations string, active_users string, depositors string, deposits string, fp_users string, fp_amount string, "
    "withdrawals string, net_deposit string",
    "ops_rows": "row_id bigint, file_id bigint, line_no int, date_text string, channel_name string, bet_amount string, "
    "win_amount string, bet_count string, bettors string",
    "daily_user_rows": "row_id bigint, file_id bigint, line_no int, date_text string, channel_name string, agent_id_text string, "
    "fp_users string, fp_amount string, active_depositors string",
    "retention_rows": "row_id bigint, file_id bigint, line_no int, date_text string, agent_id_text string, agent_name string, "
    "platform_text string, referral_type string, fp_users string, ret_d1 string, ret_d3 string, ret_d7 string, "
    "ret_d15 string, ret_d30 string",
    "fpltv_rows": "row_id bigint, file_id bigint, line_no int, date_text string, agent_id_text string, agent_name string, "
    "platform_text string, ltv_d1 string, ltv_d2 string, ltv_d3 string, ltv_d7 string, ltv_d14 string, ltv_d15 string, "
    "ltv_d30 string",
    "platform_ltv_rows": "row_id bigint, file_id bigint, line_no int, date_text string, platform_text string, ltv_d1 string, "
    "ltv_d3 string, ltv_d7 string, ltv_d14 string, ltv_d30 string",
    "ad_cost_rows": "row_id bigint, file_id bigint, line_no int, date_text string, channel_name string, platform_text string, "
    "spend string, impressions string, clicks string, withdrawals string",
}

DEFAULT_FX = [("巴西", 6.0, 1), ("墨西哥", 18.7, 2)]
DEFAULT_DEPT = [("WG0003", "媒介1部"), ("wg0003", "媒介1部")]


def columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in SCHEMAS[table].split(",")]


def write_landing(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write every table (missing ones empty, lookups defaulted) as ``<folder>/<name>.parquet``."""
    tables.setdefault("fx_rates", DEFAULT_FX)
    tables.setdefault("dept_lookup", DEFAULT_DEPT)
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def ts(day: str, hour: int = 8) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
