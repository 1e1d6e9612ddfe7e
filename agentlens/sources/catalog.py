"""The file catalog: which delivered files are data, what their names say, what kind they are.

All operators here work at file grain (one row per delivered file), which
is orders of magnitude smaller than the row tables. The rules are single SQL
expressions (``*_sql`` builders over SQL text) plus, for re-deliveries, one
window per file identity.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.functions.cells import lit, rx

_FILE_COLUMNS = ["file_id", "path", "file_name", "size_bytes", "modified_at"]

# Maximal date runs in a file name: yyyy-MM-dd, yyyy_MM_dd or yyyyMMdd.
_NAME_DATES = r"(?<!\d)(\d{4}-\d{2}-\d{2}|\d{4}_\d{2}_\d{2}|\d{8})(?!\d)"
# Maximal yyyy-MM-dd or yyyyMMdd runs.
_NAME_DATES_PLAIN = r"(?<!\d)(\d{4}-\d{2}-\d{2}|\d{8})(?!\d)"


def file_name_sql(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def is_data_file_sql(path: str) -> str:
    """True for a delivered file that is a data export, by the catalog rules on its path."""
    name = file_name_sql(path)
    ext = f"CASE WHEN instr({name}, '.') > 0 THEN lower(substring_index({name}, '.', -1)) END"
    exts = ", ".join(lit(x) for x in config.DATA_EXTENSIONS)
    parts = f"split({path}, '/')"
    folders = f"slice({parts}, 1, size({parts}) - 1)"
    tools = ", ".join(lit(x) for x in config.TOOL_FOLDERS)
    return (
        f"(coalesce({ext} IN ({exts}), false)"
        f" AND NOT startswith({name}, '~$') AND NOT startswith({name}, '.')"
        f" AND NOT arrays_overlap({folders}, array({tools}))"
        f" AND NOT {cells.contains_any_sql(name, config.NON_DATA_NAME_PARTS)}"
        f" AND (instr({path}, 'downloads') > 0 OR startswith({name}, 'TT-')))"
    )


def is_data_file(path: str = "path"):
    return F.expr(is_data_file_sql(path))


def file_catalog(export_files: DataFrame) -> DataFrame:
    """Delivered files that are data exports; repeated paths stay as separate deliveries."""
    return export_files.where(is_data_file("path")).withColumn("file_name", F.expr(file_name_sql("path"))).select(*_FILE_COLUMNS)


def with_fx_rate(files: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``fx_rate``: the rate of the lowest-priority-number region contained in ``region``, else the default."""
    rates = fx_rates.agg(F.array_sort(F.collect_list(F.struct("priority", "region", "rate")))).scalar()
    named = F.filter("_rates", lambda x: F.contains(F.col("region"), x["region"]))
    rate = F.coalesce(F.get(named, F.lit(0))["rate"].cast("double"), F.lit(config.DEFAULT_FX_RATE))
    return files.withColumn("_rates", rates).withColumn("fx_rate", rate).drop("_rates")


def name_metadata_sql(file_name: str) -> dict[str, str]:
    """Product, platform, region, department, export type and date parsed from a file name."""
    stem = f"regexp_replace(regexp_replace({file_name}, {rx(r'\.[^.]*$')}, ''), {rx(r' \(\d+\)$')}, '')"
    parts = f"split({stem}, '-')"
    has_meta = f"(size({parts}) >= 5 AND NOT coalesce(get({parts}, 2) RLIKE {rx(r'^\d+$')}, false))"
    out = {
        name: f"CASE WHEN {has_meta} THEN get({parts}, {i}) END"
        for i, name in enumerate(["product", "platform", "region", "department", "export_type"])
    }
    date_text = f"concat_ws('-', get({parts}, 5), get({parts}, 6), get({parts}, 7))"
    out["file_date"] = (
        f"CASE WHEN {has_meta} AND size({parts}) >= 8 AND {date_text} RLIKE {rx(r'^\d{4}-\d{2}-\d{2}$')} "
        f"THEN try_to_date({date_text}, 'yyyy-MM-dd') END"
    )
    return out


def file_metadata(export_files: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per catalog file: the metadata its name carries and the exchange rate of its region."""
    meta = name_metadata_sql("file_name")
    cols = ["product", "platform", "region", "department", "export_type", "file_date"]
    return with_fx_rate(file_catalog(export_files).select("file_id", *[F.expr(meta[c]).alias(c) for c in cols]), fx_rates)


def kind_from_name_sql(file_name: str) -> str:
    lower = f"lower({file_name})"
    branches = " ".join(
        f"WHEN {cells.contains_any_sql(lower, needles)} THEN {lit(kind)}" for kind, needles in config.NAME_KIND_RULES
    )
    return f"CASE {branches} END"


def kind_from_header_sql(header: str) -> str:
    h = f"coalesce({header}, '')"

    def has(needles: tuple[str, ...]) -> str:
        return cells.contains_any_sql(h, needles)

    retention = (
        f"CASE WHEN {has(config.HEADER_RET_PLAY)} THEN 'ret_play' "
        f"WHEN {has(config.HEADER_RET_FPAY_FIRST)} AND {has(config.HEADER_RET_FPAY_PAY)} THEN 'ret_fpay' "
        f"WHEN {has(config.HEADER_RET_LOGIN)} THEN 'ret_login' ELSE 'ret_register' END"
    )
    return (
        f"CASE WHEN {header} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {has(config.HEADER_AGENT_KEYS)} AND {has(config.HEADER_AGENT_MEASURES)} THEN 'agent' "
        f"WHEN {has(config.HEADER_FPLTV)} THEN 'fpltv' "
        f"WHEN {has(config.HEADER_PLATFORM_LTV)} THEN 'platform' "
        f"WHEN {has(config.HEADER_RETENTION)} THEN {retention} "
        f"WHEN {has(config.HEADER_COST)} THEN 'cost' "
        f"WHEN {has(config.HEADER_DAILY)} THEN 'daily' END"
    )


def kind_sql(path: str, header: str) -> str:
    return f"coalesce({kind_from_name_sql(file_name_sql(path))}, {kind_from_header_sql(header)})"


def classify_exports(export_files: DataFrame) -> DataFrame:
    """Per catalog file: its source kind from the name, else from the header."""
    by_name = kind_from_name_sql(file_name_sql("path"))
    by_header = kind_from_header_sql("header")
    return export_files.where(is_data_file("path")).select(
        "file_id",
        F.expr(f"coalesce({by_name}, {by_header})").alias("kind"),
        F.expr(f"({by_name}) IS NULL AND ({by_header}) IS NOT NULL").alias("by_header"),
    )


def resolve_aliases(export_files: DataFrame) -> DataFrame:
    """Per file with a header: which header name holds the date, agent name, agent id and platform."""
    targets = {
        "date_column": "report_date",
        "name_column": "agent_name",
        "id_column": "agent_id",
        "platform_column": "platform",
    }
    named = export_files.where(F.col("header").isNotNull()).select("file_id", cells.header_names("header").alias("names"))
    return named.select(
        "file_id", *[cells.resolve_alias("names", config.KEY_ALIASES[t]).alias(out) for out, t in targets.items()]
    )


def file_info(export_files: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One row per delivered file with everything the row standardisers need.

    Columns: file_id, in_catalog, file_name, file_platform and file_date (from
    the name), region, fx_rate, kind, header_names. Files outside the catalog
    get no metadata and no kind, and the default exchange rate.
    """
    meta = name_metadata_sql("file_name")
    base = export_files.select(
        "file_id",
        "header",
        F.expr(is_data_file_sql("path")).alias("in_catalog"),
        F.expr(file_name_sql("path")).alias("file_name"),
        F.expr(kind_sql("path", "header")).alias("_kind"),
    )
    files = base.select(
        "file_id",
        "in_catalog",
        "file_name",
        F.expr(f"CASE WHEN in_catalog THEN {meta['platform']} END").alias("file_platform"),
        F.expr(f"CASE WHEN in_catalog THEN {meta['file_date']} END").alias("file_date"),
        F.expr(f"CASE WHEN in_catalog THEN {meta['region']} END").alias("region"),
        F.expr("CASE WHEN in_catalog THEN _kind END").alias("kind"),
        F.expr(f"coalesce({cells.header_names_sql('header')}, CAST(array() AS ARRAY<STRING>))").alias("header_names"),
    )
    return with_fx_rate(files, fx_rates)


def _sanitize_sql(e: str) -> str:
    return f"regexp_replace({e}, {rx(r'[^\p{L}\p{N}\-_.]')}, '_')"


def export_versions(export_files: DataFrame) -> DataFrame:
    """Group re-delivered exports by identity; version 1 is the newest delivery."""
    cat = export_files.where(is_data_file("path")).withColumn("file_name", F.expr(file_name_sql("path")))
    m = name_metadata_sql("file_name")
    named = (
        f"concat_ws('-', coalesce({m['product']}, ''), {m['platform']}, coalesce({m['region']}, ''), "
        f"coalesce({m['department']}, ''), coalesce({m['export_type']}, ''), "
        f"coalesce(date_format({m['file_date']}, 'yyyy-MM-dd'), ''))"
    )
    by_path = f"regexp_replace(path, {rx(r' \(\d+\)(\.[^./]*)$')}, '$1')"
    identity = f"CASE WHEN ({m['platform']}) IS NOT NULL THEN {_sanitize_sql(named)} ELSE {by_path} END"
    w = Window.partitionBy("identity").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return (
        cat.select("file_id", "modified_at", F.expr(identity).alias("identity"))
        .withColumn("version", F.row_number().over(w).cast("int"))
        .withColumn("deliveries", F.count("*").over(Window.partitionBy("identity")))
        .select("file_id", "identity", "version", (F.col("version") == 1).alias("is_current"), "deliveries")
    )


def name_dates_sql(file_name: str, pattern: str = _NAME_DATES) -> str:
    """The real dates found in a file name, in order of appearance."""
    found = f"regexp_extract_all({file_name}, {rx(pattern)}, 1)"
    return f"filter(transform({found}, x -> {cells.parse_iso_date_sql('x')}), d -> d IS NOT NULL)"


def last_name_date_sql(file_name: str, pattern: str = _NAME_DATES_PLAIN) -> str:
    """The last real date of the pattern in a file name, or null."""
    dates = name_dates_sql(file_name, pattern)
    return f"get({dates}, size({dates}) - 1)"


def files_covering_date(export_files: DataFrame, target_date: _dt.date) -> DataFrame:
    """Catalog files whose name covers ``target_date``: a range around it, that day, or no date."""
    d = f"DATE'{target_date.isoformat()}'"
    cat = file_catalog(export_files).withColumn("dates", F.expr(name_dates_sql("file_name")))
    reason = (
        f"CASE WHEN size(dates) >= 2 AND {d} BETWEEN least(get(dates, 0), get(dates, 1)) AND greatest(get(dates, 0), get(dates, 1)) THEN 'range' "
        f"WHEN size(dates) >= 2 THEN NULL "
        f"WHEN size(dates) = 1 AND get(dates, 0) = {d} THEN 'date' "
        f"WHEN size(dates) = 0 THEN 'undated' END"
    )
    return cat.select("file_id", "path", F.expr(reason).alias("reason")).where(F.col("reason").isNotNull())


def file_business_date(
    export_files: DataFrame,
    agent_report_rows: DataFrame,
    retention_rows: DataFrame,
    fpltv_rows: DataFrame,
    run_date: _dt.date,
) -> DataFrame:
    """The business date of each agent, LTV and retention export.

    Content dates are the true maximum over the file's rows (one partial
    aggregation per row table, keyed by file), not a guess from first and
    last lines.
    """
    kinds = classify_exports(export_files)
    cat = file_catalog(export_files).join(kinds, "file_id")
    cat = cat.where(F.col("kind").isin("agent", "fpltv", *config.RETENTION_KINDS))

    def content(rows: DataFrame, tag: str) -> DataFrame:
        return (
            rows.select("file_id", cells.parse_date("date_text").alias("d"))
            .groupBy("file_id")
            .agg(F.max("d").alias("content_date"))
            .withColumn("table", F.lit(tag))
        )

    dates = content(agent_report_rows, "agent").unionByName(content(retention_rows, "retention")).unionByName(
        content(fpltv_rows, "fpltv")
    )
    table_of_kind = F.expr("CASE kind WHEN 'agent' THEN 'agent' WHEN 'fpltv' THEN 'fpltv' ELSE 'retention' END")
    cat = cat.withColumn("table", table_of_kind).join(dates, ["file_id", "table"], "left").withColumn(
        "name_date", F.expr(last_name_date_sql("file_name"))
    )
    run_day = f"DATE'{run_date.isoformat()}'"
    first = "CASE WHEN kind = 'agent' THEN name_date ELSE content_date END"
    second = "CASE WHEN kind = 'agent' THEN content_date ELSE name_date END"
    source = (
        f"CASE WHEN ({first}) IS NOT NULL THEN (CASE WHEN kind = 'agent' THEN 'name' ELSE 'content' END) "
        f"WHEN ({second}) IS NOT NULL THEN (CASE WHEN kind = 'agent' THEN 'content' ELSE 'name' END) ELSE 'default' END"
    )
    day = f"coalesce({first}, {second}, date_sub({run_day}, 1))"
    day = f"CASE WHEN kind = 'fpltv' THEN date_sub({day}, 1) ELSE {day} END"
    return cat.select("file_id", "kind", F.expr(day).alias("business_date"), F.expr(source).alias("source"))
