"""Standard source tables: typed, identity-resolved versions of the landed row tables.

Each ``std_*`` function takes a raw row table (every cell text) plus the
file-grain ``file_info`` table and returns one typed row per usable line.
Lines a standardiser drops are described by ``row_rejects`` with the reason,
so every input line is accounted for.

File-grain joins are many-to-one on ``file_id`` (unique per delivered file),
so they never multiply rows; the planner broadcasts them when small. Every
derived column is one SQL expression from ``agentlens.functions.cells``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.functions.cells import lit

SOURCE_ORDER = ("file_id", "line_no", "row_id")

def _e(sql: str) -> Column:
    return F.expr(sql)


def _with_file(rows: DataFrame, files: DataFrame, *cols: str) -> DataFrame:
    return rows.join(files.select("file_id", *cols), "file_id", "left")


def _each_sql(columns: list[str], parse: Callable[[str], str]) -> str:
    """The cells of some columns, read by the rule ``parse``, as an array.

    With an expression for each column, the code that Spark generates gets too long for the JVM to compile, and runs far slower.
    """
    return f"transform(array({', '.join(columns)}), cell -> {parse('cell')})"


def _clean_or_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN {cells.clean_name_sql(c)} END"


def std_ops_rows(ops_rows: DataFrame) -> DataFrame:
    """Betting operation lines with a date and a channel name: clean name, tail id, four measures."""
    d = cells.parse_date_sql("date_text")
    return ops_rows.where(_e(f"({d}) IS NOT NULL AND channel_name IS NOT NULL")).select(
        "row_id",
        "file_id",
        "line_no",
        _e(d).alias("report_date"),
        F.col("channel_name").alias("agent_name"),
        _e(cells.clean_name_sql("channel_name")).alias("clean_name"),
        _e(cells.name_tail_id_sql("channel_name")).alias("tail_id"),
        _e(cells.amount_sql("bet_amount")).alias("bet_amount"),
        _e(cells.amount_sql("win_amount")).alias("win_amount"),
        _e(cells.count_sql("bet_count")).alias("bet_count"),
        _e(cells.count_sql("bettors")).alias("bettors"),
    )


def named_ids(std_ops: DataFrame) -> DataFrame:
    """How many operation lines of each file carry a tail id on a clean channel name."""
    return std_ops.where(F.col("tail_id").isNotNull()).groupBy("file_id", "clean_name", "tail_id").agg(F.count("*").alias("n"))


def name_to_id(named: DataFrame) -> DataFrame:
    """Per clean channel name, the tail id it carries on most operation lines (ties: smallest id), from ``named_ids``.

    The lines are counted by (name, id) first, then the best id is taken per
    name, so a hot name never gathers its raw lines in one task.
    """
    counts = named.groupBy("clean_name", "tail_id").agg(F.sum("n").alias("n"))
    return counts.groupBy("clean_name").agg(
        F.expr("max_by(tail_id, struct(n, -tail_id))").alias("agent_id"),
        F.max("n").alias("occurrences"),
        F.count("*").alias("candidates"),
    )


def _with_agent_id(lines: DataFrame, name_map: DataFrame, otherwise: str = "NULL") -> DataFrame:
    """Add ``agent_id``: the id in a line's own cell, else the one its name has taught, else the SQL expression ``otherwise``.

    Lines with an id of their own join under a key that no name has and no other line, so they don't meet at the names of
    busy agents. A stored name map that Spark has measured to be small is broadcast, and then no line moves.
    """
    learned = name_map.select(F.col("clean_name").alias("_name"), F.col("agent_id").alias("_learned_id"))
    own_key = "CASE WHEN cell_id IS NULL AND clean_name IS NOT NULL THEN clean_name ELSE concat(char(0), row_id) END"
    lines = lines.withColumn("_key", _e(own_key)).join(learned, F.col("_key") == F.col("_name"), "left")
    return lines.withColumn("agent_id", _e(f"coalesce(cell_id, _learned_id, {otherwise})")).drop("_key", "_name", "_learned_id", "cell_id")


def agent_lines(agent_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Agent report lines with a date, typed, with platform and converted amounts, but the agent only as ``cell_id`` and ``clean_name``.

    They depend on their own file alone, so they can be stored while names are still being learned.
    """
    rows = _with_file(agent_rows, files, "file_platform", "fx_rate", "header_names")
    measures = [*config.AGENT_COUNTS, *config.AGENT_AMOUNTS]
    number = {c: f"numbers[{i}]" for i, c in enumerate(measures)}
    rows = rows.select(
        "*",
        _e(_clean_or_null_sql("channel_name")).alias("clean_name"),
        _e(cells.parse_date_sql("date_text")).alias("report_date"),
        _e(_each_sql(measures, cells.parse_number_sql)).alias("numbers"),
    )
    platform = f"coalesce(file_platform, CASE WHEN clean_name IS NOT NULL THEN {cells.token_sql(cells.channel_tokens_sql('clean_name'), 0)} END)"
    fx = f"coalesce(fx_rate, CAST({config.DEFAULT_FX_RATE!r} AS DOUBLE))"
    return rows.where("report_date IS NOT NULL").select(
        "row_id",
        "file_id",
        "line_no",
        "report_date",
        _e(platform).alias("platform"),
        _e(cells.id_cell_sql("agent_id_text")).alias("cell_id"),
        F.col("channel_name").alias("agent_name"),
        "clean_name",
        *[_e(f"coalesce(try_cast({number[c]} AS BIGINT), CAST(0 AS BIGINT))").alias(c) for c in config.AGENT_COUNTS],
        *[_e(f"coalesce({number[c]}, CAST(0 AS DOUBLE)) / {fx}").alias(c) for c in config.AGENT_AMOUNTS],
        _e(f"array_contains(header_names, {lit(config.CHANNEL_NAME_HEADER)})").alias("has_channel_header"),
    )


def std_agent_rows(lines: DataFrame, name_map: DataFrame, dept_lookup: DataFrame) -> DataFrame:
    """The lines of ``agent_lines`` that have an agent id, with it and the department."""
    rows = _with_agent_id(lines, name_map, cells.stable_id_sql("clean_name")).where("agent_id IS NOT NULL")
    dept = dept_lookup.select(F.col("platform_key").alias("platform"), F.col("department").alias("lookup_department"))
    return rows.join(dept, "platform", "left").select(
        *lines.drop("cell_id").columns, "agent_id", _e("coalesce(lookup_department, platform)").alias("department")
    )


def daily_lines(daily_rows: DataFrame) -> DataFrame:
    """Daily first-pay lines with a date, typed, but the agent only as ``cell_id`` and ``clean_name``."""
    d = cells.parse_date_sql("date_text")
    return daily_rows.where(_e(f"({d}) IS NOT NULL")).select(
        "row_id",
        "file_id",
        "line_no",
        _e(d).alias("report_date"),
        _e(cells.id_cell_sql("agent_id_text")).alias("cell_id"),
        F.col("channel_name").alias("agent_name"),
        _e(_clean_or_null_sql("channel_name")).alias("clean_name"),
        _e(cells.count_sql("fp_users")).alias("fp_users"),
        _e(cells.amount_sql("fp_amount")).alias("fp_amount"),
        _e(cells.count_sql("active_depositors")).alias("active_depositors"),
    )


def std_daily_rows(lines: DataFrame, name_map: DataFrame) -> DataFrame:
    """The lines of ``daily_lines`` with an agent id from their own cell or the learned names, never a hash; it may be null."""
    return _with_agent_id(lines, name_map)


_COHORT_PLATFORM = f"coalesce(file_platform, {cells.blank_to_null_sql('platform_text')})"
_COHORT_AGENT = f"coalesce({cells.id_cell_sql('agent_id_text')}, {cells.name_tail_id_sql('agent_name')})"


def std_retention_rows(retention_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Retention lines of retention-kind files: cohort date, platform, agent id, five percentages.

    Lines typed other than all-users are dropped when the file has a
    referral-type column.
    """
    rows = _with_file(retention_rows, files, "file_platform", "kind", "header_names")
    d = cells.parse_date_sql("date_text")
    kinds = ", ".join(lit(k) for k in config.RETENTION_KINDS)
    keep = (
        f"kind IN ({kinds}) AND ({d}) IS NOT NULL AND "
        f"(NOT array_contains(header_names, {lit(config.REFERRAL_TYPE_HEADER)}) "
        f"OR coalesce({cells.utrim_sql('referral_type')}, '') = {lit(config.REFERRAL_ALL)})"
    )
    rates = _each_sql([f"ret_d{n}" for n in config.RETENTION_AGES], cells.retention_cell_sql)
    return rows.where(_e(keep)).withColumn("rates", _e(rates)).select(
        "row_id",
        "file_id",
        "line_no",
        "kind",
        _e(d).alias("cohort_date"),
        _e(_COHORT_PLATFORM).alias("platform"),
        _e(_COHORT_AGENT).alias("agent_id"),
        _e(cells.count_sql("fp_users")).alias("fp_users"),
        *[F.col("rates")[i].alias(f"ret_d{n}") for i, n in enumerate(config.RETENTION_AGES)],
    )


def std_primary_rows(retention_rows: DataFrame, files: DataFrame, primary_source: str = config.REFERRAL_ALL) -> DataFrame:
    """First-pay users of login-retention lines whose referral type is ``primary_source``."""
    rows = _with_file(retention_rows, files, "file_platform", "kind")
    d = cells.parse_date_sql("date_text")
    keep = f"kind = 'ret_login' AND {cells.utrim_sql('referral_type')} = {lit(primary_source)} AND ({d}) IS NOT NULL"
    return (
        rows.where(_e(keep))
        .select(
            "row_id",
            "file_id",
            _e(d).alias("report_date"),
            _e(_COHORT_PLATFORM).alias("platform"),
            _e(_COHORT_AGENT).alias("agent_id"),
            _e(cells.count_sql("fp_users")).alias("primary_fp_users"),
        )
        .where(F.col("agent_id").isNotNull())
    )


def std_fpltv_rows(fpltv_rows: DataFrame, files: DataFrame) -> DataFrame:
    """First-pay LTV lines with a cohort date: platform, id from the id cell only, seven ages."""
    rows = _with_file(fpltv_rows, files, "file_platform")
    d = cells.parse_date_sql("date_text")
    values = _each_sql([f"ltv_d{n}" for n in config.FPLTV_AGES], cells.ltv_cell_sql)
    return rows.where(_e(f"({d}) IS NOT NULL")).withColumn("ages", _e(values)).select(
        "row_id",
        "file_id",
        _e(d).alias("cohort_date"),
        _e(_COHORT_PLATFORM).alias("platform"),
        _e(cells.id_cell_sql("agent_id_text")).alias("agent_id"),
        *[F.col("ages")[i].alias(f"ltv_d{n}") for i, n in enumerate(config.FPLTV_AGES)],
    )


def std_platform_ltv_rows(platform_ltv_rows: DataFrame) -> DataFrame:
    """Platform LTV lines with a date and a platform: five ages as plain numbers."""
    d = cells.parse_date_sql("date_text")
    p = cells.blank_to_null_sql("platform_text")
    return platform_ltv_rows.where(_e(f"({d}) IS NOT NULL AND ({p}) IS NOT NULL")).select(
        "row_id",
        "file_id",
        _e(d).alias("report_date"),
        _e(p).alias("platform"),
        *[_e(cells.amount_sql(f"ltv_d{n}")).alias(f"ltv_d{n}") for n in config.PLATFORM_LTV_AGES],
    )


def std_cost_rows(ad_cost_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Cost lines with a date; a measure whose column the file lacks stays null."""
    rows = _with_file(ad_cost_rows, files, "header_names")
    names = "coalesce(header_names, CAST(array() AS ARRAY<STRING>))"
    d = cells.parse_date_sql("date_text")

    def measure(name: str, parse) -> Column:
        present = cells.resolve_alias_sql(names, config.COST_MEASURE_ALIASES[name])
        return _e(f"CASE WHEN ({present}) IS NOT NULL THEN {parse(name)} END").alias(name)

    return rows.where(_e(f"({d}) IS NOT NULL")).select(
        "row_id",
        "file_id",
        _e(d).alias("report_date"),
        _e(_clean_or_null_sql("channel_name")).alias("clean_name"),
        _e(cells.blank_to_null_sql("platform_text")).alias("platform"),
        measure("spend", cells.amount_sql),
        measure("impressions", cells.count_sql),
        measure("clicks", cells.count_sql),
        measure("withdrawals", cells.amount_sql),
    )


def row_rejects(tables: dict[str, DataFrame], files: DataFrame, name_map: DataFrame) -> DataFrame:
    """Every export line a standardiser drops, other than by the referral filter, with the reason."""
    d = cells.parse_date_sql("date_text")

    def rejects(name: str, df: DataFrame, extra: list[tuple[str, str]]) -> DataFrame:
        branches = "".join(f" WHEN {cond} THEN '{tag}'" for tag, cond in extra)
        reason = f"CASE WHEN coalesce(instr(date_text, '数据汇总') > 0, false) THEN 'summary' WHEN ({d}) IS NULL THEN 'no_date'{branches} END"
        return df.select(F.lit(name).alias("source_table"), "row_id", "file_id", _e(reason).alias("reason")).where(
            F.col("reason").isNotNull()
        )

    agent = tables["agent_report_rows"].withColumn("clean_name", _e(_clean_or_null_sql("channel_name")))
    # A line with any clean name gets an id at last from its hash, so the learned names make no difference here.
    no_id = f"coalesce({cells.id_cell_sql('agent_id_text')}, {cells.stable_id_sql('clean_name')}) IS NULL"
    retention = _with_file(tables["retention_rows"], files, "kind")
    kinds = ", ".join(lit(k) for k in config.RETENTION_KINDS)
    parts = [
        rejects("agent_report_rows", agent, [("no_id", no_id)]),
        rejects("ops_rows", tables["ops_rows"], [("no_name", "channel_name IS NULL")]),
        rejects("daily_user_rows", tables["daily_user_rows"], []),
        rejects("retention_rows", retention, [("no_kind", f"NOT coalesce(kind IN ({kinds}), false)")]),
        rejects("fpltv_rows", tables["fpltv_rows"], []),
        rejects("platform_ltv_rows", tables["platform_ltv_rows"], [("no_name", f"({cells.blank_to_null_sql('platform_text')}) IS NULL")]),
        rejects("ad_cost_rows", tables["ad_cost_rows"], []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
