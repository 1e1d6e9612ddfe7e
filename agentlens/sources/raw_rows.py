"""From the records of raw files to the row tables that the report starts from.

Each file has a header of its own. A column of a row table takes the cells below the first of its aliases there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.functions.cells import lit
from agentlens.sources import catalog
from agentlens.sources.tables import ExportTables

KEYS = {"date_text": "report_date", "name_text": "agent_name", "agent_id_text": "agent_id", "platform_text": "platform"}
AGES = tuple(sorted({*config.FPLTV_AGES, *config.PLATFORM_LTV_AGES}))


def _retention_aliases(age: int) -> tuple[str, ...]:
    return f"{max(age, 2)}日留存", f"D{age}", f"留存率(D{age})"  # the next day counts as the second


def _fpltv_aliases(age: int) -> tuple[str, ...]:
    return *(("首充",) if age == 1 else ()), f"考核{age}", f"第{age}天", f"FPLTV_D{age}", f"fpltv_d{age}", f"D{age}"


#: The measures in the files of each kind, with their aliases.
MEASURES: dict[str, dict[str, tuple[str, ...]]] = {
    "agent": {x: config.MEASURE_ALIASES[x] for x in ("registrations", "active_users", "depositors", "deposits", "fp_users", "fp_amount", "net_deposit")}
    | {"withdrawals": config.COST_MEASURE_ALIASES["withdrawals"]},
    "daily": {x: config.MEASURE_ALIASES[x] for x in ("fp_users", "fp_amount", "active_depositors")},
    "ops": {x: config.MEASURE_ALIASES[x] for x in ("bet_amount", "win_amount", "bet_count", "bettors")},
    "cost": config.COST_MEASURE_ALIASES,
    "platform": {f"ltv_d{n}": (f"LTV(D{n})", f"ltv_d{n}", f"ltv{n}") for n in config.PLATFORM_LTV_AGES},
    "fpltv": {f"ltv_d{n}": _fpltv_aliases(n) for n in config.FPLTV_AGES},
    **{
        kind: {"referral_type": (config.REFERRAL_TYPE_HEADER,), "fp_users": config.COHORT_USER_ALIASES}
        | {f"ret_d{n}": _retention_aliases(n) for n in config.RETENTION_AGES}
        for kind in config.RETENTION_KINDS
    },
}
COLUMNS = (
    *KEYS, "referral_type", "registrations", "active_users", "depositors", "deposits", "fp_users", "fp_amount", "withdrawals", "net_deposit",
    "active_depositors", "bet_amount", "win_amount", "bet_count", "bettors", "spend", "impressions", "clicks",
    *(f"ret_d{n}" for n in config.RETENTION_AGES), *(f"ltv_d{n}" for n in AGES),
)
#: The kinds whose records each row table holds, and what it calls the name of a channel or agent.
ROW_TABLES = {
    "agent_report_rows": (("agent",), "channel_name"),
    "ops_rows": (("ops",), "channel_name"),
    "daily_user_rows": (("daily",), "channel_name"),
    "retention_rows": (config.RETENTION_KINDS, "agent_name"),
    "fpltv_rows": (("fpltv",), "agent_name"),
    "platform_ltv_rows": (("platform",), "agent_name"),
    "ad_cost_rows": (("cost",), "channel_name"),
}


def raw_rows(records: DataFrame) -> DataFrame:
    """The records of known kinds with named columns; those that a file lacks, or that its kind doesn't have, are null.

    An alias is looked for exactly first, then in any case of letters. Where several columns bear it, the leftmost cell with a
    text counts. The places of all columns are found once for each header, of which there are few, and joined to its records.
    """
    headers = records.where(F.col("kind").isin(*MEASURES)).select("kind", "header").distinct()
    headers = headers.withColumn("names", F.expr(f"transform(header, x -> {cells.utrim_sql('x')})"))
    places = headers.select("kind", "header", F.struct(*(_places(x).alias(x) for x in COLUMNS)).alias("places"))
    found = records.join(places, ["kind", "header"])
    return found.select("content_id", "record_no", "kind", *(_leftmost(F.col("places")[x]).alias(x) for x in COLUMNS))


def _places(column: str) -> Column:
    """Where in `names` the cells of a column stand, by the kind of the file; null if nowhere."""
    if column in KEYS:
        return F.expr(_places_sql(config.KEY_ALIASES[KEYS[column]]))
    branches = "".join(f" WHEN {lit(kind)} THEN {_places_sql(own[column])}" for kind, own in MEASURES.items() if column in own)
    return F.expr(f"CASE kind{branches} END")


def _places_sql(aliases: tuple[str, ...]) -> str:
    def having(name: str, alias: str) -> str:
        return f"filter(sequence(0, size(names)), i -> coalesce({name} = {lit(alias)}, false))"

    tries = [having("get(names, i)", x) for x in aliases] + [having("lower(get(names, i))", x.lower()) for x in aliases]
    return f"get(filter(array({', '.join(tries)}), x -> size(x) > 0), 0)"


def _leftmost(places: Column) -> Column:
    return F.get(F.filter(F.transform(places, lambda i: F.get("cells", i)), lambda x: x.isNotNull()), F.lit(0))


def export_tables(contents: DataFrame, records: DataFrame, rows: DataFrame, fx_rates: DataFrame, dept_lookup: DataFrame) -> ExportTables:
    """The landed tables as they would be if the raw files were all that was delivered, without sites and export tasks.

    ``file_id`` is the content_id and ``line_no`` the record_no. ``rows`` are the ``raw_rows`` of ``records``.
    """
    headers = records.groupBy("content_id").agg(F.first(F.array_join("header", ",", "")).alias("header"))
    files = contents.join(headers, "content_id", "left").select(
        F.col("content_id").alias("file_id"), "path", F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("modified_at"), "header",
    )
    tables = {}
    for name, (kinds, channel) in ROW_TABLES.items():
        own = rows.where(F.col("kind").isin(*kinds)).drop("kind")
        own = own.withColumnsRenamed({"content_id": "file_id", "record_no": "line_no", "name_text": channel})
        tables[name] = own.withColumn("row_id", F.shiftleft("file_id", 32).bitwiseOR(F.col("line_no").cast("bigint")))
    none = contents.sparkSession.createDataFrame([], "site_id bigint")
    return ExportTables(export_files=files, site_list=none, export_tasks=none, fx_rates=fx_rates, dept_lookup=dept_lookup, **tables)


def files_without_records(contents: DataFrame, records: DataFrame, unreadable: DataFrame) -> DataFrame:
    """The files that add nothing to the row tables, with the reason: what made them unreadable, or why they don't count."""
    found = records.groupBy("content_id").agg(F.first("kind").alias("kind"), F.lit(True).alias("found"))
    errors = unreadable.groupBy("content_id").agg(F.min("error").alias("error"))
    reason = (
        F.when(~catalog.is_data_file("path"), "no data export")
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.lower("path").rlike(r"\.(csv|xlsx)$"), "unknown format")
        .when(F.col("found").isNull(), "no records")
        .when(F.col("kind").isNull(), "unknown kind")
    )
    files = contents.select("content_id", "path").join(found, "content_id", "left").join(errors, "content_id", "left")
    return files.select("content_id", "path", reason.alias("reason")).where("reason IS NOT NULL")
