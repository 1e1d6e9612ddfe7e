"""Data-quality views: file profiles, snapshot choice, source coverage, key overlap, control totals.

Set comparisons are written as a tagged union followed by one ``groupBy``
rather than a join per side, so each check is a single shuffle of key-grain
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlens import config
from agentlens.functions import cells
from agentlens.sources import catalog

KEY = list(config.REPORT_KEY)


def snapshot_profile(row_tables: dict[str, DataFrame]) -> DataFrame:
    """Per file with rows: first and last valid date, span in days, all lines and dated lines."""
    parts = [df.select("file_id", "date_text") for df in row_tables.values()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    d = cells.parse_date("date_text")
    return (
        rows.select("file_id", d.alias("d"))
        .groupBy("file_id")
        .agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count("*").alias("row_count"), F.count("d").alias("dated_rows"))
        .withColumn("span_days", F.datediff("last_date", "first_date"))
        .select("file_id", "first_date", "last_date", "span_days", "row_count", "dated_rows")
    )


def best_snapshot(export_files: DataFrame, profile: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per (kind, platform): the LTV or retention file covering the most history.

    Ranked by span, then last date, then line count (missing profiles last),
    then the smaller file id. The window holds one group's files, so it is
    bounded by the files delivered per site and kind.
    """
    files = catalog.file_info(export_files, fx_rates).where(F.col("in_catalog") & F.col("kind").isin(*config.SNAPSHOT_KINDS))
    ranked = files.select("file_id", "kind", F.col("file_platform").alias("platform")).join(profile, "file_id", "left")
    group = Window.partitionBy("kind", "platform")
    order = group.orderBy(
        F.col("span_days").desc_nulls_last(),
        F.col("last_date").desc_nulls_last(),
        F.col("row_count").desc_nulls_last(),
        F.col("file_id").asc(),
    )
    return (
        ranked.withColumn("rn", F.row_number().over(order))
        .withColumn("candidates", F.count("*").over(group))
        .where(F.col("rn") == 1)
        .select("kind", "platform", "file_id", "candidates")
    )


def usable_sources(export_files: DataFrame, retention_rows: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Login, play and pay retention files, and whether they carry a date, platform and agent id."""
    kinds = ("ret_login", "ret_play", "ret_fpay")
    files = catalog.file_info(export_files, fx_rates).where(F.col("in_catalog") & F.col("kind").isin(*kinds))
    has_columns = (
        cells.resolve_alias("header_names", config.KEY_ALIASES["report_date"]).isNotNull()
        & cells.resolve_alias("header_names", config.KEY_ALIASES["platform"]).isNotNull()
        & cells.resolve_alias("header_names", config.KEY_ALIASES["agent_id"]).isNotNull()
    )
    filled = retention_rows.groupBy("file_id").agg(
        *[
            F.bool_or(cells.blank_to_null(c).isNotNull()).alias(f"any_{c}")
            for c in ("date_text", "platform_text", "agent_id_text")
        ]
    )
    out = files.select("file_id", "kind", has_columns.alias("has_columns")).join(filled, "file_id", "left")
    has_values = (
        F.coalesce(F.col("any_date_text"), F.lit(False))
        & F.coalesce(F.col("any_platform_text"), F.lit(False))
        & F.coalesce(F.col("any_agent_id_text"), F.lit(False))
    )
    usable = F.col("has_columns") & has_values
    reason = F.when(~F.col("has_columns"), F.lit("no_columns")).when(~has_values, F.lit("no_values"))
    return out.select("file_id", "kind", usable.alias("usable"), reason.alias("reason"))


def date_distribution(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per (source, day): ``sources`` maps a source name to (table, date column)."""
    parts = [df.select(F.lit(name).alias("source"), F.col(col).alias("day")) for name, (df, col) in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("day").isNotNull()).groupBy("source", "day").agg(F.count("*").alias("rows"))


def key_overlap(pairs: dict[str, tuple[DataFrame, DataFrame, list[str]]]) -> DataFrame:
    """Per (report_date, join): distinct keys on the left, on the right, and on both.

    ``pairs`` maps a join name to (left, right, key columns besides
    report_date). Keys are tagged by side, unioned, and grouped once; a key
    with a null part is counted on its side but never as matched.
    """
    outs = []
    for name, (left, right, cols) in pairs.items():
        key_cols = ["report_date", *cols]
        tagged = left.select(*key_cols, F.lit(True).alias("l"), F.lit(False).alias("r")).unionByName(
            right.select(*key_cols, F.lit(False).alias("l"), F.lit(True).alias("r"))
        )
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        per_key = tagged.groupBy(*key_cols).agg(F.bool_or("l").alias("l"), F.bool_or("r").alias("r"))
        outs.append(
            per_key.groupBy("report_date").agg(
                F.count_if("l").alias("left_keys"),
                F.count_if("r").alias("right_keys"),
                F.count_if(F.col("l") & F.col("r") & complete).alias("both_keys"),
            ).withColumn("join_name", F.lit(name))
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out.where(F.col("report_date").isNotNull()).select(
        "report_date", "join_name", "left_keys", "right_keys", "both_keys"
    )


def join_audit(spine_with_facts: DataFrame, agent_daily: DataFrame) -> DataFrame:
    """Per spine day: key counts and agent control totals before and after attaching facts to the spine."""
    joined = spine_with_facts.groupBy("report_date").agg(
        F.count("*").alias("spine_rows"),
        F.count_if(F.col("source") == "agent").alias("matched_rows"),
        F.count_if(F.col("deposits") > 0).alias("positive_deposit_rows"),
        F.coalesce(F.sum("deposits"), F.lit(0.0)).alias("joined_deposits"),
        F.coalesce(F.sum("registrations"), F.lit(0)).cast("bigint").alias("joined_registrations"),
    )
    fact = agent_daily.groupBy("report_date").agg(
        F.sum("deposits").alias("fact_deposits"), F.sum("registrations").alias("fact_registrations")
    )
    return joined.join(fact, "report_date", "left").select(
        "report_date",
        "spine_rows",
        "matched_rows",
        "positive_deposit_rows",
        F.coalesce("fact_deposits", F.lit(0.0)).alias("fact_deposits"),
        "joined_deposits",
        F.coalesce("fact_registrations", F.lit(0)).cast("bigint").alias("fact_registrations"),
        "joined_registrations",
    )


def control_totals(written: dict, agent_facts: DataFrame, start=None, end=None) -> DataFrame:
    """The sums of the agent facts of [start, end] beside those that were written: one row per measure.

    They are equal up to the rounding of the report, unless a join has lost or doubled rows.
    """
    for bound, keep in ((start, "report_date >= DATE'{}'"), (end, "report_date <= DATE'{}'")):
        agent_facts = agent_facts if bound is None else agent_facts.where(keep.format(bound))
    measures = [m for m in written if m != "rows"]
    pairs = [F.struct(F.lit(m).alias("measure"), F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias("facts"), F.lit(written[m]).alias("report")) for m in measures]
    return agent_facts.agg(F.array(*pairs).alias("pairs")).select(F.lit(written["rows"]).alias("report_rows"), F.inline("pairs"))


_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.DecimalType, T.ShortType)


def column_profile(report: DataFrame) -> DataFrame:
    """Per report column: non-null, non-zero and sum (numeric) or non-null (text), plus table totals.

    One aggregation pass computes every statistic; the result is reshaped
    from one wide row to one row per column with ``inline``.
    """
    aggs: list[Column] = [F.count("*").alias("_rows")]
    entries = []
    for i, field in enumerate(report.schema.fields):
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, _NUMERIC)
        aggs.append(F.count(c).alias(f"nn_{i}"))
        aggs.append((F.count_if(c != 0) if numeric else F.lit(None).cast("bigint")).alias(f"nz_{i}"))
        aggs.append((F.sum(c).cast("double") if numeric else F.lit(None).cast("double")).alias(f"sum_{i}"))
        entries.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"nn_{i}").alias("non_null"),
                F.col(f"nz_{i}").alias("non_zero"),
                F.col(f"sum_{i}").alias("total"),
            )
        )
    wide = report.agg(*aggs)
    return wide.select(
        F.col("_rows").alias("report_rows"),
        F.lit(len(report.columns)).alias("report_columns"),
        F.inline(F.array(*entries)),
    )
