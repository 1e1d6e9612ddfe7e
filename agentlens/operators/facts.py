"""Per-key fact tables aggregated from the standard tables.

Every aggregate here is a plain ``groupBy().agg()``: Spark computes partial
aggregates map-side before the shuffle, so a hot agent that owns a large
share of the lines costs one partial row per task, not one task of all lines.
"First seen" values use ``min_by`` over an explicit source order because
``first`` is not deterministic after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.operators.standardize import SOURCE_ORDER

KEY = list(config.REPORT_KEY)


def first_seen(name: str, order: tuple[str, ...] = SOURCE_ORDER) -> Column:
    """The first non-null value of a column in source order."""
    c = F.col(name)
    return F.min_by(c, F.when(c.isNotNull(), F.struct(*[F.col(o) for o in order])))


def _promotion_aggs() -> list[Column]:
    flags = [
        F.expr(f"bool_or(has_channel_header AND {cells.contains_any_sql('_lower_name', words)})").alias(f"_promo_{i}")
        for i, (_, words) in enumerate(config.PROMOTION_KEYWORDS)
    ]
    return [F.expr("count_if(has_channel_header)").alias("_promo_rows"), *flags]


def _with_lower_name(std_agent: DataFrame) -> DataFrame:
    """The lines with their name in lower case, made once for all keywords."""
    return std_agent.withColumn("_lower_name", F.lower(F.coalesce("agent_name", F.lit(""))))


def _promotion_label() -> Column:
    labels = F.concat_ws(
        "+", *[F.when(F.col(f"_promo_{i}"), F.lit(label)) for i, (label, _) in enumerate(config.PROMOTION_KEYWORDS)]
    )
    return (
        F.when(F.col("_promo_rows") == 0, F.lit(""))
        .when(labels == "", F.lit(config.DEFAULT_PROMOTION))
        .otherwise(labels)
    )


def agent_daily(std_agent: DataFrame, with_promotion: bool = False) -> DataFrame:
    """Agent measures per (report_date, platform, agent_id), with first-seen name and department.

    With ``with_promotion`` the promotion-method tag is computed in the same
    aggregation, saving a second pass and shuffle over the agent lines.
    """
    extra = _promotion_aggs() if with_promotion else []
    lines = _with_lower_name(std_agent) if with_promotion else std_agent
    out = lines.groupBy(*KEY).agg(
        first_seen("agent_name").alias("agent_name"),
        first_seen("department").alias("department"),
        *[F.sum(c).alias(c) for c in config.AGENT_COUNTS],
        *[F.sum(c).alias(c) for c in config.AGENT_AMOUNTS],
        F.count("*").alias("lines"),
        *extra,
    )
    if with_promotion:
        promo_cols = ["_promo_rows"] + [f"_promo_{i}" for i in range(len(config.PROMOTION_KEYWORDS))]
        out = out.withColumn("promotion_method", _promotion_label()).drop(*promo_cols)
    return out


def promotion_method(std_agent: DataFrame) -> DataFrame:
    """Promotion-method tags per agent key from keywords of its channel names.

    Only lines whose file has a channel-name column count; a key with none of
    those gets ''. Each label is a ``bool_or`` so the tag is built from
    partial aggregates, without collecting the names.
    """
    agg = _with_lower_name(std_agent).groupBy(*KEY).agg(*_promotion_aggs())
    return agg.select(*KEY, _promotion_label().alias("promotion_method"))


def daily_totals(std_daily: DataFrame, keep_unassigned: bool = False) -> DataFrame:
    """Daily first-pay measures per (report_date, agent_id); the sheet has no platform.

    With ``keep_unassigned`` lines without an agent id form a group of their
    own (agent_id null), so the table still shows every day the sheet covers.
    """
    rows = std_daily if keep_unassigned else std_daily.where(F.col("agent_id").isNotNull())
    return (
        rows.groupBy("report_date", "agent_id")
        .agg(
            first_seen("agent_name").alias("agent_name"),
            F.sum("fp_users").alias("fp_users"),
            F.sum("fp_amount").alias("fp_amount"),
            F.sum("active_depositors").alias("active_depositors"),
        )
    )


def primary_totals(std_primary: DataFrame) -> DataFrame:
    """Primary first-pay users per agent key; a cohort day repeated across snapshots counts each time."""
    return std_primary.groupBy(*KEY).agg(F.sum("primary_fp_users").alias("primary_fp_users"))


COST_MEASURES = ("spend", "impressions", "clicks", "withdrawals")


def cost_totals(std_cost: DataFrame, with_day: bool = False) -> DataFrame:
    """Cost per (report_date, clean channel name) and per (report_date, platform).

    Both grains come from one ``groupingSets`` pass over the cost lines. A
    measure null on every line of a group stays null (``sum`` skips nulls).
    With ``with_day`` a third grain, ``day``, totals every line of a day.
    """
    sets = [["report_date", "clean_name"], ["report_date", "platform"]] + ([["report_date"]] if with_day else [])
    agg = std_cost.groupingSets(sets, "report_date", "clean_name", "platform").agg(
        F.grouping("clean_name").alias("_gc"), F.grouping("platform").alias("_gp"), *[F.sum(m).alias(m) for m in COST_MEASURES]
    )
    grain = F.when(F.col("_gc") == 0, F.lit("channel")).when(F.col("_gp") == 0, F.lit("platform")).otherwise(F.lit("day"))
    key = F.when(F.col("_gc") == 0, F.col("clean_name")).when(F.col("_gp") == 0, F.col("platform"))
    out = agg.select(grain.alias("grain"), "report_date", key.alias("match_key"), *COST_MEASURES)
    return out.where((F.col("grain") == "day") | F.col("match_key").isNotNull())


def platform_ltv_mean(std_platform_ltv: DataFrame) -> DataFrame:
    """Mean platform LTV per (report_date, platform), zeros included."""
    return std_platform_ltv.groupBy("report_date", "platform").agg(
        *[F.avg(f"ltv_d{n}").alias(f"ltv_d{n}") for n in config.PLATFORM_LTV_AGES],
        F.count("*").alias("lines"),
    )


def cohort_dedup(std_fpltv: DataFrame) -> DataFrame:
    """One first-pay LTV row per (cohort_date, platform, agent_id): the mean of repeated snapshot lines."""
    return std_fpltv.groupBy("cohort_date", "platform", "agent_id").agg(
        *[F.avg(f"ltv_d{n}").alias(f"ltv_d{n}") for n in config.FPLTV_AGES],
        F.count("*").alias("lines"),
    )


def retention_dedup(std_retention: DataFrame) -> DataFrame:
    """One retention row per (kind, cohort_date, platform, agent_id): summed users, mean rates."""
    return std_retention.groupBy("kind", "cohort_date", "platform", "agent_id").agg(
        F.sum("fp_users").alias("fp_users"),
        *[F.avg(f"ret_d{n}").alias(f"ret_d{n}") for n in config.RETENTION_AGES],
        F.count("*").alias("lines"),
    )


def agent_platform_overlap(agent_daily_df: DataFrame) -> DataFrame:
    """Agent ids reported on two or more platforms on the same day, with the sorted platform list.

    The list holds distinct platforms only, so its length is bounded by the
    number of sites, not by the number of lines.
    """
    return (
        agent_daily_df.where(F.col("platform").isNotNull())
        .groupBy("report_date", "agent_id")
        .agg(F.array_sort(F.collect_set("platform")).alias("platforms"))
        .withColumn("platform_count", F.size("platforms"))
        .where(F.col("platform_count") >= 2)
    )
