"""The report spine: the (report_date, platform, agent_id) keys that get a report row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens import config

KEY = list(config.REPORT_KEY)
SPINE_RETENTION_KINDS = tuple(k for k, _ in config.REPORT_RETENTION_KINDS)


def build_spine(
    agent_daily: DataFrame, retention_dedup: DataFrame, cohort_dedup: DataFrame, carry: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Agent-fact keys plus cohort-only keys from login, play and pay retention and first-pay LTV."""
    keys = (
        retention_dedup.where(F.col("kind").isin(*SPINE_RETENTION_KINDS))
        .select(F.col("cohort_date").alias("report_date"), "platform", "agent_id")
        .unionByName(cohort_dedup.select(F.col("cohort_date").alias("report_date"), "platform", "agent_id"))
    )
    return build_spine_from_keys(agent_daily, keys, carry)


def build_spine_from_keys(
    agent_daily: DataFrame,
    cohort_keys: DataFrame,
    carry: tuple[str, ...] | list[str] = (),
    store: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The spine from agent facts and candidate cohort keys (report_date, platform, agent_id).

    A cohort key takes the name and department of that day's agent row with
    the same id on the smallest platform. All steps are distinct, anti and
    equi joins at key grain; nothing grows with history squared. Columns
    named in ``carry`` ride along from the agent facts (null on cohort keys),
    so the agent measures need no join back onto the spine.

    ``store`` may write the rows of cohort keys and return them read back, for
    a spine that is used several times.
    """
    agent_keys = agent_daily.select(*KEY, "agent_name", "department", F.lit("agent").alias("source"), *carry)
    cohort = (
        cohort_keys.where(F.col("platform").isNotNull() & F.col("agent_id").isNotNull())
        .distinct()
        .join(agent_daily.select(*KEY), KEY, "left_anti")
    )
    names = (
        agent_daily.where(F.col("platform").isNotNull())
        .groupBy("report_date", "agent_id")
        .agg(F.min_by(F.struct("agent_name", "department"), F.col("platform")).alias("dims"))
    )
    cohort_rows = cohort.join(names, ["report_date", "agent_id"], "left").select(
        *KEY,
        F.col("dims.agent_name").alias("agent_name"),
        F.col("dims.department").alias("department"),
        F.lit("cohort").alias("source"),
    )
    return agent_keys.unionByName(store(cohort_rows), allowMissingColumns=True)


def spine_summary(spine: DataFrame) -> DataFrame:
    """Per report day: keys, platforms, agents, keys by source and filled dimensions."""
    return spine.groupBy("report_date").agg(
        F.count("*").alias("key_count"),
        F.count_distinct("platform").alias("platform_count"),
        F.count_distinct("agent_id").alias("agent_count"),
        F.count_if(F.col("source") == "agent").alias("agent_keys"),
        F.count_if(F.col("source") == "cohort").alias("cohort_keys"),
        F.count_if(F.col("agent_name").isNotNull()).alias("named_keys"),
        F.count_if(F.col("department").isNotNull()).alias("department_keys"),
    )
