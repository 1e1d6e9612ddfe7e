"""Results across agents: a platform's day, what re-deliveries changed, and when cohorts pay back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells

COUNTS = ("registrations", "depositors", "fp_users")
AMOUNTS = ("deposits", "fp_amount", "withdrawals")
#: A difference in money that counts.
LEAST_AMOUNT = 0.005


def _platform(column: str | Column) -> Column:
    """A platform code trimmed and in upper case, null when blank."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def _ratio(top: str, bottom: str) -> Column:
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(0.0)


def platform_daily_report(agent_daily: DataFrame, std_cost: DataFrame, std_platform_ltv: DataFrame) -> DataFrame:
    """One row per day and platform with agents or cost; each cost line counts for one platform only.

    A cost line without a platform belongs to the one that its channel name
    begins with. Lines of no platform make up a row of their own.
    """
    agents = agent_daily.groupBy("report_date", _platform("platform").alias("platform")).agg(
        F.count_distinct("agent_id").alias("agents"), *[F.sum(c).alias(c) for c in (*COUNTS, *AMOUNTS)]
    )
    token = F.expr(cells.token_sql(cells.channel_tokens_sql("clean_name"), 0))
    owner = F.coalesce(_platform("platform"), F.when(F.col("clean_name").isNotNull(), _platform(token)))
    cost = std_cost.groupBy("report_date", owner.alias("platform")).agg(*[F.sum(c).alias(c) for c in ("spend", "impressions", "clicks")])
    days = agents.unionByName(cost, allowMissingColumns=True).groupBy("report_date", "platform")
    sums = [*COUNTS, *AMOUNTS, "spend", "impressions", "clicks"]
    days = days.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("agents", *sums)])
    ages = [f"ltv_d{n}" for n in config.PLATFORM_LTV_AGES]
    ltv = std_platform_ltv.groupBy("report_date", _platform("platform").alias("platform")).agg(*[F.avg(c).alias(c) for c in ages])
    same = days.report_date.eqNullSafe(ltv.report_date) & days.platform.eqNullSafe(ltv.platform)
    return days.join(ltv, same, "left").select(
        days.report_date, days.platform, "agents", *COUNTS, *[F.col(c).cast("double").alias(c) for c in AMOUNTS],
        (F.col("deposits") - F.col("withdrawals")).cast("double").alias("net_deposit"), F.col("spend").cast("double").alias("spend"),
        F.col("impressions").cast("bigint").alias("impressions"), F.col("clicks").cast("bigint").alias("clicks"),
        _ratio("spend", "fp_users").alias("cost_per_fp"), _ratio("fp_amount", "spend").alias("fp_roas"), *ages,
    )


def redelivery_changes(versions: DataFrame, files: DataFrame, std_agent: DataFrame) -> DataFrame:
    """Per re-delivered agent report and key, the sums before and after, where they differ."""
    agent_files = versions.join(files.where("kind = 'agent'").select("file_id"), "file_id")
    older = F.lead("file_id").over(Window.partitionBy("identity").orderBy("version"))
    pairs = agent_files.select("file_id", older.alias("replaced_file_id")).where("replaced_file_id IS NOT NULL")
    key, measures = ["report_date", "platform", "agent_id"], [*COUNTS, *AMOUNTS]
    sums = std_agent.groupBy("file_id", *key).agg(*[F.sum(c).alias(c) for c in measures])
    after = pairs.join(sums, "file_id").withColumn("is_after", F.lit(True))
    before = pairs.join(sums.withColumnRenamed("file_id", "replaced_file_id"), "replaced_file_id").withColumn("is_after", F.lit(False))
    both = after.unionByName(before).groupBy("file_id", "replaced_file_id", *key)
    sides = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    both = both.agg(
        *[F.bool_or(side).alias(f"in_{name}") for name, side in sides.items()],
        *[F.max(F.when(side, F.col(c))).alias(f"{c}_{name}") for c in measures for name, side in sides.items()],
    )
    moved = F.lit(False)
    for c in measures:
        gap = F.abs(F.col(f"{c}_after") - F.col(f"{c}_before"))
        moved |= (gap > 0) if c in COUNTS else (gap >= LEAST_AMOUNT)
    change = F.when(~F.col("in_before"), "added").when(~F.col("in_after"), "removed").when(moved, "changed")
    columns = [f"{c}_{name}" for c in measures for name in sides]
    return both.withColumn("change", change).where("change IS NOT NULL").select("file_id", "replaced_file_id", *key, "change", *columns)


def cohort_payback(costs: DataFrame, measures: DataFrame, std_fpltv: DataFrame) -> DataFrame:
    """Per agent and day with advertising cost of its own, the first age at which a first-pay user has earned what one cost.

    Ages that a snapshot has not reached read 0, so the greatest value of all snapshots counts.
    """
    key = ["report_date", "platform", "agent_id"]
    users = measures.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("fp_users").cast("bigint").alias("fp_users"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    own = costs.where("spend_source = 'channel' AND spend > 0").select(*key, "spend").join(users.where("fp_users > 0"), same)
    own = own.select(F.col("report_date").alias("cohort_date"), "platform", "agent_id", "fp_users", "spend", (F.col("spend") / F.col("fp_users")).alias("cost_per_fp"))
    ages = config.FPLTV_AGES
    best = std_fpltv.groupBy("cohort_date", "platform", "agent_id").agg(*[F.max(f"ltv_d{n}").alias(f"ltv_d{n}") for n in ages])
    rows = own.join(best, ["cohort_date", "platform", "agent_id"], "left")

    def first(order, test) -> list[Column]:
        return [F.when(test(F.col(f"ltv_d{n}")), F.lit(n)) for n in order]

    observed = F.coalesce(*first(sorted(ages, reverse=True), lambda x: x > 0))
    value = F.coalesce(*[F.when(F.col(f"ltv_d{n}") > 0, F.col(f"ltv_d{n}")) for n in sorted(ages, reverse=True)])
    paid = F.coalesce(*first(sorted(ages), lambda x: x >= F.col("cost_per_fp")))
    return rows.select(*own.columns, observed.alias("observed_age"), value.alias("observed_ltv"), paid.alias("payback_age"))
