"""Per-key measures and ratios of the report, attached to the spine.

``report_measures`` turns the spine into one wide row per report key with
every input measure, look-back and running figure the report needs, and
``kpi_columns`` derives the ratios from it. The contract-sized views
(``acquisition_kpis``, ``net_deposit_kpis`` and so on) are projections of
the same wide frame, so every view agrees with the report.

Plan shape: the spine carries the agent facts; daily, cost and the coarse
retention means are equi-joins at key grain; everything keyed by
(platform, agent_id) -- LTV look-backs, retention history, primary users and
the running windows -- comes from one window pass over a single timeline of
spine rows and per-day history rows, which needs one shuffle.

A null platform is a value of its own: it counts as one of an agent's
platforms, and its keys get the primary users and running figures of lines
without a platform. Costs and LTV are never booked on it, so it gets none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.operators import cohorts

KEY = list(config.REPORT_KEY)
PA = ["platform", "agent_id"]
RETENTION_MEANS = [f"{prefix}_mean_d{n}" for _, prefix in config.REPORT_RETENTION_KINDS for n in config.RETENTION_AGES]


def attach_daily(wide: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Daily first-pay figures for keys whose agent id has exactly one spine platform that day."""
    platforms = F.count("*").over(Window.partitionBy("report_date", "agent_id"))
    daily = daily_totals.where(F.col("agent_id").isNotNull()).select(
        "report_date", "agent_id", F.col("fp_users").alias("daily_fp_users"), F.col("fp_amount").alias("daily_fp_amount")
    )
    return wide.withColumn("_spine_platforms", platforms).join(daily, ["report_date", "agent_id"], "left")


def attach_cost(wide: DataFrame, cost_totals: DataFrame) -> DataFrame:
    """Cost by the clean name of the key's agent name, else by the platform total."""
    measures = ("spend", "impressions", "clicks", "withdrawals")
    channel = cost_totals.where(F.col("grain") == "channel").select(
        "report_date", F.col("match_key").alias("_cost_name"), *[F.col(m).alias(f"ch_{m}") for m in measures]
    )
    platform = cost_totals.where(F.col("grain") == "platform").select(
        "report_date", F.col("match_key").alias("platform"), *[F.col(m).alias(f"pl_{m}") for m in measures]
    )
    out = (
        wide.withColumn("_cost_name", F.when(F.col("agent_name").isNotNull(), cells.clean_name("agent_name")))
        .join(channel, ["report_date", "_cost_name"], "left")
        .join(platform, ["report_date", "platform"], "left")
    )
    return out.select(
        *[c for c in out.columns if not c.startswith(("ch_", "pl_")) and c != "_cost_name"],
        *[F.coalesce(f"ch_{m}", f"pl_{m}").alias(f"cost_{m}") for m in measures],
        F.when(F.col("ch_spend").isNotNull(), F.lit("channel"))
        .when(F.col("pl_spend").isNotNull(), F.lit("platform"))
        .alias("spend_source"),
    )


def attach_timeline(wide: DataFrame, cohort_dedup: DataFrame, ret_sums: DataFrame, primary_totals: DataFrame) -> DataFrame:
    """LTV as-of, retention history, primary users and running figures in one window pass.

    Spine rows and per-day history rows of the same (platform, agent_id) are
    unioned and ordered by day; each figure is a different frame over the
    same partition and order, so Spark evaluates them together after one
    shuffle on (platform, agent_id). History rows carry no spine measures, so
    running sums over spine measures skip them naturally.
    """
    primary = primary_totals.select(*KEY, F.col("primary_fp_users").alias("hist_primary"))
    t = cohorts.key_timeline(
        wide.withColumn("_deposits0", F.coalesce("deposits", F.lit(0.0))).withColumn(
            "_spend0", F.coalesce("cost_spend", F.lit(0.0))
        ),
        [cohorts.ltv_history(cohort_dedup), cohorts.sums_of_grain(ret_sums, "pa"), primary],
    )
    order = Window.partitionBy(*PA).orderBy(F.unix_date("report_date"))
    running = order.rangeBetween(Window.unboundedPreceding, 0)
    month = (
        Window.partitionBy(*PA, F.trunc("report_date", "month"))
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    same_day = order.rangeBetween(0, 0)
    hist_cols = {c for c in t.columns if c.startswith("hist_") or c.endswith("_lines") or "_sum_d" in c}
    keep = [c for c in t.columns if c not in hist_cols]
    out = t.select(
        *keep,
        *cohorts.ltv_asof_columns(order),
        *cohorts.retention_running_columns(order, "_pa"),
        F.sum("hist_primary").over(same_day).alias("primary_fp_users"),
        F.sum("_deposits0").over(running).alias("running_deposits"),
        F.sum("_spend0").over(running).alias("running_spend"),
        F.sum("_spend0").over(month).alias("month_spend"),
    )
    return _with_retention_means(out.where(F.col(cohorts.PROBE)).drop(cohorts.PROBE, "_deposits0", "_spend0"), "_pa")


def _with_retention_means(running: DataFrame, suffix: str) -> DataFrame:
    """The mean rates in place of the running counts and sums that they come from, which have ``suffix``."""
    means = [
        cohorts.mean_from_running(prefix, n, suffix).alias(f"{prefix}_mean_d{n}")
        for _, prefix in config.REPORT_RETENTION_KINDS
        for n in config.RETENTION_AGES
    ]
    summed = [c for c in running.columns if c.endswith(suffix) and ("_lines_" in c or "_sum_d" in c)]
    return running.select(*running.drop(*summed).columns, *means)


def _fill_retention(wide: DataFrame, running: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """Put the means of ``running`` where ``wide`` has none, so that no row carries more than one set of means."""
    other = {c: f"{c}{suffix}" for c in RETENTION_MEANS}
    joined = wide.join(_with_retention_means(running, suffix).withColumnsRenamed(other), keys, "left")
    return joined.withColumns({c: F.coalesce(c, other[c]) for c in RETENTION_MEANS}).drop(*other.values())


def attach_coarse_retention(wide: DataFrame, ret_sums: DataFrame, spine: DataFrame) -> DataFrame:
    """Where ``wide`` has no retention mean: that of the agent id on all platforms, else that of the platform for all agents.

    ``spine`` has the keys of ``wide``, from before anything was joined to them, so that no join is done again for them.
    """
    by_agent = cohorts.running_retention_means(
        spine.select("agent_id", "report_date"), cohorts.sums_of_grain(ret_sums, "a"), ["agent_id"], "_a"
    )
    by_platform = cohorts.running_retention_means(
        spine.select("platform", "report_date").where(F.col("platform").isNotNull()),
        cohorts.sums_of_grain(ret_sums, "p"),
        ["platform"],
        "_p",
    )
    wide = _fill_retention(wide, by_agent, ["agent_id", "report_date"], "_a")
    return _fill_retention(wide, by_platform, ["platform", "report_date"], "_p")


def report_measures(
    spine_with_facts: DataFrame,
    daily_totals: DataFrame,
    cost_totals: DataFrame,
    cohort_dedup: DataFrame,
    ret_sums: DataFrame,
    primary_totals: DataFrame,
    end=None,
    start=None,
) -> DataFrame:
    """The wide per-key frame with every input of the report's ratios, for the days of [start, end] (either bound optional).

    Running figures look back before ``start``, but only for the platforms and agents that have a row from then on.
    """
    wide = spine_with_facts
    if end is not None:
        e = F.lit(end).cast("date")
        wide = wide.where(F.col("report_date") <= e)
        cohort_dedup = cohort_dedup.where(F.col("cohort_date") <= e)
        ret_sums = ret_sums.where(F.col("report_date") <= e)
        primary_totals = primary_totals.where(F.col("report_date") <= e)
        daily_totals = daily_totals.where(F.col("report_date") <= e)
        cost_totals = cost_totals.where(F.col("report_date") <= e)
    spine = wide
    if start is not None:
        spine = spine.where(F.col("report_date") >= F.lit(start).cast("date"))
        shown = spine.select(F.col("platform").alias("_platform"), F.col("agent_id").alias("_agent_id")).distinct()
        same = F.col("platform").eqNullSafe(F.col("_platform")) & (F.col("agent_id") == F.col("_agent_id"))
        wide = wide.join(shown, same, "left_semi")
    wide = attach_daily(wide, daily_totals)
    wide = attach_cost(wide, cost_totals)
    wide = attach_timeline(wide, cohort_dedup, ret_sums, primary_totals)
    if start is not None:
        wide = wide.where(F.col("report_date") >= F.lit(start).cast("date"))
    return attach_coarse_retention(wide, ret_sums, spine)


def base_columns() -> dict[str, str]:
    """Input measures of the ratios as SQL, nulls as 0."""
    single = "_spine_platforms = 1"
    return {
        "spend": "coalesce(cost_spend, CAST(0 AS DOUBLE))",
        "impressions": "CAST(coalesce(cost_impressions, 0) AS BIGINT)",
        "clicks": "CAST(coalesce(cost_clicks, 0) AS BIGINT)",
        "registrations": "CAST(coalesce(registrations, 0) AS BIGINT)",
        "fp_users": f"CAST(coalesce(fp_users, CASE WHEN {single} THEN daily_fp_users END, 0) AS BIGINT)",
        "fp_amount": f"CAST(coalesce(fp_amount, CASE WHEN {single} THEN daily_fp_amount END, 0) AS DOUBLE)",
        "primary_fp_users": "CAST(coalesce(primary_fp_users, 0) AS BIGINT)",
        "deposits": "coalesce(deposits, CAST(0 AS DOUBLE))",
        "depositors": "CAST(coalesce(depositors, 0) AS BIGINT)",
        "withdrawals": "coalesce(withdrawals, cost_withdrawals, CAST(0 AS DOUBLE))",
    }


def kpi_columns(wide: DataFrame, cfg: config.ReportConfig) -> DataFrame:
    """Every report measure and ratio per key, unrounded."""
    base = base_columns()
    w = wide.select(
        *KEY,
        "agent_name",
        "department",
        "source",
        F.expr("coalesce(promotion_method, '')").alias("promotion_method"),
        "spend_source",
        "running_deposits",
        "running_spend",
        "month_spend",
        *[F.expr(sql).alias(k) for k, sql in base.items()],
        *[F.col(f"asof_d{n}") for n in config.FPLTV_AGES],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in RETENTION_MEANS],
    )
    ratio = cells.ratio_sql
    if cfg.withdrawal_estimate == "scale":
        fp_net = f"fp_amount - withdrawals * {ratio('fp_users', 'depositors')}"
    else:
        fp_net = "fp_amount"
    derived = {
        "cpm": ratio("spend", "impressions / 1000.0"),
        "ctr": ratio("clicks", "impressions"),
        "cost_per_registration": ratio("spend", "registrations"),
        "cost_per_fp": ratio("spend", "fp_users"),
        "cost_per_primary_fp": ratio("spend", "primary_fp_users"),
        "fp_conversion": ratio("fp_users", "registrations"),
        "fp_arppu": ratio("fp_amount", "fp_users"),
        "fp_roas": ratio("fp_amount", "spend"),
        "net_deposit": "deposits - withdrawals",
        "fp_net_deposit": fp_net,
        "cumulative_roas": ratio("running_deposits", "running_spend"),
        "non_primary": "CAST(greatest(fp_users - primary_fp_users, 0) AS BIGINT)",
    }
    for n in (1, 2, 3, 7, 30):
        derived[f"fp_ltv_d{n}"] = f"coalesce(asof_d{n}, CAST(0 AS DOUBLE))"
    derived["fp_ltv_d15"] = "coalesce(nullif(asof_d15, 0), asof_d14, CAST(0 AS DOUBLE))"
    for _, prefix in config.REPORT_RETENTION_KINDS:
        for n in config.RETENTION_AGES:
            r = f"{prefix}_mean_d{n}"
            if cfg.retention_scaling == "formula":
                derived[f"{prefix}_ret_d{n}"] = f"CASE WHEN registrations != 0 THEN {r} * fp_users / registrations ELSE CAST(0 AS DOUBLE) END"
            else:
                derived[f"{prefix}_ret_d{n}"] = r
    w = w.select("*", *[F.expr(sql).alias(k) for k, sql in derived.items()])
    second = {
        "fp_roi": ratio("fp_net_deposit", "spend"),
        "fp_net_ratio": ratio("fp_net_deposit", "fp_amount"),
        "non_primary_per_fp": ratio("non_primary", "fp_users"),
        "non_primary_per_depositor": ratio("non_primary", "depositors"),
    }
    return w.select("*", *[F.expr(sql).alias(k) for k, sql in second.items()])


def attach_platform_ltv(spine: DataFrame, means: DataFrame) -> DataFrame:
    """Every key of the spine with the mean LTV of its day and platform, null where there is none."""
    named = [F.col(f"ltv_d{n}").alias(f"platform_ltv_d{n}") for n in config.PLATFORM_LTV_AGES]
    keys = spine.select(*config.REPORT_KEY)
    means = means.select("report_date", "platform", *named)
    return keys.join(means, ["report_date", "platform"], "left").select(*config.REPORT_KEY, *[f"platform_ltv_d{n}" for n in config.PLATFORM_LTV_AGES])
