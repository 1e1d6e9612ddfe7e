"""Look-backs over cohort history: LTV as-of values and retention history means.

Both are computed with windows, never with inequality joins. History rows
are first reduced to one row per key and day (``cohort_dedup`` for LTV,
per-day sums and counts for retention), then unioned with the report keys
("probe" rows) and scanned once per key in date order. A window partition
therefore holds at most one row per day and source for its key, however many
raw lines a hot agent has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens import config

PROBE = "_probe"


def _day_order(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.unix_date(F.col("report_date")))


def ltv_history(cohort_dedup: DataFrame) -> DataFrame:
    """Cohort LTV rows usable for look-backs: platform and agent known, dated by cohort day."""
    return cohort_dedup.where(F.col("platform").isNotNull() & F.col("agent_id").isNotNull()).select(
        F.col("cohort_date").alias("report_date"),
        "platform",
        "agent_id",
        *[F.col(f"ltv_d{n}").alias(f"hist_ltv_d{n}") for n in config.FPLTV_AGES],
    )


def ltv_asof_columns(order: Window) -> list[Column]:
    """asof_dn: the age-n LTV of the latest cohort dated at least n days before the row's day."""
    return [
        F.last(f"hist_ltv_d{n}", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -n)).alias(f"asof_d{n}")
        for n in config.FPLTV_AGES
    ]


def retention_running_columns(order: Window, suffix: str = "") -> list[Column]:
    """Running line counts and rate sums up to and including the row's day."""
    frame = order.rangeBetween(Window.unboundedPreceding, 0)
    cols = []
    for _, prefix in config.REPORT_RETENTION_KINDS:
        cols.append(F.sum(f"{prefix}_lines").over(frame).alias(f"{prefix}_lines{suffix}"))
        cols += [F.sum(f"{prefix}_sum_d{n}").over(frame).alias(f"{prefix}_sum_d{n}{suffix}") for n in config.RETENTION_AGES]
    return cols


def mean_from_running(prefix: str, n: int, suffix: str = "") -> Column:
    lines = F.col(f"{prefix}_lines{suffix}")
    return F.when(lines > 0, F.col(f"{prefix}_sum_d{n}{suffix}") / lines)


RETENTION_GRAINS = {"pa": ["platform", "agent_id"], "a": ["agent_id"], "p": ["platform"], "day": []}


def retention_sums(std_retention: DataFrame) -> DataFrame:
    """Per-day retention line counts and rate sums at every grain the report uses.

    The lines are grouped once, by (platform, agent_id) and day; the coarser grains are
    rolled up from that small table, and ``grain`` tags each row. The first three grains
    cover the login, play and pay kinds with the grain's keys known; the day grain counts
    every line of every kind (its ``all_lines``) for choosing the report day.
    """
    counts = [F.count("*").alias("all_lines")]
    rates: list[Column] = []
    for kind, prefix in config.REPORT_RETENTION_KINDS:
        is_kind = F.col("kind") == kind
        counts.append(F.count_if(is_kind).alias(f"{prefix}_lines"))
        rates += [F.sum(F.when(is_kind, F.col(f"ret_d{n}"))).alias(f"{prefix}_sum_d{n}") for n in config.RETENTION_AGES]
    by_key = std_retention.groupBy("platform", "agent_id", F.col("cohort_date").alias("report_date")).agg(*counts, *rates)
    sums = [F.sum(c).alias(c) for c in by_key.columns[3:]]
    sets = [[*keys, "report_date"] for keys in RETENTION_GRAINS.values()]
    out = by_key.groupingSets(sets, "platform", "agent_id", "report_date").agg(
        F.grouping("platform").alias("_gp"), F.grouping("agent_id").alias("_ga"), *sums
    )
    grain = (
        F.when((F.col("_gp") == 0) & (F.col("_ga") == 0), F.lit("pa"))
        .when(F.col("_ga") == 0, F.lit("a"))
        .when(F.col("_gp") == 0, F.lit("p"))
        .otherwise(F.lit("day"))
    )
    out = out.withColumn("grain", grain).drop("_gp", "_ga")
    report_lines = sum(F.col(f"{p}_lines") for _, p in config.REPORT_RETENTION_KINDS)
    keyed = (
        ((F.col("grain") == "pa") & F.col("platform").isNotNull() & F.col("agent_id").isNotNull())
        | ((F.col("grain") == "a") & F.col("agent_id").isNotNull())
        | ((F.col("grain") == "p") & F.col("platform").isNotNull())
    )
    return out.where((F.col("grain") == "day") | (keyed & (report_lines > 0)))


def sums_of_grain(sums: DataFrame, grain: str) -> DataFrame:
    keys = RETENTION_GRAINS[grain]
    cols = [f"{p}_lines" for _, p in config.REPORT_RETENTION_KINDS] + [
        f"{p}_sum_d{n}" for _, p in config.REPORT_RETENTION_KINDS for n in config.RETENTION_AGES
    ]
    return sums.where(F.col("grain") == grain).select(*keys, "report_date", *cols)


def running_retention_means(probes: DataFrame, sums: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """For each probe (keys, report_date): running retention line counts and sums over history <= that day.

    ``sums`` holds per-day sums at the grain of ``keys``. Probes whose keys have no history at all get no row.
    """
    known = probes.select(*keys, "report_date").join(sums.select(*keys).distinct(), keys, "left_semi")
    timeline = known.distinct().withColumn(PROBE, F.lit(True))
    timeline = timeline.unionByName(sums.withColumn(PROBE, F.lit(False)), allowMissingColumns=True)
    return timeline.select(*keys, "report_date", PROBE, *retention_running_columns(_day_order(keys), suffix)).where(
        F.col(PROBE)
    ).drop(PROBE)


def key_timeline(probes: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Union report-key probe rows with per-day history rows of the same (platform, agent_id) keys."""
    t = probes.withColumn(PROBE, F.lit(True))
    for p in parts:
        t = t.unionByName(p.withColumn(PROBE, F.lit(False)), allowMissingColumns=True)
    return t


def ltv_asof(spine: DataFrame, cohort_dedup: DataFrame) -> DataFrame:
    """Per report key: the age-n LTV of the latest cohort dated <= D - n, for each LTV age."""
    keys = ["platform", "agent_id"]
    t = key_timeline(spine.select(*config.REPORT_KEY), [ltv_history(cohort_dedup)])
    return t.select(*config.REPORT_KEY, PROBE, *ltv_asof_columns(_day_order(keys))).where(F.col(PROBE)).drop(PROBE)


def retention_history_mean(spine: DataFrame, sums: DataFrame) -> DataFrame:
    """Per report key and kind with history: mean rates over all its cohorts dated <= D."""
    keys = ["platform", "agent_id"]
    run = running_retention_means(spine.select(*config.REPORT_KEY), sums_of_grain(sums, "pa"), keys, "")
    per_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            *[mean_from_running(prefix, n).alias(f"ret_d{n}") for n in config.RETENTION_AGES],
            F.col(f"{prefix}_lines").alias("lines"),
        )
        for kind, prefix in config.REPORT_RETENTION_KINDS
    ]
    return (
        run.select(*config.REPORT_KEY, F.explode(F.array(*per_kind)).alias("k"))
        .where(F.col("k.lines") > 0)
        .select(*config.REPORT_KEY, "k.kind", *[f"k.ret_d{n}" for n in config.RETENTION_AGES], "k.lines")
    )


def preferred_retention_source(std_retention: DataFrame, days: DataFrame) -> DataFrame:
    """Per report day: the first retention kind (pay, play, login, register) with history <= that day.

    One window partition per kind over (kind, day) counts, so the work is
    bounded by kinds times days.
    """
    order = config.PREFERRED_RETENTION_ORDER
    per_day = std_retention.groupBy("kind", F.col("cohort_date").alias("report_date")).agg(F.count("*").alias("rows"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(i).alias("rank")) for i, k in enumerate(order)])
    probes = (
        days.select("report_date")
        .distinct()
        .select("report_date", F.explode(kinds).alias("k"))
        .select("report_date", "k.kind", "k.rank")
        .withColumn(PROBE, F.lit(True))
    )
    hist = per_day.where(F.col("kind").isin(*order)).withColumn(PROBE, F.lit(False))
    t = probes.unionByName(hist, allowMissingColumns=True)
    frame = Window.partitionBy("kind").orderBy(F.unix_date("report_date")).rangeBetween(Window.unboundedPreceding, 0)
    running = t.select("kind", "rank", "report_date", PROBE, F.sum("rows").over(frame).alias("history_rows"))
    best = (
        running.where(F.col(PROBE))
        .groupBy("report_date")
        .agg(F.min_by(F.struct("kind", "history_rows"), F.when(F.col("history_rows") > 0, F.col("rank"))).alias("best"))
    )
    return best.select("report_date", F.col("best.kind").alias("kind"), F.col("best.history_rows").alias("history_rows"))
