"""Job entry points: one function per query, each taking a session and a landing folder.

Every job opens the landed tables of ``source_dir`` lazily, builds its plan
from the shared operators and returns a DataFrame; jobs that must persist
results (the report, the quarantine, standard tables) write them under an
``output_dir`` argument, or under the session's shared checkpoint folder
when none is given, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.operators import cohorts, facts, kpis, manifest, platforms, quality, spine
from agentlens.plans import report
from agentlens.plans.fact_store import FactStore
from agentlens.plans.pipeline import ReportFacts, ReportPipeline
from agentlens.sources import catalog, raw_exports, sinks
from agentlens.sources import raw_rows as raw_row_tables
from agentlens.sources.tables import ExportTables, load_tables, table_path

KEY = list(config.REPORT_KEY)
DEFAULT_RUN_DATE = _dt.date(2025, 10, 31)


def _tables(spark: SparkSession, source_dir: str) -> ExportTables:
    return load_tables(spark, source_dir)


def _pipeline(spark: SparkSession, source_dir: str, cfg: config.ReportConfig | None = None) -> ReportPipeline:
    return ReportPipeline(_tables(spark, source_dir), cfg)


def _named(spark: SparkSession, source_dir: str) -> ReportPipeline:
    """A pipeline whose learned names are stored, so that Spark knows how many they are when it joins lines with them."""
    return _pipeline(spark, source_dir).store_name_map(sinks.run_dir(spark, "names"))


def _with_agents(spark: SparkSession, source_dir: str) -> ReportPipeline:
    """A pipeline whose learned names and daily agent totals are stored, for jobs that use these totals several times."""
    out = sinks.run_dir(spark, "agents")
    return _pipeline(spark, source_dir).store_name_map(out).store_agent_daily(out)


def _facts(
    spark: SparkSession,
    source_dir: str,
    cfg: config.ReportConfig | None = None,
    output_dir: str | None = None,
    job: str = "facts",
    needed: tuple[str, ...] | None = None,
) -> ReportFacts:
    """The report's key-grain facts, written once under the run folder and read back.

    In an ``output_dir`` that is used again, they are kept by day, and only what changed is renewed.
    """
    p = _pipeline(spark, source_dir, cfg)
    if output_dir:
        return kept_facts(p, output_dir)
    out = sinks.run_dir(spark, job)
    return p.store_files(out).store_name_map(out).report_facts().materialize(f"{out}/facts", needed)


def kept_facts(pipeline: ReportPipeline, output_dir: str) -> ReportFacts:
    """The facts that ``output_dir`` keeps from run to run, brought up to date."""
    store = FactStore(pipeline, f"{output_dir}/facts")
    store.update()
    return store.facts()


# File catalog -----------------------------------------------------------------


def file_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files that are data exports."""
    return catalog.file_catalog(_tables(spark, source_dir).export_files)


def file_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product, platform, region, department, type, date and exchange rate from each file name."""
    t = _tables(spark, source_dir)
    return catalog.file_metadata(t.export_files, t.fx_rates)


def classify_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source kind of each data file, from its name or else its header."""
    return catalog.classify_exports(_tables(spark, source_dir).export_files)


def file_business_date(spark: SparkSession, source_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The business day each agent, LTV and retention export stands for."""
    t = _tables(spark, source_dir)
    return catalog.file_business_date(t.export_files, t.agent_report_rows, t.retention_rows, t.fpltv_rows, run_date)


def export_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-deliveries grouped by export identity, newest marked current."""
    return catalog.export_versions(_tables(spark, source_dir).export_files)


def files_covering_date(spark: SparkSession, source_dir: str, target_date: _dt.date = _dt.date(2025, 10, 30)) -> DataFrame:
    """Data files whose name covers a target day, a range around it, or no day."""
    return catalog.files_covering_date(_tables(spark, source_dir).export_files, target_date)


def resolve_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which header column of each file holds the date, agent name, agent id and platform."""
    return catalog.resolve_aliases(_tables(spark, source_dir).export_files)


def snapshot_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: first and last valid date, span and line counts."""
    return quality.snapshot_profile(_tables(spark, source_dir).row_tables())


def best_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per platform and snapshot kind, the LTV or retention file covering the most history."""
    t = _tables(spark, source_dir)
    profile = quality.snapshot_profile({n: t.row_tables()[n] for n in ("retention_rows", "fpltv_rows")})
    return quality.best_snapshot(t.export_files, profile, t.fx_rates)


def usable_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login, play and pay retention files and whether they carry date, platform and agent id."""
    t = _tables(spark, source_dir)
    return quality.usable_sources(t.export_files, t.retention_rows, t.fx_rates)


# Cell parsing -----------------------------------------------------------------


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw date cell of the row tables and the calendar date it means."""
    t = _tables(spark, source_dir)
    texts = None
    for df in t.row_tables().values():
        part = df.select("date_text")
        texts = part if texts is None else texts.unionByName(part)
    return (
        texts.where(F.col("date_text").isNotNull())
        .distinct()
        .select("date_text", cells.parse_date("date_text").alias("report_date"))
    )


def coerce_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent report measures as numbers, bad or blank cells as zero, in the file's currency."""
    rows = _tables(spark, source_dir).agent_report_rows
    return rows.select(
        "row_id",
        *[cells.count(c).alias(c) for c in config.AGENT_COUNTS],
        *[cells.amount(c).alias(c) for c in config.AGENT_AMOUNTS],
    )


def _distinct_names(t: ExportTables) -> DataFrame:
    parts = [
        t.agent_report_rows.select(F.col("channel_name").alias("raw_name")),
        t.ops_rows.select(F.col("channel_name").alias("raw_name")),
        t.daily_user_rows.select(F.col("channel_name").alias("raw_name")),
        t.retention_rows.select(F.col("agent_name").alias("raw_name")),
        t.fpltv_rows.select(F.col("agent_name").alias("raw_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_name").isNotNull()).distinct()


def split_agent_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct agent or channel name split into its tail id and clean name."""
    names = _distinct_names(_tables(spark, source_dir))
    return names.select(
        "raw_name", cells.name_tail_id("raw_name").alias("tail_id"), cells.clean_name("raw_name").alias("clean_name")
    )


def stable_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct clean agent name and its hash-derived id."""
    names = _distinct_names(_tables(spark, source_dir))
    clean = names.select(cells.clean_name("raw_name").alias("clean_name")).distinct()
    return clean.select("clean_name", cells.stable_id("clean_name").alias("hashed_id"))


def channel_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct clean channel name decoded into platform, department, type, media, method, group."""
    rows = _tables(spark, source_dir).agent_report_rows
    clean = rows.where(F.col("channel_name").isNotNull()).select(cells.clean_name("channel_name").alias("clean_name")).distinct()
    tokens = clean.select("clean_name", cells.channel_tokens("clean_name").alias("tok"))
    return tokens.select(
        "clean_name",
        F.lit(config.PRODUCT).alias("product"),
        cells.token("tok", 0).alias("platform_token"),
        cells.token("tok", 1).alias("department"),
        cells.token("tok", 2).alias("type_code"),
        cells.decode(cells.token_sql("tok", 2), config.TYPE_CODES).alias("type_name"),
        cells.token("tok", 3).alias("media_code"),
        cells.decode(cells.token_sql("tok", 3), config.MEDIA_CODES).alias("media_name"),
        cells.token("tok", 4).alias("method_code"),
        cells.decode(cells.token_sql("tok", 4), config.METHOD_CODES).alias("method_name"),
        cells.token("tok", 5).alias("group_name"),
    )


def parse_ltv_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-pay LTV cells of every snapshot line as numbers."""
    rows = _tables(spark, source_dir).fpltv_rows
    return rows.select("row_id", *[cells.ltv_cell(f"ltv_d{n}").alias(f"ltv_d{n}") for n in config.FPLTV_AGES])


def parse_retention_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention cells of every cohort line as percentages."""
    rows = _tables(spark, source_dir).retention_rows
    return rows.select("row_id", *[cells.retention_cell(f"ret_d{n}").alias(f"ret_d{n}") for n in config.RETENTION_AGES])


# Standard tables --------------------------------------------------------------

STD_COLUMNS = {
    "std_agent": [
        "row_id", "file_id", "report_date", "platform", "agent_id", "agent_name", "clean_name", "department",
        *config.AGENT_COUNTS, *config.AGENT_AMOUNTS,
    ],
    "std_ops": ["row_id", "report_date", "agent_name", "clean_name", "tail_id", "bet_amount", "win_amount", "bet_count", "bettors"],
    "std_daily": ["row_id", "report_date", "agent_id", "agent_name", "fp_users", "fp_amount", "active_depositors"],
    "std_retention": ["row_id", "file_id", "kind", "cohort_date", "platform", "agent_id", "fp_users", *[f"ret_d{n}" for n in config.RETENTION_AGES]],
    "std_primary": ["row_id", "report_date", "platform", "agent_id", "primary_fp_users"],
    "std_fpltv": ["row_id", "file_id", "cohort_date", "platform", "agent_id", *[f"ltv_d{n}" for n in config.FPLTV_AGES]],
    "std_platform_ltv": ["row_id", "report_date", "platform", *[f"ltv_d{n}" for n in config.PLATFORM_LTV_AGES]],
    "std_cost": ["row_id", "report_date", "clean_name", "platform", "spend", "impressions", "clicks", "withdrawals"],
}


def std_agent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent report lines typed, with resolved id, platform, department and converted amounts."""
    return _named(spark, source_dir).std_agent.select(*STD_COLUMNS["std_agent"])


def std_ops_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Betting operation lines typed, with clean name and tail id."""
    return _pipeline(spark, source_dir).std_ops.select(*STD_COLUMNS["std_ops"])


def std_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily first-pay lines typed, with id from the id cell or the learned name map."""
    return _named(spark, source_dir).std_daily.select(*STD_COLUMNS["std_daily"])


def std_retention_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention lines of all four kinds, typed."""
    return _pipeline(spark, source_dir).std_retention.select(*STD_COLUMNS["std_retention"])


def std_primary_rows(spark: SparkSession, source_dir: str, primary_source: str = config.REFERRAL_ALL) -> DataFrame:
    """Primary first-pay user counts from login retention lines of the chosen referral type."""
    cfg = config.ReportConfig(primary_source=primary_source)
    return _pipeline(spark, source_dir, cfg).std_primary.select(*STD_COLUMNS["std_primary"])


def std_fpltv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-pay LTV snapshot lines typed."""
    return _pipeline(spark, source_dir).std_fpltv.select(*STD_COLUMNS["std_fpltv"])


def std_platform_ltv_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform LTV lines typed."""
    return _pipeline(spark, source_dir).std_platform_ltv.select(*STD_COLUMNS["std_platform_ltv"])


def std_cost_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertising cost lines typed; measures a sheet lacks stay null."""
    return _pipeline(spark, source_dir).std_cost.select(*STD_COLUMNS["std_cost"])


def row_rejects(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every dropped export line with its reason, written to a quarantine table."""
    p = _pipeline(spark, source_dir)
    out = output_dir or sinks.run_dir(spark, "row_rejects")
    return sinks.write_table(p.rejects, out)


def export_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the eleven standard source tables and the rejects table; return one row per written table."""
    out = output_dir or sinks.run_dir(spark, "export_ingest")
    p = _pipeline(spark, source_dir).store_name_map(out)
    written = {
        "std_ops": p.std_ops.select(*STD_COLUMNS["std_ops"]),
        "std_agent": p.std_agent.select(*STD_COLUMNS["std_agent"]),
        "std_platform_ltv": p.std_platform_ltv.select(*STD_COLUMNS["std_platform_ltv"]),
        "std_daily": p.std_daily.select(*STD_COLUMNS["std_daily"]),
        "std_fpltv": p.std_fpltv.select(*STD_COLUMNS["std_fpltv"]),
        "std_cost": p.std_cost.select(*STD_COLUMNS["std_cost"]),
        "std_primary": p.std_primary.select(*STD_COLUMNS["std_primary"]),
        **{
            f"std_{kind}": p.std_retention.where(F.col("kind") == kind).select(*STD_COLUMNS["std_retention"])
            for kind in config.RETENTION_KINDS
        },
        "rejects": p.rejects,
    }
    counts = []
    for name, df in written.items():
        stored = sinks.write_table(df, f"{out}/{name}")
        counts.append(stored.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.withColumn("path", F.concat(F.lit(f"{out}/"), F.col("table_name")))


def csv_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read every raw CSV export into text records, and store them by kind."""
    contents = spark.read.parquet(table_path(source_dir, "export_contents"))
    return sinks.store_records(raw_exports.csv_records(contents), output_dir or sinks.run_dir(spark, "csv_ingest"))


def workbook_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the first sheet of every raw workbook into text records, and store them by kind beside a list of unreadable files."""
    contents = spark.read.parquet(table_path(source_dir, "export_contents"))
    return sinks.store_records(raw_exports.workbook_records(contents), output_dir or sinks.run_dir(spark, "workbook_ingest"))


def raw_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the records of all raw files into the columns of the row tables, and store each kind's in its own folder."""
    out = output_dir or sinks.run_dir(spark, "raw_rows")
    return _stored_raw_rows(_raw_records(spark, source_dir, f"{out}/records"), f"{out}/rows")


def _raw_records(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    contents = spark.read.parquet(table_path(source_dir, "export_contents"))
    return sinks.store_records(raw_exports.csv_records(contents).unionByName(raw_exports.workbook_records(contents)), path)


def _stored_raw_rows(records: DataFrame, path: str) -> DataFrame:
    rows = raw_row_tables.raw_rows(records)
    rows.write.mode("overwrite").partitionBy("kind").parquet(path)
    return records.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Facts ------------------------------------------------------------------------


def name_to_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent id each clean channel name most often carries in betting lines."""
    return _pipeline(spark, source_dir).name_map


def agent_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent measures per day, platform and agent id."""
    return _named(spark, source_dir).agent_daily


def promotion_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion-method tag of each agent key."""
    return _named(spark, source_dir).promotion


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily first-pay totals per day and agent id."""
    return _named(spark, source_dir).daily_totals


def primary_totals(spark: SparkSession, source_dir: str, primary_source: str = config.REFERRAL_ALL) -> DataFrame:
    """Primary first-pay users per agent key."""
    return _pipeline(spark, source_dir, config.ReportConfig(primary_source=primary_source)).primary_totals


def cost_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertising cost per day and channel name, and per day and platform."""
    return _pipeline(spark, source_dir).cost_totals


def platform_ltv_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean platform LTV per day and platform."""
    return _pipeline(spark, source_dir).platform_ltv_mean


def platform_ltv_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The platform's mean LTV beside every report key of that day and platform; null where there is none."""
    p = _with_agents(spark, source_dir)
    return kpis.attach_platform_ltv(p.spine, p.platform_ltv_mean)


def platform_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each platform's day in one row: users, money, advertising cost and platform LTV."""
    p = _named(spark, source_dir)
    return platforms.platform_daily_report(p.agent_daily, p.std_cost, p.std_platform_ltv)


def redelivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent figures that each re-delivered agent report changed."""
    p = _named(spark, source_dir)
    return platforms.redelivery_changes(catalog.export_versions(p.tables.export_files), p.files, p.std_agent)


def cohort_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """After how many days each agent's first-pay cohort has earned back its advertising cost."""
    measures = _kpis(spark, source_dir, "daily_totals", "cost_totals").select(*KEY, "spend", "spend_source", "fp_users")
    measures = sinks.write_table(measures, f"{sinks.run_dir(spark, 'cohort_payback')}/measures")
    return platforms.cohort_payback(measures, measures, _pipeline(spark, source_dir).std_fpltv)


def cohort_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One first-pay LTV row per cohort day, platform and agent."""
    return _pipeline(spark, source_dir).cohort_dedup


def retention_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One retention row per kind, cohort day, platform and agent."""
    return _pipeline(spark, source_dir).retention_dedup


def agent_platform_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent ids on two or more platforms the same day."""
    return facts.agent_platform_overlap(_named(spark, source_dir).agent_daily)


# Spine and look-backs ---------------------------------------------------------


def build_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report keys of every day with names filled in."""
    return _with_agents(spark, source_dir).spine


def spine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: spine keys, platforms, agents, keys by source, filled dimensions."""
    return spine.spine_summary(_with_agents(spark, source_dir).spine)


def resolve_report_date(spark: SparkSession, source_dir: str, requested: _dt.date | None = None) -> DataFrame:
    """The report day: the requested day if any source has it, else the latest; or the latest agent day."""
    return _pipeline(spark, source_dir).report_facts().resolve_report_date(requested)


def ltv_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report key, the LTV of the latest cohort old enough for each age."""
    p = _with_agents(spark, source_dir)
    return cohorts.ltv_asof(p.spine, p.cohort_dedup)


def retention_history_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report key and retention kind, mean rates over all cohorts up to the day."""
    p = _with_agents(spark, source_dir)
    return cohorts.retention_history_mean(p.spine, p.retention_sums)


def preferred_retention_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report day, the first retention kind with history."""
    p = _with_agents(spark, source_dir)
    return cohorts.preferred_retention_source(p.std_retention, p.spine)


def date_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source kind and day."""
    p = _named(spark, source_dir)
    sources = {
        "agent": (p.agent_daily, "report_date"),
        "daily": (p.daily_totals, "report_date"),
        "primary": (p.primary_totals, "report_date"),
        "platform": (p.std_platform_ltv, "report_date"),
        "cost": (p.std_cost, "report_date"),
        **{k: (p.std_retention.where(F.col("kind") == k), "cohort_date") for k in config.RETENTION_KINDS},
        "fpltv": (p.std_fpltv, "cohort_date"),
    }
    return quality.date_distribution(sources)


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and join: keys on each side and on both."""
    p = _with_agents(spark, source_dir)
    ad = p.agent_daily
    ct = p.cost_totals.where(F.col("grain") == "channel")
    pairs = {
        "daily": (ad.select("report_date", "agent_id").distinct(), p.daily_totals.select("report_date", "agent_id"), ["agent_id"]),
        "primary": (ad.select(*KEY), p.primary_totals.select(*KEY), ["platform", "agent_id"]),
        "cost_channel": (
            ad.select("report_date", F.when(F.col("agent_name").isNotNull(), cells.clean_name("agent_name")).alias("name")).distinct(),
            ct.select("report_date", F.col("match_key").alias("name")),
            ["name"],
        ),
    }
    return quality.key_overlap(pairs)


def join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: control totals before and after attaching agent facts to the spine."""
    f = _facts(spark, source_dir, job="join_audit", needed=())
    return quality.join_audit(f.spine_with_facts, f.agent_facts)


# Report views -----------------------------------------------------------------


def _kpis(spark: SparkSession, source_dir: str, *needed: str, cfg: config.ReportConfig | None = None) -> DataFrame:
    """The measures of every report key, of which those are right that rest on the agent facts and the needed ones."""
    return report.report_kpis(_facts(spark, source_dir, cfg, job="report_views", needed=needed))


def agent_cost_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost attached to each report key by channel name, else the platform total."""
    p = _with_agents(spark, source_dir)
    wide = kpis.attach_cost(p.spine, p.cost_totals)
    return wide.select(
        *KEY,
        F.col("cost_spend").alias("spend"),
        F.col("cost_impressions").alias("impressions"),
        F.col("cost_clicks").alias("clicks"),
        F.col("cost_withdrawals").alias("withdrawals"),
        "spend_source",
    )


def acquisition_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition counts and ratios per report key."""
    return _kpis(spark, source_dir, "daily_totals", "primary_totals", "cost_totals").select(
        *KEY, "registrations", "fp_users", "primary_fp_users", "fp_amount", "cpm", "ctr",
        "cost_per_registration", "cost_per_fp", "cost_per_primary_fp", "fp_conversion", "fp_arppu", "fp_roas",
    )


def net_deposit_kpis(spark: SparkSession, source_dir: str, withdrawal_estimate: str = "scale") -> DataFrame:
    """Net deposit, first-pay net deposit, return and margin per report key."""
    cfg = config.ReportConfig(withdrawal_estimate=withdrawal_estimate)
    return _kpis(spark, source_dir, "daily_totals", "cost_totals", cfg=cfg).select(
        *KEY, "deposits", "depositors", "withdrawals", "net_deposit", "fp_net_deposit", "fp_roi", "fp_net_ratio"
    )


def retention_columns(spark: SparkSession, source_dir: str, retention_scaling: str = "formula") -> DataFrame:
    """The fifteen retention figures per report key."""
    cfg = config.ReportConfig(retention_scaling=retention_scaling)
    cols = [f"{prefix}_ret_d{n}" for _, prefix in config.REPORT_RETENTION_KINDS for n in config.RETENTION_AGES]
    return _kpis(spark, source_dir, "daily_totals", "retention_sums", cfg=cfg).select(*KEY, *cols)


def ltv_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six first-pay LTV figures per report key."""
    return _kpis(spark, source_dir, "cohort_dedup").select(*KEY, *[f"fp_ltv_d{n}" for n in (1, 2, 3, 7, 15, 30)])


def cumulative_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running deposits over running spend per platform and agent."""
    return _kpis(spark, source_dir, "cost_totals").select(*KEY, "running_deposits", "running_spend", "cumulative_roas")


def month_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend so far in the calendar month per platform and agent."""
    return _kpis(spark, source_dir, "cost_totals").select(*KEY, "month_spend")


def referral_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of first-pay users that are not primary users."""
    return _kpis(spark, source_dir, "daily_totals", "primary_totals").select(*KEY, "non_primary", "non_primary_per_fp", "non_primary_per_depositor")


def daily_agent_report(
    spark: SparkSession,
    source_dir: str,
    requested: _dt.date | None = None,
    output_dir: str | None = None,
    cfg: config.ReportConfig | None = None,
) -> DataFrame:
    """Build the report for the resolved day, write it with its rejects and profile, return it read back.

    Only the report day's partition of ``<output_dir>/report`` is replaced. A run in
    the ``output_dir`` of earlier ones reads only the files that are new.
    """
    out = output_dir or sinks.run_dir(spark, "daily_agent_report")
    p = _pipeline(spark, source_dir, cfg)
    sinks.write_table(p.rejects, f"{out}/rejects")
    f = kept_facts(p, out) if output_dir else p.store_name_map(out).report_facts().materialize(f"{out}/facts")
    day = f.report_day(requested)
    if day is None:
        return report.empty_report(spark)
    written = _written(f, out, day, day)
    sinks.write_sheet(report.with_sheet_headers(written.orderBy(*KEY)), f"{out}/sheet/report_date={day.isoformat()}")
    sinks.write_table(quality.column_profile(written), f"{out}/profile/report_date={day.isoformat()}")
    return written


def range_agent_report(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    output_dir: str | None = None,
    cfg: config.ReportConfig | None = None,
) -> DataFrame:
    """Build the report for every day of [start, end] in one plan; write one partition per day."""
    if start is not None and end is not None and start > end:
        return report.empty_report(spark)
    out = output_dir or sinks.run_dir(spark, "range_agent_report")
    f = _facts(spark, source_dir, cfg, output_dir, "range_agent_report")
    return _written(f, out, start, end)


def _written(f: ReportFacts, out: str, start: _dt.date | None, end: _dt.date | None) -> DataFrame:
    """The report of [start, end], written with its control totals and read back."""
    seen = sinks.write_audited_report(report.range_agent_report(f, start, end), f"{out}/report", start, end)
    sinks.write_table(quality.control_totals(seen, f.agent_facts, start, end), f"{out}/control_totals")
    return sinks.read_report(f.spark, f"{out}/report", start, end)


def raw_file_report(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    output_dir: str | None = None,
    cfg: config.ReportConfig | None = None,
) -> DataFrame:
    """The range report straight from raw CSV files and workbooks, delivered as a sheet.

    Beside the report, ``output_dir`` gets the ``sheet`` (CSV, sorted by key), ``files_without_records`` with the reason for
    each, the ``rejects``, and the control totals of the run: per day in ``join_audit``, as written in ``control_totals``.
    """
    if start is not None and end is not None and start > end:
        return report.empty_report(spark)
    out = output_dir or sinks.run_dir(spark, "raw_file_report")
    contents, fx_rates, dept_lookup = (spark.read.parquet(table_path(source_dir, x)) for x in ("export_contents", "fx_rates", "dept_lookup"))
    records = _raw_records(spark, source_dir, f"{out}/records")
    without = raw_row_tables.files_without_records(contents, records, sinks.unreadable_files(spark, f"{out}/records"))
    sinks.write_table(without, f"{out}/files_without_records")
    rows = _stored_raw_rows(records, f"{out}/rows")
    p = ReportPipeline(raw_row_tables.export_tables(contents, records, rows, fx_rates, dept_lookup), cfg).store_name_map(out)
    sinks.write_table(p.rejects, f"{out}/rejects")
    f = p.report_facts().materialize(f"{out}/facts")
    sinks.write_table(quality.join_audit(f.spine_with_facts, f.agent_facts), f"{out}/join_audit")
    written = _written(f, out, start, end)
    sinks.write_sheet(report.with_sheet_headers(written.orderBy(*KEY)), f"{out}/sheet")
    return written


def report_sheet(spark: SparkSession, source_dir: str, requested: _dt.date | None = None) -> DataFrame:
    """The daily report as it is handed out: sorted by platform and agent, under the sheet's own headers.

    ``daily_agent_report`` writes the same sheet as CSV.
    """
    rows = report.daily_agent_report(_facts(spark, source_dir, job="report_sheet"), requested)
    return report.with_sheet_headers(rows.orderBy(*KEY))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column profile of the finished daily report."""
    return quality.column_profile(report.daily_agent_report(_facts(spark, source_dir, job="column_profile")))


# Sites and export tasks -------------------------------------------------------


def site_dimension(spark: SparkSession, source_dir: str, allow=(), deny=(), first_n: int = 0) -> DataFrame:
    """Sites in scope, trimmed and filtered."""
    return manifest.site_dimension(_tables(spark, source_dir).site_list, allow, deny, first_n)


def classify_export_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each export task with its type, first date and done flag."""
    return manifest.classify_export_log(_tables(spark, source_dir).export_tasks)


def label_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed retention tasks labelled login, play, pay by page order."""
    return manifest.label_by_position(manifest.classify_export_log(_tables(spark, source_dir).export_tasks))


def latest_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task page, the agent export per date and the LTV export to download."""
    return manifest.latest_export(manifest.classify_export_log(_tables(spark, source_dir).export_tasks))


def missing_exports(spark: SparkSession, source_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, days: int = 1) -> DataFrame:
    """Exports each site still owes for a run."""
    t = _tables(spark, source_dir)
    sites = manifest.site_dimension(t.site_list)
    return manifest.missing_exports(sites, manifest.delivered_exports(t.export_files, t.fx_rates), run_date, days)


def backfill_coverage(
    spark: SparkSession, source_dir: str, start: _dt.date = _dt.date(2025, 10, 3), end: _dt.date = _dt.date(2025, 10, 30)
) -> DataFrame:
    """Per site and history day, whether an agent export was delivered."""
    t = _tables(spark, source_dir)
    sites = manifest.site_dimension(t.site_list)
    return manifest.backfill_coverage(sites, manifest.delivered_exports(t.export_files, t.fx_rates), start, end)


def delivery_summary(spark: SparkSession, source_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, days: int = 1) -> DataFrame:
    """Per site: exports expected, delivered and pending."""
    t = _tables(spark, source_dir)
    sites = manifest.site_dimension(t.site_list)
    missing = manifest.missing_exports(sites, manifest.delivered_exports(t.export_files, t.fx_rates), run_date, days)
    return manifest.delivery_summary(sites, missing, days)



# Incremental runs -------------------------------------------------------------


def incremental_file_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Admit delivered data files from the landing folder's delivery records as a stream, each once."""
    from agentlens.streaming import ingest

    out = output_dir or sinks.run_dir(spark, "incremental_file_ingest")
    schema = _tables(spark, source_dir).export_files.schema
    return ingest.incremental_file_ingest(spark, table_path(source_dir, "export_files"), schema, out)


def restate_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep the report current as deliveries stream in, counting only the current delivery of each export."""
    from agentlens.streaming import ingest

    out = output_dir or sinks.run_dir(spark, "restate_report")
    return ingest.restate_from_folder(spark, source_dir, out)
