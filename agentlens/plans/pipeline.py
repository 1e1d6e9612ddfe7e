"""From landed tables to report-ready fact tables.

``ReportPipeline`` builds every stage lazily and memoises each stage's
DataFrame, so a job asking for several outputs builds each plan once.

``ReportFacts`` is the hand-over point to the report: the key-grain facts
(agent facts, daily and primary totals, cost totals, cohort LTV and per-day
retention sums). These are orders of magnitude smaller than the raw lines.
``materialize`` writes them once to a shared folder and reads them back, so
the raw row tables are scanned once per source, the report's plan starts
from small Parquet tables, and a lost executor never forces a recompute from
the raw exports.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens import config
from agentlens.operators import cohorts, facts, spine, standardize
from agentlens.sources import catalog, sinks
from agentlens.sources.tables import ExportTables


class ReportPipeline:
    def __init__(self, tables: ExportTables, cfg: config.ReportConfig | None = None):
        self.tables = tables
        self.cfg = cfg or config.ReportConfig()

    @property
    def spark(self):
        return self.tables.spark

    # File grain -------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return catalog.file_info(self.tables.export_files, self.tables.fx_rates)

    # Standard tables --------------------------------------------------------
    @cached_property
    def std_ops(self) -> DataFrame:
        return standardize.std_ops_rows(self.tables.ops_rows)

    @cached_property
    def name_map(self) -> DataFrame:
        return standardize.name_to_id(standardize.named_ids(self.std_ops))

    def store_files(self, folder: str) -> "ReportPipeline":
        """Write what the names and headers of the files tell once under ``folder`` and use the stored copy from here on.

        Agent, retention, cohort and cost lines are all joined with it. Call it before any of those stages is first used.
        """
        self.__dict__["files"] = sinks.write_table(self.files, f"{folder.rstrip('/')}/files")
        return self

    def store_name_map(self, folder: str) -> "ReportPipeline":
        """Write the learned name map once under ``folder`` and use the stored copy from here on.

        Agent lines, daily lines and the rejects all resolve names through the
        map; without this each of them would re-read and re-aggregate the
        betting lines. Call it before any of those stages is first used.
        """
        path = f"{folder.rstrip('/')}/name_map"
        self.name_map.write.mode("overwrite").parquet(path)
        self.__dict__["name_map"] = self.spark.read.parquet(path)
        return self

    def store_agent_daily(self, folder: str) -> "ReportPipeline":
        """Write the agents' daily totals once under ``folder`` and use the stored copy from here on.

        The spine reads them three times, and would parse all agent lines each time. Call it before the spine is first used.
        """
        path = f"{folder.rstrip('/')}/agent_daily"
        self.agent_daily.write.mode("overwrite").parquet(path)
        self.__dict__["agent_daily"] = self.spark.read.parquet(path)
        return self

    def with_stages(self, **stages: DataFrame) -> "ReportPipeline":
        """The same pipeline with the named stages given, such as lines that are stored already."""
        out = ReportPipeline(self.tables, self.cfg)
        out.__dict__.update(stages)
        return out

    @cached_property
    def agent_lines(self) -> DataFrame:
        return standardize.agent_lines(self.tables.agent_report_rows, self.files)

    @cached_property
    def std_agent(self) -> DataFrame:
        return standardize.std_agent_rows(self.agent_lines, self.name_map, self.tables.dept_lookup)

    @cached_property
    def daily_lines(self) -> DataFrame:
        return standardize.daily_lines(self.tables.daily_user_rows)

    @cached_property
    def std_daily(self) -> DataFrame:
        return standardize.std_daily_rows(self.daily_lines, self.name_map)

    @cached_property
    def std_retention(self) -> DataFrame:
        return standardize.std_retention_rows(self.tables.retention_rows, self.files)

    @cached_property
    def std_primary(self) -> DataFrame:
        return standardize.std_primary_rows(self.tables.retention_rows, self.files, self.cfg.primary_source)

    @cached_property
    def std_fpltv(self) -> DataFrame:
        return standardize.std_fpltv_rows(self.tables.fpltv_rows, self.files)

    @cached_property
    def std_platform_ltv(self) -> DataFrame:
        return standardize.std_platform_ltv_rows(self.tables.platform_ltv_rows)

    @cached_property
    def std_cost(self) -> DataFrame:
        return standardize.std_cost_rows(self.tables.ad_cost_rows, self.files)

    @cached_property
    def rejects(self) -> DataFrame:
        return standardize.row_rejects(self.tables.row_tables(), self.files, self.name_map)

    # Facts ------------------------------------------------------------------
    @cached_property
    def agent_daily(self) -> DataFrame:
        return facts.agent_daily(self.std_agent)

    @cached_property
    def promotion(self) -> DataFrame:
        return facts.promotion_method(self.std_agent)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return facts.daily_totals(self.std_daily)

    @cached_property
    def primary_totals(self) -> DataFrame:
        return facts.primary_totals(self.std_primary)

    @cached_property
    def cost_totals(self) -> DataFrame:
        return facts.cost_totals(self.std_cost)

    @cached_property
    def platform_ltv_mean(self) -> DataFrame:
        return facts.platform_ltv_mean(self.std_platform_ltv)

    @cached_property
    def cohort_dedup(self) -> DataFrame:
        return facts.cohort_dedup(self.std_fpltv)

    @cached_property
    def retention_dedup(self) -> DataFrame:
        return facts.retention_dedup(self.std_retention)

    @cached_property
    def retention_sums(self) -> DataFrame:
        return cohorts.retention_sums(self.std_retention)

    @cached_property
    def spine(self) -> DataFrame:
        return spine.build_spine(self.agent_daily, self.retention_dedup, self.cohort_dedup)

    def report_facts(self) -> "ReportFacts":
        """The key-grain facts of the report, still lazy."""
        return ReportFacts(
            agent_facts=facts.agent_daily(self.std_agent, with_promotion=True),
            daily_totals=facts.daily_totals(self.std_daily, keep_unassigned=True),
            primary_totals=self.primary_totals,
            cost_totals=facts.cost_totals(self.std_cost, with_day=True),
            cohort_dedup=self.cohort_dedup,
            retention_sums=self.retention_sums,
            platform_ltv_days=self.std_platform_ltv.select("report_date").distinct(),
            cfg=self.cfg,
        )


@dataclass(frozen=True)
class ReportFacts:
    agent_facts: DataFrame
    daily_totals: DataFrame
    primary_totals: DataFrame
    cost_totals: DataFrame
    cohort_dedup: DataFrame
    retention_sums: DataFrame
    platform_ltv_days: DataFrame
    cfg: config.ReportConfig

    @property
    def spark(self):
        return self.agent_facts.sparkSession

    def materialize(self, folder: str, needed: tuple[str, ...] | None = None) -> "ReportFacts":
        """Write the fact tables under ``folder`` and return the facts read back from there.

        The spine's rows of cohort keys are stored beside them, as the report uses the spine
        several times. With ``needed``, only the agent facts, the keys of cohorts and the named facts are
        built; the others are empty, so that Spark drops their joins from the plan.
        """
        stored = {}
        folder = folder.rstrip("/")
        for f in fields(self):
            if f.name == "cfg":
                continue
            table = getattr(self, f.name)
            if needed is not None and f.name not in ("agent_facts", *needed):
                stored[f.name] = table.limit(0)
                continue
            path = f"{folder}/{f.name}"
            stored[f.name] = sinks.write_parts(table, path, "grain") if "grain" in table.columns else sinks.write_table(table, path)
        out = ReportFacts(cfg=self.cfg, **stored)
        if needed is not None:
            keys = replace(self, **{name: stored[name] for name in needed}).cohort_keys
            out.__dict__["cohort_keys"] = sinks.write_table(keys.distinct(), f"{folder}/cohort_keys")
        else:
            out.__dict__["spine_with_facts"] = out._spine(store=lambda rows: sinks.write_table(rows, f"{folder}/cohort_rows"))
        return out

    @cached_property
    def cohort_keys(self) -> DataFrame:
        """Distinct (report_date, platform, agent_id) of login, play, pay retention and LTV cohorts."""
        ret = cohorts.sums_of_grain(self.retention_sums, "pa").select("report_date", "platform", "agent_id")
        ltv = self.cohort_dedup.select(F.col("cohort_date").alias("report_date"), "platform", "agent_id")
        return ret.unionByName(ltv)

    @cached_property
    def spine_with_facts(self) -> DataFrame:
        """The spine carrying the agent measures and promotion tag of agent keys (null on cohort keys)."""
        return self._spine()

    def _spine(self, **options) -> DataFrame:
        carried = [*config.AGENT_COUNTS, *config.AGENT_AMOUNTS, "promotion_method"]
        return spine.build_spine_from_keys(self.agent_facts, self.cohort_keys, carry=carried, **options)

    def source_dates(self) -> DataFrame:
        """Every day a counted source covers, flagged when it comes from the agent report."""
        parts = [
            self.agent_facts.select("report_date", F.lit(True).alias("is_agent")),
            self.daily_totals.select("report_date", F.lit(False).alias("is_agent")),
            self.platform_ltv_days.select("report_date", F.lit(False).alias("is_agent")),
            self.cost_totals.where(F.col("grain") == "day").select("report_date", F.lit(False).alias("is_agent")),
            self.primary_totals.select("report_date", F.lit(False).alias("is_agent")),
            self.retention_sums.where(F.col("grain") == "day").select("report_date", F.lit(False).alias("is_agent")),
            self.cohort_dedup.select(F.col("cohort_date").alias("report_date"), F.lit(False).alias("is_agent")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col("report_date").isNotNull())

    def resolve_report_date(self, requested=None) -> DataFrame:
        """One row: the report date and whether it replaces a requested day no source has."""
        dates = self.source_dates()
        if requested in (None, "latest"):
            agg = dates.agg(F.max(F.when(F.col("is_agent"), F.col("report_date"))).alias("a"), F.max("report_date").alias("m"))
            return agg.select(F.coalesce("a", "m").alias("report_date"), F.lit(False).alias("substituted"))
        req = F.lit(requested).cast("date")
        agg = dates.agg(F.coalesce(F.bool_or(F.col("report_date") == req), F.lit(False)).alias("has"), F.max("report_date").alias("m"))
        return agg.select(
            F.when(F.col("has"), req).otherwise(F.col("m")).alias("report_date"),
            (~F.col("has") & F.col("m").isNotNull()).alias("substituted"),
        )

    def report_day(self, requested=None):
        """The chosen report date as a Python date (one scalar reaches the driver), or None."""
        row = self.resolve_report_date(requested).first()
        return row["report_date"] if row else None
