"""The 53-column daily performance report, for one day or a range of days.

One plan serves both: facts are built for every day up to the range end,
look-backs and running windows see all earlier history, and the range start
is applied only after the windows, so a range row equals the single-day
report of its day. There is no loop over days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens import config
from agentlens.functions import cells
from agentlens.operators import kpis
from agentlens.plans.pipeline import ReportFacts

REPORT_NAMES = [n for n, _, _ in config.REPORT_COLUMNS]


def report_kpis(f: ReportFacts, start=None, end=None) -> DataFrame:
    """Unrounded per-key measures and ratios for spine days in [start, end] (either bound optional)."""
    wide = kpis.report_measures(
        f.spine_with_facts, f.daily_totals, f.cost_totals, f.cohort_dedup, f.retention_sums, f.primary_totals, end, start
    )
    return kpis.kpi_columns(wide, f.cfg)


def conform(kpi: DataFrame) -> DataFrame:
    """The report layout: fixed names, types and order; doubles rounded to two places last."""
    cols = []
    for name, typ, _ in config.REPORT_COLUMNS:
        src = cells.lit(config.PRODUCT) if name == "product" else name
        sql = f"CAST({src} AS {typ.upper()})"
        if typ == "double":
            sql = cells.round2_sql(sql)
        cols.append(F.expr(sql).alias(name))
    return kpi.select(*cols)


def range_agent_report(f: ReportFacts, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """The report for every spine day in [start, end]; an empty range gives an empty report."""
    if start is not None and end is not None and start > end:
        return empty_report(f.spark)
    return conform(report_kpis(f, start, end))


def daily_agent_report(f: ReportFacts, requested: _dt.date | None = None) -> DataFrame:
    """The report for the resolved report day; empty with the report schema when no source has a date."""
    day = f.report_day(requested)
    if day is None:
        return empty_report(f.spark)
    return range_agent_report(f, day, day)


def empty_report(spark) -> DataFrame:
    return spark.createDataFrame([], config.report_schema())


def with_sheet_headers(report: DataFrame) -> DataFrame:
    """The report with the delivered sheet's column headers instead of our names."""
    return report.select(*[F.col(n).alias(h) for n, _, h in config.REPORT_COLUMNS])
