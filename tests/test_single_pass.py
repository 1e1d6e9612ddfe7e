"""Jobs that need the agent lines or the costs in several places take them from one stored table, and join no more than they show."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from agentlens import config
from agentlens.operators import cohorts, kpis
from agentlens.plans import jobs, report
from tests.landing import ts, write_landing


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A day of one invented agent, with its cost."""
    files = [
        (1, "downloads/P1/TT-P1-巴西-S1-代理报表-2025-10-30.csv", 9, ts("2025-10-31"), "日期,代理ID,渠道名称,首充人数"),
        (2, "downloads/P1/cost.csv", 9, ts("2025-10-31"), "日期,渠道名称,消耗"),
    ]
    agents = [(1, 1, 1, "2025-10-30", "7", "ads_dx", "5", "5", "2", "80", "2", "40", "0", "0")]
    costs = [(1, 2, 1, "2025-10-30", "ads_dx", None, "30", "100", "10", None)]
    return write_landing(spark, tmp_path_factory.mktemp("landing"), export_files=files, agent_report_rows=agents, ad_cost_rows=costs)


@pytest.mark.parametrize("job", [jobs.build_spine, jobs.spine_summary, jobs.agent_cost_join, jobs.key_overlap, jobs.cohort_payback])
def test_agent_lines_are_parsed_once(spark, landing, job):
    result = job(spark, landing)
    assert not [x for x in result.inputFiles() if "agent_report_rows" in x]
    assert result.count() > 0 or job is jobs.cohort_payback


def test_costs_are_joined_once_for_the_report(spark, landing, capsys):
    capsys.readouterr()
    jobs._kpis(spark, landing, "cost_totals").explain()
    scans = [x for x in capsys.readouterr().out.splitlines() if "FileScan" in x and "match_key" in x]
    assert len(scans) == 2  # by channel and by platform


def test_report_reads_a_stored_spine_and_only_the_grains_it_asks_for(spark, landing, capsys):
    f = jobs._facts(spark, landing)
    capsys.readouterr()
    report.range_agent_report(f).explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" not in plan  # cohort keys were told from agent keys when the facts were stored
    assert re.search(r"PartitionFilters: \[[^\]]*grain#", plan)


@pytest.mark.parametrize("job", [jobs.net_deposit_kpis, jobs.referral_share, jobs.month_spend, jobs.ltv_columns])
def test_retention_is_joined_only_where_it_shows(spark, landing, job):
    result = job(spark, landing)
    assert not [x for x in result.inputFiles() if "retention_sums" in x]
    assert result.count() == 1


def test_report_of_a_day_looks_back_for_its_own_agents_only(spark, tmp_path, monkeypatch):
    # Invented agents: 7 and 8 have both days, 9 only the first. The file of agent 8 names no platform.
    files = [
        (1, "downloads/P1/TT-P1-巴西-S1-代理报表-2025-10-30.csv", 9, ts("2025-10-31"), "日期,代理ID,渠道名称,首充人数"),
        (2, "downloads/agents.csv", 9, ts("2025-10-31"), "日期,代理ID,首充人数"),
    ]
    keys = [(1, "29", "7"), (1, "30", "7"), (2, "29", "8"), (2, "30", "8"), (1, "29", "9")]
    agents = [(i, file, i, f"2025-10-{day}", agent, None, "5", "5", "2", "80", "2", "40", "0", "0") for i, (file, day, agent) in enumerate(keys)]
    f = jobs._facts(spark, write_landing(spark, tmp_path, export_files=files, agent_report_rows=agents))
    day = dt.date(2025, 10, 30)
    shown = ["report_date", "agent_id", "platform", "deposits", "running_deposits"]
    every = [r for r in report.report_kpis(f).select(*shown).orderBy("agent_id").collect() if r.report_date == day]

    joined, attach = [], kpis.attach_timeline
    monkeypatch.setattr(kpis, "attach_timeline", lambda wide, *history: joined.append(wide) or attach(wide, *history))
    assert report.report_kpis(f, day, day).select(*shown).orderBy("agent_id").collect() == every
    assert [(r.agent_id, r.platform is None) for r in every] == [(7, False), (8, True)]
    assert every[1].running_deposits == 2 * every[1].deposits > 0
    assert {r.agent_id for r in joined[0].select("agent_id").collect()} == {7, 8}


@pytest.mark.parametrize("stage", ["agent_lines", "std_agent", "std_fpltv"])
def test_generated_code_is_short_enough_for_the_jvm_to_compile(spark, landing, capsys, stage):
    table = getattr(jobs._pipeline(spark, landing), stage)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only known after a run
    try:
        capsys.readouterr()
        table.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; longer methods are interpreted


def test_retention_of_all_platforms_then_of_all_agents_fills_what_an_agent_lacks(spark):
    # Invented agents: 7 has retention on P1 only, 8 none. A null platform gets what its agent has elsewhere.
    day = dt.date(2025, 10, 30)
    rates = ", ".join(f"double({20 if n == 1 else 0}) ret_d{n}" for n in config.RETENTION_AGES)
    lines = spark.sql(f"SELECT 'ret_login' kind, date'2025-10-29' cohort_date, 'P1' platform, 7L agent_id, {rates}")
    keys = [(day, "P1", 7, 50.0), (day, "P2", 7, None), (day, None, 7, None), (day, "P1", 8, None), (day, "P2", 8, None), (day, None, 8, None)]
    spine = spark.createDataFrame(keys, "report_date date, platform string, agent_id bigint, login_mean_d1 double")
    wide = spine.withColumns({c: F.lit(None).cast("double") for c in kpis.RETENTION_MEANS if c != "login_mean_d1"})
    found = kpis.attach_coarse_retention(wide, cohorts.retention_sums(lines), spine.drop("login_mean_d1")).collect()
    assert {(r.platform, r.agent_id): r.login_mean_d1 for r in found} == {
        ("P1", 7): 50, ("P2", 7): 20, (None, 7): 20, ("P1", 8): 20, ("P2", 8): None, (None, 8): None,
    }
