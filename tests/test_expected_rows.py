"""Rows written by hand for deliveries, business dates, checks and names, from a small invented landing folder."""

from __future__ import annotations

import datetime as dt

import pytest

from agentlens.plans import jobs
from tests.landing import ts, write_landing

HEADER = "日期,代理ID,渠道名称,注册人数,充值金额"
DAY = dt.date(2025, 10, 30)


def day(number: int) -> dt.date:
    return dt.date(2025, 10, number)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    def file(i, path, header=HEADER, at="2025-10-31"):
        return (i, f"downloads/{path}", 9, ts(at), header)

    files = [
        file(1, "P1/TT-P1-巴西-São1-代理报表-2025-10-30.csv"),
        file(2, "P1/TT-P1-巴西-São1-代理报表-2025-10-30 (1).csv", at="2025-11-01"),
        file(3, "P1/TT-P1-巴西-Sãe1-代理报表-2025-10-30.csv"),
        file(4, "P1/TT-P1-巴西-D-ltv-2025-10-30.csv", "日期,代理ID,首充"),
        file(5, "P2/用户登录留存.csv", "日期,代理ID,首充人数,2日留存"),
        file(6, "agent_report.csv"),
        file(7, "user_daily_export.csv", "日期,渠道名称,代理ID,首充人数"),
        file(8, "operation_export.csv", "日期,渠道名称,投注金额"),
        file(9, "P2/付费留存-2025-10-30.csv", "日期,代理ID,2日留存"),
    ]

    def line(i, file_id, date, agent, name, registrations, deposits):
        return (i, file_id, i, date, agent, name, registrations, "0", "1", deposits, "0", "0", "0", "0")

    def users(i, date, name, agent, count):
        return (i, 7, i, date, name, agent, count, "5", "1")

    return write_landing(
        spark,
        tmp_path_factory.mktemp("landing"),
        site_list=[(1, "TT", " P1 ", "s", "巴西", None, True), (2, "TT", "P2", "s", "巴西", None, True)],
        export_files=files,
        agent_report_rows=[
            line(1, 1, "2025-10-30", "7", "P1_D1_111", "2", "60"),
            line(2, 1, "2025-10-30", "7", None, "1", "abc"),
            line(3, 6, "2025-10-29", "8", None, "4", "6"),
            line(4, 6, "2025-10-29", "9", None, "4", "6"),
            line(5, 6, "2025-10-29", "9", "P2_D1_111", "4", "6"),
        ],
        daily_user_rows=[
            users(1, "2025-10-29", "known", None, "3"), users(2, "2025-10-29", "known", "8", "2"), users(3, "2025-10-29", "new", None, "9"),
            users(4, "2025-10-29", None, "9", "4"), users(5, "no date", None, "9", "4"), users(6, "2025-10-29", None, None, "1"),
        ],
        ops_rows=[(i, 8, i, "2025-10-28", name, "1", "1", "1", "1") for i, name in enumerate(["known(8)", "known(8)", "known(9)"])],
        fpltv_rows=[(1, 4, 1, "2025-10-29", "7", None, None, "5", *[None] * 6)],
        retention_rows=[
            (1, 5, 1, "2025-10-28", "8", None, None, "全部", "3", "50%", *[None] * 4),
            (2, 5, 2, "2025-10-29", "8", None, None, "全部", "3", "50%", *[None] * 4),
            (3, 9, 1, "2025-10-30", "8", None, None, "全部", "3", "50%", *[None] * 4),
        ],
    )


def rows(table, *columns):
    return {tuple(r) for r in table.select(*columns or table.columns).collect()}


def test_deliveries(spark, landing):
    missing = {(1, "P1", "ret_login"), (1, "P1", "ret_play"), (1, "P1", "ret_fpay")}
    missing |= {(2, "P2", "agent"), (2, "P2", "fpltv"), (2, "P2", "ret_login"), (2, "P2", "ret_play")}
    assert rows(jobs.missing_exports(spark, landing)) == {(*x, DAY) for x in missing}
    assert rows(jobs.missing_exports(spark, landing, days=2)) == {(*x, DAY) for x in missing} | {(i, f"P{i}", "agent", day(29)) for i in (1, 2)}
    assert rows(jobs.delivery_summary(spark, landing)) == {(1, "P1", 5, 2, 3, True), (2, "P2", 5, 1, 4, True)}
    assert rows(jobs.backfill_coverage(spark, landing, day(29), DAY)) == {
        (1, "P1", day(29), False, 0), (1, "P1", DAY, True, 3), (2, "P2", day(29), False, 0), (2, "P2", DAY, False, 0),
    }


def test_business_dates(spark, landing):
    assert rows(jobs.file_business_date(spark, landing)) == {
        (1, "agent", DAY, "name"), (2, "agent", DAY, "name"), (3, "agent", DAY, "name"), (4, "fpltv", day(28), "content"),
        (5, "ret_login", day(29), "content"), (6, "agent", day(29), "content"), (9, "ret_fpay", DAY, "content"),
    }


def test_accented_names_are_names_of_their_own(spark, landing):
    found = rows(jobs.export_versions(spark, landing), "file_id", "version", "deliveries")
    assert {x for x in found if x[0] < 4} == {(1, 2, 2), (2, 1, 2), (3, 1, 1)}


def test_daily_lines_take_their_own_id_or_that_of_their_name(spark, landing):
    assert rows(jobs.std_daily_rows(spark, landing), "row_id", "agent_id", "fp_users") == {(1, 8, 3), (2, 8, 2), (3, None, 9), (4, 9, 4), (6, None, 1)}
    assert rows(jobs.daily_totals(spark, landing), "agent_id", "fp_users", "active_depositors") == {(8, 5, 2), (9, 4, 1)}


def test_a_null_platform_is_a_value_of_its_own(spark, landing):
    keys = rows(jobs.agent_daily(spark, landing), "report_date", "platform", "agent_id", "registrations", "deposits")
    assert keys == {(DAY, "P1", 7, 3, 10.0), (day(29), None, 8, 4, 1.0), (day(29), None, 9, 4, 1.0), (day(29), "P2", 9, 4, 1.0)}
    found = rows(jobs.referral_share(spark, landing), "report_date", "platform", "agent_id", "non_primary")
    # Agent reports come before daily lines, and the first retention users of agent 8 on the 29th have no platform either.
    assert {x for x in found if x[2] == 8} == {(day(29), None, 8, 0)}


def test_checks(spark, landing):
    assert rows(jobs.join_audit(spark, landing)) == {(DAY, 1, 1, 1, 10.0, 10.0, 3, 3), (day(29), 4, 3, 3, 3.0, 3.0, 12, 12)}
    assert rows(jobs.preferred_retention_source(spark, landing)) == {(DAY, "ret_fpay", 1), (day(29), "ret_login", 2)}
    profile = {r.column_name: r for r in jobs.column_profile(spark, landing).collect()}
    assert len(profile) == 53
    assert [tuple(profile[x])[:8] for x in ("platform", "deposits")] == [(1, 53, 2, "platform", "string", 1, None, None), (1, 53, 51, "deposits", "double", 1, 1, 10.0)]


def test_standard_tables_are_written(spark, landing, tmp_path):
    written = {r.table_name: (r.rows, r.path) for r in jobs.export_ingest(spark, landing, str(tmp_path)).collect()}
    counts = {"agent": 5, "ops": 3, "daily": 5, "fpltv": 1, "platform_ltv": 0, "cost": 0, "primary": 2, "ret_login": 2, "ret_fpay": 1, "ret_play": 0, "ret_register": 0}
    assert {k: n for k, (n, _) in written.items()} == {f"std_{k}": n for k, n in counts.items()} | {"rejects": 1}
    assert spark.read.parquet(written["std_agent"][1]).count() == 5
