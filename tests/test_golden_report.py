"""A hand-worked report: six invented exports of one platform, checked column by column."""

from __future__ import annotations

import datetime as dt

import pytest

from agentlens import config
from agentlens.plans import jobs
from agentlens.sources.raw_rows import raw_rows
from agentlens.sources.tables import load_tables
from tests.landing import ts, write_landing

D = dt.date(2025, 10, 30)
AGENT_HEADER = "日期,代理ID,渠道名称,注册人数,活跃人数,充值人数,充值金额,首充人数,首充付费金额,提现金额,充提差"


def _agent(row_id, file_id, line, date, aid, name, reg, act, dep_users, dep, fpu, fpa, wd, net):
    return (row_id, file_id, line, date, aid, name, reg, act, dep_users, dep, fpu, fpa, wd, net)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    files = [
        (1, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-29.csv", 100, ts("2025-10-30"), AGENT_HEADER),
        (2, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-30.csv", 100, ts("2025-10-31"), AGENT_HEADER),
        (3, "downloads/P1/TT-P1-巴西-D1-首充用户登录留存-2025-10-30.csv", 100, ts("2025-10-31"), "日期,代理ID,代理名称,裂变类型,首充人数,2日留存,3日留存"),
        (4, "downloads/P1/TT-P1-巴西-D1-首充用户付费留存-2025-10-30.csv", 100, ts("2025-10-31"), "日期,代理ID,代理名称,裂变类型,首充人数,2日留存"),
        (5, "downloads/P1/TT-P1-巴西-D1-ltv-2025-10-29.csv", 100, ts("2025-10-31"), "日期,代理ID,首充,考核2,考核3,考核7,考核14,考核15,考核30"),
        (6, "downloads/cost.csv", 100, ts("2025-10-31"), "日期,渠道名称,消耗,展示,点击,提现金额"),
    ]
    agent = [
        _agent(11, 1, 1, "2025-10-29", "101", "P1_D1_111_KKK_AAA_dx(101)", "10", "10", "5", "3000", "2", "120", "0", "0"),
        _agent(21, 2, 1, "2025-10-30", "101", "P1_D1_111_KKK_AAA_dx(101)", "60", "80", "30", "3600", "15", "900", "1200", "9999"),
        _agent(22, 2, 2, "2025/10/30", "101", "P1_D1_222_TK_BBB_wanghong（１０１）", "40", "50", "20", "2400", "10", "600", "600", "9999"),
        _agent(23, 2, 3, "2025-10-30", "102", "P1_D1_111_GGG_EEE_g2(102)", "0", "3", "0", "abc", "0", "", "0", "0"),
        _agent(24, 2, 4, "数据汇总", None, None, "100", "133", "50", "6000", "25", "1500", "1800", "0"),
    ]
    retention = [
        (31, 3, 1, "2025-10-28", "101", "a(101)", None, "全部", "10", "4 (40.00%)", "3 (30.00%)", None, None, None),
        (32, 3, 2, "2025-10-29", "101", "a(101)", None, "全部", "2", "1 (50.00%)", "", None, None, None),
        (33, 3, 3, "2025-10-30", "101", "a(101)", None, "全部", "20", "", "", None, None, None),
        (34, 3, 4, "2025-10-30", "101", "a(101)", None, "parent", "12", "", "", None, None, None),
        (35, 3, 5, "2025-10-30", "103", "c(103)", None, "全部", "4", "", "", None, None, None),
        (41, 4, 1, "2025-10-29", "101", "a(101)", None, "全部", "2", "0.5", None, None, None, None),
        (42, 4, 2, "2025-10-30", "101", "a(101)", None, "全部", "20", "", None, None, None, None),
    ]
    fpltv = [
        (51, 5, 1, "2025-10-15", "101", None, None, "5.00(50.00)", "6.00(60.00)", "7.00(70.00)", "9.00(90.00)", "12.00(120.00)", "0(0)", "0(0)"),
        (52, 5, 2, "2025-10-28", "101", None, None, "8.00(80.00)", "9.50(95.00)", "9.90(99.00)", "0(0)", "0(0)", "0(0)", "0(0)"),
        (53, 5, 3, "2025-10-30", "101", None, None, "11.34(110.00)", "0(0)", "0(0)", "0(0)", "0(0)", "0(0)", "0(0)"),
    ]
    cost = [
        (61, 6, 1, "2025-10-29", "P1_D1_111_KKK_AAA_dx", None, "100", "10000", "100", "0"),
        (62, 6, 2, "2025-10-30", "P1_D1_111_KKK_AAA_dx", None, "500", "40000", "1200", "0"),
    ]
    return write_landing(
        spark,
        folder,
        export_files=files,
        agent_report_rows=agent,
        retention_rows=retention,
        fpltv_rows=fpltv,
        ad_cost_rows=cost,
    )


@pytest.fixture(scope="module")
def golden_report(spark, golden_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("golden_out"))
    rows = jobs.daily_agent_report(spark, golden_dir, output_dir=out).collect()
    return {r["agent_id"]: r.asDict() for r in rows}


def test_three_rows_for_the_day(golden_report):
    assert sorted(golden_report) == [101, 102, 103]
    for r in golden_report.values():
        assert r["product"] == "TT产品" and r["platform"] == "P1" and r["report_date"] == D


def test_agent_101(golden_report):
    r = golden_report[101]
    expected = {
        "agent_name": "P1_D1_111_KKK_AAA_dx(101)",
        "promotion_method": "短信+网红",
        "department": "P1",
        "spend": 500.0,
        "impressions": 40000,
        "clicks": 1200,
        "cpm": 12.5,
        "ctr": 0.03,
        "registrations": 100,
        "fp_users": 25,
        "primary_fp_users": 20,
        "depositors": 50,
        "deposits": 1000.0,
        "fp_amount": 250.0,
        "cost_per_registration": 5.0,
        "cost_per_fp": 20.0,
        "cost_per_primary_fp": 25.0,
        "fp_conversion": 0.25,
        "fp_arppu": 10.0,
        "fp_roas": 0.5,
        "net_deposit": 700.0,
        "fp_net_deposit": 100.0,
        "fp_roi": 0.2,
        "fp_net_ratio": 0.4,
        "login_ret_d1": 7.5,
        "login_ret_d3": 2.5,
        "pay_ret_d1": 6.25,
        "fp_ltv_d1": 8.0,
        "fp_ltv_d2": 9.5,
        "fp_ltv_d3": 7.0,
        "fp_ltv_d7": 9.0,
        "fp_ltv_d15": 12.0,
        "fp_ltv_d30": 0.0,
        "cumulative_roas": 2.5,
        "month_spend": 600.0,
        "non_primary_per_fp": 0.2,
        "non_primary_per_depositor": 0.1,
    }
    for k, v in expected.items():
        assert r[k] == pytest.approx(v) if isinstance(v, float) else r[k] == v, k


def test_agent_102_bad_cells_and_zero_divisors(golden_report):
    r = golden_report[102]
    assert r["agent_name"] == "P1_D1_111_GGG_EEE_g2(102)"
    assert r["department"] == "P1"
    assert r["promotion_method"] == "投放"
    assert r["deposits"] == 0.0 and r["fp_amount"] == 0.0
    assert r["cost_per_registration"] == 0.0 and r["fp_conversion"] == 0.0


def test_agent_103_added_from_cohorts(golden_report):
    r = golden_report[103]
    assert r["agent_name"] is None and r["department"] is None
    assert r["promotion_method"] == ""
    assert r["primary_fp_users"] == 4


def test_summary_line_is_quarantined(spark, golden_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("rejects"))
    rejects = {(r["row_id"], r["reason"]) for r in jobs.row_rejects(spark, golden_dir, output_dir=out).collect()}
    assert (24, "summary") in rejects


def test_range_row_equals_daily_row(spark, golden_dir, golden_report, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("range"))
    rows = jobs.range_agent_report(spark, golden_dir, output_dir=out).collect()
    day_rows = {r["agent_id"]: r.asDict() for r in rows if r["report_date"] == D}
    assert day_rows == golden_report


#: The columns of the landed tables below each header of the exports here.
COLUMN_OF = dict(
    zip(
        [*AGENT_HEADER.split(","), "代理名称", "裂变类型", "2日留存", "3日留存", "首充", "考核2", "考核3", "考核7", "考核14", "考核15", "考核30", "消耗", "展示", "点击"],
        ["date_text", "agent_id_text", "channel_name", "registrations", "active_users", "depositors", "deposits", "fp_users", "fp_amount"]
        + ["withdrawals", "net_deposit", "agent_name", "referral_type", "ret_d1", "ret_d3", "ltv_d1", "ltv_d2", "ltv_d3", "ltv_d7", "ltv_d14"]
        + ["ltv_d15", "ltv_d30", "spend", "impressions", "clicks"],
        strict=True,
    )
)


def test_report_from_raw_files_equals_that_from_landed_rows(spark, golden_dir, golden_report, tmp_path):
    """The landed rows are written as CSV files, each below its own header, and read again."""
    landed = load_tables(spark, golden_dir)
    rows = [r.asDict() for table in landed.row_tables().values() for r in table.orderBy("line_no").collect()]
    files = [(9, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-31.csv", b""), (10, "downloads/x.xlsx", b"?"), (11, "downloads/x.csv", b"a\n1\n")]
    for file in landed.export_files.collect():
        lines = [[r[COLUMN_OF[h]] or "" for h in file.header.split(",")] for r in rows if r["file_id"] == file.file_id]
        text = "\n".join(";".join(x) for x in [file.header.split(","), *lines])
        files.append((file.file_id, file.path, text.encode("gbk" if file.file_id % 2 else "utf-8")))
    source, out = tmp_path / "raw", tmp_path / "out"
    spark.createDataFrame(files, "content_id bigint, path string, content binary").write.parquet(str(source / "export_contents.parquet"))
    for name in ("fx_rates", "dept_lookup"):
        getattr(landed, name).write.parquet(str(source / f"{name}.parquet"))
    report = jobs.raw_file_report(spark, str(source), output_dir=str(out)).collect()
    assert {r["agent_id"]: r.asDict() for r in report if r["report_date"] == D} == golden_report

    sheet = spark.read.option("header", True).csv(str(out / "sheet"))
    assert sheet.columns == [h for _, _, h in config.REPORT_COLUMNS]
    assert [(r["日期"], r["总代号"]) for r in sheet.collect()] == sorted((str(r.report_date), str(r.agent_id)) for r in report)
    totals = {r.measure: (r.report_rows, r.facts, r.report) for r in spark.read.parquet(str(out / "control_totals")).collect()}
    assert totals == {"registrations": (len(report), 110.0, 110.0), "deposits": (len(report), 1500.0, 1500.0)}
    without = {r.content_id: r.reason for r in spark.read.parquet(str(out / "files_without_records")).collect()}
    assert without.pop(10).startswith("BadZipFile") and without == {9: "no records", 11: "unknown kind"}
    assert {r.reason for r in spark.read.parquet(str(out / "rejects")).collect()} == {"summary"}


def test_cells_go_to_the_column_of_the_first_alias(spark):
    def row(kind, header, *cells):
        return (1, kind, 1, header.split(","), list(cells))

    records = spark.createDataFrame(
        [row("agent", "date, 注册人数 ,注册,AGENTID,注册人数", "d", None, "2", "7", "3"), row("ret_play", "D1,D3,dt,firstpay_u", "1", "2", "d", "4"), row(None, "date", "d")],
        "content_id bigint, kind string, record_no int, header array<string>, cells array<string>",
    )
    found = {r.kind: {k: v for k, v in r.asDict().items() if v is not None} for r in raw_rows(records).collect()}
    ids = {"content_id": 1, "record_no": 1}
    assert found == {
        "agent": ids | {"kind": "agent", "date_text": "d", "registrations": "3", "agent_id_text": "7"},
        "ret_play": ids | {"kind": "ret_play", "date_text": "d", "ret_d1": "1", "ret_d3": "2", "fp_users": "4"},
    }
