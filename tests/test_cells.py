"""Edge-case vectors for the cell parsers, evaluated as Spark column expressions."""

from __future__ import annotations

import datetime as dt

import pytest

from agentlens import config
from agentlens.functions import cells


def _eval(spark, fn, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("s")).collect()]


def test_dates(spark):
    good = ["2025-10-30", "2025/10/30", "20251030", "２０２５-10-30", "2025-10-30 12:00:00", " 2025-10-30 ", "　2025-10-30"]
    assert _eval(spark, cells.parse_date, good) == [dt.date(2025, 10, 30)] * len(good)
    bad = ["数据汇总", "", "abc", "2025-13-45", "2025-02-30", None, "2025-10/30", "20251301"]
    assert _eval(spark, cells.parse_date, bad) == [None] * len(bad)


def test_names(spark):
    raw = ["a(12)", "a（１２）", "a(1)(2)", "a（1）(2)", "a(1）", "a(x)", " b (7) ", "(5)"]
    ids = _eval(spark, cells.name_tail_id, raw)
    clean = _eval(spark, cells.clean_name, raw)
    assert ids == [12, 12, 2, 2, None, None, 7, 5]
    assert clean == ["a", "a", "a(1)", "a", "a(1）", "a(x)", "b", ""]


def test_plain_cells_with_line_ends(spark):
    ends = ["\n", "\r\n", "\x85", "\u2028"]
    assert _eval(spark, cells.parse_date, [f"2025-10-30{x}" for x in ends]) == [dt.date(2025, 10, 30)] * 4
    assert _eval(spark, cells.amount, [f"1.5{x}" for x in ends]) == [1.5] * 4
    assert _eval(spark, cells.id_cell, [*(f"12{x}" for x in ends), "9" * 19, "0" * 20 + "7"]) == [12] * 4 + [None, 7]
    assert _eval(spark, cells.clean_name, ["a（1） (2)", "a（1）（2）(3)", "a(1)（2）", "（1）(2)b"]) == ["a", "a（1）", "a(1)", "（1）(2)b"]


def test_stable_ids(spark):
    assert _eval(spark, cells.stable_id, ["abc", "", "ABC"]) == [2416005272, None, _eval(spark, cells.stable_id, ["ABC"])[0]]
    assert _eval(spark, cells.stable_id, ["abc"])[0] != _eval(spark, cells.stable_id, ["ABC"])[0]


def test_ltv_cells(spark):
    vals = ["11.34(110.00)", "-2.5(10)", "7", "0(0)", "", None, "11.34 (110.00)", "abc"]
    assert _eval(spark, cells.ltv_cell, vals) == [11.34, -2.5, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_retention_cells(spark):
    vals = ["2 (8.70%)", "8.7%", "0.087", "8.7", "1", "1.5", "-2", "2（8.70%）", "-", "", None]
    got = _eval(spark, cells.retention_cell, vals)
    assert got == pytest.approx([8.7, 8.7, 8.7, 8.7, 100.0, 1.5, -200.0, 0.0, 0.0, 0.0, 0.0])


def test_measures(spark):
    vals = ["12.0", "1e3", "1,234", "abc", " 5 ", None, "1.2e+03"]
    assert _eval(spark, cells.count, vals) == [12, 1000, 0, 0, 5, 0, 1200]
    assert _eval(spark, cells.amount, vals) == [12.0, 1000.0, 0.0, 0.0, 5.0, 0.0, 1200.0]


def test_id_cells(spark):
    assert _eval(spark, cells.id_cell, ["123", "１２３", "123.0", "12a", None, " 7 "]) == [123, 123, 123, None, None, 7]


def test_channel_tokens(spark):
    df = spark.createDataFrame([("P1-D1 111__KKK_AAA_g1",)], "s string")
    tok = cells.channel_tokens_sql("s")
    row = df.select(
        *[cells.token(tok, i).alias(f"t{i}") for i in range(7)],
        cells.decode(cells.token_sql(tok, 2), config.TYPE_CODES).alias("type"),
        cells.decode(cells.token_sql(tok, 3), config.MEDIA_CODES).alias("media"),
        cells.decode(cells.token_sql(tok, 4), config.METHOD_CODES).alias("method"),
    ).first()
    assert [row[f"t{i}"] for i in range(7)] == ["P1", "D1", "111", "KKK", "AAA", "g1", ""]
    assert (row["type"], row["media"], row["method"]) == ("投放", "FB", "H5")


def test_ratio_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, -2.0), (1.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(cells.ratio("a", "b")).collect()] == [0.0, 0.0, 0.25]
    assert _eval(spark, cells.round2, [1.005, 2.675, 0.125, 12.345], "s double") == [1.0, 2.68, 0.12, 12.34]


def test_header_aliases(spark):
    df = spark.createDataFrame([("日期 , AGENT_ID,platform,渠道",), ("Date,agent_id",)], "h string")
    names = cells.header_names_sql("h")
    got = df.select(
        cells.resolve_alias(names, config.KEY_ALIASES["report_date"]).alias("d"),
        cells.resolve_alias(names, config.KEY_ALIASES["agent_id"]).alias("i"),
        cells.resolve_alias(names, config.KEY_ALIASES["agent_name"]).alias("n"),
    ).collect()
    assert [tuple(r) for r in got] == [("日期", "AGENT_ID", "渠道"), ("Date", "agent_id", None)]
