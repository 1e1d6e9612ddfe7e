"""Platform days, re-delivery changes, payback, platform LTV and raw-sheet clean-up, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from agentlens.operators import kpis, platforms, sheets

D1, D2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
MEASURES = "registrations bigint, depositors bigint, fp_users bigint, deposits double, fp_amount double, withdrawals double"


def test_platform_day_counts_each_cost_line_once(spark):
    agents = spark.createDataFrame(
        [(D1, "wg1 ", 7, 10, 4, 2, 100.0, 30.0, 40.0), (D1, "WG1", 8, 1, 1, 0, 10.0, 0.0, 0.0), (D1, None, 9, 1, 0, 0, 0.0, 0.0, 0.0)],
        f"report_date date, platform string, agent_id bigint, {MEASURES}",
    )
    cost = spark.createDataFrame(
        [(D1, "x", "WG1", 20.0, 100, 5), (D1, "wg1_d_a", None, 10.0, 50, 1), (D2, None, None, 3.0, 1, 1), (D1, "wg2-d", " ", 5.0, 0, 0)],
        "report_date date, clean_name string, platform string, spend double, impressions bigint, clicks bigint",
    )
    ltv = spark.createDataFrame(
        [(D1, "WG1", 0.0, 1.0, 2.0, 3.0, 4.0), (D1, "wg1", 2.0, 1.0, 2.0, 3.0, 4.0)],
        "report_date date, platform string, ltv_d1 double, ltv_d3 double, ltv_d7 double, ltv_d14 double, ltv_d30 double",
    )
    rows = {(r.report_date, r.platform): r for r in platforms.platform_daily_report(agents, cost, ltv).collect()}
    assert set(rows) == {(D1, "WG1"), (D1, None), (D2, None), (D1, "WG2")}
    day = rows[D1, "WG1"]
    assert (day.agents, day.registrations, day.deposits, day.net_deposit, day.spend, day.clicks) == (2, 11, 110.0, 70.0, 30.0, 6)
    assert (day.cost_per_fp, day.fp_roas, day.ltv_d1) == (15.0, 1.0, 1.0)
    assert (rows[D1, "WG2"].agents, rows[D1, "WG2"].cost_per_fp, rows[D1, "WG2"].ltv_d1) == (0, 0.0, None)
    assert sum(r.spend for r in rows.values()) == 38.0


def test_redelivery_shows_added_removed_and_changed_keys(spark):
    versions = spark.createDataFrame([(1, "a", 3), (2, "a", 2), (3, "a", 1), (4, "b", 1)], "file_id bigint, identity string, version int")
    files = spark.createDataFrame([(i, "agent") for i in (1, 2, 3, 4)], "file_id bigint, kind string")
    lines = [
        (1, D1, None, 5, 1, 1, 1, 10.0, 1.0, 0.0), (1, D1, None, 5, 1, 0, 0, 5.0, 0.0, 0.0), (1, D1, "P", 6, 1, 1, 1, 1.0, 1.0, 1.0),
        (2, D1, None, 5, 2, 1, 1, 15.001, 1.0, 0.0), (2, D1, "P", 6, 1, 1, 1, 1.0, 1.5, 1.0), (2, D2, "P", 6, 1, 1, 1, 1.0, 1.0, 1.0),
        (4, D1, "P", 6, 9, 9, 9, 9.0, 9.0, 9.0),
    ]
    std = spark.createDataFrame(lines, f"file_id bigint, report_date date, platform string, agent_id bigint, {MEASURES}")
    found = {(r.file_id, r.report_date, r.platform): r for r in platforms.redelivery_changes(versions, files, std).collect()}
    assert {k: r.change for k, r in found.items()} == {
        (2, D1, "P"): "changed", (2, D2, "P"): "added", (3, D1, None): "removed", (3, D1, "P"): "removed", (3, D2, "P"): "removed",
    }
    assert (found[2, D1, "P"].fp_amount_before, found[2, D1, "P"].fp_amount_after) == (1.0, 1.5)
    assert (found[2, D2, "P"].deposits_before, found[3, D1, None].replaced_file_id) == (None, 2)


def test_cohort_pays_back_at_the_first_age_that_covers_its_cost(spark):
    key = "report_date date, platform string, agent_id bigint"
    costs = spark.createDataFrame(
        [(D1, "P", 1, 20.0, "channel"), (D1, "P", 2, 20.0, "platform"), (D1, None, 3, 4.0, "channel"), (D1, "P", 4, 0.0, "channel")],
        f"{key}, spend double, spend_source string",
    )
    users = spark.createDataFrame([(D1, "P", 1, 4), (D1, "P", 2, 4), (D1, None, 3, 2), (D1, "P", 4, 2)], f"{key}, fp_users bigint")
    ltv = spark.createDataFrame(
        [(D1, "P", 1, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (D1, "P", 1, 1.0, 4.0, 5.0, 6.0, 0.0, 0.0, 0.0), (D1, None, 3, *[9.0] * 7)],
        "cohort_date date, platform string, agent_id bigint, " + ", ".join(f"ltv_d{n} double" for n in (1, 2, 3, 7, 14, 15, 30)),
    )
    rows = {r.agent_id: r for r in platforms.cohort_payback(costs, users, ltv).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1].cost_per_fp, rows[1].observed_age, rows[1].observed_ltv, rows[1].payback_age) == (5.0, 7, 6.0, 3)
    assert (rows[3].cost_per_fp, rows[3].observed_age, rows[3].payback_age) == (2.0, None, None)


def test_platform_ltv_joins_by_day_and_exact_platform(spark):
    keys = spark.createDataFrame([(D1, "P", 1), (D1, "P", 2), (D1, "p", 3), (D1, None, 4), (D2, "P", 1)], "report_date date, platform string, agent_id bigint")
    means = spark.createDataFrame([(D1, "P", 0.0, 1.0, 2.0, 3.0, 4.0), (D1, None, *[9.0] * 5)], "report_date date, platform string, "
                                  + ", ".join(f"ltv_d{n} double" for n in (1, 3, 7, 14, 30)))
    rows = kpis.attach_platform_ltv(keys, means).collect()
    assert {(r.report_date, r.agent_id): r.platform_ltv_d1 for r in rows} == {(D1, 1): 0.0, (D1, 2): 0.0, (D1, 3): None, (D1, 4): None, (D2, 1): None}


def test_same_named_columns_merge_from_the_left(spark):
    sheet = spark.createDataFrame([(1, None, "b", "x"), (2, "a", "b", None), (3, None, None, "y")], "i int, p string, q string, r string")
    merged = sheets.merge_duplicate_columns(sheet.toDF("i", "name", "name", "other"))
    assert merged.columns == ["i", "name", "other"]
    assert sorted(map(tuple, merged.collect())) == [(1, "b", "x"), (2, "a", None), (3, None, "y")]


@pytest.mark.parametrize("depth", [1, 14])
def test_nested_cells_become_their_first_scalar(spark, depth):
    kind = "array<" * depth + "string" + ">" * depth
    cell: object = "v"
    for _ in range(depth):
        cell = [None, cell]
    flat, counts = sheets.flatten_nested(spark.createDataFrame([(1, cell), (2, None)], f"i int, c {kind}"))
    assert sorted(map(tuple, flat.collect())) == [(1, "v"), (2, None)]
    assert [tuple(r) for r in counts.collect()] == [("c", 1)]
