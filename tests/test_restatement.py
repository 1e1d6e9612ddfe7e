"""Reports that are kept current: re-delivered files, lost days and newly learned names, in any order of batches."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from agentlens import config
from agentlens.plans import jobs, report
from agentlens.plans.fact_store import FactStore
from agentlens.plans.pipeline import ReportPipeline
from agentlens.sources import sinks
from agentlens.sources.tables import load_tables, table_path
from agentlens.streaming import ingest
from tests.landing import SCHEMAS, ts, write_landing

# Invented deliveries: file 2 replaces file 1 without its line of 25 October; the betting file teaches agent 555.
FILES = [
    (1, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-26.csv", 100, ts("2025-10-27"), "日期,代理ID,渠道名称,充值金额"),
    (2, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-26 (1).csv", 100, ts("2025-10-28"), "日期,代理ID,渠道名称,充值金额"),
    (3, "downloads/P1/TT-P1-巴西-D1-代理报表-2025-10-27.csv", 100, ts("2025-10-28"), "日期,代理ID,渠道名称,充值金额"),
    (4, "downloads/P1/operation_export_2025-10-28.csv", 100, ts("2025-10-29"), "日期,渠道名称,投注金额"),
]


def _line(row_id, file_id, day, agent, name, deposits):
    return (row_id, file_id, 1, day, agent, name, "1", "1", "1", deposits, "1", "6", "0", "0")


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    agent = [
        _line(1, 1, "2025-10-25", "101", "P1_D1_111_KKK_AAA_dx", "600"),
        _line(2, 1, "2025-10-26", "101", "P1_D1_111_KKK_AAA_dx", "600"),
        _line(3, 2, "2025-10-26", "101", "P1_D1_111_KKK_AAA_dx", "1200"),
        _line(4, 3, "2025-10-27", None, "P1_D1_222_TK_BBB_aa", "60"),
    ]
    ops = [(1, 4, 1, "2025-10-28", "P1_D1_222_TK_BBB_aa(555)", "1", "1", "1", "1")]
    return write_landing(spark, tmp_path_factory.mktemp("landing"), export_files=FILES, agent_report_rows=agent, ops_rows=ops)


def _restated(spark, landing, tmp_path, batches):
    """The report after each batch of deliveries has landed and the job has run once more."""
    deliveries, out = str(tmp_path / "deliveries.parquet"), str(tmp_path / "out")
    for batch in batches:
        rows = [x for x in FILES if x[0] in batch]
        spark.createDataFrame(rows, SCHEMAS["export_files"]).coalesce(1).write.mode("append").parquet(deliveries)
        result = ingest.restate_report(spark, load_tables(spark, landing), deliveries, out)
    return sorted((str(r.report_date), r.agent_id, r.deposits) for r in result.collect())


@pytest.mark.parametrize("batches", [[{1, 2, 3, 4}], [{1}, {2}, {3}, {4}], [{4}, {2}, {1, 3}]])
def test_restated_report_does_not_depend_on_batches(spark, landing, tmp_path, batches):
    assert _restated(spark, landing, tmp_path, batches) == [("2025-10-26", 101, 200.0), ("2025-10-27", 555, 10.0)]


def test_deliveries_are_read_from_a_file_or_a_folder(spark, landing, tmp_path):
    folder = table_path(landing, "export_files")
    part = next(x for x in spark.read.parquet(folder).inputFiles())
    schema = spark.read.parquet(folder).schema
    found = [
        sorted(r.file_id for r in ingest.incremental_file_ingest(spark, path, schema, str(tmp_path / str(i))).collect())
        for i, path in enumerate([folder, part])
    ]
    assert found == [[1, 2, 3, 4]] * 2


def test_only_days_of_the_range_are_replaced(spark, tmp_path):
    def rows(*days):
        names = [n for n, _, _ in config.REPORT_COLUMNS]
        cells = [{"product": "p", "report_date": dt.date(2025, 10, d), "agent_id": a} for d, a in days]
        return spark.createDataFrame([tuple(x.get(n) for n in names) for x in cells], config.report_schema())

    path = str(tmp_path / "report")
    sinks.write_report_days(rows((1, 1), (2, 1), (3, 1), (4, 1)), path)
    sinks.write_report_days(rows((2, 9)), path, dt.date(2025, 10, 2), dt.date(2025, 10, 3))
    left = {(r.report_date.day, r.agent_id) for r in sinks.read_report(spark, path).collect()}
    assert left == {(1, 1), (2, 9), (4, 1)}


def test_latest_is_a_report_day(spark, landing):
    assert jobs.resolve_report_date(spark, landing, "latest").first().report_date == dt.date(2025, 10, 27)
    assert jobs.resolve_report_date(spark, landing, dt.date(2025, 10, 26)).first().asDict() == {"report_date": dt.date(2025, 10, 26), "substituted": False}
    assert jobs.resolve_report_date(spark, landing, dt.date(2025, 1, 1)).first().substituted


def test_sheet_has_headers_and_order(spark, landing):
    sheet = jobs.report_sheet(spark, landing)
    assert sheet.columns == [h for _, _, h in config.REPORT_COLUMNS]
    assert report.empty_report(spark).columns == [n for n, _, _ in config.REPORT_COLUMNS]


def test_facts_are_renewed_only_on_days_that_a_new_file_touches(spark, landing, tmp_path):
    def days(files, counting=None):
        tables = load_tables(spark, landing)
        some = tables.export_files.where(tables.export_files.file_id.isin(files))
        counts = some.where(some.file_id.isin(counting)) if counting else None
        store = FactStore(ReportPipeline(tables.with_tables(export_files=some)), str(tmp_path / "facts"))
        return [d.day for d in store.update(counts)], {d.day: run for d, run in store.renewed_days().items()}

    assert days([1]) == ([25, 26], {25: 0, 26: 0})
    assert days([1]) == ([], {25: 0, 26: 0})
    assert days([1, 3]) == ([27], {25: 0, 26: 0, 27: 1})
    assert days([1, 3, 4]) == ([27], {25: 0, 26: 0, 27: 2})  # the name on the 27th means another agent now
    assert days([1, 2, 3, 4], [2, 3, 4]) == ([25, 26], {25: 3, 26: 3, 27: 2})


def test_report_of_kept_facts_equals_a_full_rebuild(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    tables = load_tables(spark, source)
    most = tables.export_files.where("file_id % 7 != 0 OR path LIKE '%operation%'")
    store = FactStore(ReportPipeline(tables.with_tables(export_files=most)), str(tmp_path / "out" / "facts"))
    assert store.update()
    kept, rebuilt = (jobs.range_agent_report(spark, source, output_dir=x).toPandas() for x in (str(tmp_path / "out"), None))
    kept, rebuilt = (x.sort_values(list(config.REPORT_KEY)).reset_index(drop=True) for x in (kept, rebuilt))
    assert len(store.renewed_days()) > 50
    pd.testing.assert_frame_equal(kept, rebuilt, atol=0.011)  # sums of other parts round otherwise
