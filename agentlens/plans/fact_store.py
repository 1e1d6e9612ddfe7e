"""The facts of the report, kept by day from run to run.

A run adds the files that are new to it and renews the facts of the days that they touch; nothing else is computed again.
Everything lies below one folder, and each run writes folders of its own (``run=<n>``), never into those of another:

- ``lines/<table>``: typed lines of every file, by day. A raw export is read once, when it arrives.
- ``names``: how often each file's betting lines carry an id on a name.
- ``file_days`` and ``name_days``: on which days each file, and each name without an id in its own cell, has lines.
- ``facts/<fact>``: the facts of the days that a run has renewed.
- ``days``: which days those are.
- ``runs``: the runs that came to their end. One that broke off doesn't count, and the next one repeats it.

The facts of a day are those of the last run that renewed it. Facts that this replaced stay where they are; a clean-up may
delete ``facts/*/run=<n>`` once ``days`` names a later run for each day of run n.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.operators import standardize
from agentlens.plans.pipeline import ReportFacts, ReportPipeline
from agentlens.sources import sinks

#: The stored lines: the stage of the pipeline that they stand for, and the column with their day.
LINES = {
    "agent_lines": "report_date",
    "daily_lines": "report_date",
    "std_retention": "cohort_date",
    "std_primary": "report_date",
    "std_fpltv": "cohort_date",
    "std_platform_ltv": "report_date",
    "std_cost": "report_date",
}
#: Lines whose agent may be known by name only.
NAMED = ("agent_lines", "daily_lines")
DAYS = {f.name: "cohort_date" if f.name == "cohort_dedup" else "report_date" for f in fields(ReportFacts) if f.name != "cfg"}


class FactStore:
    def __init__(self, pipeline: ReportPipeline, path: str):
        """The store at ``path`` for the tables and settings of ``pipeline``, whose settings must stay the same."""
        self.pipeline, self.spark, self.path = pipeline, pipeline.spark, path.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _write_all(self, tables: dict[str, DataFrame], run: int) -> None:
        """Write tables with a ``day`` side by side, in even parts sorted by day, so that a reader of some days skips the rest."""
        with ThreadPoolExecutor(len(tables)) as pool:
            sorted_ = {name: table.hint("rebalance", "day").sortWithinPartitions("day") for name, table in tables.items()}
            list(pool.map(lambda name: self._write(sorted_[name], name, run), sorted_))

    def _write(self, table: DataFrame, name: str, run: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}")

    def renewed_days(self) -> dict:
        """The last run that renewed each day, for one day after the other."""
        if not self._finished():
            return {}
        return {r.day: r.run for r in self._read("days").groupBy("day").agg(F.max("run").alias("run")).collect()}

    def _finished(self) -> list[int]:
        """The runs that came to their end. Each leaves a row in ``runs``, whether it renewed any day or not."""
        if not sinks.table_exists(self.spark, f"{self.path}/runs"):
            return []
        return sorted(r.run for r in self._read("runs").select("run").distinct().collect())

    def update(self, files: DataFrame | None = None, run: int | None = None) -> list:
        """Add what is new and renew the facts of the days that it changes; returns these days in order.

        ``files`` has the ``file_id`` of the exports that count now (all if it is None); a file may stop counting, or
        count again. Runs are numbered in turn if ``run`` isn't given; a repeated one replaces what it wrote the first time.
        """
        runs = [x for x in self._finished() if run is None or x < run]
        run = max(runs, default=-1) + 1 if run is None else run
        known = self.pipeline.tables.export_files.select("file_id").distinct()
        now = (known if files is None else files.select("file_id").distinct()).withColumn("now", F.lit(True))
        before = self._counted(runs)
        state = known.join(now, "file_id", "left").join(before.withColumnRenamed("counts", "before"), "file_id", "left")
        state = state.select("file_id", F.coalesce("now", F.lit(False)).alias("counts"), "before")
        changed = state.where(~F.col("counts").eqNullSafe(F.col("before"))).select("file_id", "counts", F.col("before").isNull().alias("new"))
        self._write(changed, "files", run)
        changed = self._read(f"files/run={run}")

        if changed.isEmpty() and runs:
            return []
        self._add_lines(changed.where("new").select("file_id"), run)
        runs, before = [*runs, run], before.where("counts").select("file_id")
        counts = self._counted(runs).where("counts").select("file_id")
        days = self._changed_days(changed.select("file_id"), before, counts, runs)
        self._write_facts(counts, days, runs)
        self._write(self.spark.createDataFrame([(d,) for d in days], "day date"), "days", run)
        self._write(self.spark.createDataFrame([(len(days),)], "days int"), "runs", run)
        return days

    def _of(self, name: str, runs: list[int]) -> DataFrame:
        return self._read(name).where(F.col("run").isin(*runs))

    def _counted(self, runs: list[int]) -> DataFrame:
        """Every file that ``runs`` have added, and whether it counts after the last of them."""
        if not runs:
            return self.spark.createDataFrame([], "file_id bigint, counts boolean")
        return self._of("files", runs).groupBy("file_id").agg(F.max_by("counts", "run").alias("counts"))

    def _add_lines(self, new: DataFrame, run: int) -> None:
        """Store the lines of the new files. Their ids bound what is read of the raw tables, which are written file by file."""
        ends = new.agg(F.min("file_id").alias("least"), F.max("file_id").alias("most")).first()
        between = F.col("file_id").between(ends.least, ends.most) if ends.least is not None else F.lit(False)
        tables = self.pipeline.tables
        rows = {name: table.where(between) for name, table in tables.row_tables().items()}
        p = ReportPipeline(tables.with_tables(**rows).only_files(new), self.pipeline.cfg)
        self._write_all({f"lines/{name}": getattr(p, name).withColumn("day", F.col(day)) for name, day in LINES.items()}, run)
        self._write(standardize.named_ids(p.std_ops), "names", run)
        lines = {name: self._read(f"lines/{name}/run={run}") for name in LINES}
        file_days = [x.select("file_id", "day") for x in lines.values()]
        name_days = [lines[name].where("cell_id IS NULL AND clean_name IS NOT NULL").select("clean_name", "day") for name in NAMED]
        self._write(reduce(DataFrame.union, file_days).distinct(), "file_days", run)
        self._write(reduce(DataFrame.union, name_days).distinct(), "name_days", run)

    def _name_map(self, files: DataFrame, runs: list[int]) -> DataFrame:
        return standardize.name_to_id(self._of("names", runs).join(files, "file_id", "left_semi"))

    def _changed_days(self, changed: DataFrame, before: DataFrame, counts: DataFrame, runs: list[int]) -> list:
        """The days with lines of changed files, or with names that mean another agent than before."""
        old, new = self._name_map(before, runs), self._name_map(counts, runs)
        names = old.select("clean_name", F.col("agent_id").alias("old_id")).join(new, "clean_name", "full")
        names = names.where(~F.col("old_id").eqNullSafe(F.col("agent_id"))).select("clean_name")
        days = self._of("file_days", runs).join(changed, "file_id", "left_semi").select("day")
        days = days.union(self._of("name_days", runs).join(names, "clean_name", "left_semi").select("day"))
        return sorted(r.day for r in days.distinct().collect())  # one row per day

    def _write_facts(self, counts: DataFrame, days: list, runs: list[int]) -> None:
        """Build the facts of ``days`` from their stored lines."""
        stages = {}
        for name in LINES:
            lines = self._of(f"lines/{name}", runs).where(F.col("day").isin(*days))
            stages[name] = lines.drop("run", "day").join(counts, "file_id", "left_semi")
        names = sinks.write_table(self._name_map(counts, runs), f"{self.path}/name_map/run={runs[-1]}")
        facts = self.pipeline.with_stages(name_map=names, **stages).report_facts()
        self._write_all({f"facts/{name}": getattr(facts, name).withColumn("day", F.col(day)) for name, day in DAYS.items()}, runs[-1])

    def facts(self) -> ReportFacts:
        """The facts of all days, each as its last run left it."""
        runs: dict[int, list] = {}
        for day, run in self.renewed_days().items():
            runs.setdefault(run, []).append(day)
        kept = reduce(lambda a, b: a | b, ((F.col("run") == run) & F.col("day").isin(*days) for run, days in runs.items()), F.lit(False))
        tables = {name: self._read(f"facts/{name}").where(kept).drop("run", "day") for name in DAYS}
        return ReportFacts(cfg=self.pipeline.cfg, **tables)
