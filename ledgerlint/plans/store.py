"""The run store: checked submissions saved as runs, restartable.

Layout under ``<store_dir>/runs`` (Parquet, see :mod:`ledgerlint.plans.saves`):

* ``<table_name>/save=<n>/run_group=<g>/`` for the seven snapshots
  (consolidation_units, leases, employees, production_sites,
  coverage_matrix, issues, summary); the issues carry their review status;
* ``run_headers/save=<n>/``: one header per checked submission.

Snapshots are partitioned by run: each run lies whole in one of the save's
groups, of about a thousand runs each, and its header names the group.  A folder for
every single run would cost more time than the check once there are many.

The headers are written last, and only rows of a run's latest save with a header
count.  So a header implies complete snapshots, saving a run again replaces its
rows, even by none, and a restarted job checks only submissions without a
header, whatever an earlier attempt left behind.
"""

from __future__ import annotations

from functools import cached_property
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import EMPLOYEES, LEASES, SITES
from ledgerlint.functions.text import strip_text
from ledgerlint.plans.saves import HEADERS, NumberedSaves
from ledgerlint.plans.workspace import HEADER_COLUMNS, Workspace
from ledgerlint.session import checkpoint_root, default_store

SNAPSHOT_TABLES = ["consolidation_units", "leases", "employees", "production_sites", "coverage_matrix",
                   "issues", "summary"]
HEADER_SCHEMA = ("submission_id bigint, user_id bigint, uploaded_at timestamp, reporting_date date, filename string, "
                 "blocked boolean, master_units bigint, issues_count bigint, risk_score double")
#: Runs that share a folder of a snapshot, on average.
GROUP_RUNS = 1000
#: Snapshots that are written at the same time.
PARALLEL_WRITES = 3


class RunStore:
    """Read and write access to the stored runs of one folder of submissions."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.saves = NumberedSaves(spark, self.path("runs"), f"{HEADER_SCHEMA}, run_group int", part="run_group")

    def path(self, *parts: str) -> str:
        return "/".join([self.store_dir, *parts])

    # ---- reads ------------------------------------------------------------------
    def headers(self) -> DataFrame:
        return self.saves.headers().select(*HEADER_COLUMNS)

    def snapshot(self, table_name: str, run_id: int | None = None) -> DataFrame | None:
        """Stored rows of every run, or of one, whose group alone is read then."""
        if table_name not in SNAPSHOT_TABLES or not self.saves.has_rows(table_name):
            return None
        return self.saves.rows(table_name) if run_id is None else self.saves.run_rows(table_name, run_id)

    def run_issues(self) -> DataFrame | None:
        """Stored issues of every run with their review status and owner."""
        return self.snapshot("issues")

    # ---- writes -----------------------------------------------------------------
    def _grouped(self, headers: DataFrame) -> DataFrame:
        groups = max(1, -(-headers.count() // GROUP_RUNS))
        return headers.withColumn("run_group", F.pmod(F.xxhash64("submission_id"), F.lit(groups)).cast("int"))

    def _write_snapshot(self, df: DataFrame, headers: DataFrame, name: str, number: int | None = None) -> None:
        runs = self._grouped(headers).where(~F.col("blocked")).select("submission_id", "run_group")
        self.saves.write(df.join(runs, "submission_id"), name, number or self.saves.next_number())

    def save(self, ws: Workspace, only_missing: bool = False) -> int:
        """Check and store every submission (or only those without a header).

        The issues snapshot carries each issue's review status (OPEN) and
        owner (none).  Returns the number of headers written."""
        checkpoint_root(self.spark)
        if only_missing:
            missing = ws.tables.submissions.select("submission_id").join(
                self.headers(), "submission_id", "left_anti").distinct().checkpoint(eager=True)
            if missing.isEmpty():
                return 0
            if not self.headers().isEmpty():
                ws = Workspace(self.spark, ws.tables_dir, scope=missing)
        ws.check.share_issues()
        headers = ws.run_headers.checkpoint(eager=True)
        pending = headers.count()
        if pending:
            number = self.saves.next_number()
            snaps = SnapshotPlan(ws)
            # Written side by side: the last tasks of one table leave room for the next.
            with ThreadPool(PARALLEL_WRITES) as pool:
                pool.map(lambda name: self._write_snapshot(snaps.table(name), headers, name, number),
                         SNAPSHOT_TABLES, chunksize=1)
            self.saves.write(self._grouped(headers), HEADERS, number)
        return pending

    def snapshot_counts(self) -> DataFrame:
        """Rows stored per (run, snapshot table); absent tables count 0."""
        runs = self.headers().where(~F.col("blocked")).select("submission_id")
        names = F.array(*[F.lit(n) for n in SNAPSHOT_TABLES])
        grid = runs.select("submission_id", F.explode(names).alias("table_name"))
        counts = None
        for name in SNAPSHOT_TABLES:
            snap = self.snapshot(name)
            if snap is None:
                continue
            c = snap.groupBy("submission_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
                "table_name", F.lit(name))
            counts = c if counts is None else counts.unionByName(c)
        if counts is None:
            return grid.withColumn("row_count", F.lit(0).cast("bigint"))
        return (grid.join(counts, ["submission_id", "table_name"], "left")
                .select("submission_id", "table_name",
                        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


class SnapshotPlan:
    """The seven stored tables of every submission (before run filtering)."""

    def __init__(self, ws: Workspace):
        self.ws = ws

    @cached_property
    def inputs(self) -> dict:
        check = self.ws.check
        t = self.ws.tables
        leases = t.lease_rows.withColumns({"cons_unit": strip_text("cons_unit"), "country": strip_text("country")})
        employees = t.headcount_rows.withColumn("cons_unit", strip_text("cons_unit"))
        sites = t.site_rows.withColumns({"cons_unit": strip_text("cons_unit"), "country": strip_text("country")})
        return {
            "consolidation_units": check.master,
            "leases": check.translate(leases, LEASES),
            "employees": check.translate(employees, EMPLOYEES),
            "production_sites": check.translate(sites, SITES),
        }

    def table(self, name: str) -> DataFrame:
        if name in self.inputs:
            return self.inputs[name]
        if name == "coverage_matrix":
            return self.ws.check.coverage_matrix
        if name == "issues":
            return self.ws.check.all_issues.withColumns(
                {"status": F.lit("OPEN"), "owner": F.lit(None).cast("string")})
        if name == "summary":
            return self.ws.check.issue_summary
        raise KeyError(name)


def check_store(spark: SparkSession, store_dir: str) -> NumberedSaves:
    """Results of checks that keep no copy of their inputs."""
    return NumberedSaves(spark, store_dir, HEADER_SCHEMA)


def save_checks(ws: Workspace, store: NumberedSaves) -> None:
    """Check the submissions of ``ws`` and store their issues, coverage matrix,
    summary and code use (each extract code and what it was taken for), then a
    header for each.  Blocked submissions get a header only."""
    ws.check.share_issues()
    headers = ws.run_headers.checkpoint(eager=True)
    runs = headers.where(~F.col("blocked")).select("submission_id")
    snapshots = SnapshotPlan(ws)
    tables = {name: snapshots.table(name) for name in ("issues", "coverage_matrix", "summary")}
    tables["code_use"] = ws.check.remap_pairs.drop("remapped")
    store.save(headers, {name: rows.join(runs, "submission_id", "left_semi") for name, rows in tables.items()})


def outdated_checks(ws: Workspace, store: NumberedSaves) -> DataFrame:
    """Submissions whose stored check no longer holds: those without one, those
    blocked or released by a new template, and runs in which a code stands for
    another unit than it did.  Code use says which runs these are; the row tables
    are not read."""
    known = store.headers().select("submission_id", F.col("blocked").alias("was_blocked"))
    found = ws.mapping.blocked.join(known, "submission_id", "left").where(
        ~F.col("blocked").eqNullSafe(F.col("was_blocked"))).select("submission_id")
    if known.isEmpty():
        return found
    used = store.rows("code_use").select("submission_id", "raw_code", F.col("cons_unit").alias("taken_for"))
    now = ws.check.translate_codes(used)
    return found.unionByName(now.where(F.col("cons_unit") != F.col("taken_for")).select("submission_id")).distinct()


def update_checks(ws: Workspace, store: NumberedSaves) -> int:
    """Check the submissions whose stored check is missing or outdated; their number."""
    outdated = outdated_checks(ws, store).checkpoint(eager=True)
    count = outdated.count()
    if count:
        save_checks(Workspace(ws.spark, ws.tables_dir, scope=outdated), store)
    return count


def open_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> RunStore:
    return RunStore(spark, store_dir or default_store(spark, tables_dir))


def ensure_saved(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> RunStore:
    """Open the store and save any submission that has no header yet."""
    store = open_store(spark, tables_dir, store_dir)
    store.save(Workspace(spark, tables_dir), only_missing=True)
    return store

