"""Results of checks as numbered saves, for any number of small runs.

Each save adds one folder to every table, ``<store>/<table>/save=<n>``, with
the rows of all its runs in files sorted by run id.  A few files hold
thousands of runs, and their statistics lead a reader to the ones it needs.

Nothing is ever overwritten.  The run headers of a save are written last, and
the rows of a run that count are those of the latest save with a header for
it.  So whatever a stopped job left behind is invisible, and checking a run
again replaces its rows, even by none.

With ``part``, a column of headers and rows, the rows of a save lie in one
folder per value of it, ``<store>/<table>/save=<n>/<part>=<value>``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import folder_names

HEADERS = "run_headers"
#: Files that a folder of a save has, at most, and rows of a long run that stay together.
FOLDER_PIECES = 8
STRETCH_ROWS = 100_000


class NumberedSaves:
    """Tables of check results, keyed by ``key``, below one store folder."""

    def __init__(self, spark: SparkSession, store_dir: str, header_schema: str, key: str = "submission_id",
                 part: str | None = None):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.header_schema = header_schema
        self.key = key
        self.part = part

    def next_number(self) -> int:
        """One more than any save has, finished or not."""
        names = [name for table in folder_names(self.spark, self.store_dir)
                 for name in folder_names(self.spark, f"{self.store_dir}/{table}")]
        return 1 + max((int(n.removeprefix("save=")) for n in names if n.startswith("save=")), default=0)

    def write(self, df: DataFrame, table: str, number: int) -> None:
        """Add rows to a table; they count once save ``number`` has headers."""
        # Adaptive execution merges small partitions, so files are few however many runs there are.
        parts = [self.part] if self.part and table != HEADERS else []
        places = [c for c in ("row_no", "issue_no") if c in df.columns]
        order = [*parts, self.key, *places]
        if parts:
            # Ranges would cost a second computation of all rows, to sample them.  A run
            # stays in one piece of its folder unless it is very long.
            stretch = [F.floor(F.col(c) / STRETCH_ROWS) for c in places]
            dealt = df.repartition(*parts, F.pmod(F.xxhash64(self.key, *stretch), F.lit(FOLDER_PIECES)))
        else:
            dealt = df.repartitionByRange(*order)
        (dealt.sortWithinPartitions(*order)
         .write.partitionBy(*parts).parquet(f"{self.store_dir}/{table}/save={number}"))

    def save(self, headers: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Add the rows of ``tables``, then the headers that make them count.

        ``headers`` and ``tables`` may be planned over earlier results of the store."""
        number = self.next_number()
        for name, rows in tables.items():
            self.write(rows, name, number)
        self.write(headers, HEADERS, number)

    def has_rows(self, table: str) -> bool:
        """Whether any save with folders by ``part`` put a row into the table."""
        return any(name.startswith(f"{self.part}=") for save in folder_names(self.spark, f"{self.store_dir}/{table}")
                   for name in folder_names(self.spark, f"{self.store_dir}/{table}/{save}"))

    def _latest(self) -> DataFrame:
        if HEADERS not in folder_names(self.spark, self.store_dir):
            return self.spark.createDataFrame([], f"{self.header_schema}, save int")
        # A stopped first save may have left no file to infer a schema from.
        stored = self.spark.read.schema(f"{self.header_schema}, save int").parquet(f"{self.store_dir}/{HEADERS}")
        return stored.groupBy(self.key).agg(F.max_by(F.struct(*stored.columns), "save").alias("h")).select("h.*")

    def headers(self) -> DataFrame:
        """The latest header of every run; none before the first save."""
        return self._latest().drop("save")

    def rows(self, table: str) -> DataFrame:
        """The current rows of all runs."""
        return self.spark.read.parquet(f"{self.store_dir}/{table}").join(
            self._latest().select(self.key, "save"), [self.key, "save"], "left_semi").drop("save", self.part or "save")

    def superseded(self) -> list[int]:
        """Numbers of finished saves that no run needs any more; their folders may be deleted."""
        stored = self.spark.read.schema(f"{self.header_schema}, save int").parquet(f"{self.store_dir}/{HEADERS}")
        return sorted(r["save"] for r in stored.select("save").distinct().join(self._latest().select("save"), "save", "left_anti").collect())

    def run_rows(self, table: str, run_id: int) -> DataFrame:
        """The current rows of one run: one save's files are opened, and of these
        only the parts whose statistics include the run."""
        places = ["save", *([self.part] if self.part else [])]
        header = self._latest().where(F.col(self.key) == run_id).select(*places).first()
        found = self.spark.read.parquet(f"{self.store_dir}/{table}").where(F.col(self.key) == run_id)
        for place in places:
            found = found.where(F.col(place) == (header[place] if header else -1))
        return found.drop(*places)
