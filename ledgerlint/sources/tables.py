"""Read the submission tables with declared schemas (cells as text)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import SCHEMAS
from ledgerlint.session import apply_job_conf


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema keeps codes as text (no type inference turning
    ``004711`` into a number) and lets Parquet prune columns and push filters.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


#: A scope of so few submissions also becomes a filter that Parquet statistics can use.
FILTERED_IDS = 1000


@dataclass
class SubmissionTables:
    """Lazy accessors for the tables of one folder of submissions."""

    spark: SparkSession
    base_dir: str
    scope: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_job_conf(self.spark)
        self._ids = None
        if self.scope is not None:
            ids = [row[0] for row in self.scope.select("submission_id").distinct().limit(FILTERED_IDS + 1).collect()]
            self._ids = ids if len(ids) <= FILTERED_IDS else None

    # Tables owned by users rather than submissions; never narrowed by scope.
    USER_TABLES = ("unit_code_edits", "template_edits")

    def table(self, name: str) -> DataFrame:
        """The table, narrowed to the submissions in ``scope`` if one is set."""
        if name not in self._cache:
            df = read_table(self.spark, self.base_dir, name)
            if self.scope is not None and name not in self.USER_TABLES:
                df = (df.where(F.col("submission_id").isin(self._ids)) if self._ids is not None else
                      df.join(self.scope.select("submission_id"), "submission_id", "left_semi"))
            self._cache[name] = df
        return self._cache[name]

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def sheet_headers(self) -> DataFrame:
        return self.table("sheet_headers")

    @property
    def entity_master(self) -> DataFrame:
        return self.table("entity_master")

    @property
    def lease_rows(self) -> DataFrame:
        return self.table("lease_rows")

    @property
    def headcount_rows(self) -> DataFrame:
        return self.table("headcount_rows")

    @property
    def site_rows(self) -> DataFrame:
        return self.table("site_rows")

    @property
    def unit_code_edits(self) -> DataFrame:
        return self.table("unit_code_edits")

    @property
    def template_edits(self) -> DataFrame:
        return self.table("template_edits")

    @property
    def issue_actions(self) -> DataFrame:
        return self.table("issue_actions")
