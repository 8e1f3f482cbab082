"""Column mapping of every submission: binding, suggestions, templates, blocking."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators import mapping as m
from ledgerlint.operators.templates import latest_template_per_user, template_fields, upsert_templates
from ledgerlint.sources.tables import SubmissionTables


class MappingPlan:
    """Lazily composed mapping plan over a folder of submission tables.

    ``choices``: sheets that the uploader picked by hand (submission_id,
    dataset, sheet_name).  With ``by_name``, a field without a column takes the
    one whose trimmed header is the field's own name.
    """

    def __init__(self, tables: SubmissionTables, choices: DataFrame | None = None, by_name: bool = False):
        self.tables = tables
        self.choices = choices
        self.by_name = by_name

    @cached_property
    def headers(self) -> DataFrame:
        return m.clean_headers(self.tables.sheet_headers)

    @cached_property
    def bound(self) -> DataFrame:
        return m.bind_sheets(self.tables.sheet_headers, self.choices)

    @cached_property
    def bound_headers(self) -> DataFrame:
        return m.bound_headers(self.tables.sheet_headers, self.bound)

    @cached_property
    def suggestions(self) -> DataFrame:
        return m.suggest_column_mapping(self.bound_headers)

    @cached_property
    def templates(self) -> DataFrame:
        return upsert_templates(self.tables.template_edits)

    @cached_property
    def user_template_fields(self) -> DataFrame:
        """Decoded fields of each user's latest current template."""
        return template_fields(latest_template_per_user(self.templates).drop("seq"))

    @cached_property
    def chosen(self) -> DataFrame:
        chosen = m.choose_columns(self.bound_headers, self.suggestions, self.tables.submissions,
                                  self.user_template_fields)
        return m.fill_by_name(self.bound_headers, chosen) if self.by_name else chosen

    @cached_property
    def missing_required(self) -> DataFrame:
        return m.missing_required_fields(self.bound, self.chosen, self.tables.submissions)

    @cached_property
    def blocked(self) -> DataFrame:
        """(submission_id, blocked) for every submission."""
        hit = self.missing_required.select("submission_id").distinct().withColumn("_hit", F.lit(True))
        return (self.tables.submissions.select("submission_id").join(hit, "submission_id", "left")
                .select("submission_id", F.coalesce("_hit", F.lit(False)).alias("blocked")))

    @cached_property
    def unmatched_headers(self) -> DataFrame:
        return m.unmatched_headers(self.bound_headers, self.chosen)
