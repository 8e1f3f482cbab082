"""Review of issues: status updates, comments and the current state of each issue.

Actions arrive as a log ordered by ``action_id`` (never by ``acted_at``,
which can be late).  An issue is referenced by (submission_id, rule_id,
dataset, record_id); all issues sharing a reference share its actions.
The current state per reference is one aggregate (``max_by`` over
action_id), joined back to the issues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.model import CLOSED_STATUSES, ISSUE_STATUSES
from ledgerlint.functions.text import strip_text
from ledgerlint.operators.ordering import number_within

REF = ["submission_id", "rule_id", "dataset", "record_id"]


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Actions once per action_id (repeated deliveries are identical)."""
    return actions.dropDuplicates(["action_id"])


def classify_actions(actions: DataFrame) -> DataFrame:
    """Adds ``valid_status`` (a status action with an allowed trimmed status),
    ``counted_comment`` (a comment action with non-blank trimmed text),
    trimmed ``status_t``, ``owner_t`` (blank -> null) and ``comment_t``."""
    status_t = strip_text("status")
    owner_t = strip_text("owner")
    return actions.withColumns({
        "status_t": status_t,
        "owner_t": F.when(owner_t == "", F.lit(None).cast("string")).otherwise(owner_t),
        "comment_t": strip_text("comment"),
    }).withColumns({
        "valid_status": (F.col("kind") == "status") & F.col("status_t").isin(*ISSUE_STATUSES),
        "counted_comment": (F.col("kind") == "comment") & (F.col("comment_t") != ""),
    })


def reference_state(classified: DataFrame) -> DataFrame:
    """Per reference: latest valid status and owner, comment count, number of
    actions, last action id and the time of the last counted action."""
    valid = F.col("valid_status")
    counted = valid | F.col("counted_comment")
    latest_status = F.max_by(F.when(valid, F.struct(F.col("status_t").alias("status"),
                                                    F.col("owner_t").alias("owner"),
                                                    F.col("acted_at").alias("at"),
                                                    F.col("action_id").alias("id"))),
                             F.when(valid, F.col("action_id")))
    last_counted = F.max_by(F.when(counted, F.col("acted_at")), F.when(counted, F.col("action_id")))
    return classified.groupBy(*REF).agg(
        latest_status.alias("latest"),
        F.count_if("counted_comment").alias("comments"),
        F.count(F.lit(1)).alias("actions"),
        F.max("action_id").alias("last_action_id"),
        last_counted.alias("last_action_at"))


def review_issues(issues: DataFrame, state: DataFrame) -> DataFrame:
    """Current status, owner, comment count and last action time of every issue."""
    s = state.select(*REF, "latest", "comments", "last_action_at")
    j = issues.select("submission_id", "issue_no", "rule_id", "dataset", "record_id").join(s, REF, "left")
    return j.select("submission_id", "issue_no", "rule_id", "dataset", "record_id",
                    F.coalesce(F.col("latest.status"), F.lit("OPEN")).alias("status"),
                    F.col("latest.owner").alias("owner"),
                    F.coalesce(F.col("comments"), F.lit(0)).cast("bigint").alias("comments"),
                    F.col("last_action_at"))


def issues_per_reference(issues: DataFrame) -> DataFrame:
    return issues.groupBy(*REF).agg(F.count(F.lit(1)).alias("issues_affected"))


def status_updates(classified: DataFrame, per_ref: DataFrame) -> DataFrame:
    """Outcome of every status action: applied, superseded, invalid_status
    or unknown_issue."""
    st = classified.where(F.col("kind") == "status").join(per_ref, REF, "left")
    st = st.withColumn("issues_affected", F.coalesce("issues_affected", F.lit(0)).cast("bigint"))
    applied = (st.where(F.col("valid_status") & (F.col("issues_affected") > 0))
               .groupBy(*REF).agg(F.max("action_id").alias("_applied_id")))
    j = st.join(applied, REF, "left")
    outcome = (F.when(F.col("issues_affected") == 0, F.lit("unknown_issue"))
               .when(~F.col("valid_status"), F.lit("invalid_status"))
               .when(F.col("action_id") == F.col("_applied_id"), F.lit("applied"))
               .otherwise(F.lit("superseded")))
    return j.select("action_id", *REF, "status", "issues_affected", outcome.alias("outcome"),
                    "status_t", "owner_t", "acted_at")


def comment_outcomes(classified: DataFrame, per_ref: DataFrame) -> DataFrame:
    """Every comment action: trimmed text, accepted flag and reject reason."""
    known = per_ref.select(*REF).withColumn("_known", F.lit(True))
    allc = classified.where(F.col("kind") == "comment").join(known, REF, "left")
    reason = (F.when(F.col("comment_t") == "", F.lit("blank"))
              .when(F.col("_known").isNull(), F.lit("unknown_issue")))
    return allc.select("action_id", *REF, "user_id", F.col("comment_t").alias("comment"),
                       reason.isNull().alias("accepted"), reason.alias("reason"), "acted_at")


def comment_threads(comments: DataFrame) -> DataFrame:
    """Accepted comments per reference, ``thread_pos`` 1 for the newest."""
    accepted = comments.where("accepted")
    numbered = number_within(accepted, REF, [F.col("action_id").desc()], "thread_pos")
    return numbered.select(*REF, "thread_pos", "action_id", "user_id", "comment", "acted_at")


def resolution_times(updates: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per reference closed by its applied status: final status, closing time
    and whole seconds from upload (truncated toward zero)."""
    closed = updates.where((F.col("outcome") == "applied") & F.col("status_t").isin(*CLOSED_STATUSES))
    j = closed.join(submissions.select("submission_id", "uploaded_at"), "submission_id")
    micros = F.unix_micros("acted_at") - F.unix_micros("uploaded_at")
    seconds = F.when(micros >= 0, F.floor(micros / 1000000)).otherwise(F.ceil(micros / 1000000))
    return j.select(*REF, F.col("status_t").alias("final_status"), F.col("acted_at").alias("closed_at"),
                    seconds.cast("bigint").alias("seconds_to_close"))


def owner_workload(reviewed: DataFrame, issues: DataFrame) -> DataFrame:
    """Open and in-review issues per owner, and how many are high severity."""
    j = (reviewed.where(F.col("owner").isNotNull() & F.col("status").isin("OPEN", "IN_REVIEW"))
         .join(issues.select("submission_id", "issue_no", "severity"), ["submission_id", "issue_no"]))
    return j.groupBy("owner").agg(
        F.count_if(F.col("status") == "OPEN").alias("open_issues"),
        F.count_if(F.col("status") == "IN_REVIEW").alias("in_review_issues"),
        F.count_if(F.col("severity") == "HIGH").alias("high_issues"))
