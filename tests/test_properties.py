"""Laws that tie the check's outputs together, on the odd tables (nulls,
repeated rows and keys), plus brute-force checks of the custom operators."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlint.operators.classify import predict_facility, train_facility_model
from ledgerlint.operators.ordering import number_within
from ledgerlint.plans import queries
from ledgerlint.plans.workspace import Workspace
from tests.conftest import scale_dir

ODD = scale_dir("odd")


def test_coverage_laws(spark):
    cov = queries.extract_coverage(spark, ODD)
    assert cov.where(F.col("matched") > F.col("master_total")).count() == 0
    ds = queries.rule_unknown_unit(spark, ODD).groupBy("submission_id", "dataset").agg(F.count("*").alias("n"))
    joined = cov.join(ds, ["submission_id", "dataset"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    assert joined.where(F.col("n") != F.col("unknown")).count() == 0


def test_no_signal_keys_are_matrix_rows_without_data(spark):
    cov = queries.rule_no_signal(spark, ODD).select("submission_id", "cons_unit")
    dormant = (queries.coverage_matrix(spark, ODD).where(F.col("datasets_present") == 0)
               .select("submission_id", "cons_unit").distinct())
    assert cov.exceptAll(dormant).count() == 0 and dormant.exceptAll(cov).count() == 0


def test_summary_adds_up_and_score_in_range(spark):
    summary = queries.issue_summary(spark, ODD).groupBy("submission_id").agg(F.sum("count").alias("n"))
    metrics = queries.run_metrics(spark, ODD)
    j = metrics.join(summary, "submission_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    assert j.where(F.col("n") != F.col("issues_count")).count() == 0
    assert metrics.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
    card = queries.rule_count_scorecard(spark, ODD)
    total = sum(F.col(c) for c in ["cu_001", "ds_001", "cov_001", "emp_001", "lease_001", "site_001"])
    assert card.join(metrics, "submission_id").where(total != F.col("issues_count")).count() == 0


def test_issue_numbers_are_dense_and_match_a_window(spark):
    issues = queries.all_issues(spark, ODD)
    w = Window.partitionBy("submission_id").orderBy("issue_no")
    assert issues.withColumn("rn", F.row_number().over(w)).where(F.col("rn") != F.col("issue_no")).count() == 0


def test_number_within_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    got = number_within(df, ["g"], [F.col("v").desc()], "pos")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    assert got.withColumn("rn", F.row_number().over(w)).where(F.col("rn") != F.col("pos")).count() == 0


def test_diff_of_matrix_with_itself_is_empty(spark):
    from ledgerlint.operators.compare import diff_matrices
    ws = Workspace(spark, ODD)
    pairs = ws.run_ids.select("submission_id", F.col("submission_id").alias("other"))
    assert diff_matrices(pairs, ws.check.coverage_matrix, "other").count() == 0


def test_baseline_rule(spark):
    base = {r.submission_id: r.baseline_submission_id for r in queries.baseline_run(spark, ODD).collect()}
    runs = {}
    for r in Workspace(spark, ODD).run_ids.collect():
        runs.setdefault(r.user_id, []).append(r.submission_id)
    expected = {}
    for ids in runs.values():
        ids.sort(reverse=True)
        if len(ids) >= 2:
            for s in ids:
                expected[s] = ids[1] if s == ids[0] else ids[0]
    assert base == expected


def _walk(entries, start):
    seen, code, hops = {start}, start, 0
    while code in entries and entries[code] != code:
        code = entries[code]
        hops += 1
        if code in seen:
            return None, None, True
        seen.add(code)
    return code, hops, False


def test_nearest_master_code_matches_brute_force(spark):
    got = queries.nearest_master_code(spark, ODD)
    check = Workspace(spark, ODD).check
    unknown = (check.rule("DS_001").where(F.col("cons_unit") != "")
               .select("submission_id", "dataset", F.col("cons_unit").alias("unknown_code")))
    keys = check.master.where(F.col("cons_unit") != "").select("submission_id", "cons_unit").distinct()
    brute = (unknown.join(keys, "submission_id", "left")
             .withColumn("d", F.levenshtein("unknown_code", "cons_unit"))
             .groupBy("submission_id", "dataset", "unknown_code").agg(F.min(F.struct("d", "cons_unit")).alias("b"))
             .select("submission_id", "dataset", "unknown_code", F.col("b.cons_unit").alias("nearest_code"),
                     F.col("b.d").cast("int").alias("distance")))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_facility_model_beats_majority_on_held_out_rows(spark):
    rows = queries._lease_labels(spark, ODD)
    labelled = rows.where(F.col("label") != "")
    held = (F.col("submission_id") * 1000003 + F.col("row_no")) % 5 == 0
    model = train_facility_model(labelled.where(~held))
    test = labelled.where(held)
    pred = predict_facility(model, test).join(test.select("submission_id", "row_no", "label"),
                                              ["submission_id", "row_no"])
    accuracy = pred.agg(F.avg((F.col("predicted_type") == F.col("label")).cast("double"))).first()[0]
    majority = test.agg(F.avg((F.col("label") == F.lit(model.fallback_label)).cast("double"))).first()[0]
    assert accuracy >= majority + 0.10
    out = queries.facility_type_suggestion(spark, ODD)
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
