"""Trimming and lenient number parsing on deliberately messy cell text."""

from __future__ import annotations

from ledgerlint.functions.text import fold_key, header_norm, lenient_double, strip_text


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_strip_removes_unicode_white_space_only(spark):
    values = [" a\t", " b　", None, "  ", "x​y", "\u001cq\u001f", "\u0085z ", "CU 1 "]
    assert _eval(spark, values, strip_text) == ["a", "b", "", "", "x​y", "q", "z", "CU 1"]


def test_strip_is_idempotent(spark):
    values = [" a\t", " b　", "  x  "]
    once = _eval(spark, values, strip_text)
    assert _eval(spark, once, strip_text) == once


def test_lenient_double(spark):
    values = ["12", " 2.5 ", "1,5", "tbd", "NaN", "1e+01", "-4", "", None, ".5", "inf", "-Infinity", "1d", "2f"]
    assert _eval(spark, values, lenient_double) == [12.0, 2.5, 0.0, 0.0, 0.0, 10.0, -4.0, 0.0, 0.0, 0.5,
                                                    float("inf"), float("-inf"), 0.0, 0.0]


def test_header_norm_and_fold(spark):
    assert _eval(spark, ["R&D FTEs", "Cons-Unit", " Unit Code "], header_norm) == ["rdftes", "consunit", "unitcode"]
    assert _eval(spark, [" CU 01 ", "cu01"], fold_key) == ["cu01", "cu01"]
