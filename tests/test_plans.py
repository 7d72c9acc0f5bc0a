"""Plan shape and whole-table properties of the jobs on the small tables."""

from __future__ import annotations

import re

import pytest

from cardiolens import queries

PYTHON_ROW_NODES = ("BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["encode_age", "rejected_survey_lines", "site_ingest_quality", "histograms", "class_balance"]
)
def test_no_row_wise_python(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert not any(node in plan for node in PYTHON_ROW_NODES)


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(queries.encode_age(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("age" in s and "bmi" not in s and "skinCancer" not in s for s in schemas)
    plan = _plan(queries.class_balance(spark, small))
    assert all("part_name" not in s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan))


def test_histogram_counts_sum_to_valid_points(spark, small):
    points = queries.read_points(spark, small).count()
    totals = {r.feature: r.total for r in queries.histograms(spark, small).groupBy("feature").sum("count")
              .withColumnRenamed("sum(count)", "total").collect()}
    assert len(totals) == 7 and set(totals.values()) == {points}


def test_confusion_counts_sum_to_test_size(spark, small):
    counts = queries.confusion_counts(spark, small).collect()[0]
    tests = queries.split_exact(spark, small).where("split = 'test'").count()
    assert counts.tp + counts.tn + counts.fp + counts.fn == tests
    balance = {r["class"]: r["count"] for r in queries.class_balance(spark, small).collect()}
    assert balance["Yes"] + balance["No"] == queries.read_points(spark, small).count()
