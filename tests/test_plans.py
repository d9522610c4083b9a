"""Plan shape: native expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.operators import cleaning
from tillroll.plans import preparation
from tillroll.schema import PURCHASE_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "prepare_transactions", "monthly_revenue", "top_products", "region_price_distribution", "rfm_table",
    "rfm_inliers", "label_customers_stored_model", "tier_lines_stored_model", "tier_distribution",
    "region_tier_crosstab", "feed_file_reconciliation", "cleaning_rejects"])
def test_no_python_udf_and_no_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_report_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.monthly_revenue(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<total_cost:double,month:int>" in scan


def test_rows_are_dealt_out_before_copies_are_looked_for(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "a string, b int")
    for found in (cleaning.dedup_rows(df), cleaning.surplus_copies(df)):
        plan = _plan(found)
        # The plan's last lines run first.
        assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(a#")


def test_lines_of_a_purchase_stay_together_and_derived_columns_are_not_shuffled(spark, data_root):
    lines = jobs.ingest_transactions(spark, f"{data_root}/sf0.001")
    for found in (preparation.distinct_lines(lines), preparation.repeated_lines(lines), preparation.fence_input(lines)):
        plan = _plan(found)
        dealt = plan.rindex("Exchange hashpartitioning(invoice_no#")
        assert plan[dealt:].split("]")[0].count("#") == len(PURCHASE_COLUMNS)
        assert "total_cost#" in plan[:dealt] and "total_cost#" not in plan[dealt:]


def test_only_filled_lines_are_searched_for_copies_again(spark, data_root):
    plan = _plan(preparation.rejects_of_lines(jobs.ingest_transactions(spark, f"{data_root}/sf0.001"), bounds=[]))
    assert ", unknown) = unknown)" in plan


def test_fence_filter_reaches_the_scan(spark, data_root):
    df = jobs.iqr_filter_job(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(quantity), GreaterThanOrEqual(quantity" in plan
