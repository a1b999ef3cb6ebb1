"""Physical plans: no Python UDF or Cartesian product anywhere, filters and column pruning
reaching the Parquet scan."""

from __future__ import annotations

import os
import re

import pytest

from freightline import jobs
from freightline.sql import statements

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = sorted(name for name in statements() if hasattr(jobs, name))


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, job):
    plan = plan_text(getattr(jobs, job)(spark, small_dir))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{job} plans {found}"


def test_delivery_view_pushes_status_filter_and_prunes_columns(spark, small_dir):
    plan = plan_text(jobs.delivery_view(spark, small_dir))
    fact_scan = next(block for block in plan.split("\n\n") if "Scan parquet" in block and "order_status" in block)
    assert "EqualTo(order_status,COMPLETE)" in fact_scan
    read_schema = next(line for line in fact_scan.splitlines() if line.startswith("ReadSchema"))
    assert "customer_id" not in read_schema and "order_date" not in read_schema


def test_late_arrivals_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_text(jobs.late_arrivals(spark, small_dir))
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "product_name" not in read_schema and "sales" not in read_schema


def test_latest_lines_sort_whole_lines_once(spark, small_dir):
    plan = plan_text(jobs.latest_order_lines(spark, small_dir))
    assert len(set(re.findall(r"\bSort \((\d+)\)", plan))) == 1
