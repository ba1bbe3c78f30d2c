"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from changeflow.plans import orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_combines_before_the_shuffle(spark, sf001):
    plan = _plan(orders.order_by(spark, sf001))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")
    assert "rangepartitioning" in plan


def test_summary_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(orders.global_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan
    assert "product_id" not in scan.split("ReadSchema")[1]
