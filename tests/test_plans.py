"""Plan shape: no Python in the data path, filters and projections reach the scans."""

from __future__ import annotations

from conftest import data_dir
from pluvia import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_and_prunes(spark):
    plan = _plan(jobs.order_fact_build(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(order_status,delivered)" in plan
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line]
    assert items_scan and all("seller_id" not in line and "shipping_limit_date" not in line for line in items_scan)


def test_reports_have_no_python_nodes(spark):
    for name in ["weather_sales_by_region", "mom_growth", "rain_revenue_correlation_by_category", "ytd_revenue"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan, name
