"""Physical plans: pruning and pushdown reach the scan, no Python UDFs, hot
keys are handled before the shuffle, and dimension lookups broadcast."""

from __future__ import annotations

from starloom.plans import reports
from starloom.plans.gold import fact_sales
from starloom.plans.model import open_warehouse
from starloom.plans.sales_views import revenue_at_every_level


def _plan(df) -> str:
    # A fresh DataFrame over the same plan, so an earlier run of ``df`` (whose
    # adaptive plan would print both its final and initial forms) is not shown.
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_fact_lookups_are_broadcast(spark, sf001):
    w = open_warehouse(spark, sf001)
    g = w.gold
    plan = _plan(fact_sales(w.silver["silver_sales"], g.dim_products, g.dim_customers))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_latest_record_limits_before_the_shuffle(spark, sf001):
    plan = _plan(open_warehouse(spark, sf001).silver["silver_customers"])
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def _read_schema(plan: str, table_hint: str) -> str:
    for part in plan.split("FileScan parquet")[1:]:
        if table_hint in part[:3000]:
            return part.split("ReadSchema: ")[1].split("\n")[0]
    raise AssertionError(f"no scan of {table_hint}")


def test_silver_prunes_unused_columns_at_the_scan(spark, sf001):
    w = open_warehouse(spark, sf001)
    plan = _plan(w.silver["silver_sales"].select("sls_order_dt", "sls_sales"))
    schema = _read_schema(plan, "crm_sales_details")
    for unused in ("sls_ord_num", "sls_ship_dt", "sls_due_dt", "sls_prd_key"):
        assert unused not in schema
    assert "sls_order_dt" in schema and "sls_quantity" in schema


def test_reports_read_only_their_fact_columns(spark, sf001):
    w = open_warehouse(spark, sf001)
    schema = _read_schema(_plan(reports.sales_by_year(w)), "gold-fact")
    for unused in ("order_number", "shipping_date", "due_date", "price", "product_key"):
        assert unused not in schema
    assert "order_date" in schema and "sales_amount" in schema


def test_no_python_udfs_anywhere(spark, sf001):
    w = open_warehouse(spark, sf001)
    for fn in (reports.customer_report, reports.product_report, reports.rfm_scores,
               reports.frequent_product_pairs, reports.sales_by_product_version):
        plan = _plan(fn(w))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_single_partition_exchange_over_table_sized_data(spark, sf001):
    w = open_warehouse(spark, sf001)
    g = w.gold
    table_sized = [
        w.silver["silver_customers"], w.silver["silver_products"], w.silver["silver_sales"],
        fact_sales(w.silver["silver_sales"], g.dim_products, g.dim_customers),
        reports.customer_report(w), reports.order_summary(w), reports.customer_retention_cohorts(w),
    ]
    for df in table_sized:
        assert "SinglePartition" not in _plan(df)


def test_subtotals_copy_no_sales_line_for_each_level(spark, sf001):
    plan = revenue_at_every_level(open_warehouse(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "order_number" in plan
