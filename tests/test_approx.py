"""Sketch-based reports stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import reports
from starloom.plans.model import open_warehouse


def test_approx_distinct_within_bound(spark, sf01):
    w = open_warehouse(spark, sf01)
    exact = {r.order_month: r.total_customers for r in reports.sales_by_month(w).collect()}
    approx = {r.order_month: r.approx_customers for r in reports.approx_distinct_customers_by_month(w).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_quantiles_within_rank_error(spark, folder, request):
    w = open_warehouse(spark, request.getfixturevalue(folder))
    orders = reports.order_summary(w).filter(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    by_month = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), "total_sales").collect():
        by_month.setdefault(r.m, []).append(r.total_sales)
    got = {r.order_month: r for r in reports.approx_order_value_quantiles(w).collect()}
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            near = {x for i, x in enumerate(values) if abs((i + 1) / n - q) <= 0.01}
            # In a month of few orders no rank may be near enough.
            assert v in near if near else v in values
