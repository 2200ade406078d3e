"""Every job whose result is exact, compared with its reference SQL in DuckDB.

The reference statements live beside the code they describe, named
``<JOB>_SQL``; they run over the raw feed tables registered as views.
"""

from __future__ import annotations

import inspect
import os

import pytest

from starloom import jobs
from starloom.plans import checks, feeds_audit, gold, masterdata, profiling, reports, sales_views, silver

from warehouse_sql import duck_over, normalized

MODULES = (silver, gold, checks, reports, feeds_audit, masterdata, profiling, sales_views)
JOBS = sorted(n for n, f in vars(jobs).items()
              if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def _sql(name: str) -> str | None:
    for module in MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    return None


WITH_SQL = [n for n in JOBS if _sql(n) is not None]


def test_most_jobs_have_reference_sql():
    assert len(WITH_SQL) >= 65


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, source)
    expected = normalized(duck_over(source).execute(_sql(name)).fetchall())
    assert normalized(df.collect()) == expected


@pytest.mark.parametrize("name", ["frequent_product_pairs", "customer_source_coverage",
                                  "sales_by_product_version", "top_products_by_revenue"])
def test_shuffled_lookups_match_reference_sql(spark, data_dir, name):
    # With broadcasting switched off every lookup takes the salted shuffle path.
    source = os.path.join(data_dir, "sf0.001")
    spark.conf.set("starloom.lookup.broadcastMaxBytes", "0")
    try:
        rows = getattr(jobs, name)(spark, source).collect()
    finally:
        spark.conf.unset("starloom.lookup.broadcastMaxBytes")
    assert normalized(rows) == normalized(duck_over(source).execute(_sql(name)).fetchall())
