"""Customer identities, the data catalog, forecasts and recommendations against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from starloom import jobs
from starloom.plans.masterdata import GOLD_COLUMNS, customer_master_index
from starloom.plans.model import SalesWarehouse
from starloom.plans.outlook import KNOWN_UNTIL, forecast_revenue, recommend_products

from warehouse_sql import duck_over


def _masters(crm, erp, places):
    """Every record's master number and id, by merging groups until none overlap."""
    erp_number = [(k, k.strip(" ")[3:] if k.strip(" ")[:3].lower() == "nas" else k.strip(" ")) for k in erp]
    records = ([("crm_cust_info", k, k.strip(" "), i) for k, i in crm]
               + [("erp_cust_az12", k, n, None) for k, n in erp_number]
               + [("erp_loc_a101", k, k.strip(" ").replace("-", ""), None) for k in places])
    records = [r for r in records if r[2]]
    groups = {}
    for _, _, number, i in records:
        nodes = {("n", number)} | ({("i", i)} if i is not None else set())
        merged = set().union(nodes, *(groups[x] for x in nodes if x in groups))
        groups.update(dict.fromkeys(merged, merged))
    found = set()
    for source, key, number, _ in records:
        nodes = groups["n", number]
        found.add((source, key, min((x for k, x in nodes if k == "n"), key=str.encode),
                   min((x for k, x in nodes if k == "i"), default=None)))
    return sorted(found, key=str)


def test_customers_link_over_chains_of_numbers_and_ids(spark):
    # Made-up records: A1 - 7 - B2 - 3 - C3 is one chain; the empty number links nothing.
    crm = [("A1", 7), ("B2 ", 7), ("B2", 3), ("C3", 3), ("D4", None), (" ", 7), ("", None), ("A1", 7), ("e5", 9), ("E5", 10)]
    erp, places = ["NASA1", "nasC3", " NASNASX", "NAS", "F6"], ["D-4", "-", "F-6-", "B--2", "G7"]
    w = SalesWarehouse({"crm_cust_info": spark.createDataFrame(crm, "cst_key string, cst_id long"),
                        "erp_cust_az12": spark.createDataFrame([(x,) for x in erp], "cid string"),
                        "erp_loc_a101": spark.createDataFrame([(x,) for x in places], "cid string")})
    rows = [tuple(r) for r in customer_master_index(w).collect()]
    assert sorted(rows, key=str) == _masters(crm, erp, places)
    assert ("crm_cust_info", "C3", "A1", 3) in rows and ("erp_cust_az12", " NASNASX", "NASX", None) in rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customers_of_the_feeds(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    con = duck_over(source)
    crm = con.execute("SELECT cst_key, cst_id FROM crm_cust_info").fetchall()
    erp, places = ([k for (k,) in con.execute(f"SELECT cid FROM {t}").fetchall()] for t in ("erp_cust_az12", "erp_loc_a101"))
    assert sorted((tuple(r) for r in jobs.customer_master_index(spark, source).collect()), key=str) == _masters(crm, erp, places)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_counts_what_the_tables_hold(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = jobs.gold_data_catalog(spark, source).collect()
    assert len(rows) == 30 and all(r.description for r in rows)
    for table, names in GOLD_COLUMNS.items():
        df = getattr(jobs, table)(spark, source)
        assert df.columns == list(names)
        held = df.collect()
        for place, (name, kind) in enumerate(df.dtypes, 1):
            row = next(r for r in rows if (r.table, r.column) == (table, name))
            values = [r[name] for r in held]
            assert (row.position, row.data_type, row.rows, row.nulls, row.distinct_values) == (
                place, kind, len(values), values.count(None), len(set(values) - {None}))


def test_forecast_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    start, rows = dt.date(2025, 1, 1), []
    for category, months in (("Bikes", 40), (None, 13), ("Brief", 12)):
        for back in range(1, months + 1):
            if back in (3, 5) or (back == 9 and category is None):
                continue  # months without sales
            m = 2025 * 12 - back
            rows.append((category, dt.date(m // 12, m % 12 + 1, 1), None if back == 7 else int(rng.integers(0, 900))))
    rows.append(("Bikes", start, 10**6))  # not past yet
    monthly = spark.createDataFrame(rows, "category string, order_month date, total_sales long")
    got = {(r.category, r.forecast_month): r.forecast_sales for r in forecast_revenue(monthly, start).collect()}
    assert len(got) == 24 and {c for c, _ in got} == {"Bikes", None}
    for category, months in (("Bikes", 40), (None, 13)):
        sales = {d.year * 12 + d.month - 1: v or 0 for c, d, v in rows if c == category}
        times = np.arange(2025 * 12 - months, 2025 * 12 + 12)
        design = np.column_stack([(times % 12)[:, None] == np.arange(12), times - 2025 * 12]).astype(float)
        fit = np.linalg.lstsq(design[:months], [sales.get(t, 0) for t in times[:months]], rcond=None)[0]
        for t, value in zip(times[months:], design[months:] @ fit):
            assert got[category, dt.date(2025, t % 12 + 1, 1)] == pytest.approx(value, abs=1e-6)


def test_recommendations_are_new_to_the_customer_and_sell(spark, sf01):
    lines = [(r.customer_key, r.product_key, r.order_date) for r in jobs.fact_sales(spark, sf01).collect()
             if None not in (r.customer_key, r.product_key, r.order_date)]
    bought, later, buyers = {}, {}, {}
    for customer, product, day in lines:
        (bought if day < KNOWN_UNTIL else later).setdefault(customer, set()).add(product)
    for products in bought.values():
        for p in products:
            buyers[p] = buyers.get(p, 0) + 1
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    offers = {}
    for r in sorted(jobs.product_recommendations(spark, sf01).collect(), key=lambda r: (r.customer_key, r.rank)):
        offers.setdefault(r.customer_key, []).append((r.rank, r.product_key, r.score))
    # Who has bought every product gets no offer.
    assert set(offers) == {c for c, products in bought.items() if len(products) < len(buyers)}
    hits = usual = 0
    for customer, rows in offers.items():
        candidates = [p for p in popular if p not in bought[customer]]
        assert [r[0] for r in rows] == list(range(1, min(5, len(candidates)) + 1))
        assert len({r[1] for r in rows}) == len(rows) and {r[1] for r in rows} <= set(candidates)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        hits += len({r[1] for r in rows} & later.get(customer, set()))
        usual += len(set(candidates[:5]) & later.get(customer, set()))
    assert usual and hits >= 0.8 * usual


def test_no_sales_no_recommendations(spark):
    empty = spark.createDataFrame([], "customer_key long, product_key long, order_date date")
    assert recommend_products(empty).collect() == []
