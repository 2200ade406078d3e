"""The warehouse's configured data-quality checks.

Each check is a function of a :class:`SalesWarehouse` returning the rows
(or values) that break its rule; list checks return values for review.
The silver checks run T1-T16, the gold checks T17-T21; two more inspect
the raw feeds before cleaning.  :func:`run_checks` writes every check's
rows to a report folder and summarizes the findings.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators import (
    check_date_order, check_date_range, check_int_date, check_measures, check_non_negative,
    check_primary_key, check_references, check_whitespace, distinct_values, duplicate_keys,
    implausible_int_date, sort_rows,
)
from starloom.plans.gold import GOLD_CTES_SQL
from starloom.plans.model import SalesWarehouse
from starloom.plans.silver import SILVER_CTES_SQL
from starloom.schemas import CUSTOMERS, SALES

# Earliest plausible birth date.
OLDEST_BIRTHDATE = _dt.date(1924, 1, 1)
# Plausible range of raw yyyyMMdd sales dates.
RAW_DATE_MIN, RAW_DATE_MAX = 19000101, 20500101
RAW_SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def check_customer_id_unique(w: SalesWarehouse) -> DataFrame:
    """Cleaned customer ids that are duplicated or NULL."""
    return check_primary_key(w.silver["silver_customers"], ["cst_id"])


def check_customer_key_whitespace(w: SalesWarehouse) -> DataFrame:
    """Cleaned customer keys with a leading or trailing space."""
    return check_whitespace(w.silver["silver_customers"], ["cst_key"]).select("cst_key")


def list_marital_statuses(w: SalesWarehouse) -> DataFrame:
    """Marital status values of cleaned customers."""
    return distinct_values(w.silver["silver_customers"], ["cst_marital_status"])


def check_product_id_unique(w: SalesWarehouse) -> DataFrame:
    """T4: product version ids that are duplicated or NULL."""
    return check_primary_key(w.silver["silver_products"], ["prd_id"])


def check_product_name_whitespace(w: SalesWarehouse) -> DataFrame:
    """T5: product names with a leading or trailing space, once per version."""
    return check_whitespace(w.silver["silver_products"], ["prd_nm"]).select("prd_nm")


def check_product_cost(w: SalesWarehouse) -> DataFrame:
    """Product costs that are NULL or negative."""
    return check_non_negative(w.silver["silver_products"], "prd_cost").select("prd_cost")


def list_product_lines(w: SalesWarehouse) -> DataFrame:
    """Product line values of cleaned products."""
    return distinct_values(w.silver["silver_products"], ["prd_line"])


def check_product_date_order(w: SalesWarehouse) -> DataFrame:
    """Product versions that end before they start."""
    return check_date_order(w.silver["silver_products"], [("prd_start_dt", "prd_end_dt")])


def check_raw_due_dates(w: SalesWarehouse) -> DataFrame:
    """Implausible raw due dates of the sales feed, 0 shown as NULL."""
    return check_int_date(w.bronze[SALES], "sls_due_dt", RAW_DATE_MIN, RAW_DATE_MAX)


def check_sales_date_order(w: SalesWarehouse) -> DataFrame:
    """Sales ordered after they ship or fall due."""
    return check_date_order(w.silver["silver_sales"],
                            [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def check_sales_measures(w: SalesWarehouse) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent or not positive."""
    return check_measures(w.silver["silver_sales"], "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_range(w: SalesWarehouse) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the load date."""
    return check_date_range(w.silver["silver_demographics"], "bdate", OLDEST_BIRTHDATE,
                            w.as_of.date())


def list_genders(w: SalesWarehouse) -> DataFrame:
    """Gender values of cleaned demographics."""
    return distinct_values(w.silver["silver_demographics"], ["gen"])


def list_countries(w: SalesWarehouse) -> DataFrame:
    """Standardized country values, sorted."""
    return sort_rows(distinct_values(w.silver["silver_locations"], ["cntry"]), ["cntry"])


def check_category_whitespace(w: SalesWarehouse) -> DataFrame:
    """Category rows whose category, subcategory or flag has surrounding spaces."""
    return check_whitespace(w.silver["silver_categories"], ["cat", "subcat", "maintenance"])


def list_maintenance_flags(w: SalesWarehouse) -> DataFrame:
    """Maintenance flag values of product categories."""
    return distinct_values(w.silver["silver_categories"], ["maintenance"])


def check_customer_key_unique(w: SalesWarehouse) -> DataFrame:
    """Customer surrogate keys used on more than one row."""
    return duplicate_keys(w.customers, ["customer_key"])


def check_product_key_unique(w: SalesWarehouse) -> DataFrame:
    """Product surrogate keys used on more than one row."""
    return duplicate_keys(w.products, ["product_key"])


def check_fact_references(w: SalesWarehouse) -> DataFrame:
    """Fact rows that miss a dimension, with both dimensions' columns."""
    g = w.gold
    return check_references(g.fact_sales, [
        (g.dim_customers.df, "customer_key", "c_"),
        (g.dim_products.df, "product_key", "p_")])


def check_customer_fanout(w: SalesWarehouse) -> DataFrame:
    """Customer ids on several dimension rows (they multiply sales in the fact)."""
    return duplicate_keys(w.customers, ["customer_id"])


def check_product_fanout(w: SalesWarehouse) -> DataFrame:
    """Product numbers with two current versions (they double sales in the fact)."""
    return duplicate_keys(w.products, ["product_number"])


def check_raw_customer_ids(w: SalesWarehouse) -> DataFrame:
    """Raw customer ids that are missing or repeated before cleaning."""
    return check_primary_key(w.bronze[CUSTOMERS], ["cst_id"])


def check_raw_sales_dates(w: SalesWarehouse) -> DataFrame:
    """The raw-date plausibility rule applied to all three sales dates.

    One scan: the three columns are unpivoted into (date_column, raw_value)
    rows and filtered together.
    """
    long = w.bronze[SALES].select(*RAW_SALES_DATES).unpivot(
        [], RAW_SALES_DATES, "date_column", "raw_value")
    return (long.filter(implausible_int_date(F.col("raw_value"), RAW_DATE_MIN, RAW_DATE_MAX))
            .select("date_column", F.nullif(F.col("raw_value"), F.lit(0)).alias("raw_value")))


@dataclass(frozen=True)
class Check:
    check_id: str
    name: str
    run: Callable[[SalesWarehouse], DataFrame]
    lists_values: bool = False


SILVER_CHECKS = [
    Check("T1", "check_customer_id_unique", check_customer_id_unique),
    Check("T2", "check_customer_key_whitespace", check_customer_key_whitespace),
    Check("T3", "list_marital_statuses", list_marital_statuses, True),
    Check("T4", "check_product_id_unique", check_product_id_unique),
    Check("T5", "check_product_name_whitespace", check_product_name_whitespace),
    Check("T6", "check_product_cost", check_product_cost),
    Check("T7", "list_product_lines", list_product_lines, True),
    Check("T8", "check_product_date_order", check_product_date_order),
    Check("T9", "check_raw_due_dates", check_raw_due_dates),
    Check("T10", "check_sales_date_order", check_sales_date_order),
    Check("T11", "check_sales_measures", check_sales_measures),
    Check("T12", "check_birthdate_range", check_birthdate_range),
    Check("T13", "list_genders", list_genders, True),
    Check("T14", "list_countries", list_countries, True),
    Check("T15", "check_category_whitespace", check_category_whitespace),
    Check("T16", "list_maintenance_flags", list_maintenance_flags, True),
]

GOLD_CHECKS = [
    Check("T17", "check_customer_key_unique", check_customer_key_unique),
    Check("T18", "check_product_key_unique", check_product_key_unique),
    Check("T19", "check_fact_references", check_fact_references),
    Check("T20", "check_customer_fanout", check_customer_fanout),
    Check("T21", "check_product_fanout", check_product_fanout),
]

REPORT_SCHEMA = "check_id string, check_name string, findings bigint, passed boolean"


def run_checks(spark: SparkSession, w: SalesWarehouse, checks: list[Check],
               report_dir: str, parallel: int = 4) -> DataFrame:
    """Write each check's rows to ``report_dir/<check name>`` and summarize.

    ``findings`` is the number of rows written, counted during the write;
    ``passed`` is true when there are none, and NULL for checks that only
    list values.  The checks are independent, so up to ``parallel`` of them
    are submitted at once and Spark schedules their tasks side by side.
    The summary is written beside the check tables as ``summary``.
    """
    def run(check: Check) -> tuple:
        path = f"{report_dir.rstrip('/')}/{check.name}"
        counted = Observation(f"check_{check.name}_{uuid.uuid4().hex[:8]}")
        check.run(w).observe(counted, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        findings = int(counted.get["n"])
        return (check.check_id, check.name, findings, None if check.lists_values else findings == 0)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(run, checks))
    summary = spark.createDataFrame(rows, REPORT_SCHEMA)
    summary.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/summary")
    return summary


# Reference SQL (DuckDB dialect) for the checks over the raw feed tables.
_S = f"WITH {SILVER_CTES_SQL}"
_G = f"WITH {GOLD_CTES_SQL}"

CHECK_CUSTOMER_ID_UNIQUE_SQL = f"""{_S}
SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL"""
CHECK_CUSTOMER_KEY_WHITESPACE_SQL = f"""{_S}
SELECT cst_key FROM silver_customers WHERE cst_key != trim(cst_key, ' ')"""
LIST_MARITAL_STATUSES_SQL = f"{_S} SELECT DISTINCT cst_marital_status FROM silver_customers"
CHECK_PRODUCT_ID_UNIQUE_SQL = f"""{_S}
SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL"""
CHECK_PRODUCT_NAME_WHITESPACE_SQL = f"""{_S}
SELECT prd_nm FROM silver_products WHERE prd_nm != trim(prd_nm, ' ')"""
CHECK_PRODUCT_COST_SQL = f"""{_S}
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL"""
LIST_PRODUCT_LINES_SQL = f"{_S} SELECT DISTINCT prd_line FROM silver_products"
CHECK_PRODUCT_DATE_ORDER_SQL = f"""{_S}
SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt"""
_IMPLAUSIBLE = "({c} <= 0 OR length(CAST({c} AS VARCHAR)) != 8 OR {c} < 19000101 OR {c} > 20500101)"
CHECK_RAW_DUE_DATES_SQL = f"""
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE {_IMPLAUSIBLE.format(c='sls_due_dt')}"""
CHECK_SALES_DATE_ORDER_SQL = f"""{_S}
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""
CHECK_SALES_MEASURES_SQL = f"""{_S}
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST"""
CHECK_BIRTHDATE_RANGE_SQL = f"""{_S}
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"""
LIST_GENDERS_SQL = f"{_S} SELECT DISTINCT gen FROM silver_demographics"
LIST_COUNTRIES_SQL = f"{_S} SELECT DISTINCT cntry FROM silver_locations ORDER BY cntry ASC NULLS FIRST"
CHECK_CATEGORY_WHITESPACE_SQL = f"""{_S}
SELECT * FROM silver_categories
WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ') OR maintenance != trim(maintenance, ' ')"""
LIST_MAINTENANCE_FLAGS_SQL = f"{_S} SELECT DISTINCT maintenance FROM silver_categories"
CHECK_CUSTOMER_KEY_UNIQUE_SQL = f"""{_G}
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key
HAVING count(*) > 1"""
CHECK_PRODUCT_KEY_UNIQUE_SQL = f"""{_G}
SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key
HAVING count(*) > 1"""
CHECK_FACT_REFERENCES_SQL = f"""{_G}
SELECT f.*,
       c.customer_key AS c_customer_key, c.customer_id AS c_customer_id,
       c.customer_number AS c_customer_number, c.first_name AS c_first_name,
       c.last_name AS c_last_name, c.country AS c_country, c.marital_status AS c_marital_status,
       c.gender AS c_gender, c.birthdate AS c_birthdate, c.create_date AS c_create_date,
       p.product_key AS p_product_key, p.product_id AS p_product_id,
       p.product_number AS p_product_number, p.product_name AS p_product_name,
       p.category_id AS p_category_id, p.category AS p_category, p.subcategory AS p_subcategory,
       p.maintenance AS p_maintenance, p.cost AS p_cost, p.product_line AS p_product_line,
       p.start_date AS p_start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL"""
CHECK_CUSTOMER_FANOUT_SQL = f"""{_G}
SELECT customer_id, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_id
HAVING count(*) > 1"""
CHECK_PRODUCT_FANOUT_SQL = f"""{_G}
SELECT product_number, count(*) AS duplicate_count FROM dim_products GROUP BY product_number
HAVING count(*) > 1"""
CHECK_RAW_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL"""
CHECK_RAW_SALES_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS date_column, nullif({c}, 0) AS raw_value FROM crm_sales_details "
    f"WHERE {_IMPLAUSIBLE.format(c=c)}" for c in RAW_SALES_DATES)


def _summary_sql(checks: list[Check], ctes: str) -> str:
    parts = []
    for check in checks:
        body = globals()[check.name.upper() + "_SQL"]
        body = body.split(ctes, 1)[1] if body.startswith(ctes) else body
        passed = "CAST(NULL AS BOOLEAN)" if check.lists_values else "count(*) = 0"
        parts.append(f"SELECT '{check.check_id}' AS check_id, '{check.name}' AS check_name, "
                     f"CAST(count(*) AS BIGINT) AS findings, {passed} AS passed FROM ({body})")
    return f"{ctes} " + " UNION ALL ".join(parts)


SILVER_QUALITY_REPORT_SQL = _summary_sql(SILVER_CHECKS, _S)
GOLD_QUALITY_REPORT_SQL = _summary_sql(GOLD_CHECKS, _G)
