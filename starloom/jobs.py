"""Named jobs of the warehouse, each a function of (spark, source_dir).

``source_dir`` holds the raw feed tables (one Parquet table per feed).
Jobs over the same folder share one :class:`SalesWarehouse` within a Spark
application, so the dimensions are numbered once and every report reads
the same snapshot.  Each job returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import checks, feeds_audit, masterdata, outlook, profiling, reports, sales_views
from starloom.plans.model import open_warehouse
from starloom.schemas import SALES
from starloom.session import new_work_dir
from starloom.sources.raw import table_path


def _w(spark: SparkSession, source_dir: str):
    return open_warehouse(spark, source_dir)


# -- Silver -------------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM customers: newest record per id, names trimmed, codes decoded."""
    return _w(spark, source_dir).silver["silver_customers"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product versions with recomputed end dates and split keys."""
    return _w(spark, source_dir).silver["silver_products"]


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales lines: parsed dates, repaired amount and price."""
    return _w(spark, source_dir).silver["silver_sales"]


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP demographics: prefix stripped, future birth dates cleared."""
    return _w(spark, source_dir).silver["silver_demographics"]


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ERP locations: dashes removed, countries standardized."""
    return _w(spark, source_dir).silver["silver_locations"]


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories copied with the load time."""
    return _w(spark, source_dir).silver["silver_categories"]


# -- Gold ---------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with surrogate keys."""
    return _w(spark, source_dir).customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with surrogate keys."""
    return _w(spark, source_dir).products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact carrying both surrogate keys."""
    return _w(spark, source_dir).sales


# -- Checks -------------------------------------------------------------------

def _check(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_w(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


check_customer_id_unique = _check(checks.check_customer_id_unique)
check_customer_key_whitespace = _check(checks.check_customer_key_whitespace)
list_marital_statuses = _check(checks.list_marital_statuses)
check_product_id_unique = _check(checks.check_product_id_unique)
check_product_name_whitespace = _check(checks.check_product_name_whitespace)
check_product_cost = _check(checks.check_product_cost)
list_product_lines = _check(checks.list_product_lines)
check_product_date_order = _check(checks.check_product_date_order)
check_raw_due_dates = _check(checks.check_raw_due_dates)
check_sales_date_order = _check(checks.check_sales_date_order)
check_sales_measures = _check(checks.check_sales_measures)
check_birthdate_range = _check(checks.check_birthdate_range)
list_genders = _check(checks.list_genders)
list_countries = _check(checks.list_countries)
check_category_whitespace = _check(checks.check_category_whitespace)
list_maintenance_flags = _check(checks.list_maintenance_flags)
check_customer_key_unique = _check(checks.check_customer_key_unique)
check_product_key_unique = _check(checks.check_product_key_unique)
check_fact_references = _check(checks.check_fact_references)
check_customer_fanout = _check(checks.check_customer_fanout)
check_product_fanout = _check(checks.check_product_fanout)
check_raw_customer_ids = _check(checks.check_raw_customer_ids)
check_raw_sales_dates = _check(checks.check_raw_sales_dates)


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run checks T1-T16, write each check's rows to a report folder, summarize."""
    return checks.run_checks(spark, _w(spark, source_dir), checks.SILVER_CHECKS,
                             new_work_dir(spark, "silver-quality"))


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run checks T17-T21, write each check's rows to a report folder, summarize."""
    return checks.run_checks(spark, _w(spark, source_dir), checks.GOLD_CHECKS,
                             new_work_dir(spark, "gold-quality"))


# -- Reports ------------------------------------------------------------------

sales_by_year = _check(reports.sales_by_year)
sales_by_month = _check(reports.sales_by_month)
cumulative_sales_by_month = _check(reports.cumulative_sales_by_month)
shipping_lead_times = _check(reports.shipping_lead_times)
monthly_sales_by_category = _check(reports.monthly_sales_by_category)
sales_by_product_line = _check(reports.sales_by_product_line)
category_share_of_sales = _check(reports.category_share_of_sales)
sales_by_country = _check(reports.sales_by_country)
sales_by_age_group = _check(reports.sales_by_age_group)
order_summary = _check(reports.order_summary)
key_metrics_report = _check(reports.key_metrics_report)
date_range_report = _check(reports.date_range_report)
fanout_impact = _check(reports.fanout_impact)
customer_report = _check(reports.customer_report)
customer_segments = _check(reports.customer_segments)
new_customers_by_month = _check(reports.new_customers_by_month)
customer_retention_cohorts = _check(reports.customer_retention_cohorts)
dormant_customers = _check(reports.dormant_customers)
rfm_scores = _check(reports.rfm_scores)
top_customers_by_revenue = _check(reports.top_customers_by_revenue)
customers_with_fewest_orders = _check(reports.customers_with_fewest_orders)
customers_by_country = _check(reports.customers_by_country)
customers_by_gender = _check(reports.customers_by_gender)
customer_source_coverage = _check(reports.customer_source_coverage)
product_report = _check(reports.product_report)
yearly_product_performance = _check(reports.yearly_product_performance)
top_products_by_revenue = _check(reports.top_products_by_revenue)
bottom_products_by_revenue = _check(reports.bottom_products_by_revenue)
product_cost_segments = _check(reports.product_cost_segments)
products_by_category = _check(reports.products_by_category)
frequent_product_pairs = _check(reports.frequent_product_pairs)
product_cost_history = _check(reports.product_cost_history)
sales_by_product_version = _check(reports.sales_by_product_version)
approx_distinct_customers_by_month = _check(reports.approx_distinct_customers_by_month)
approx_order_value_quantiles = _check(reports.approx_order_value_quantiles)
sales_repair_summary = _check(reports.sales_repair_summary)
customer_gender_conflicts = _check(reports.customer_gender_conflicts)
gross_margin_by_category = _check(reports.gross_margin_by_category)
category_sales_forecast = _check(outlook.category_sales_forecast)
product_recommendations = _check(outlook.product_recommendations)


# -- Master data --------------------------------------------------------------

customer_master_index = _check(masterdata.customer_master_index)
orphan_product_repair = _check(masterdata.orphan_product_repair)
product_price_drift = _check(masterdata.product_price_drift)
gold_data_catalog = _check(masterdata.gold_data_catalog)


# -- Sales with the past, and at every level ------------------------------------

sales_with_customer_of_day = _check(sales_views.sales_with_customer_of_day)
revenue_at_every_level = _check(sales_views.revenue_at_every_level)
feed_reference_discovery = _check(profiling.feed_reference_discovery)


# -- Raw feed checks ----------------------------------------------------------

def varchar_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """String values longer than the 50 characters every stored text column allows."""
    return feeds_audit.varchar_length_violations(_w(spark, source_dir).bronze)


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a source feed sent more than once, identical in every column, per table."""
    return feeds_audit.raw_duplicate_rows(_w(spark, source_dir).bronze)


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders reaching the sales feed after later-numbered orders, with their delay."""
    feed = spark.read.parquet(table_path(source_dir, SALES)).select(
        "sls_ord_num", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    return reports.late_arriving_orders(feed)
