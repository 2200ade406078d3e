"""Analytic reports over the sales star schema.

Customer behaviour, product performance and sales trends, each a function
of a :class:`SalesWarehouse`.  Reports read the gold fact (repeats and
join multiples included) and look attributes up in the dimensions by
surrogate key; dimension sizes are known exactly, so each lookup is a
broadcast join only within the broadcast limit.

Conventions shared by every report: sums ignore NULL amounts and are NULL
only when every amount is NULL; distinct counts ignore NULL; months
between two dates are 12 * year difference + month difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import (
    fill_nulls, month_start, months_between_calendar, parse_int_date, repair_amount, repair_price,
    split_composite_key, truncate_to_date, whole_years_between,
)
from starloom.operators import (
    count_strictly_before, lookup_join, running_max_before, top_k_with_ties, valid_on,
    with_neighbours,
)
from starloom.plans.gold import GOLD_CTES_SQL
from starloom.plans.model import SalesWarehouse
from starloom.plans.silver import int_date_sql
from starloom.schemas import PRODUCTS
from starloom.session import ensure_checkpoint_dir

# Thresholds of the customer segments.
VIP_MIN_LIFESPAN_MONTHS = 12
VIP_MIN_SALES = 5000
# Thresholds of the product performance segments.
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000
# A customer is dormant after this many days without an order.
DORMANT_AFTER_DAYS = 365
# Minimum number of shared orders for a frequent product pair.
MIN_PAIR_ORDERS = 25
# Relative standard deviation of the distinct-customer sketch.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Largest distance of a reported quantile's rank from the one asked for, as a share of the orders.
MAX_RANK_ERROR = 0.01


def _dim(w: SalesWarehouse, which: str, cols: list[str]) -> tuple[DataFrame, int]:
    numbered = w.dim_customers if which == "customers" else w.dim_products
    key = "customer_key" if which == "customers" else "product_key"
    return numbered.df.select(F.col(key).alias(f"__d_{key}"), *cols), numbered.rows


def _with_dim(df: DataFrame, w: SalesWarehouse, which: str, cols: list[str]) -> DataFrame:
    """Look dimension attributes up by surrogate key (unique in the dimension)."""
    dim, rows = _dim(w, which, cols)
    key = "customer_key" if which == "customers" else "product_key"
    return lookup_join(df, dim, [(key, f"__d_{key}")], "left", small_rows=rows).drop(f"__d_{key}")


def _dated(w: SalesWarehouse) -> DataFrame:
    return w.sales.filter(F.col("order_date").isNotNull())


def _customer_lines(w: SalesWarehouse) -> DataFrame:
    return w.sales.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())


def _product_lines(w: SalesWarehouse) -> DataFrame:
    return w.sales.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())


def _bigint_sum(col: str) -> F.Column:
    return F.sum(col).cast("long")


# -- Sales trends -------------------------------------------------------------

def sales_by_year(w: SalesWarehouse) -> DataFrame:
    """Revenue, buying customers and quantity per order year."""
    return (_dated(w).groupBy(F.year("order_date").cast("int").alias("order_year"))
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _bigint_sum("quantity").alias("total_quantity")))


def sales_by_month(w: SalesWarehouse) -> DataFrame:
    """Revenue, buying customers and quantity per order month."""
    return (_dated(w).groupBy(month_start("order_date").alias("order_month"))
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 _bigint_sum("quantity").alias("total_quantity")))


def cumulative_sales_by_month(w: SalesWarehouse) -> DataFrame:
    """Running revenue and moving average price over the months.

    The running window spans the months only -- a calendar-bounded table
    of a few hundred rows -- so an unpartitioned window is safe here.
    """
    monthly = (_dated(w).groupBy(month_start("order_date").alias("order_month"))
               .agg(_bigint_sum("sales_amount").alias("total_sales"),
                    F.avg("price").alias("avg_price")))
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month", "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(upto).cast("long")
        .alias("running_total_sales"),
        "avg_price",
        F.avg("avg_price").over(upto).alias("moving_avg_price"))


def shipping_lead_times(w: SalesWarehouse) -> DataFrame:
    """Average days from order to shipment, late and unshipped lines per order month."""
    return (_dated(w).groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.avg(F.datediff("shipping_date", "order_date")).alias("avg_ship_days"),
                 F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
                 F.count_if(F.col("shipping_date").isNull()).alias("unshipped_lines")))


def monthly_sales_by_category(w: SalesWarehouse) -> DataFrame:
    """Revenue, quantity and orders per order month and product category."""
    lines = _with_dim(_dated(w), w, "products", ["category"])
    return (lines.groupBy(month_start("order_date").alias("order_month"), "category")
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders")))


def sales_by_product_line(w: SalesWarehouse) -> DataFrame:
    """Yearly revenue, quantity and orders per product line."""
    lines = _with_dim(_dated(w), w, "products", ["product_line"])
    return (lines.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_line")
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.countDistinct("order_number").alias("total_orders")))


def category_share_of_sales(w: SalesWarehouse) -> DataFrame:
    """Each category's revenue and its percentage of all revenue.

    The grand total is taken over the per-category rows, a table bounded
    by the number of categories.
    """
    lines = _with_dim(w.sales, w, "products", ["category"])
    per_cat = lines.groupBy("category").agg(_bigint_sum("sales_amount").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select("category", "total_sales",
                          F.try_divide(F.lit(100.0) * F.col("total_sales"), grand).alias("share_pct"))


def sales_by_country(w: SalesWarehouse) -> DataFrame:
    """Revenue, quantity and buying customers per customer country."""
    lines = _with_dim(w.sales, w, "customers", ["country"])
    return (lines.groupBy("country")
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.countDistinct("customer_key").alias("total_customers")))


def age_group(age: F.Column) -> F.Column:
    """Age band label; NULL age gives 'n/a'."""
    return (F.when(age.isNull(), "n/a").when(age < 20, "Under 20").when(age < 30, "20-29")
            .when(age < 40, "30-39").when(age < 50, "40-49").otherwise("50 and above"))


def sales_by_age_group(w: SalesWarehouse) -> DataFrame:
    """Revenue, quantity and buying customers per customer age group."""
    lines = _with_dim(w.sales, w, "customers", ["birthdate"])
    grouped = lines.withColumn("age_group", age_group(whole_years_between("birthdate", w.as_of)))
    return (grouped.groupBy("age_group")
            .agg(_bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.countDistinct("customer_key").alias("total_customers")))


def order_summary(w: SalesWarehouse) -> DataFrame:
    """One row per sales order: lines, revenue, quantity, customer and dates."""
    return (w.sales.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"),
                 F.min("shipping_date").alias("shipping_date"),
                 F.min("due_date").alias("due_date")))


def key_metrics_report(w: SalesWarehouse) -> DataFrame:
    """One row of headline numbers; dimension sizes are the exact counts
    recorded when the dimensions were numbered."""
    g = w.gold
    return (w.sales.agg(_bigint_sum("sales_amount").alias("total_sales"),
                        _bigint_sum("quantity").alias("total_quantity"),
                        F.avg("price").alias("avg_price"),
                        F.countDistinct("order_number").alias("total_orders"),
                        F.countDistinct("customer_key").alias("ordering_customers"))
            .select("total_sales", "total_quantity", "avg_price", "total_orders",
                    F.lit(g.dim_products.rows).cast("long").alias("total_products"),
                    F.lit(g.dim_customers.rows).cast("long").alias("total_customers"),
                    "ordering_customers"))


def date_range_report(w: SalesWarehouse) -> DataFrame:
    """Span of order dates and of customer birth dates.

    Both tables feed one aggregation through a union of narrow projections,
    so the single result row needs no join.
    """
    orders = w.sales.select(F.col("order_date").alias("o"), F.lit(None).cast("date").alias("b"))
    births = w.customers.select(F.lit(None).cast("date").alias("o"), F.col("birthdate").alias("b"))
    span = orders.unionByName(births).agg(
        F.min("o").alias("first_order_date"), F.max("o").alias("last_order_date"),
        F.min("b").alias("oldest_birthdate"), F.max("b").alias("youngest_birthdate"))
    return span.select(
        "first_order_date", "last_order_date",
        months_between_calendar("first_order_date", "last_order_date").cast("int")
        .alias("order_range_months"),
        "oldest_birthdate", "youngest_birthdate")


def fanout_impact(w: SalesWarehouse) -> DataFrame:
    """How much the dimension joins inflate the fact against the silver lines."""
    silver = w.silver["silver_sales"].select(F.lit(True).alias("s"), F.col("sls_sales").alias("a"))
    fact = w.sales.select(F.lit(False).alias("s"), F.col("sales_amount").alias("a"))
    totals = silver.unionByName(fact).agg(
        F.count_if(F.col("s")).alias("silver_lines"),
        F.count_if(~F.col("s")).alias("fact_lines"),
        F.sum(F.when(F.col("s"), F.col("a"))).cast("long").alias("silver_sales_total"),
        F.sum(F.when(~F.col("s"), F.col("a"))).cast("long").alias("fact_sales_total"))
    return totals.select(
        "silver_lines", "fact_lines", (F.col("fact_lines") - F.col("silver_lines")).alias("extra_lines"),
        "silver_sales_total", "fact_sales_total",
        (F.col("fact_sales_total") - F.col("silver_sales_total")).alias("extra_sales"))


# -- Customers ----------------------------------------------------------------

def _customer_totals(w: SalesWarehouse) -> DataFrame:
    return (_customer_lines(w).groupBy("customer_key")
            .agg(F.countDistinct("order_number").alias("total_orders"),
                 _bigint_sum("sales_amount").alias("total_sales"),
                 _bigint_sum("quantity").alias("total_quantity"),
                 F.countDistinct("product_key").alias("total_products"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_segment(lifespan: F.Column, sales: F.Column) -> F.Column:
    """'VIP', 'Regular' or 'New'; NULL sales count as 0."""
    long_lived = lifespan >= VIP_MIN_LIFESPAN_MONTHS
    return (F.when(long_lived & (F.coalesce(sales, F.lit(0)) > VIP_MIN_SALES), "VIP")
            .when(long_lived, "Regular").otherwise("New"))


def customer_report(w: SalesWarehouse) -> DataFrame:
    """One row per buying customer with orders, revenue, lifespan, recency and segment."""
    as_of = w.as_of.date()
    totals = _with_dim(_customer_totals(w), w, "customers",
                       ["customer_number", "first_name", "last_name", "birthdate"])
    lifespan = months_between_calendar("first_order_date", "last_order_date")
    return totals.select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years_between("birthdate", w.as_of).alias("age"),
        "total_orders", "total_sales", "total_quantity", "total_products",
        "first_order_date", "last_order_date",
        lifespan.cast("int").alias("lifespan_months"),
        months_between_calendar("last_order_date", F.lit(as_of)).cast("int").alias("recency_months"),
        customer_segment(lifespan, F.col("total_sales")).alias("segment"),
        (F.col("total_sales") / F.col("total_orders")).alias("avg_order_value"),
        F.when(lifespan == 0, F.col("total_sales").cast("double"))
        .otherwise(F.col("total_sales") / lifespan).alias("avg_monthly_spend"))


def customer_segments(w: SalesWarehouse) -> DataFrame:
    """Number of buying customers per segment."""
    lifespan = months_between_calendar("first_order_date", "last_order_date")
    return (_customer_totals(w).groupBy(customer_segment(lifespan, F.col("total_sales")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("total_customers")))


def new_customers_by_month(w: SalesWarehouse) -> DataFrame:
    """Customers counted by the month of their first order."""
    first = _customer_lines(w).groupBy("customer_key").agg(F.min("order_date").alias("first"))
    return (first.groupBy(month_start("first").alias("first_order_month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def customer_retention_cohorts(w: SalesWarehouse) -> DataFrame:
    """Customers of each first-order month active again in each later month.

    One pass over the fact: lines shrink to distinct (customer, month)
    activity with partial aggregation, so even a customer holding a third
    of all lines keeps at most one row per month; the cohort is the
    smallest month in the customer's window, and a cohort's size is its
    count at month 0, since every customer is active in its own cohort
    month.  The last window spans one cohort's rows of a month-by-month
    table.
    """
    active = (_customer_lines(w).select("customer_key", month_start("order_date").alias("m"))
              .distinct())
    with_cohort = active.withColumn(
        "cohort_month", F.min("m").over(Window.partitionBy("customer_key")))
    counts = (with_cohort
              .groupBy("cohort_month",
                       months_between_calendar("cohort_month", "m").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers",
                         size.cast("long").alias("cohort_size"))


def dormant_customers(w: SalesWarehouse) -> DataFrame:
    """Buying customers whose last order is more than a year before the load date."""
    as_of = F.lit(w.as_of.date())
    last = _customer_lines(w).groupBy("customer_key").agg(F.max("order_date").alias("last_order_date"))
    dormant = last.withColumn("days_since", F.datediff(as_of, "last_order_date")).filter(
        F.col("days_since") > DORMANT_AFTER_DAYS)
    return (_with_dim(dormant, w, "customers", ["customer_number"])
            .select("customer_key", "customer_number", "last_order_date", "days_since"))


def _score(before: str, n: int) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(before) / F.lit(n))).cast("int")


def rfm_scores(w: SalesWarehouse) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for each buying customer.

    A score counts the customers strictly worse on that measure, so ties
    share a score; counts come from a distributed running sum in value order.
    """
    as_of = F.lit(w.as_of.date())
    per_customer = (_customer_lines(w).groupBy("customer_key")
                    .agg(F.datediff(as_of, F.max("order_date")).alias("recency_days"),
                         F.countDistinct("order_number").alias("frequency"),
                         F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary")))
    # Ranked three times, so the fact is aggregated once and the totals are kept.
    ensure_checkpoint_dir(w.sales.sparkSession)
    per_customer = per_customer.checkpoint()
    scored, n = count_strictly_before(per_customer, "frequency", "__f")
    scored, _ = count_strictly_before(scored, "monetary", "__m")
    scored, _ = count_strictly_before(scored, "recency_days", "__r", descending=True)
    if n == 0:
        n = 1
    return scored.select("customer_key", "recency_days", "frequency", "monetary",
                         _score("__r", n).alias("r_score"), _score("__f", n).alias("f_score"),
                         _score("__m", n).alias("m_score"))


def top_customers_by_revenue(w: SalesWarehouse, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, ties kept."""
    totals = (w.sales.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
              .agg(_bigint_sum("sales_amount").alias("total_sales")))
    top = top_k_with_ties(totals, "total_sales", k, "sales_rank", descending=True)
    return (_with_dim(top, w, "customers", ["first_name", "last_name"])
            .select("customer_key", "first_name", "last_name", "total_sales", "sales_rank"))


def customers_with_fewest_orders(w: SalesWarehouse, k: int = 3) -> DataFrame:
    """The k buying customers with the fewest distinct orders, ties kept."""
    totals = (w.sales.filter(F.col("customer_key").isNotNull()).groupBy("customer_key")
              .agg(F.countDistinct("order_number").alias("total_orders")))
    low = top_k_with_ties(totals, "total_orders", k, "order_rank", descending=False)
    return (_with_dim(low, w, "customers", ["first_name", "last_name"])
            .select("customer_key", "first_name", "last_name", "total_orders", "order_rank"))


def customers_by_country(w: SalesWarehouse) -> DataFrame:
    """Dimension rows per country."""
    return w.customers.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))


def customers_by_gender(w: SalesWarehouse) -> DataFrame:
    """Dimension rows per gender and marital status."""
    return (w.customers.groupBy("gender", "marital_status")
            .agg(F.count(F.lit(1)).alias("total_customers")))


def customer_source_coverage(w: SalesWarehouse) -> DataFrame:
    """How many customers each source knows, and ERP ids matching no customer.

    Distinct ids of each ERP table are matched to the customers once; the
    flags and orphans then feed a single aggregation.
    """
    s = w.silver
    customers = s["silver_customers"].select("cst_key")
    demo_ids = s["silver_demographics"].select(F.col("cid").alias("d")).distinct()
    loc_ids = s["silver_locations"].select(F.col("cid").alias("l")).distinct()
    keys = customers.select(F.col("cst_key").alias("k")).distinct()
    flagged = (lookup_join(lookup_join(customers, demo_ids, [("cst_key", "d")], "left"),
                           loc_ids, [("cst_key", "l")], "left")
               .select(F.lit("c").alias("t"), F.col("d").isNotNull().alias("hd"),
                       F.col("l").isNotNull().alias("hl")))
    orphan_d = demo_ids.join(keys, demo_ids.d == keys.k, "left_anti").select(
        F.lit("od").alias("t"), F.lit(None).cast("boolean").alias("hd"),
        F.lit(None).cast("boolean").alias("hl"))
    orphan_l = loc_ids.join(keys, loc_ids.l == keys.k, "left_anti").select(
        F.lit("ol").alias("t"), F.lit(None).cast("boolean").alias("hd"),
        F.lit(None).cast("boolean").alias("hl"))
    c = F.col("t") == "c"
    return flagged.unionByName(orphan_d).unionByName(orphan_l).agg(
        F.count_if(c).alias("crm_customers"),
        F.count_if(c & F.col("hd")).alias("with_demographics"),
        F.count_if(c & F.col("hl")).alias("with_location"),
        F.count_if(c & F.col("hd") & F.col("hl")).alias("with_both"),
        F.count_if(c & ~F.col("hd") & ~F.col("hl")).alias("with_neither"),
        F.count_if(F.col("t") == "od").alias("orphan_demographics"),
        F.count_if(F.col("t") == "ol").alias("orphan_locations"))


# -- Products -------------------------------------------------------------------

def product_performance_segment(sales: F.Column) -> F.Column:
    return (F.when(sales > HIGH_PERFORMER_SALES, "High-Performer")
            .when(sales >= MID_RANGE_SALES, "Mid-Range").otherwise("Low-Performer"))


def product_report(w: SalesWarehouse) -> DataFrame:
    """One row per sold product with revenue, orders, customers, lifespan and segment."""
    as_of = F.lit(w.as_of.date())
    unit_price = F.when(F.col("quantity") != 0, F.col("sales_amount") / F.col("quantity"))
    totals = (_product_lines(w).groupBy("product_key")
              .agg(F.countDistinct("order_number").alias("total_orders"),
                   _bigint_sum("sales_amount").alias("total_sales"),
                   _bigint_sum("quantity").alias("total_quantity"),
                   F.countDistinct("customer_key").alias("total_customers"),
                   F.min("order_date").alias("first_sale_date"),
                   F.max("order_date").alias("last_sale_date"),
                   F.avg(unit_price).alias("avg_selling_price")))
    rows = _with_dim(totals, w, "products", ["product_name", "category", "subcategory", "cost"])
    return rows.select(
        "product_key", "product_name", "category", "subcategory", "cost",
        "total_orders", "total_sales", "total_quantity", "total_customers",
        "first_sale_date", "last_sale_date",
        months_between_calendar("first_sale_date", "last_sale_date").cast("int").alias("lifespan_months"),
        months_between_calendar("last_sale_date", as_of).cast("int").alias("recency_months"),
        "avg_selling_price",
        product_performance_segment(F.col("total_sales")).alias("segment"),
        (F.col("total_sales") / F.col("total_orders")).alias("avg_order_revenue"))


def yearly_product_performance(w: SalesWarehouse) -> DataFrame:
    """Each product's yearly revenue against its own average year and the previous year.

    Windows are per product over its years: a partition holds one row per
    calendar year, whatever the product's sales volume.
    """
    yearly = (_product_lines(w)
              .groupBy("product_key", F.year("order_date").cast("int").alias("order_year"))
              .agg(_bigint_sum("sales_amount").alias("current_sales")))
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.lag("current_sales").over(by_year)
    scored = yearly.select(
        "product_key", "order_year", "current_sales",
        F.avg("current_sales").over(per_product).alias("avg_sales"),
        F.when(prev_year == F.col("order_year") - 1, prev_sales).alias("py_sales"))
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    out = scored.select(
        "product_key", "order_year", "current_sales", "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales", diff_py.alias("diff_py"),
        F.when(F.col("py_sales").isNull(), F.lit(None).cast("string"))
        .when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").otherwise("No Change")
        .alias("py_change"))
    return (_with_dim(out, w, "products", ["product_name"])
            .select("product_key", "order_year", "product_name", "current_sales", "avg_sales",
                    "diff_avg", "avg_change", "py_sales", "diff_py", "py_change"))


def _product_totals(w: SalesWarehouse) -> DataFrame:
    return (w.sales.filter(F.col("product_key").isNotNull()).groupBy("product_key")
            .agg(_bigint_sum("sales_amount").alias("total_sales")))


def top_products_by_revenue(w: SalesWarehouse, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue, ties kept."""
    top = top_k_with_ties(_product_totals(w), "total_sales", k, "sales_rank", descending=True)
    return (_with_dim(top, w, "products", ["product_name"])
            .select("product_key", "product_name", "total_sales", "sales_rank"))


def bottom_products_by_revenue(w: SalesWarehouse, k: int = 5) -> DataFrame:
    """The k worst-selling products among those sold, ties kept."""
    low = top_k_with_ties(_product_totals(w), "total_sales", k, "sales_rank", descending=False)
    return (_with_dim(low, w, "products", ["product_name"])
            .select("product_key", "product_name", "total_sales", "sales_rank"))


def cost_range(cost: F.Column) -> F.Column:
    return (F.when(cost < 100, "Below 100").when(cost <= 500, "100-500")
            .when(cost <= 1000, "500-1000").otherwise("Above 1000"))


def product_cost_segments(w: SalesWarehouse) -> DataFrame:
    """Current products per cost range."""
    return (w.products.groupBy(cost_range(F.col("cost")).alias("cost_range"))
            .agg(F.count(F.lit(1)).alias("total_products")))


def products_by_category(w: SalesWarehouse) -> DataFrame:
    """Current products and their average cost per category."""
    return (w.products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.avg("cost").cast("double").alias("avg_cost")))


def frequent_product_pairs(w: SalesWarehouse, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders.

    Baskets are reduced to distinct (order, product) rows and checkpointed
    once, since the support count and both sides of the self-join read
    them.  A pair can only reach the threshold if both products do, so
    baskets are pruned to products in at least ``min_orders`` orders before
    the self-join on the order (the a-priori rule).  The self-join is a
    lookup join: broadcast within the row limit, otherwise salted so that
    an order holding a large share of all lines is paired by many tasks.
    """
    ensure_checkpoint_dir(w.sales.sparkSession)
    baskets = (w.sales.filter(F.col("product_key").isNotNull())
               .select("order_number", "product_key").distinct()
               .checkpoint(eager=True))
    frequent = (baskets.groupBy(F.col("product_key").alias("__fp"))
                .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= min_orders)
                .select("__fp"))
    kept = lookup_join(baskets, frequent, [("product_key", "__fp")], "inner").drop("__fp")
    a = kept.select(F.col("order_number").alias("oa"), F.col("product_key").alias("product_key_a"))
    b = kept.select(F.col("order_number").alias("ob"), F.col("product_key").alias("product_key_b"))
    # The self-join goes through the lookup join: broadcast within the row
    # limit, otherwise orders found hot in a sample are salted so one order's
    # pairs are formed by many tasks.
    pairs = (lookup_join(a, b, [("oa", "ob")], "inner",
                         condition=F.col("product_key_a") < F.col("product_key_b"))
             .groupBy("product_key_a", "product_key_b")
             .agg(F.count(F.lit(1)).alias("order_count"))
             .filter(F.col("order_count") >= min_orders))
    dim, rows = _dim(w, "products", ["product_name"])
    named = lookup_join(pairs, dim.withColumnRenamed("product_name", "product_name_a"),
                        [("product_key_a", "__d_product_key")], "left", small_rows=rows
                        ).drop("__d_product_key")
    named = lookup_join(named, dim.withColumnRenamed("product_name", "product_name_b"),
                        [("product_key_b", "__d_product_key")], "left", small_rows=rows
                        ).drop("__d_product_key")
    return named.select("product_key_a", "product_key_b", "product_name_a", "product_name_b",
                        "order_count")


def product_cost_history(w: SalesWarehouse) -> DataFrame:
    """Each product version's cost next to the previous version's.

    Versions are grouped by the raw key exactly as the silver products are,
    so the previous version's cost and the next version's start (for the
    end date) come from the same neighbour lookup.
    """
    _, short_key = split_composite_key("prd_key")
    versions = w.bronze[PRODUCTS].withColumn("__cost", fill_nulls("prd_cost", 0))
    hist = with_neighbours(versions, ["prd_key"], ["prd_start_dt", "prd_id"],
                           {"__next_start": ("prd_start_dt", 1), "prev_cost": ("__cost", -1)})
    return hist.select(
        "prd_id", short_key.alias("prd_key"),
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(F.col("__next_start").cast("date"), 1).alias("prd_end_dt"),
        F.col("__cost").alias("prd_cost"), "prev_cost",
        (F.col("__cost") - F.col("prev_cost")).alias("cost_change"))


def sales_by_product_version(w: SalesWarehouse) -> DataFrame:
    """Revenue per product version valid on each line's order date.

    A range join: equality on the product number plus the validity range.
    The version table is counted and broadcast within the limit; otherwise
    the join is salted so the hot product does not land in one task.
    """
    sales = w.silver["silver_sales"].select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    versions = w.silver["silver_products"].select(
        F.col("prd_id"), F.col("prd_key").alias("v_key"), "prd_start_dt", "prd_end_dt")
    matched = lookup_join(sales, versions, [("sls_prd_key", "v_key")], "inner",
                          condition=valid_on(F.col("sls_order_dt"), F.col("prd_start_dt"),
                                             F.col("prd_end_dt")))
    return (matched.groupBy("prd_id", F.col("v_key").alias("prd_key"), "prd_start_dt")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 _bigint_sum("sls_sales").alias("total_sales"),
                 _bigint_sum("sls_quantity").alias("total_quantity")))


def approx_distinct_customers_by_month(w: SalesWarehouse) -> DataFrame:
    """Estimated buying customers per month from a mergeable HyperLogLog++ sketch."""
    return (_dated(w).groupBy(month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_key", APPROX_DISTINCT_RSD).cast("long")
                 .alias("approx_customers")))


def approx_order_value_quantiles(w: SalesWarehouse) -> DataFrame:
    """Median, 90th and 99th percentile order value per month, from a
    mergeable quantile sketch with rank error at most 1 / QUANTILE_ACCURACY.

    The sketch answers with the next rank up.  In a month of few orders that
    can be more than MAX_RANK_ERROR off; the rank below is then taken, if it
    is within that error.
    """
    asked = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    orders = order_summary(w).filter(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    points = [*asked.values(), *(round(q - MAX_RANK_ERROR, 4) for q in asked.values())]
    per_month = orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.percentile_approx("total_sales", points, QUANTILE_ACCURACY).alias("q"), F.count(F.lit(1)).alias("n"))

    def nearest(i: int, q: float) -> F.Column:
        off = F.ceil(F.lit(q) * F.col("n")) / F.col("n") - F.lit(q)
        return F.when(off <= MAX_RANK_ERROR, F.col("q")[i]).otherwise(F.col("q")[i + len(asked)])

    return per_month.select("order_month", *[nearest(i, q).cast("long").alias(name)
                                             for i, (name, q) in enumerate(asked.items())])


# Reference SQL (DuckDB dialect) for the exact reports, over the raw feed
# tables.  Sums are cast to BIGINT (DuckDB widens integer sums to HUGEINT)
# and month starts to DATE (date_trunc returns a timestamp).
_G = f"WITH {GOLD_CTES_SQL}"
_MONTH = "CAST(date_trunc('month', {c}) AS DATE)"
_MONTHS_BETWEEN = "(12 * (year({b}) - year({a})) + month({b}) - month({a}))"
_AGE = ("(2025 - year({c}) - CASE WHEN month({c}) > 1 OR (month({c}) = 1 AND day({c}) > 1) "
        "THEN 1 ELSE 0 END)")

SALES_BY_YEAR_SQL = f"""{_G}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

SALES_BY_MONTH_SQL = f"""{_G}
SELECT {_MONTH.format(c='order_date')} AS order_month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

CUMULATIVE_SALES_BY_MONTH_SQL = f"""{_G}
SELECT order_month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY order_month) AS BIGINT) AS running_total_sales,
       avg_price, avg(avg_price) OVER (ORDER BY order_month) AS moving_avg_price
FROM (SELECT {_MONTH.format(c='order_date')} AS order_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)"""

SHIPPING_LEAD_TIMES_SQL = f"""{_G}
SELECT {_MONTH.format(c='order_date')} AS order_month, count(*) AS total_lines,
       avg(datediff('day', order_date, shipping_date)) AS avg_ship_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date IS NULL) AS unshipped_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""{_G}
SELECT {_MONTH.format(c='f.order_date')} AS order_month, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""

SALES_BY_PRODUCT_LINE_SQL = f"""{_G}
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""

CATEGORY_SHARE_OF_SALES_SQL = f"""{_G}
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1)"""

SALES_BY_COUNTRY_SQL = f"""{_G}
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1"""

SALES_BY_AGE_GROUP_SQL = f"""{_G}
SELECT age_group, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT customer_key) AS total_customers
FROM (SELECT f.*, CASE WHEN c.birthdate IS NULL THEN 'n/a'
                       WHEN {_AGE.format(c='c.birthdate')} < 20 THEN 'Under 20'
                       WHEN {_AGE.format(c='c.birthdate')} < 30 THEN '20-29'
                       WHEN {_AGE.format(c='c.birthdate')} < 40 THEN '30-39'
                       WHEN {_AGE.format(c='c.birthdate')} < 50 THEN '40-49'
                       ELSE '50 and above' END AS age_group
      FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key)
GROUP BY 1"""

ORDER_SUMMARY_SQL = f"""{_G}
SELECT order_number, count(*) AS line_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(customer_key) AS customer_key,
       min(order_date) AS order_date, min(shipping_date) AS shipping_date, min(due_date) AS due_date
FROM fact_sales GROUP BY 1"""

KEY_METRICS_REPORT_SQL = f"""{_G}
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(price) AS avg_price, count(DISTINCT order_number) AS total_orders,
       (SELECT count(*) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       count(DISTINCT customer_key) AS ordering_customers
FROM fact_sales"""

DATE_RANGE_REPORT_SQL = f"""{_G}
SELECT first_order_date, last_order_date,
       CAST({_MONTHS_BETWEEN.format(a='first_order_date', b='last_order_date')} AS INTEGER) AS order_range_months,
       oldest_birthdate, youngest_birthdate
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales),
     (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers)"""

FANOUT_IMPACT_SQL = f"""{_G}
SELECT s.n AS silver_lines, f.n AS fact_lines, f.n - s.n AS extra_lines,
       s.t AS silver_sales_total, f.t AS fact_sales_total, f.t - s.t AS extra_sales
FROM (SELECT count(*) AS n, CAST(sum(sls_sales) AS BIGINT) AS t FROM silver_sales) s,
     (SELECT count(*) AS n, CAST(sum(sales_amount) AS BIGINT) AS t FROM fact_sales) f"""

_CUSTOMER_TOTALS_SQL = """
SELECT customer_key, count(DISTINCT order_number) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT product_key) AS total_products, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1"""
_LIFESPAN = _MONTHS_BETWEEN.format(a="t.first_order_date", b="t.last_order_date")
_SEGMENT = (f"CASE WHEN {_LIFESPAN} >= 12 AND coalesce(t.total_sales, 0) > 5000 THEN 'VIP' "
            f"WHEN {_LIFESPAN} >= 12 THEN 'Regular' ELSE 'New' END")

CUSTOMER_REPORT_SQL = f"""{_G}
SELECT t.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
       CAST({_AGE.format(c='c.birthdate')} AS INTEGER) AS age,
       t.total_orders, t.total_sales, t.total_quantity, t.total_products,
       t.first_order_date, t.last_order_date, CAST({_LIFESPAN} AS INTEGER) AS lifespan_months,
       CAST({_MONTHS_BETWEEN.format(a='t.last_order_date', b="DATE '2025-01-01'")} AS INTEGER) AS recency_months,
       {_SEGMENT} AS segment,
       t.total_sales / t.total_orders AS avg_order_value,
       CASE WHEN {_LIFESPAN} = 0 THEN CAST(t.total_sales AS DOUBLE)
            ELSE t.total_sales / {_LIFESPAN} END AS avg_monthly_spend
FROM ({_CUSTOMER_TOTALS_SQL}) t LEFT JOIN dim_customers c ON c.customer_key = t.customer_key"""

CUSTOMER_SEGMENTS_SQL = f"""{_G}
SELECT {_SEGMENT} AS segment, count(*) AS total_customers FROM ({_CUSTOMER_TOTALS_SQL}) t GROUP BY 1"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""{_G}
SELECT {_MONTH.format(c='first')} AS first_order_month, count(*) AS new_customers
FROM (SELECT customer_key, min(order_date) AS first FROM fact_sales
      WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1) GROUP BY 1"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""{_G},
active AS (SELECT DISTINCT customer_key, {_MONTH.format(c='order_date')} AS m FROM fact_sales
           WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
cohort AS (SELECT customer_key, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST({_MONTHS_BETWEEN.format(a='c.cohort_month', b='a.m')} AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohort c USING (customer_key) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2"""

DORMANT_CUSTOMERS_SQL = f"""{_G}
SELECT l.customer_key, c.customer_number, l.last_order_date,
       CAST(datediff('day', l.last_order_date, DATE '2025-01-01') AS INTEGER) AS days_since
FROM (SELECT customer_key, max(order_date) AS last_order_date FROM fact_sales
      WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1) l
LEFT JOIN dim_customers c ON c.customer_key = l.customer_key
WHERE datediff('day', l.last_order_date, DATE '2025-01-01') > 365"""

RFM_SCORES_SQL = f"""{_G}
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM (SELECT customer_key, CAST(datediff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1)"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""{_G}
SELECT t.customer_key, c.first_name, c.last_name, t.total_sales, t.sales_rank
FROM (SELECT customer_key, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
      FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
            WHERE customer_key IS NOT NULL GROUP BY 1) WHERE total_sales IS NOT NULL) t
LEFT JOIN dim_customers c ON c.customer_key = t.customer_key WHERE t.sales_rank <= 10"""

CUSTOMERS_WITH_FEWEST_ORDERS_SQL = f"""{_G}
SELECT t.customer_key, c.first_name, c.last_name, t.total_orders, t.order_rank
FROM (SELECT customer_key, total_orders, CAST(rank() OVER (ORDER BY total_orders ASC) AS INTEGER) AS order_rank
      FROM (SELECT customer_key, count(DISTINCT order_number) AS total_orders FROM fact_sales
            WHERE customer_key IS NOT NULL GROUP BY 1)) t
LEFT JOIN dim_customers c ON c.customer_key = t.customer_key WHERE t.order_rank <= 3"""

CUSTOMERS_BY_COUNTRY_SQL = f"{_G} SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY 1"

CUSTOMERS_BY_GENDER_SQL = f"""{_G}
SELECT gender, marital_status, count(*) AS total_customers FROM dim_customers GROUP BY 1, 2"""

CUSTOMER_SOURCE_COVERAGE_SQL = f"""{_G},
flags AS (SELECT c.cst_key,
                 EXISTS (SELECT 1 FROM silver_demographics d WHERE d.cid = c.cst_key) AS hd,
                 EXISTS (SELECT 1 FROM silver_locations l WHERE l.cid = c.cst_key) AS hl
          FROM silver_customers c)
SELECT count(*) AS crm_customers, count(*) FILTER (WHERE hd) AS with_demographics,
       count(*) FILTER (WHERE hl) AS with_location, count(*) FILTER (WHERE hd AND hl) AS with_both,
       count(*) FILTER (WHERE NOT hd AND NOT hl) AS with_neither,
       (SELECT count(DISTINCT cid) FROM silver_demographics
        WHERE cid NOT IN (SELECT cst_key FROM silver_customers)) AS orphan_demographics,
       (SELECT count(DISTINCT cid) FROM silver_locations
        WHERE cid NOT IN (SELECT cst_key FROM silver_customers)) AS orphan_locations
FROM flags"""

_PRODUCT_TOTALS_SQL = """
SELECT product_key, count(DISTINCT order_number) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS total_customers, min(order_date) AS first_sale_date,
       max(order_date) AS last_sale_date,
       avg(CASE WHEN quantity != 0 THEN sales_amount / quantity END) AS avg_selling_price
FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1"""

PRODUCT_REPORT_SQL = f"""{_G}
SELECT t.product_key, p.product_name, p.category, p.subcategory, p.cost, t.total_orders, t.total_sales,
       t.total_quantity, t.total_customers, t.first_sale_date, t.last_sale_date,
       CAST({_MONTHS_BETWEEN.format(a='t.first_sale_date', b='t.last_sale_date')} AS INTEGER) AS lifespan_months,
       CAST({_MONTHS_BETWEEN.format(a='t.last_sale_date', b="DATE '2025-01-01'")} AS INTEGER) AS recency_months,
       t.avg_selling_price,
       CASE WHEN t.total_sales > 50000 THEN 'High-Performer' WHEN t.total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS segment,
       t.total_sales / t.total_orders AS avg_order_revenue
FROM ({_PRODUCT_TOTALS_SQL}) t LEFT JOIN dim_products p ON p.product_key = t.product_key"""

YEARLY_PRODUCT_PERFORMANCE_SQL = f"""{_G},
yearly AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(sum(sales_amount) AS BIGINT) AS current_sales
           FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2),
scored AS (SELECT y.*, avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales, py.current_sales AS py_sales
           FROM yearly y LEFT JOIN yearly py
             ON py.product_key = y.product_key AND py.order_year = y.order_year - 1)
SELECT s.product_key, s.order_year, p.product_name, s.current_sales, s.avg_sales,
       s.current_sales - s.avg_sales AS diff_avg,
       CASE WHEN s.current_sales - s.avg_sales > 0 THEN 'Above Avg'
            WHEN s.current_sales - s.avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       s.py_sales, s.current_sales - s.py_sales AS diff_py,
       CASE WHEN s.py_sales IS NULL THEN NULL WHEN s.current_sales - s.py_sales > 0 THEN 'Increase'
            WHEN s.current_sales - s.py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM scored s LEFT JOIN dim_products p ON p.product_key = s.product_key"""

_RANKED_PRODUCTS_SQL = """
SELECT product_key, total_sales, CAST(rank() OVER (ORDER BY total_sales {d}) AS INTEGER) AS sales_rank
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
      WHERE product_key IS NOT NULL GROUP BY 1) WHERE total_sales IS NOT NULL"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_G}
SELECT t.product_key, p.product_name, t.total_sales, t.sales_rank
FROM ({_RANKED_PRODUCTS_SQL.format(d='DESC')}) t LEFT JOIN dim_products p ON p.product_key = t.product_key
WHERE t.sales_rank <= 5"""

BOTTOM_PRODUCTS_BY_REVENUE_SQL = f"""{_G}
SELECT t.product_key, p.product_name, t.total_sales, t.sales_rank
FROM ({_RANKED_PRODUCTS_SQL.format(d='ASC')}) t LEFT JOIN dim_products p ON p.product_key = t.product_key
WHERE t.sales_rank <= 5"""

PRODUCT_COST_SEGMENTS_SQL = f"""{_G}
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
            WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(*) AS total_products
FROM dim_products GROUP BY 1"""

PRODUCTS_BY_CATEGORY_SQL = f"""{_G}
SELECT category, count(*) AS total_products, CAST(avg(cost) AS DOUBLE) AS avg_cost FROM dim_products GROUP BY 1"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""{_G},
baskets AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
       pa.product_name AS product_name_a, pb.product_name AS product_name_b, count(*) AS order_count
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_key < b.product_key
LEFT JOIN dim_products pa ON pa.product_key = a.product_key
LEFT JOIN dim_products pb ON pb.product_key = b.product_key
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 25"""

PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, substring(prd_key, 7) AS prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS DATE) AS prd_end_dt,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CAST(lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS prev_cost,
       CAST(coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC)"""

SALES_BY_PRODUCT_VERSION_SQL = f"""{_G}
SELECT v.prd_id, v.prd_key, v.prd_start_dt, count(*) AS total_lines,
       CAST(sum(s.sls_sales) AS BIGINT) AS total_sales, CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales s JOIN silver_products v
  ON s.sls_prd_key = v.prd_key AND s.sls_order_dt >= v.prd_start_dt
 AND (v.prd_end_dt IS NULL OR s.sls_order_dt <= v.prd_end_dt)
GROUP BY 1, 2, 3"""


# -- Data-quality impact and margins -----------------------------------------

def sales_repair_summary(w: SalesWarehouse) -> DataFrame:
    """How many sales lines cleaning changed, per kind of repair.

    Cleaning keeps every line, so each raw line and its cleaned form are
    compared in one projection of the same scan (the cleaned columns are
    computed from the raw ones); one aggregation counts all repair kinds.
    """
    raw = w.bronze["crm_sales_details"]
    a, q, p = "sls_sales", "sls_quantity", "sls_price"
    amount, price = repair_amount(a, q, p), repair_price(a, q, p)
    cleared = {c: F.col(c).isNotNull() & parse_int_date(c).isNull()
               for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    kinds = [
        ("amount_recomputed", ~amount.eqNullSafe(F.col(a))),
        ("price_derived", ~price.eqNullSafe(F.col(p))),
        ("order_date_cleared", cleared["sls_order_dt"]),
        ("ship_date_cleared", cleared["sls_ship_dt"]),
        ("due_date_cleared", cleared["sls_due_dt"]),
    ]
    counts = raw.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(cond).alias(name) for name, cond in kinds])
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("repair"), F.col(name).alias("lines"))
                                for name, _ in kinds]))
    return counts.select("total", stack.alias("s")).select(
        "s.repair", F.col("s.lines").cast("long").alias("lines"),
        F.try_divide(F.lit(100.0) * F.col("s.lines"), F.col("total")).alias("share_pct"))


def customer_gender_conflicts(w: SalesWarehouse) -> DataFrame:
    """Customers whose CRM and ERP records state different known genders.

    Both sources are cleaned first, so only decoded values ('Male',
    'Female') are compared; unknowns on either side are not conflicts.
    """
    s = w.silver
    crm = s["silver_customers"].filter(F.col("cst_gndr") != "n/a").select(
        "cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"))
    erp = s["silver_demographics"].filter(F.col("gen") != "n/a").select(
        F.col("cid"), F.col("gen").alias("erp_gender")).distinct()
    return (crm.join(erp, crm.cst_key == erp.cid)
            .filter(F.col("crm_gender") != F.col("erp_gender"))
            .select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
                    "crm_gender", "erp_gender"))


def gross_margin_by_category(w: SalesWarehouse) -> DataFrame:
    """Revenue, cost of goods (quantity times the product's current cost) and
    margin per product category; unmatched lines form the NULL category."""
    lines = _with_dim(w.sales, w, "products", ["category", "cost"])
    cogs = F.col("quantity").cast("long") * F.col("cost")
    per_cat = lines.groupBy("category").agg(
        _bigint_sum("sales_amount").alias("revenue"),
        F.sum(cogs).cast("long").alias("cost_of_goods"))
    margin = F.col("revenue") - F.col("cost_of_goods")
    return per_cat.select("category", "revenue", "cost_of_goods", margin.alias("gross_margin"),
                          F.try_divide(F.lit(100.0) * margin, F.col("revenue")).alias("margin_pct"))


def _repair_sql() -> str:
    amount = ("CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) "
              "THEN sls_quantity * abs(sls_price) ELSE sls_sales END")
    price = ("CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) "
             "AS INTEGER) ELSE sls_price END")
    kinds = [("amount_recomputed", f"({amount}) IS DISTINCT FROM sls_sales"),
             ("price_derived", f"({price}) IS DISTINCT FROM sls_price")]
    kinds += [(f"{n}_date_cleared", f"{c} IS NOT NULL AND ({int_date_sql(c)}) IS NULL")
              for n, c in (("order", "sls_order_dt"), ("ship", "sls_ship_dt"), ("due", "sls_due_dt"))]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS repair, count(*) FILTER (WHERE {cond}) AS lines, "
        f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS share_pct FROM crm_sales_details"
        for name, cond in kinds)


SALES_REPAIR_SUMMARY_SQL = _repair_sql()

CUSTOMER_GENDER_CONFLICTS_SQL = f"""{_G}
SELECT DISTINCT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_gndr AS crm_gender,
       d.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics d ON d.cid = c.cst_key
WHERE c.cst_gndr != 'n/a' AND d.gen != 'n/a' AND c.cst_gndr != d.gen"""

GROSS_MARGIN_BY_CATEGORY_SQL = f"""{_G}
SELECT category, revenue, cost_of_goods, revenue - cost_of_goods AS gross_margin,
       100.0 * (revenue - cost_of_goods) / revenue AS margin_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
             CAST(sum(CAST(f.quantity AS BIGINT) * p.cost) AS BIGINT) AS cost_of_goods
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1)"""


def late_arriving_orders(feed: DataFrame) -> DataFrame:
    """Orders whose lines reach the sales feed after a line of a later-numbered order.

    ``feed`` holds ``sls_ord_num`` and the line's place in the feed as
    ``_file`` and ``_row`` (its file and row within the file).  Order numbers
    are ``SO`` followed by digits; other values are not compared.  One row
    per order with late lines: its lines in the feed, how many of them came
    after a higher-numbered order, and the highest order number seen before
    its latest late line.  Backdated orders and resent copies both show up.
    """
    numbered = feed.select("sls_ord_num", "_file", "_row",
                           F.regexp_extract("sls_ord_num", r"^SO([0-9]+)$", 1)
                           .try_cast("long").alias("__n"))
    scanned = running_max_before(numbered, ["_file", "_row"], "__n", "__before")
    late = F.col("__before") > F.col("__n")
    return (scanned.groupBy(F.col("sls_ord_num").alias("order_number"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.max(F.when(late, F.col("__before"))).alias("highest_earlier_order_number"))
            .filter(F.col("late_lines") > 0))


LATE_ARRIVING_ORDERS_SQL = """
WITH f AS (SELECT sls_ord_num, row_number() OVER () AS pos,
                  TRY_CAST(regexp_extract(sls_ord_num, '^SO([0-9]+)$', 1) AS BIGINT) AS n
           FROM crm_sales_details),
m AS (SELECT *, max(n) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM f)
SELECT sls_ord_num AS order_number, count(*) AS lines, count(*) FILTER (WHERE before > n) AS late_lines,
       max(before) FILTER (WHERE before > n) AS highest_earlier_order_number
FROM m GROUP BY 1 HAVING count(*) FILTER (WHERE before > n) > 0"""
