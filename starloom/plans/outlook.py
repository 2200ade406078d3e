"""Looking ahead: revenue forecasts for purchasing and product recommendations for cross-selling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import lookup_join, surrogate_keys
from starloom.plans.model import SalesWarehouse
from starloom.plans.reports import monthly_sales_by_category
from starloom.session import new_work_dir

#: Months of history that a trend and a season need at the least.
LEAST_MONTHS = 13
#: Recommendations read lines before this day; later lines only judge them.
KNOWN_UNTIL = dt.date(2024, 10, 1)
RECOMMENDATIONS = 5
#: Buyers within this many days before the last known line count fully, earlier ones at EARLIER_WEIGHT.
RECENT_DAYS = 365
EARLIER_WEIGHT = 0.25


def forecast_revenue(monthly: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Continue each category's monthly revenue for ``months`` months from ``as_of`` on.

    ``monthly`` has category, order_month and total_sales.  Least squares fit
    one level per calendar month and one slope over all months, from the
    category's first month to the one before ``as_of``; months without sales
    count as 0.  Categories with less than LEAST_MONTHS of history are left
    out.  Within a calendar month the level cancels out, so sums per
    calendar month give the slope, and the slope gives the levels.
    """
    start = F.trunc(F.lit(as_of), "month")
    past = monthly.where(F.col("order_month") < start).select("category", "order_month", "total_sales")
    every = (past.groupBy("category").agg(F.min("order_month").alias("first"))
             .select("category", F.explode(F.sequence("first", F.add_months(start, -1), F.expr("INTERVAL 1 MONTH"))).alias("order_month"),
                     F.lit(0).alias("total_sales")))
    t, y = F.col("t"), F.col("y")
    history = (past.union(every).groupBy("category", "order_month").agg(F.coalesce(F.sum("total_sales"), F.lit(0)).cast("double").alias("y"))
               .withColumn("t", F.months_between("order_month", start)))
    seasons = (history.groupBy("category", F.month("order_month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg(t).alias("t"), F.avg(y).alias("y"),
                    F.covar_pop(t, y).alias("ty"), F.var_pop(t).alias("tt")))
    whole = Window.partitionBy("category")  # twelve rows at most
    n = F.col("n")
    slope = F.try_divide(F.sum(n * F.col("ty")).over(whole), F.sum(n * F.col("tt")).over(whole))
    fitted = seasons.withColumn("slope", slope).withColumn("history", F.sum(n).over(whole)).where(F.col("history") >= LEAST_MONTHS)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    return (fitted.select("*", ahead).withColumn("forecast_month", F.add_months(start, F.col("ahead")))
            .where(F.month("forecast_month") == F.col("month"))
            .select("category", "forecast_month", (y + F.col("slope") * (F.col("ahead") - t)).alias("forecast_sales")))


def category_sales_forecast(w: SalesWarehouse) -> DataFrame:
    """Each category's revenue in the twelve months from the load time on."""
    return forecast_revenue(monthly_sales_by_category(w), w.as_of.date())


def recommend_products(lines: DataFrame, count: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``count`` products for each customer, of those that others buy most and this one hasn't bought.

    ``lines`` has customer_key, product_key and order_date, none of them
    NULL.  A product scores by its distinct buyers; those of the last year
    count more, so products that went out of fashion sink.  All products are
    ranked once.  A customer who has bought n products finds enough others
    among the first n + ``count``, so no customer meets the whole catalogue.
    """
    bought = lines.groupBy("customer_key", "product_key").agg(F.max("order_date").alias("last"))
    recent = F.date_sub(F.lit(lines.agg(F.max("order_date")).first()[0]).cast("date"), RECENT_DAYS)
    weight = F.when(F.col("last") > recent, 1.0).otherwise(EARLIER_WEIGHT)
    products = surrogate_keys(bought.groupBy("product_key").agg(F.sum(weight).alias("score")),
                              [F.col("score").desc(), F.col("product_key")], "place")
    places = products.df.select("place", F.col("product_key").alias("product"), "score")
    offered = (bought.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
               .select("customer_key", F.explode(F.sequence(F.lit(1), F.least(F.col("n") + count, F.lit(products.rows)))).alias("want")))
    found = lookup_join(offered, places, [("want", "place")], "inner", small_rows=products.rows)
    fresh = found.join(bought.select("customer_key", F.col("product_key").alias("product")), ["customer_key", "product"], "left_anti")
    best = Window.partitionBy("customer_key").orderBy("want")
    return (fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("customer_key", "rank", F.col("product").alias("product_key"), "score"))


def product_recommendations(w: SalesWarehouse, current_dir: str | None = None) -> DataFrame:
    """Recommendations learned from the lines before KNOWN_UNTIL, which later lines can judge.

    The current recommendations, learned from all lines, are written to
    ``current_dir``, by default a new folder under the shared one.
    """
    lines = (w.sales.select("customer_key", "product_key", "order_date")
             .where("customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL"))
    recommend_products(lines).write.parquet(current_dir or new_work_dir(lines.sparkSession, "recommendations"))
    return recommend_products(lines.where(F.col("order_date") < F.lit(KNOWN_UNTIL)))
