"""Approximate reports, basket pairs, customer segments and the revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analytics as ops
from ledgerline.session import shared_dir
from ledgerline.sources.tables import read_table

# Reference SQL (DuckDB dialect) for the exact jobs below.
PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100
"""
CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM customer_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       COUNT(*) AS active_customers, COUNT(*) / cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated distinct buyers per calendar month."""
    return ops.approx_distinct_buyers_by_month(read_table(spark, data_dir, "customer_orders"))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows and estimated distinct customers per category and order year."""
    return ops.approx_category_reach(read_table(spark, data_dir, "customer_orders"),
                                     read_table(spark, data_dir, "order_items"),
                                     read_table(spark, data_dir, "products"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of order totals per order year."""
    return ops.approx_order_value_quantiles(read_table(spark, data_dir, "customer_orders"),
                                            read_table(spark, data_dir, "order_items"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1% of all order item rows."""
    shared_dir(spark)
    return ops.approx_top_products(read_table(spark, data_dir, "order_items"))


def product_pairs_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred product pairs bought together in the most orders."""
    shared_dir(spark)
    return ops.product_pairs_in_orders(read_table(spark, data_dir, "order_items"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency / frequency / spend segments of ordering customers."""
    shared_dir(spark)
    return ops.customer_segments(read_table(spark, data_dir, "customer_orders"),
                                 read_table(spark, data_dir, "order_items"),
                                 read_table(spark, data_dir, "customers"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend revenue forecast per status for the six months after the data."""
    return ops.monthly_revenue_forecast(read_table(spark, data_dir, "customer_orders"),
                                        read_table(spark, data_dir, "order_items"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers order again in later months."""
    return ops.customer_cohort_retention(read_table(spark, data_dir, "customer_orders"))
