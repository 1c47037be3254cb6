"""The sales fact table: item rows joined with their order and product, and the rows that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.integrity import missing_parents
from ledgerline.operators.orders import distinct_items, normalized_status

#: Why an item row is kept out of the facts; the first that applies is given.
REFUSALS = ("key_conflict", "unknown_order", "unknown_product", "unknown_customer", "unknown_salesman")


def judged_sales(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Every distinct item row with its order, category, revenue and margin, and a ``reason`` if it is refused.

    Different rows with one key contradict each other, so all of them are
    refused. Customers and salesmen are checked on the orders, before these
    meet their items, and margin is NULL without a standard cost.
    """
    lines = distinct_items(items)
    conflicts = lines.groupBy("order_id", "item_id").count().where("count > 1").select("order_id", "item_id", F.lit(True).alias("_conflict"))
    heads = orders.select("order_id", "customer_id", "salesman_id", "order_date", normalized_status(F.col("status")).alias("status"),
                          F.lit(True).alias("_order"))
    heads = heads.join(missing_parents(orders, "customer_id", customers, "customer_id", "_no_customer"), "customer_id", "left")
    heads = heads.join(missing_parents(orders.select("salesman_id"), "salesman_id", employees, "employee_id", "_no_salesman"), "salesman_id", "left")
    known = products.select("product_id", "category_id", "standard_cost", F.lit(True).alias("_product"))
    found = (lines.join(conflicts, ["order_id", "item_id"], "left").join(heads, "order_id", "left").join(known, "product_id", "left"))
    faults = ("_conflict IS NOT NULL", "_order IS NULL", "_product IS NULL", "_no_customer IS NOT NULL", "_no_salesman IS NOT NULL")
    reason = F.coalesce(*[F.when(F.expr(fault), F.lit(name)) for name, fault in zip(REFUSALS, faults)])
    revenue = (F.col("quantity") * F.col("unit_price")).cast("decimal(17,4)")
    return found.select("order_id", "item_id", "product_id", "category_id", "customer_id", "salesman_id", "order_date", "status",
                        "quantity", "unit_price", revenue.alias("revenue"),
                        (revenue - F.col("quantity") * F.col("standard_cost")).cast("decimal(19,4)").alias("margin"), reason.alias("reason"))
