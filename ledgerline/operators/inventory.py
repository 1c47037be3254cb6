"""Stock reports over inventories, warehouses and the region hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.orders import distinct_items, is_pending
from ledgerline.operators.scan import Scan, ordered_scan, time_bucket


def inventory_by_warehouse(inventories: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Per warehouse (all of them): stocked rows, units, value at standard cost,
    and rows that cannot be valued (unknown product or NULL cost)."""
    cost = products.select("product_id", "standard_cost")
    inv = inventories.join(cost, "product_id", "left")
    valued = F.col("standard_cost").isNotNull()
    per = (inv.groupBy("warehouse_id")
           .agg(F.count(F.lit(1)).alias("products"), F.sum("quantity").alias("units"),
                F.sum(F.when(valued, F.col("quantity") * F.col("standard_cost"))).alias("stock_value"),
                F.count(F.when(~valued, 1)).alias("unvalued")))
    w = warehouses.select("warehouse_id", "warehouse_name")
    return (w.join(per, "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name",
                    F.coalesce("products", F.lit(0)).cast("long").alias("products"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("stock_value", F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
                    F.coalesce("unvalued", F.lit(0)).cast("long").alias("unvalued")))


def inventory_by_region(inventories: DataFrame, warehouses: DataFrame, countries: DataFrame,
                        regions: DataFrame) -> DataFrame:
    """Units rolled up warehouse -> country -> region; every region listed, plus
    one NULL region row for stock whose chain is broken (if any)."""
    wc = warehouses.select("warehouse_id", "country_id")
    cr = countries.select("country_id", "region_id")
    known = regions.select("region_id", F.lit(True).alias("_known"))
    inv = (inventories.select("warehouse_id", "quantity")
           .join(wc, "warehouse_id", "left").join(cr, "country_id", "left")
           .join(known, "region_id", "left")
           .withColumn("region_key", F.when(F.col("_known"), F.col("region_id"))))
    per = (inv.groupBy("region_key")
           .agg(F.countDistinct("warehouse_id").alias("warehouses"), F.sum("quantity").alias("units")))
    listed = (regions.select("region_id", "region_name")
              .join(per.withColumnRenamed("region_key", "region_id"), "region_id", "left")
              .select("region_id", "region_name",
                      F.coalesce("warehouses", F.lit(0)).cast("long").alias("warehouses"),
                      F.coalesce("units", F.lit(0)).cast("long").alias("units")))
    broken = per.filter(F.col("region_key").isNull()).select(
        F.lit(None).cast("long").alias("region_id"), F.lit(None).cast("string").alias("region_name"),
        F.col("warehouses").cast("long"), F.col("units").cast("long"))
    return listed.unionByName(broken)


def warehouse_top_products(inventories: DataFrame, k: int = 3) -> DataFrame:
    """The k rows with the most units per warehouse, ties to the smaller product id.

    Rows are first cut to each task's local top k per warehouse, so the ranking
    window after the shuffle sees at most k rows per warehouse per task.
    """
    w = Window.partitionBy("warehouse_id").orderBy(F.desc("quantity"), F.asc("product_id"))
    ranked = (inventories.select("warehouse_id", "product_id", "quantity")
              .withColumn("rank", F.row_number().over(w)))
    return (ranked.filter(F.col("rank") <= k)
            .select("warehouse_id", F.col("rank").cast("int"), "product_id", "quantity"))


def allocate_stock(orders: DataFrame, items: DataFrame, inventories: DataFrame) -> DataFrame:
    """Give the stock on hand to the lines of pending orders, oldest orders first.

    A line gets what the lines before it leave of its product's stock, up to its
    quantity. What they take is the running sum of their quantities, capped by
    the stock, so no balance has to be carried from line to line and a product
    on very many orders is split by order date. A line whose quantity is not
    positive gets and takes nothing; a missing or negative stock is none.
    Returns the line with ``allocated``.
    """
    pending = orders.where(is_pending(F.col("status"))).select("order_id", "order_date")
    lines = distinct_items(items).join(pending, "order_id").withColumn("wanted", F.greatest("quantity", F.lit(0).cast("decimal(8,2)")))
    running = ordered_scan(lines, ["product_id"], ["order_date", "order_id", "item_id", "quantity", "unit_price"],
                           time_bucket("order_date"), [Scan("through", "sum", F.col("wanted"))])
    stock = inventories.groupBy("product_id").agg(F.sum("quantity").cast("decimal(20,2)").alias("stock"))
    left = F.greatest(F.coalesce("stock", F.lit(0)) - (F.col("through") - F.col("wanted")), F.lit(0))
    return running.join(stock, "product_id", "left").select(
        "order_id", "item_id", "product_id", "quantity", "unit_price", F.least("wanted", left).cast("decimal(8,2)").alias("allocated"))


def mark_complete_orders(allocated: DataFrame) -> DataFrame:
    """Adds ``order_complete``: every line of the order got at least its quantity."""
    short = allocated.where("allocated < quantity").select("order_id", F.lit(False).alias("_short")).distinct()
    return allocated.join(short, "order_id", "left").select(
        *allocated.columns, F.coalesce("_short", F.lit(True)).alias("order_complete"))
