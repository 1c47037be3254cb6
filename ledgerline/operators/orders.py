"""Order totals and the order-level reports built on them.

All revenue figures use the same rule: an order's total is the sum of
quantity x unit_price over its *distinct* item rows (an exactly repeated row
counts once, two different rows with the same item id both count); an order
without items totals 0; items naming no known order are ignored.

Plan shape: item rows are dealt out by a hash of all their columns, and repeats
are removed after that. Few rows are repeated, so a pass before the shuffle
would only hold all rows of a file split in memory. The per-order sum has a
map-side pass, so its shuffle carries about one row per order. No step
hashes raw item rows by ``order_id`` alone, so an order with a huge number of
rows never becomes one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import plain_number, two_decimals
from ledgerline.operators.dealing import tasks_for

TOTAL_TYPE = "decimal(27,4)"
REVENUE_TYPE = "decimal(38,4)"
CANONICAL_STATUSES = ("Shipped", "Pending", "Canceled")


def distinct_items(items: DataFrame, tasks: int | None = None) -> DataFrame:
    """Item rows with exact repeats removed, in ``tasks`` parts, by default as many as their number calls for."""
    cols = ["order_id", "item_id", "product_id", "quantity", "unit_price"]
    return items.select(*cols).repartition(tasks or tasks_for(items), *cols).dropDuplicates()


def line_value(q: str = "quantity", p: str = "unit_price") -> Column:
    return F.col(q) * F.col(p)


def item_totals(items: DataFrame) -> DataFrame:
    """(order_id, total) over distinct item rows; only orders that have items."""
    return distinct_items(items).groupBy("order_id").agg(F.sum(line_value()).alias("total"))


def order_totals(orders: DataFrame, items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every order with its total (0 without items), plus the ``keep`` columns."""
    keep = keep if keep is not None else ["customer_id"]
    head = orders.select("order_id", *[c for c in keep if c != "order_id"])
    return (head.join(item_totals(items), "order_id", "left")
            .withColumn("total", F.coalesce(F.col("total"), F.lit(0)).cast(TOTAL_TYPE)))


def normalized_status(col: Column) -> Column:
    """Shipped, Pending or Canceled compared ignoring case and outer blanks;
    any other value trimmed as stored."""
    t = F.trim(col)
    out = t
    for s in reversed(CANONICAL_STATUSES):
        out = F.when(F.upper(t) == s.upper(), F.lit(s)).otherwise(out)
    return out


def is_pending(col: Column) -> Column:
    return F.coalesce(F.upper(F.trim(col)) == "PENDING", F.lit(False))


def customer_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: orders, revenue, first and last order date.

    The aggregate by customer has a map-side partial pass, so a customer with
    a large share of all orders costs one partial row per task, not a hot task.
    """
    per_customer = (order_totals(orders, items, ["customer_id", "order_date"])
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("total").cast(REVENUE_TYPE).alias("revenue"),
                         F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("last_order")))
    names = customers.select("customer_id", "name")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "name", "orders", "revenue", "first_order", "last_order"))


def top_customers(orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, ties to the smaller id."""
    per_customer = (order_totals(orders, items).groupBy("customer_id")
                    .agg(F.sum("total").cast(REVENUE_TYPE).alias("revenue")))
    top = per_customer.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        _small_window_order()).cast("int"))
    names = customers.select("customer_id", "name")
    return ranked.join(names, "customer_id", "left").select("rank", "customer_id", "name", "revenue")


def _small_window_order():
    from pyspark.sql import Window
    # Runs over the k rows left after the top-k limit only.
    return Window.orderBy(F.desc("revenue"), F.asc("customer_id"))


def monthly_revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    t = order_totals(orders, items, ["order_date", "status"])
    return (t.groupBy(F.trunc("order_date", "month").alias("month"),
                      normalized_status(F.col("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast(REVENUE_TYPE).alias("revenue")))


def known_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct item rows whose order exists."""
    tasks = tasks_for(items)
    return distinct_items(items, tasks).repartition(tasks, "order_id").join(
        orders.select("order_id").repartition(tasks, "order_id"), "order_id", "left_semi")


def product_rollup(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: distinct orders, quantity and revenue over known orders.

    Items are first folded per (order_id, product_id), then per product, each
    with a map-side partial aggregate, so a product on a tenth of all rows does
    not create a hot task.
    """
    per_order = (known_order_items(orders, items)
                 .groupBy("order_id", "product_id")
                 .agg(F.sum("quantity").alias("q"), F.sum(line_value()).alias("r")))
    return (per_order.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("q").cast("decimal(28,2)").alias("quantity"),
                 F.sum("r").cast(REVENUE_TYPE).alias("revenue")))


def product_sales_summary(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select("product_id", "product_name")
    return (product_rollup(orders, items).join(names, "product_id", "left")
            .select("product_id", "product_name", "orders", "quantity", "revenue"))


def category_sales_summary(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select("product_id", "category_id")
    return (product_rollup(orders, items).join(cats, "product_id", "left")
            .groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("quantity").cast("decimal(28,2)").alias("quantity"),
                 F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


def salesman_performance(orders: DataFrame, items: DataFrame, employees: DataFrame) -> DataFrame:
    t = order_totals(orders.filter(F.col("salesman_id").isNotNull()), items,
                     ["customer_id", "salesman_id"])
    per = (t.groupBy("salesman_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.countDistinct("customer_id").alias("customers"),
                F.sum("total").cast(REVENUE_TYPE).alias("revenue")))
    names = employees.select(F.col("employee_id").alias("salesman_id"),
                             F.concat_ws(" ", "first_name", "last_name").alias("salesman_name"))
    return (per.join(names, "salesman_id", "left")
            .select("salesman_id", "salesman_name", "orders", "customers", "revenue"))


def customer_credit_exposure(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    pending = orders.filter(is_pending(F.col("status")))
    per = (order_totals(pending, items).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("pending_orders"),
                F.sum("total").cast(REVENUE_TYPE).alias("pending_value")))
    limits = customers.select("customer_id", "credit_limit")
    return (per.join(limits, "customer_id", "left")
            .withColumn("over_limit", F.col("pending_value") > F.col("credit_limit"))
            .select("customer_id", "pending_orders", "pending_value", "credit_limit", "over_limit"))


def stock_vs_open_demand(orders: DataFrame, items: DataFrame, inventories: DataFrame) -> DataFrame:
    pending = orders.filter(is_pending(F.col("status"))).select("order_id")
    demand = (known_order_items(pending, items)
              .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("q"))
              .groupBy("product_id").agg(F.sum("q").alias("open_demand")))
    stock = inventories.groupBy("product_id").agg(F.sum("quantity").alias("on_hand"))
    both = stock.join(demand, "product_id", "full_outer")
    on_hand = F.coalesce(F.col("on_hand"), F.lit(0)).cast("long")
    dem = F.coalesce(F.col("open_demand"), F.lit(0)).cast("decimal(28,2)")
    return (both.select("product_id", on_hand.alias("on_hand"), dem.alias("open_demand"))
            .filter((F.col("on_hand") > 0) | (F.col("open_demand") > 0))
            .withColumn("shortfall", F.greatest(F.col("open_demand") - F.col("on_hand"), F.lit(0))
                        .cast("decimal(28,2)")))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    return (orders.join(items.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", "customer_id", "status", "order_date"))


def order_lines(orders: DataFrame, items: DataFrame, requested: DataFrame) -> DataFrame:
    """Lines of the requested orders; empty orders keep a header row, unknown
    orders give one 'not_found' row."""
    ids = requested.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    head = ids.join(orders.select("order_id", "customer_id", F.lit(True).alias("_known")),
                    "order_id", "left")
    lines = head.join(distinct_items(items).join(ids, "order_id", "left_semi"), "order_id", "left")
    known = F.col("_known").isNotNull()
    return lines.select(
        "order_id", "customer_id", "item_id", "product_id", "quantity", "unit_price",
        F.when(known, F.lit("found")).otherwise(F.lit("not_found")).alias("status"))


def order_reports(orders: DataFrame, items: DataFrame, requested: DataFrame) -> DataFrame:
    """One text report per requested order (header, sorted item lines, total).

    Item lines are gathered per order with ``collect_list``; an order holds a
    bounded handful of lines, and the report is that order's whole text.
    """
    lines = order_lines(orders, items, requested)
    line_text = F.concat_ws(" | ", F.col("item_id").cast("string"), F.col("product_id").cast("string"),
                            plain_number(F.col("quantity")), two_decimals(F.col("unit_price")))
    per = (lines.groupBy("order_id")
           .agg(F.first("status").alias("status"), F.first("customer_id").alias("customer_id"),
                F.sort_array(F.collect_list(F.when(F.col("item_id").isNotNull(), F.struct(
                    "item_id", "product_id", "quantity", "unit_price",
                    line_text.alias("text"))))).alias("lines"),
                F.sum(line_value()).alias("total")))
    header = F.concat_ws("\n", F.concat(F.lit("Order ID: "), F.col("order_id").cast("string")),
                         F.concat(F.lit("Customer ID: "), F.col("customer_id").cast("string")),
                         F.lit("Item ID | Product ID | Quantity | Unit Price"))
    body = F.array_join(F.transform("lines", lambda x: x["text"]), "\n")
    total = F.concat(F.lit("Total Order Price: "), two_decimals(F.coalesce(F.col("total"), F.lit(0))))
    report = F.when(F.col("status") == "not_found",
                    F.concat(F.lit("Error: Order ID "), F.col("order_id").cast("string"),
                             F.lit(" does not exist."))) \
        .otherwise(F.concat_ws("\n", header, F.when(F.size("lines") > 0, body), total))
    return per.select("order_id", report.alias("report"))


def customer_order_intervals(orders: DataFrame, day_buckets: int = 86400) -> DataFrame:
    """Each order with the same customer's previous order and the days between.

    Uses ``ordered_scan`` split by day of order date, so one very large
    account does not become a single window task.
    """
    from ledgerline.operators.scan import Scan, ordered_scan, time_bucket

    base = orders.select("order_id", "customer_id", "order_date")
    prev = F.struct(F.col("order_id").alias("id"), F.col("order_date").alias("d"))
    out = ordered_scan(base, ["customer_id"], ["order_date", "order_id"],
                       time_bucket("order_date", day_buckets), [Scan("_prev", "prev", prev)])
    secs = F.unix_micros(F.col("order_date").cast("timestamp")) - \
        F.unix_micros(F.col("_prev.v.d").cast("timestamp"))
    return out.select("order_id", "customer_id", "order_date",
                      F.col("_prev.v.id").alias("prev_order_id"), F.col("_prev.v.d").alias("prev_order_date"),
                      (secs / F.lit(86400.0 * 1e6)).alias("days_since"))


def customer_running_spend(orders: DataFrame, items: DataFrame, day_buckets: int = 86400) -> DataFrame:
    """Each order's total, the customer's cumulative spend and the order's position."""
    from ledgerline.operators.scan import Scan, ordered_scan, time_bucket

    t = order_totals(orders, items, ["customer_id", "order_date"])
    out = ordered_scan(t, ["customer_id"], ["order_date", "order_id"],
                       time_bucket("order_date", day_buckets),
                       [Scan("running_total", "sum", F.col("total")), Scan("order_number", "count")])
    return out.select("order_id", "customer_id", "order_date", "total",
                      F.col("running_total").cast(REVENUE_TYPE).alias("running_total"),
                      F.col("order_number").cast("int").alias("order_number"))


def lookup_customers(customers: DataFrame, calls: DataFrame) -> DataFrame:
    """find_customer: 1 if the customer exists, else 0 (also for a NULL id)."""
    keys = customers.select("customer_id", F.lit(1).alias("_hit")).dropDuplicates(["customer_id"])
    return (calls.select("seq", "customer_id").join(keys, "customer_id", "left")
            .select("seq", "customer_id", F.coalesce("_hit", F.lit(0)).cast("int").alias("found")))


def lookup_product_prices(products: DataFrame, calls: DataFrame) -> DataFrame:
    """find_product: list price (NULL stays NULL) and found 1; 0.00 and 0 when unknown."""
    keys = products.select("product_id", "list_price", F.lit(1).alias("_hit")).dropDuplicates(["product_id"])
    j = calls.select("seq", "product_id").join(keys, "product_id", "left")
    known = F.col("_hit").isNotNull()
    return j.select("seq", "product_id",
                    F.when(known, F.col("list_price")).otherwise(F.lit(0)).cast("decimal(9,2)").alias("price"),
                    F.when(known, 1).otherwise(0).cast("int").alias("found"))
