"""Order, customer and product jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import inventory as inv
from ledgerline.operators import orders as ops
from ledgerline.operators.sales import judged_sales
from ledgerline.session import run_dir
from ledgerline.sources.calls import read_calls
from ledgerline.sources.tables import read_table

# Reference SQL (DuckDB dialect) stating what the order jobs return; tests
# compare the jobs with it over the same tables.
ORDER_TOTAL_CTE = """
WITH items AS (SELECT DISTINCT order_id, item_id, product_id, quantity, unit_price FROM order_items),
     totals AS (SELECT o.order_id, o.customer_id, o.status, o.salesman_id, o.order_date,
                       CAST(COALESCE(SUM(i.quantity * i.unit_price), 0) AS DECIMAL(27,4)) AS total
                FROM customer_orders o LEFT JOIN items i ON i.order_id = o.order_id
                GROUP BY ALL)
"""

ORDER_TOTALS_SQL = ORDER_TOTAL_CTE + "SELECT order_id, customer_id, total FROM totals"

CUSTOMER_REVENUE_SQL = ORDER_TOTAL_CTE + """
SELECT t.customer_id, c.name, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,4)) AS revenue,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM totals t LEFT JOIN customers c ON c.customer_id = t.customer_id
GROUP BY t.customer_id, c.name
"""

TOP_CUSTOMERS_SQL = ORDER_TOTAL_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, r.customer_id) AS INTEGER) AS rank,
       r.customer_id, c.name, r.revenue
FROM (SELECT customer_id, CAST(SUM(total) AS DECIMAL(38,4)) AS revenue FROM totals GROUP BY 1
      ORDER BY revenue DESC, customer_id LIMIT 10) r
LEFT JOIN customers c ON c.customer_id = r.customer_id
"""

MONTHLY_REVENUE_BY_STATUS_SQL = ORDER_TOTAL_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CASE WHEN upper(trim(status)) = 'SHIPPED' THEN 'Shipped'
            WHEN upper(trim(status)) = 'PENDING' THEN 'Pending'
            WHEN upper(trim(status)) = 'CANCELED' THEN 'Canceled' ELSE trim(status) END AS status,
       COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,4)) AS revenue
FROM totals GROUP BY 1, 2
"""

KNOWN_ITEMS_CTE = """
WITH items AS (SELECT DISTINCT i.order_id, item_id, product_id, quantity, unit_price
               FROM order_items i WHERE i.order_id IN (SELECT order_id FROM customer_orders))
"""

PRODUCT_SALES_SUMMARY_SQL = KNOWN_ITEMS_CTE + """
SELECT i.product_id, p.product_name, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
FROM items i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY i.product_id, p.product_name
"""

CATEGORY_SALES_SUMMARY_SQL = KNOWN_ITEMS_CTE + """
SELECT p.category_id, COUNT(DISTINCT i.product_id) AS products,
       CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
FROM items i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY p.category_id
"""

SALESMAN_PERFORMANCE_SQL = ORDER_TOTAL_CTE + """
SELECT t.salesman_id, e.first_name || ' ' || e.last_name AS salesman_name, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(total) AS DECIMAL(38,4)) AS revenue
FROM totals t LEFT JOIN employees e ON e.employee_id = t.salesman_id
WHERE t.salesman_id IS NOT NULL
GROUP BY t.salesman_id, e.first_name, e.last_name
"""

CUSTOMER_CREDIT_EXPOSURE_SQL = ORDER_TOTAL_CTE + """
SELECT t.customer_id, COUNT(*) AS pending_orders, CAST(SUM(total) AS DECIMAL(38,4)) AS pending_value,
       c.credit_limit, CAST(SUM(total) AS DECIMAL(38,4)) > c.credit_limit AS over_limit
FROM totals t LEFT JOIN customers c ON c.customer_id = t.customer_id
WHERE upper(trim(t.status)) = 'PENDING'
GROUP BY t.customer_id, c.credit_limit
"""

STOCK_VS_OPEN_DEMAND_SQL = """
WITH items AS (SELECT DISTINCT order_id, item_id, product_id, quantity, unit_price FROM order_items),
     demand AS (SELECT product_id, SUM(quantity) AS d FROM items
                WHERE order_id IN (SELECT order_id FROM customer_orders WHERE upper(trim(status)) = 'PENDING')
                GROUP BY 1),
     stock AS (SELECT product_id, SUM(quantity) AS s FROM inventories GROUP BY 1),
     both_sides AS (SELECT COALESCE(s.product_id, d.product_id) AS product_id,
                           CAST(COALESCE(s.s, 0) AS BIGINT) AS on_hand,
                           CAST(COALESCE(d.d, 0) AS DECIMAL(28,2)) AS open_demand
                    FROM stock s FULL OUTER JOIN demand d ON s.product_id = d.product_id)
SELECT product_id, on_hand, open_demand,
       CAST(GREATEST(open_demand - on_hand, 0) AS DECIMAL(28,2)) AS shortfall
FROM both_sides WHERE on_hand > 0 OR open_demand > 0
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, status, order_date FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""

CUSTOMER_ORDER_INTERVALS_SQL = """
SELECT order_id, customer_id, order_date,
       LAG(order_id) OVER w AS prev_order_id, LAG(order_date) OVER w AS prev_order_date,
       (epoch_us(order_date) - epoch_us(LAG(order_date) OVER w)) / 86400e6 AS days_since
FROM customer_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_RUNNING_SPEND_SQL = ORDER_TOTAL_CTE + """
SELECT order_id, customer_id, order_date, total,
       CAST(SUM(total) OVER w AS DECIMAL(38,4)) AS running_total,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS order_number
FROM totals WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_EXISTS_SQL = """
SELECT c.seq, c.customer_id,
       CAST(CASE WHEN c.customer_id IN (SELECT customer_id FROM customers) THEN 1 ELSE 0 END AS INTEGER) AS found
FROM (SELECT DISTINCT seq, customer_id FROM call_log WHERE routine = 'find_customer') c
"""

PRODUCT_PRICE_LOOKUP_SQL = """
SELECT c.seq, c.product_id,
       CAST(CASE WHEN p.product_id IS NULL THEN 0 ELSE p.list_price END AS DECIMAL(9,2)) AS price,
       CAST(CASE WHEN p.product_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS found
FROM (SELECT DISTINCT seq, product_id FROM call_log WHERE routine = 'find_product') c
LEFT JOIN products p ON p.product_id = c.product_id
"""

ORDER_LINES_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM call_log WHERE routine = 'display_order' AND order_id IS NOT NULL),
     items AS (SELECT DISTINCT order_id, item_id, product_id, quantity, unit_price FROM order_items)
SELECT ids.order_id, o.customer_id, i.item_id, i.product_id, i.quantity, i.unit_price,
       CASE WHEN o.order_id IS NULL THEN 'not_found' ELSE 'found' END AS status
FROM ids LEFT JOIN customer_orders o ON o.order_id = ids.order_id
LEFT JOIN items i ON i.order_id = ids.order_id
"""

INVENTORY_BY_WAREHOUSE_SQL = """
SELECT w.warehouse_id, w.warehouse_name, COUNT(i.product_id) AS products,
       CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CASE WHEN p.standard_cost IS NOT NULL THEN i.quantity * p.standard_cost END), 0)
            AS DECIMAL(38,2)) AS stock_value,
       COUNT(CASE WHEN i.product_id IS NOT NULL AND p.standard_cost IS NULL THEN 1 END) AS unvalued
FROM warehouses w LEFT JOIN inventories i ON i.warehouse_id = w.warehouse_id
LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY w.warehouse_id, w.warehouse_name
"""

INVENTORY_BY_REGION_SQL = """
WITH inv AS (SELECT i.warehouse_id, i.quantity, r.region_id AS region_key
             FROM inventories i LEFT JOIN warehouses w ON w.warehouse_id = i.warehouse_id
             LEFT JOIN countries c ON c.country_id = w.country_id
             LEFT JOIN regions r ON r.region_id = c.region_id),
     per AS (SELECT region_key, COUNT(DISTINCT warehouse_id) AS warehouses, SUM(quantity) AS units
             FROM inv GROUP BY 1)
SELECT r.region_id, r.region_name, CAST(COALESCE(p.warehouses, 0) AS BIGINT) AS warehouses,
       CAST(COALESCE(p.units, 0) AS BIGINT) AS units
FROM regions r LEFT JOIN per p ON p.region_key = r.region_id
UNION ALL
SELECT NULL, NULL, CAST(warehouses AS BIGINT), CAST(units AS BIGINT) FROM per WHERE region_key IS NULL
"""

WAREHOUSE_TOP_PRODUCTS_SQL = """
SELECT warehouse_id, CAST(rank AS INTEGER) AS rank, product_id, quantity FROM (
  SELECT warehouse_id, product_id, quantity,
         ROW_NUMBER() OVER (PARTITION BY warehouse_id ORDER BY quantity DESC, product_id) AS rank
  FROM inventories) WHERE rank <= 3
"""

PENDING_STOCK_ALLOCATION_SQL = """
WITH lines AS (SELECT DISTINCT i.order_id, i.item_id, i.product_id, i.quantity, i.unit_price, o.order_date
               FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id
               WHERE upper(trim(o.status, ' ')) = 'PENDING'),
     stock AS (SELECT product_id, greatest(SUM(quantity), 0) AS units FROM inventories GROUP BY product_id),
     running AS (SELECT l.*, coalesce(units, 0) AS units, greatest(quantity, 0) AS wanted,
                        SUM(greatest(quantity, 0)) OVER (PARTITION BY l.product_id
                          ORDER BY order_date, order_id, item_id, quantity, unit_price) AS through
                 FROM lines l LEFT JOIN stock ON stock.product_id = l.product_id),
     given AS (SELECT *, least(wanted, greatest(units - (through - wanted), 0)) AS got FROM running)
SELECT order_id, item_id, product_id, quantity, unit_price, CAST(got AS DECIMAL(8,2)) AS allocated,
       bool_and(got >= quantity) OVER (PARTITION BY order_id) AS order_complete
FROM given
"""

_JUDGED_SALES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, item_id, product_id, quantity, unit_price FROM order_items),
     judged AS (SELECT i.*, p.category_id, o.customer_id, o.salesman_id, o.order_date, trim(o.status, ' ') AS stored,
                       i.quantity * i.unit_price AS revenue, p.standard_cost,
                       CASE WHEN COUNT(*) OVER (PARTITION BY i.order_id, i.item_id) > 1 THEN 'key_conflict'
                            WHEN o.order_id IS NULL THEN 'unknown_order'
                            WHEN p.product_id IS NULL THEN 'unknown_product'
                            WHEN o.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                            WHEN o.salesman_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_salesman' END AS reason
                FROM lines i LEFT JOIN customer_orders o ON o.order_id = i.order_id
                LEFT JOIN products p ON p.product_id = i.product_id)
"""
SALES_FACT_BUILD_SQL = _JUDGED_SALES_SQL + """
SELECT order_id, item_id, product_id, category_id, customer_id, salesman_id, order_date,
       CASE upper(stored) WHEN 'SHIPPED' THEN 'Shipped' WHEN 'PENDING' THEN 'Pending' WHEN 'CANCELED' THEN 'Canceled'
                          ELSE stored END AS status,
       quantity, unit_price, revenue, CAST(revenue - quantity * standard_cost AS DECIMAL(19,4)) AS margin
FROM judged WHERE reason IS NULL
"""
REFUSED_SALES_SQL = _JUDGED_SALES_SQL + """
SELECT order_id, item_id, product_id, quantity, unit_price, reason FROM judged WHERE reason IS NOT NULL
"""


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "customer_orders")


def _items(spark, data_dir):
    return read_table(spark, data_dir, "order_items")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's total: sum of quantity x unit price over its distinct items, 0 if none."""
    return ops.order_totals(_orders(spark, data_dir), _items(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering customer: orders, revenue and first and last order dates."""
    return ops.customer_revenue(_orders(spark, data_dir), _items(spark, data_dir),
                                read_table(spark, data_dir, "customers"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest order revenue."""
    return ops.top_customers(_orders(spark, data_dir), _items(spark, data_dir),
                             read_table(spark, data_dir, "customers"))


def monthly_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per calendar month and normalized status."""
    return ops.monthly_revenue_by_status(_orders(spark, data_dir), _items(spark, data_dir))


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct orders, quantity and revenue, with the product name."""
    return ops.product_sales_summary(_orders(spark, data_dir), _items(spark, data_dir),
                                     read_table(spark, data_dir, "products"))


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: distinct products sold, quantity and revenue."""
    return ops.category_sales_summary(_orders(spark, data_dir), _items(spark, data_dir),
                                      read_table(spark, data_dir, "products"))


def salesman_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per salesman: orders, distinct customers and revenue."""
    return ops.salesman_performance(_orders(spark, data_dir), _items(spark, data_dir),
                                    read_table(spark, data_dir, "employees"))


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending order value per customer against the credit limit."""
    return ops.customer_credit_exposure(_orders(spark, data_dir), _items(spark, data_dir),
                                        read_table(spark, data_dir, "customers"))


def stock_vs_open_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand against the quantity on pending orders, with the shortfall."""
    return ops.stock_vs_open_demand(_orders(spark, data_dir), _items(spark, data_dir),
                                    read_table(spark, data_dir, "inventories"))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have no item rows at all."""
    return ops.orders_without_items(_orders(spark, data_dir), _items(spark, data_dir))


def customer_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the same customer's previous order, for every order."""
    return ops.customer_order_intervals(_orders(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total and the customer's cumulative spend through it."""
    return ops.customer_running_spend(_orders(spark, data_dir), _items(spark, data_dir))


def customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers find_customer calls: 1 if the customer exists, else 0."""
    return ops.lookup_customers(read_table(spark, data_dir, "customers"),
                                read_calls(spark, data_dir, "find_customer"))


def product_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers find_product calls with the list price, or 0 for an unknown product."""
    return ops.lookup_product_prices(read_table(spark, data_dir, "products"),
                                     read_calls(spark, data_dir, "find_product"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and item lines of each order named by a display_order call."""
    return ops.order_lines(_orders(spark, data_dir), _items(spark, data_dir),
                           read_calls(spark, data_dir, "display_order"))


def order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text report per order named by a display_order call."""
    return ops.order_reports(_orders(spark, data_dir), _items(spark, data_dir),
                             read_calls(spark, data_dir, "display_order"))


def inventory_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: stocked rows, units and stock value at standard cost."""
    return inv.inventory_by_warehouse(read_table(spark, data_dir, "inventories"),
                                      read_table(spark, data_dir, "warehouses"),
                                      read_table(spark, data_dir, "products"))


def inventory_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand rolled up to regions."""
    return inv.inventory_by_region(read_table(spark, data_dir, "inventories"),
                                   read_table(spark, data_dir, "warehouses"),
                                   read_table(spark, data_dir, "countries"),
                                   read_table(spark, data_dir, "regions"))


def warehouse_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products with the most units on hand per warehouse."""
    return inv.warehouse_top_products(read_table(spark, data_dir, "inventories"))


def pending_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock given to the lines of pending orders, oldest first, and the orders that can ship complete."""
    allocated = inv.allocate_stock(_orders(spark, data_dir), _items(spark, data_dir), read_table(spark, data_dir, "inventories"))
    out = run_dir(spark, "pending_stock_allocation")
    allocated.write.parquet(f"{out}/lines")
    return inv.mark_complete_orders(spark.read.schema(allocated.schema).parquet(f"{out}/lines"))


def store_sales(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the sales facts and the refused item rows under ``path`` and reads both back.

    They are judged and written in one pass: the facts lie in the folder of
    rows without a reason, refused rows in one folder for each reason.
    """
    judged = judged_sales(_orders(spark, data_dir), _items(spark, data_dir), read_table(spark, data_dir, "products"),
                          read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "employees"))
    judged.write.partitionBy("reason").parquet(f"{path}/sales")
    stored = spark.read.schema(judged.schema).parquet(f"{path}/sales")
    refused = stored.where("reason IS NOT NULL").select("order_id", "item_id", "product_id", "quantity", "unit_price", "reason")
    return stored.where("reason IS NULL").drop("reason"), refused


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item sold, with its order, category, revenue and margin; rows that break keys or references are kept apart."""
    facts, _ = store_sales(spark, data_dir, run_dir(spark, "sales_fact_build"))
    return facts
