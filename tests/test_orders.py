from decimal import Decimal

import pytest

from ledgerline.operators.inventory import allocate_stock, mark_complete_orders
from ledgerline.plans import orders as plans
from tests.helpers import assert_same

CASES = [
    (plans.order_totals, plans.ORDER_TOTALS_SQL),
    (plans.customer_revenue, plans.CUSTOMER_REVENUE_SQL),
    (plans.top_customers, plans.TOP_CUSTOMERS_SQL),
    (plans.monthly_revenue_by_status, plans.MONTHLY_REVENUE_BY_STATUS_SQL),
    (plans.product_sales_summary, plans.PRODUCT_SALES_SUMMARY_SQL),
    (plans.category_sales_summary, plans.CATEGORY_SALES_SUMMARY_SQL),
    (plans.salesman_performance, plans.SALESMAN_PERFORMANCE_SQL),
    (plans.customer_credit_exposure, plans.CUSTOMER_CREDIT_EXPOSURE_SQL),
    (plans.stock_vs_open_demand, plans.STOCK_VS_OPEN_DEMAND_SQL),
    (plans.orders_without_items, plans.ORDERS_WITHOUT_ITEMS_SQL),
    (plans.customer_order_intervals, plans.CUSTOMER_ORDER_INTERVALS_SQL),
    (plans.customer_running_spend, plans.CUSTOMER_RUNNING_SPEND_SQL),
    (plans.customer_exists, plans.CUSTOMER_EXISTS_SQL),
    (plans.product_price_lookup, plans.PRODUCT_PRICE_LOOKUP_SQL),
    (plans.order_lines, plans.ORDER_LINES_SQL),
    (plans.inventory_by_warehouse, plans.INVENTORY_BY_WAREHOUSE_SQL),
    (plans.inventory_by_region, plans.INVENTORY_BY_REGION_SQL),
    (plans.warehouse_top_products, plans.WAREHOUSE_TOP_PRODUCTS_SQL),
    (plans.pending_stock_allocation, plans.PENDING_STOCK_ALLOCATION_SQL),
    (plans.sales_fact_build, plans.SALES_FACT_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def test_facts_and_refused_rows_are_all_items(spark, odd_dir, tmp_path):
    facts, refused = plans.store_sales(spark, odd_dir, str(tmp_path))
    assert_same(refused, plans.REFUSED_SALES_SQL, odd_dir)
    items = spark.read.parquet(f"{odd_dir}/order_items.parquet").distinct().count()
    assert facts.count() + refused.count() == items
    assert refused.count() > 0


def test_older_orders_take_the_stock_first(spark):
    orders = spark.sql("""SELECT * FROM VALUES (1, ' pending', TIMESTAMP_NTZ '2024-01-02'), (2, 'Pending', TIMESTAMP_NTZ '2024-01-01'),
                          (3, 'Shipped', TIMESTAMP_NTZ '2023-01-01'), (4, 'PENDING ', TIMESTAMP_NTZ '2024-01-03') t(order_id, status, order_date)""")
    rows = [(1, 1, 7, 4), (2, 1, 7, 3.5), (2, 2, 8, 1), (3, 1, 7, 100), (4, 1, 7, 1), (4, 2, 7, -2), (2, 1, 7, 3.5)]
    items = spark.createDataFrame([(o, i, p, Decimal(str(q)), Decimal(1)) for o, i, p, q in rows],
                                  "order_id long, item_id long, product_id long, quantity decimal(8,2), unit_price decimal(8,2)")
    stock = spark.createDataFrame([(7, 1, 4), (7, 2, 2), (8, 1, -5)], "product_id long, warehouse_id long, quantity long")
    got = {(r.order_id, r.item_id): (float(r.allocated), r.order_complete)
           for r in mark_complete_orders(allocate_stock(orders, items, stock)).collect()}
    assert got == {(2, 1): (3.5, False), (2, 2): (0, False), (1, 1): (2.5, False), (4, 1): (0, False), (4, 2): (0, False)}
