"""Approximate jobs are checked against exact answers computed on DuckDB."""

import pytest

from ledgerline.plans import analytics as plans
from tests.helpers import assert_same, duck_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_product_pairs(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(plans.product_pairs_in_orders(spark, d), plans.PRODUCT_PAIRS_IN_ORDERS_SQL, d)


def test_product_pairs_pruning_matches_full_count(spark, small_dir):
    from ledgerline.operators.analytics import product_pairs_in_orders
    from ledgerline.sources.tables import read_table

    items = read_table(spark, small_dir, "order_items")
    few = sorted(tuple(r) for r in product_pairs_in_orders(items, k=20, start_products=4).collect())
    _, exact = duck_rows(plans.PRODUCT_PAIRS_IN_ORDERS_SQL.replace("LIMIT 100", "LIMIT 20"), small_dir)
    assert few == sorted(tuple(r) for r in exact)


def _within(est, exact, rel=0.05):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_buyers(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = {r["month"]: (r["orders"], r["buyers"]) for r in plans.approx_distinct_buyers_by_month(spark, d).collect()}
    _, exact = duck_rows("SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(*), "
                         "COUNT(DISTINCT customer_id) FROM customer_orders GROUP BY 1", d)
    assert len(got) == len(exact)
    for month, n, buyers in exact:
        assert got[month][0] == n
        assert _within(got[month][1], buyers)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_category_reach(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = {(r[0], r[1]): (r[2], r[3]) for r in plans.approx_category_reach(spark, d).collect()}
    _, exact = duck_rows("""
        WITH i AS (SELECT DISTINCT * FROM order_items)
        SELECT p.category_id, CAST(year(o.order_date) AS INTEGER), COUNT(*), COUNT(DISTINCT o.customer_id)
        FROM i JOIN customer_orders o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
        GROUP BY 1, 2""", d)
    assert len(got) == len(exact)
    for cat, year, rows, customers in exact:
        assert got[(cat, year)][0] == rows
        assert _within(got[(cat, year)][1], customers)


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= q * n + slack * n and at_most >= q * n - slack * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_order_value_quantiles(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    from ledgerline.plans.orders import ORDER_TOTAL_CTE

    _, totals = duck_rows(ORDER_TOTAL_CTE + "SELECT CAST(year(order_date) AS INTEGER), total FROM totals", d)
    by_year = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    got = plans.approx_order_value_quantiles(spark, d).collect()
    assert len(got) == len(by_year)
    for r in got:
        vals = by_year[r["order_year"]]
        assert r["orders"] == len(vals)
        assert r["median_total"] in vals and r["p90_total"] in vals
        assert _rank_ok(vals, r["median_total"], 0.5) and _rank_ok(vals, r["p90_total"], 0.9)
        assert r["median_total"] <= r["p90_total"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_salary_quantiles(spark, small_dir, odd_dir, which):
    from ledgerline.plans.workforce import approx_salary_quantiles

    d = small_dir if which == "small" else odd_dir
    _, rows = duck_rows("SELECT salary FROM payroll WHERE salary IS NOT NULL", d)
    vals = [r[0] for r in rows]
    got = approx_salary_quantiles(spark, d).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    prev = None
    for r in got:
        assert r["salary"] in vals and _rank_ok(vals, r["salary"], r["q"])
        assert prev is None or prev <= r["salary"]
        prev = r["salary"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_products(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    _, rows = duck_rows("SELECT product_id, COUNT(*) FROM order_items GROUP BY 1", d)
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r["product_id"]: r for r in plans.approx_top_products(spark, d).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r["rows_est"] - exact[p]) <= 0.001 * n
        assert abs(r["share"] - r["rows_est"] / n) < 1e-12


def test_segments_and_forecast_cover_inputs(spark, small_dir):
    seg = plans.customer_segments(spark, small_dir)
    _, n = duck_rows("SELECT COUNT(DISTINCT customer_id) FROM customer_orders", small_dir)
    assert seg.count() == n[0][0]
    assert seg.filter("r_score < 1 OR r_score > 5 OR segment IS NULL").count() == 0
    fc = plans.monthly_revenue_forecast(spark, small_dir).collect()
    statuses = {r["status"] for r in fc}
    assert {"Shipped", "Pending", "Canceled"} <= statuses
    assert all(r["forecast_revenue"] >= 0 for r in fc)
