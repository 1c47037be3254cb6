"""Approximate and exploratory order analytics.

Distinct counts use mergeable HLL sketches: per-task sketches are merged, so
memory per task is fixed by the sketch size, not by the data. Quantiles use
``percentile_approx`` summaries, which merge the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.orders import REVENUE_TYPE, known_order_items, order_totals

# log2 of the HLL register count: relative standard error about 1.04 / 2**(k/2),
# 0.4% at 16. Small sets stay in the sketch's exact list mode.
HLL_LG_K = 16
# Per (product, year) sketches are many; 2**14 registers keep each small while
# the error (0.8%) stays far inside a 5% bound.
HLL_LG_K_MANY = 14


def approx_distinct_buyers_by_month(orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return (orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("buyers")))


def approx_category_reach(orders: DataFrame, items: DataFrame, products: DataFrame,
                          lg_k: int = HLL_LG_K_MANY) -> DataFrame:
    """Item rows and estimated distinct customers per (category, order year).

    Rows are first reduced to one sketch per (product, year), so the join with
    products carries one row per product-year and a very popular product does
    not skew it; sketches are then unioned per category.
    """
    rows = known_order_items(orders, items).join(
        orders.select("order_id", "customer_id", F.year("order_date").cast("int").alias("order_year")),
        "order_id")
    per_product = rows.groupBy("product_id", "order_year").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("customer_id", lg_k).alias("sk"))
    cats = products.select("product_id", "category_id")
    return (per_product.join(cats, "product_id")
            .groupBy("category_id", "order_year")
            .agg(F.sum("n").alias("item_rows"),
                 F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("customers")))


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    t = order_totals(orders, items, ["order_date"])
    q = (t.groupBy(F.year("order_date").cast("int").alias("order_year"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.percentile_approx("total", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("p")))
    return q.select("order_year", "orders", F.col("p")[0].cast(REVENUE_TYPE).alias("median_total"),
                    F.col("p")[1].cast(REVENUE_TYPE).alias("p90_total"))


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all item rows, with their row counts.

    Counts are exact (a hash aggregate with a map-side pass, cheap even for a
    product on a tenth of all rows), which is within any stated error.
    """
    # One row per product; kept so the total and the filter read it once.
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    n = counts.agg(F.sum("rows")).first()[0] or 0
    return (counts.filter(F.col("rows") >= F.lit(min_share * n))
            .select("product_id", F.col("rows").cast("double").alias("rows_est"),
                    (F.col("rows") / F.lit(float(n) if n else 1.0)).alias("share")))


def product_pairs_in_orders(items: DataFrame, k: int = 100, start_products: int = 1024) -> DataFrame:
    """The k product pairs found together in the most orders (ties by ids).

    Exact top-k with pruning: a pair is in at most min(orders of a, orders of b)
    orders. Pairs are counted only among the m products with the most orders;
    if the k-th best pair count beats every product outside that set, no
    outside pair can enter the top k and the answer is exact. Otherwise m
    grows and the count repeats. Each order contributes pairs among at most m
    of its products.
    """
    basket = items.select("order_id", "product_id").distinct()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total_products = per_product.count()
    by_orders = [F.desc("n"), F.asc("product_id")]
    m = start_products
    while True:
        # Top m + 1 products by order count: a distributed top-k, not a global sort.
        head = per_product.orderBy(*by_orders).limit(m + 1).checkpoint()
        chosen = head.orderBy(*by_orders).limit(m).select("product_id")
        cut = basket.join(chosen, "product_id", "left_semi")
        a, b = cut.alias("a"), cut.alias("b")
        pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                        & (F.col("a.product_id") < F.col("b.product_id")))
                 .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
                 .agg(F.count(F.lit(1)).alias("orders")))
        top = pairs.orderBy(F.desc("orders"), "product_a", "product_b").limit(k).checkpoint()
        if m >= total_products:
            return top
        rows = top.count()
        kth = top.agg(F.min("orders")).first()[0] if rows == k else 0
        outside_best = head.agg(F.min("n")).first()[0]
        if rows == k and outside_best < kth:
            return top
        m *= 4


def customer_segments(orders: DataFrame, items: DataFrame, customers: DataFrame,
                      accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and spend scores (1-5) per ordering customer, and a segment.

    Score cut points are the 20/40/60/80% quantiles of each measure from
    ``percentile_approx``; the scoring itself is a plain projection, so no
    global sort or window runs over the customers.
    """
    t = order_totals(orders, items, ["customer_id", "order_date"])
    per = t.groupBy("customer_id").agg(F.max("order_date").alias("last_order"),
                                       F.count(F.lit(1)).alias("orders"),
                                       F.sum("total").cast(REVENUE_TYPE).alias("revenue")).checkpoint()
    as_of = per.agg(F.max("last_order")).first()[0]
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_order").cast("date")))
    qs = F.array(*[F.lit(q) for q in (0.2, 0.4, 0.6, 0.8)])
    cuts = per.agg(F.percentile_approx("recency_days", qs, accuracy).alias("r"),
                   F.percentile_approx("orders", qs, accuracy).alias("f"),
                   F.percentile_approx(F.col("revenue").cast("double"), qs, accuracy).alias("m")).first()

    def score(col, points, higher_is_better=True):
        s = F.lit(1)
        for i, p in enumerate(points or []):
            s = F.when(col > F.lit(p), F.lit(i + 2)).otherwise(s)
        return s if higher_is_better else F.lit(6) - s

    r = score(F.col("recency_days"), cuts["r"], higher_is_better=False)
    f = score(F.col("orders"), cuts["f"])
    m = score(F.col("revenue").cast("double"), cuts["m"])
    scored = per.select("customer_id", "recency_days", "orders", "revenue",
                        r.cast("int").alias("r_score"), f.cast("int").alias("f_score"),
                        m.cast("int").alias("m_score"))
    seg = (F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4) & (F.col("m_score") >= 4), "champions")
           .when((F.col("r_score") <= 2) & (F.col("f_score") >= 4), "cannot_lose")
           .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), "at_risk")
           .when(F.col("f_score") >= 4, "loyal")
           .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), "new")
           .when((F.col("r_score") <= 2) & (F.col("f_score") <= 2), "hibernating")
           .otherwise("regular"))
    names = customers.select("customer_id", "name")
    return (scored.withColumn("segment", seg).join(names, "customer_id", "left")
            .select("customer_id", "name", "recency_days", "orders", "revenue", "r_score", "f_score",
                    "m_score", "segment"))


def monthly_revenue_forecast(orders: DataFrame, items: DataFrame, horizon: int = 6) -> DataFrame:
    """Linear-trend forecast of monthly revenue per status for the next months.

    Monthly revenue per normalized status is fitted with least squares over a
    month index (``regr_slope`` / ``regr_intercept`` aggregates); the fit is
    extended ``horizon`` months past the last month with data.
    """
    from ledgerline.operators.orders import monthly_revenue_by_status

    monthly = monthly_revenue_by_status(orders, items)
    idx = (F.year("month") * 12 + F.month("month") - 1).cast("double")
    monthly = monthly.withColumn("m_idx", idx).withColumn("rev", F.col("revenue").cast("double"))
    last_idx = monthly.agg(F.max("m_idx")).first()[0]
    if last_idx is None:
        return monthly.select(F.col("status"), F.col("month"), F.lit(None).cast(REVENUE_TYPE).alias(
            "forecast_revenue"), F.lit(0).cast("long").alias("months_fitted"),
            F.lit(None).cast("double").alias("slope")).limit(0)
    fit = monthly.groupBy("status").agg(
        F.regr_slope("rev", "m_idx").alias("slope"), F.regr_intercept("rev", "m_idx").alias("intercept"),
        F.count(F.lit(1)).alias("months_fitted"), F.avg("rev").alias("mean_rev"))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.lit(last_idx) + F.col("step")
    value = F.when(F.col("slope").isNull(), F.col("mean_rev")) \
        .otherwise(F.col("intercept") + F.col("slope") * target)
    month = F.make_date((target / 12).cast("int"), (target % 12 + 1).cast("int"), F.lit(1))
    return ahead.select("status", month.alias("month"),
                        F.greatest(value, F.lit(0.0)).cast(REVENUE_TYPE).alias("forecast_revenue"),
                        "months_fitted", "slope")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of the month's new customers ordered.

    Orders shrink to one row per customer and month before any window runs, so
    the busiest customer has one row per month of the data. Orders without a
    customer or a date are left out.
    """
    active = (orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", months.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
