"""Constraint checks, the validated load, delete propagation and hierarchy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import hierarchy as hier
from ledgerline.operators import integrity as integ
from ledgerline.operators.orders import order_totals
from ledgerline.operators.tables import cascade_delete, delete_rows, widen_column
from ledgerline.schema import LOAD_ORDER, SPECS
from ledgerline.session import run_dir, shared_dir
from ledgerline.sources.calls import read_calls
from ledgerline.sources.tables import read_table, typed_scan


def _key_text_sql(spec) -> str:
    return "concat_ws('|', " + ", ".join(f"CAST({k} AS VARCHAR)" for k in spec.key) + ")"


def _missing_sql(spec, col) -> str:
    from pyspark.sql import types as T

    dtype = dict(spec.columns)[col]
    return f"({col} IS NULL OR {col} = '')" if isinstance(dtype, T.StringType) else f"{col} IS NULL"


# Reference SQL (DuckDB dialect), generated from the same declared specs.
NOT_NULL_CHECK_SQL = "\nUNION\n".join(
    f"SELECT '{s.name}' AS table_name, {_key_text_sql(s)} AS row_key, '{c}' AS column_name "
    f"FROM {s.name} WHERE {_missing_sql(s, c)}"
    for s in SPECS.values() for c in s.required)

DOMAIN_CHECK_SQL = "\nUNION\n".join(
    [f"SELECT '{s.name}' AS table_name, {_key_text_sql(s)} AS row_key, '{c}' AS column_name, "
     f"'too_long' AS reason FROM {s.name} WHERE length({c}) > {n}"
     for s in SPECS.values() for c, n in s.widths.items()]
    + [f"SELECT '{s.name}', {_key_text_sql(s)}, '{c}', 'too_many_digits' FROM {s.name} "
       f"WHERE abs(CAST({c} AS HUGEINT)) >= {10 ** p}"
       for s in SPECS.values() for c, p in s.digits.items()])

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {_key_text_sql(s)} AS row_key, COUNT(*) AS n, 'duplicate' AS reason "
    f"FROM {s.name} WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in s.key)
    + f" GROUP BY {', '.join(s.key)} HAVING COUNT(*) > 1\nUNION ALL\n"
    f"SELECT '{s.name}', NULL, COUNT(*), 'null_key' FROM {s.name} WHERE "
    + " OR ".join(f"{k} IS NULL" for k in s.key) + " HAVING COUNT(*) > 0"
    for s in SPECS.values())

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS child_table, '{fk.column}' AS column_name, CAST({fk.column} AS VARCHAR) AS missing_value, "
    f"COUNT(*) AS n FROM {s.name} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL) GROUP BY {fk.column}"
    for s in SPECS.values() for fk in s.foreign_keys)

def _typed_sql(spec, col) -> str:
    """A column as the typed reader sees it: '' is NULL for strings."""
    from pyspark.sql import types as T

    return f"NULLIF({col}, '')" if isinstance(dict(spec.columns)[col], T.StringType) else col


_LOAD_RULES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{s.name}' AS table_name, 'primary_key' AS rule, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations "
     f"FROM (SELECT COUNT(*) AS n, bool_or(" + " OR ".join(f"k{i} IS NULL" for i in range(len(s.key)))
     + ") AS nk FROM (SELECT " + ", ".join(f"{_typed_sql(s, k)} AS k{i}" for i, k in enumerate(s.key))
     + f" FROM {s.name}) GROUP BY " + ", ".join(f"k{i}" for i in range(len(s.key))) + ") WHERE nk OR n > 1"
     for s in SPECS.values()]
    + [f"SELECT '{s.name}', 'not_null', COUNT(*) FROM {s.name} WHERE "
       + " OR ".join(_missing_sql(s, c) for c in s.required)
       for s in SPECS.values() if s.required]
    + [f"SELECT '{s.name}', 'foreign_key:{fk.column}', COUNT(*) FROM {s.name} WHERE {_typed_sql(s, fk.column)} "
       f"IS NOT NULL AND {_typed_sql(s, fk.column)} NOT IN (SELECT {_typed_sql(SPECS[fk.parent], fk.parent_column)} "
       f"FROM {fk.parent} WHERE {_typed_sql(SPECS[fk.parent], fk.parent_column)} IS NOT NULL)"
       for s in SPECS.values() for fk in s.foreign_keys])
LOAD_VALIDATE_PUBLISH_SQL = (f"WITH r AS ({_LOAD_RULES_SQL})\nSELECT table_name, rule, violations, "
                             "(SELECT SUM(violations) FROM r) = 0 AS published FROM r")

TYPED_SCAN_CUSTOMERS_SQL = """
SELECT customer_id, NULLIF(name, '') AS name, NULLIF(address, '') AS address, NULLIF(website, '') AS website,
       credit_limit FROM customers
"""

STAFF_NAME_WIDTH_CHECK_SQL = "SELECT id, CAST(length(name) AS INTEGER) AS name_length FROM staff WHERE length(name) > 50"

CUSTOMER_REMOVAL_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM call_log WHERE routine = 'remove_customer' AND customer_id IS NOT NULL),
     gone AS (SELECT order_id FROM customer_orders WHERE customer_id IN (SELECT customer_id FROM ids))
SELECT 'customers' AS table_name, COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids)) AS rows_removed,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids)) AS rows_left FROM customers
UNION ALL
SELECT 'customer_orders', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids)),
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids)) FROM customer_orders
UNION ALL
SELECT 'order_items', COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)),
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM gone)) FROM order_items
"""

_WALK_SQL = """
WITH RECURSIVE walk(employee_id, chain, nxt) AS (
  SELECT employee_id, [employee_id], manager_id FROM employees
  UNION ALL
  SELECT w.employee_id, list_append(w.chain, e.employee_id), e.manager_id
  FROM walk w JOIN employees e ON e.employee_id = w.nxt
  WHERE NOT list_contains(w.chain, e.employee_id)
),
ends AS (
  SELECT w.employee_id, w.chain, w.nxt,
         CASE WHEN w.nxt IS NULL THEN 'root'
              WHEN w.nxt NOT IN (SELECT employee_id FROM employees) THEN 'orphan' ELSE 'cycle' END AS e_end
  FROM walk w
  WHERE w.nxt IS NULL OR w.nxt NOT IN (SELECT employee_id FROM employees) OR list_contains(w.chain, w.nxt)
)
"""

ORG_LEVELS_SQL = _WALK_SQL + """
SELECT employee_id, CAST(CASE WHEN e_end = 'root' THEN len(chain) - 1 END AS INTEGER) AS level,
       CASE WHEN e_end = 'root' THEN chain[len(chain)] END AS root_id, e_end = 'root' AS complete FROM ends
"""

MANAGEMENT_CHAINS_SQL = _WALK_SQL + "SELECT employee_id, chain, e_end = 'root' AS complete FROM ends"

BROKEN_CHAIN_REPORT_SQL = _WALK_SQL + """
SELECT employee_id, e_end AS reason,
       CASE WHEN e_end = 'orphan' THEN nxt
            ELSE list_min(chain[list_position(chain, nxt):]) END AS blocking_id
FROM ends WHERE e_end <> 'root'
"""

SPAN_OF_CONTROL_SQL = _WALK_SQL + """
, anc AS (SELECT employee_id, unnest(chain[2:]) AS ancestor_id FROM ends)
SELECT e.employee_id,
       (SELECT COUNT(*) FROM employees d WHERE d.manager_id = e.employee_id) AS direct_reports,
       (SELECT COUNT(*) FROM anc WHERE anc.ancestor_id = e.employee_id) AS total_reports
FROM employees e
"""

TEAM_REVENUE_ROLLUP_SQL = _WALK_SQL + """
, items AS (SELECT DISTINCT order_id, item_id, product_id, quantity, unit_price FROM order_items),
  own AS (SELECT o.salesman_id AS employee_id, SUM(i.quantity * i.unit_price) AS own_revenue
          FROM customer_orders o JOIN items i ON i.order_id = o.order_id
          WHERE o.salesman_id IN (SELECT employee_id FROM employees) GROUP BY 1),
  anc AS (SELECT employee_id, unnest(chain) AS ancestor_id FROM ends),
  team AS (SELECT anc.ancestor_id AS employee_id, SUM(own.own_revenue) AS team_revenue
           FROM anc JOIN own ON own.employee_id = anc.employee_id GROUP BY 1)
SELECT e.employee_id, CAST(COALESCE(own.own_revenue, 0) AS DECIMAL(38,4)) AS own_revenue,
       CAST(COALESCE(team.team_revenue, 0) AS DECIMAL(38,4)) AS team_revenue
FROM employees e LEFT JOIN own ON own.employee_id = e.employee_id LEFT JOIN team ON team.employee_id = e.employee_id
"""

EMPLOYEE_SUBTREE_REMOVAL_SQL = """
WITH RECURSIVE req AS (
  SELECT DISTINCT employee_id FROM call_log WHERE routine = 'remove_employee' AND employee_id IS NOT NULL
    AND employee_id IN (SELECT employee_id FROM employees)),
walk(employee_id, requested_id, depth, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM req
  UNION ALL
  SELECT e.employee_id, w.requested_id, w.depth + 1, list_append(w.path, e.employee_id)
  FROM walk w JOIN employees e ON e.manager_id = w.employee_id
  WHERE e.employee_id NOT IN (SELECT employee_id FROM req) AND NOT list_contains(w.path, e.employee_id)
)
SELECT employee_id, requested_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

SALESMAN_UNASSIGN_SQL = EMPLOYEE_SUBTREE_REMOVAL_SQL.replace(
    "SELECT employee_id, requested_id, CAST(depth AS INTEGER) AS depth FROM walk",
    "SELECT order_id, salesman_id AS old_salesman_id FROM customer_orders "
    "WHERE salesman_id IN (SELECT employee_id FROM walk)")

ORDER_TABLES = ("regions", "countries", "warehouses", "products", "inventories", "customers", "employees",
                "customer_orders", "order_items")

_GONE = {"regions": "region_id = 1", "countries": "region_id IN (SELECT region_id FROM gone_regions)",
         "warehouses": "country_id IN (SELECT country_id FROM gone_countries)", "products": "category_id = 5",
         "inventories": "product_id IN (SELECT product_id FROM gone_products) "
                        "OR warehouse_id IN (SELECT warehouse_id FROM gone_warehouses)",
         "customers": "customer_id IN (SELECT customer_id FROM call_log WHERE routine = 'remove_customer')",
         "employees": "employee_id IN (SELECT employee_id FROM walk)",
         "customer_orders": "customer_id IN (SELECT customer_id FROM gone_customers)",
         "order_items": "order_id IN (SELECT order_id FROM gone_customer_orders) "
                        "OR product_id IN (SELECT product_id FROM gone_products)"}
SCHEMA_CASCADE_DELETE_SQL = (
    "WITH RECURSIVE walk(employee_id) AS (SELECT employee_id FROM employees WHERE employee_id IN "
    "(SELECT employee_id FROM call_log WHERE routine = 'remove_employee') UNION "
    "SELECT e.employee_id FROM walk w JOIN employees e ON e.manager_id = w.employee_id),\n"
    + ",\n".join(f"gone_{t} AS (SELECT * FROM {t} WHERE {rule})" for t, rule in _GONE.items())
    + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {_key_text_sql(SPECS[t])} AS row_key, 'deleted' AS action, COUNT(*) AS n FROM gone_{t} GROUP BY 2"
        for t in ORDER_TABLES)
    + "\nUNION ALL\nSELECT 'customer_orders', CAST(order_id AS VARCHAR), 'cleared', COUNT(*) FROM customer_orders "
      "WHERE salesman_id IN (SELECT employee_id FROM walk) AND order_id NOT IN (SELECT order_id FROM gone_customer_orders) GROUP BY 2")


def _tables(spark: SparkSession, data_dir: str, typed: bool = False) -> dict[str, DataFrame]:
    reader = typed_scan if typed else read_table
    return {name: reader(spark, data_dir, name) for name in LOAD_ORDER}


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing required value, one row per row and column."""
    return integ.not_null_findings(_tables(spark, data_dir))


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that break declared widths or digit limits."""
    return integ.domain_findings(_tables(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and NULL primary keys across the declared tables."""
    return integ.primary_key_findings(_tables(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values that name no parent, for every declared foreign key."""
    return integ.foreign_key_findings(_tables(spark, data_dir))


def load_validate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed tables, count violations per rule, publish only a clean load.

    The violation report is written first; the tables are written to a new
    location only when every count is 0.
    """
    tables = _tables(spark, data_dir, typed=True)
    counts = integ.violation_counts(tables)
    out = run_dir(spark, "load_validate_publish")
    counts.write.parquet(f"{out}/violations")
    report = spark.read.parquet(f"{out}/violations")
    clean = report.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0] == 0
    if clean:
        for name, df in tables.items():
            df.write.parquet(f"{out}/published/{name}")
    return report.select("table_name", "rule", "violations", F.lit(clean).alias("published"))


def typed_scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in declared column order and types, '' read as NULL."""
    return typed_scan(spark, data_dir, "customers")


def staff_name_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names over 50 characters; when none, staff is written with the narrower declared width."""
    staff = read_table(spark, data_dir, "staff")
    new_spec, too_long = widen_column(staff, SPECS["staff"], "name", 50)
    if new_spec is not None:
        out = run_dir(spark, "staff_name_width_check")
        staff.withMetadata("name", {"max_length": new_spec.widths["name"]}).write.parquet(f"{out}/staff")
    return too_long


def customer_removal_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove customers named by remove_customer calls with their orders and items."""
    ids = read_calls(spark, data_dir, "remove_customer").select("customer_id")
    tables = {t: read_table(spark, data_dir, t) for t in ("customers", "customer_orders", "order_items")}
    split = cascade_delete(tables, "customers", ids)
    out = run_dir(spark, "customer_removal_cascade")
    rows = []
    for name, (_, kept) in split.items():
        kept.write.parquet(f"{out}/{name}")
        # Every stored row is either removed or kept, so one write and two counts suffice.
        left = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, tables[name].count() - left, left))
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")


def org_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and root of every employee in the management hierarchy."""
    shared_dir(spark)
    return hier.org_levels(read_table(spark, data_dir, "employees"))


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's list of managers up to the top."""
    shared_dir(spark)
    return hier.management_chains(hier.manager_chains(read_table(spark, data_dir, "employees")))


def broken_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose chain ends at a missing manager or loops."""
    shared_dir(spark)
    return hier.broken_chains(read_table(spark, data_dir, "employees"))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports of every employee."""
    shared_dir(spark)
    return hier.span_of_control(read_table(spark, data_dir, "employees"))


def team_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's own sales and those of everyone below them."""
    shared_dir(spark)
    employees = read_table(spark, data_dir, "employees")
    orders = read_table(spark, data_dir, "customer_orders").filter(F.col("salesman_id").isNotNull())
    totals = order_totals(orders, read_table(spark, data_dir, "order_items"), ["salesman_id"])
    own = (totals.join(employees.select(F.col("employee_id").alias("salesman_id")), "salesman_id", "left_semi")
           .groupBy(F.col("salesman_id").alias("employee_id")).agg(F.sum("total").alias("own_revenue")))
    return hier.team_revenue(employees, own)


def removed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    calls = read_calls(spark, data_dir, "remove_employee")
    return hier.subtree_removal(read_table(spark, data_dir, "employees"), calls)


def employee_subtree_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove requested employees and everyone below them; write the remaining employees."""
    removed = removed_employees(spark, data_dir)
    out = run_dir(spark, "employee_subtree_removal")
    removed.write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    (read_table(spark, data_dir, "employees").join(removed.select("employee_id"), "employee_id", "left_anti")
     .write.parquet(f"{out}/employees"))
    return removed


def salesman_unassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the salesman of orders sold by removed employees; the orders stay."""
    removed = removed_employees(spark, data_dir).select(F.col("employee_id").alias("salesman_id"),
                                                        F.lit(True).alias("_gone"))
    flagged = read_table(spark, data_dir, "customer_orders").join(removed, "salesman_id", "left")
    out = run_dir(spark, "salesman_unassign")
    gone = F.col("_gone").isNotNull()
    changes = flagged.filter(gone).select("order_id", F.col("salesman_id").alias("old_salesman_id"))
    changes.write.parquet(f"{out}/changes")
    (flagged.select("order_id", "customer_id", "status",
                    F.when(gone, F.lit(None)).otherwise(F.col("salesman_id")).cast("long").alias("salesman_id"),
                    "order_date")
     .write.parquet(f"{out}/customer_orders"))
    return spark.read.parquet(f"{out}/changes")


def schema_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a region, a product category and the customers and employees named by removal calls, with all that hangs on them."""
    tables = {name: read_table(spark, data_dir, name) for name in ORDER_TABLES}
    keys = {"regions": spark.range(1, 2).select(F.col("id").alias("region_id")),
            "products": tables["products"].where("category_id = 5"),
            "customers": read_calls(spark, data_dir, "remove_customer"),
            "employees": read_calls(spark, data_dir, "remove_employee")}
    return delete_rows(tables, keys, run_dir(spark, "schema_cascade_delete"))
