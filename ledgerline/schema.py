"""Declared shape of the order, stock and workforce tables.

Each spec names the columns in declared order with their Spark types, the
primary key, the required (NOT NULL) columns, declared string widths and whole
number digit limits, and the foreign keys. The integrity jobs and the typed
reader are driven entirely by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()
MONEY = T.DecimalType(9, 2)
QTY = T.DecimalType(8, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    #: What becomes of a child row when its parent is deleted: 'cascade' or 'set_null'.
    on_delete: str = "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    digits: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


# Declared widths and digit limits of the order schema, the staff table after
# its name column is narrowed to 50, and the required columns.
SPECS: dict[str, TableSpec] = {
    "regions": TableSpec(
        "regions", (("region_id", LONG), ("region_name", STR)),
        key=("region_id",), required=("region_name",), widths={"region_name": 50}),
    "countries": TableSpec(
        "countries", (("country_id", STR), ("country_name", STR), ("region_id", LONG)),
        key=("country_id",), required=("country_name",), widths={"country_name": 40},
        foreign_keys=(ForeignKey("region_id", "regions", "region_id"),)),
    "warehouses": TableSpec(
        "warehouses", (("warehouse_id", LONG), ("warehouse_name", STR), ("address", STR),
                       ("postal_code", STR), ("city", STR), ("state", STR), ("country_id", STR)),
        key=("warehouse_id",), required=("address",),
        widths={"warehouse_name": 255, "address": 255, "postal_code": 20, "city": 50, "state": 50},
        foreign_keys=(ForeignKey("country_id", "countries", "country_id"),)),
    "products": TableSpec(
        "products", (("product_id", LONG), ("product_name", STR), ("description", STR),
                     ("standard_cost", MONEY), ("list_price", MONEY), ("category_id", LONG)),
        key=("product_id",), required=("product_name", "category_id"),
        widths={"product_name": 255, "description": 2000}),
    "inventories": TableSpec(
        "inventories", (("product_id", LONG), ("warehouse_id", LONG), ("quantity", LONG)),
        key=("product_id", "warehouse_id"), required=("quantity",), digits={"quantity": 8},
        foreign_keys=(ForeignKey("product_id", "products", "product_id"),
                      ForeignKey("warehouse_id", "warehouses", "warehouse_id"))),
    "customers": TableSpec(
        "customers", (("customer_id", LONG), ("name", STR), ("address", STR), ("website", STR),
                      ("credit_limit", T.DecimalType(8, 2))),
        key=("customer_id",), required=("name",),
        widths={"name": 255, "address": 255, "website": 255}),
    "employees": TableSpec(
        "employees", (("employee_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
                      ("phone", STR), ("hire_date", TS_NTZ), ("manager_id", LONG), ("job_title", STR)),
        key=("employee_id",),
        required=("first_name", "last_name", "email", "phone", "hire_date", "job_title"),
        widths={"first_name": 255, "last_name": 255, "email": 255, "phone": 50, "job_title": 255},
        foreign_keys=(ForeignKey("manager_id", "employees", "employee_id"),)),
    "customer_orders": TableSpec(
        "customer_orders", (("order_id", LONG), ("customer_id", LONG), ("status", STR),
                            ("salesman_id", LONG), ("order_date", TS_NTZ)),
        key=("order_id",), required=("customer_id", "status", "order_date"),
        widths={"status": 20}, digits={"customer_id": 6, "salesman_id": 6},
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                      ForeignKey("salesman_id", "employees", "employee_id", on_delete="set_null"))),
    "order_items": TableSpec(
        "order_items", (("order_id", LONG), ("item_id", LONG), ("product_id", LONG),
                        ("quantity", QTY), ("unit_price", QTY)),
        key=("order_id", "item_id"), required=("product_id", "quantity", "unit_price"),
        digits={"order_id": 12, "item_id": 12, "product_id": 12},
        foreign_keys=(ForeignKey("order_id", "customer_orders", "order_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "payroll": TableSpec(
        "payroll", (("empno", LONG), ("edlevel", INT), ("salary", MONEY), ("bonus", MONEY),
                    ("comm", MONEY)),
        key=("empno",)),
    "staff": TableSpec(
        "staff", (("id", LONG), ("name", STR), ("job", STR), ("salary", MONEY), ("comm", MONEY),
                  ("dept", INT), ("years", INT)),
        key=("id",), widths={"name": 50}),
}

# The order schema as its INSERT dumps hold it: warehouses have their address in
# a table of locations, and categories and contacts have tables of their own.
ORDER_SCHEMA: dict[str, TableSpec] = {spec.name: spec for spec in (
    SPECS["regions"],
    SPECS["countries"],
    TableSpec("locations", (("location_id", LONG), ("address", STR), ("postal_code", STR), ("city", STR), ("state", STR),
                            ("country_id", STR)),
              key=("location_id",), required=("address",), widths={"address": 255, "postal_code": 20, "city": 50, "state": 50},
              foreign_keys=(ForeignKey("country_id", "countries", "country_id"),)),
    TableSpec("warehouses", (("warehouse_id", LONG), ("warehouse_name", STR), ("location_id", LONG)),
              key=("warehouse_id",), widths={"warehouse_name": 255}, digits={"location_id": 12},
              foreign_keys=(ForeignKey("location_id", "locations", "location_id"),)),
    SPECS["employees"],
    TableSpec("product_categories", (("category_id", LONG), ("category_name", STR)),
              key=("category_id",), required=("category_name",), widths={"category_name": 255}),
    replace(SPECS["products"], foreign_keys=(ForeignKey("category_id", "product_categories", "category_id"),)),
    SPECS["customers"],
    TableSpec("contacts", (("contact_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR), ("phone", STR),
                           ("customer_id", LONG)),
              key=("contact_id",), required=("first_name", "last_name", "email"),
              widths={"first_name": 255, "last_name": 255, "email": 255, "phone": 20},
              foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),)),
    replace(SPECS["customer_orders"], name="orders"),
    replace(SPECS["order_items"], foreign_keys=(ForeignKey("order_id", "orders", "order_id"),
                                                ForeignKey("product_id", "products", "product_id"))),
    SPECS["inventories"],
)}

# Tables in the order a load may check them: parents before children.
LOAD_ORDER = ("regions", "countries", "warehouses", "products", "inventories", "customers",
              "employees", "customer_orders", "order_items", "payroll", "staff")

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("seq", LONG), T.StructField("received_at", TS), T.StructField("requested_at", TS),
    T.StructField("routine", STR), T.StructField("customer_id", LONG),
    T.StructField("product_id", LONG), T.StructField("order_id", LONG),
    T.StructField("employee_id", LONG), T.StructField("empno", LONG),
    T.StructField("staff_id", LONG), T.StructField("name", STR), T.StructField("job", STR),
    T.StructField("salary", MONEY), T.StructField("bonus", MONEY), T.StructField("comm", MONEY),
    T.StructField("edu_code", STR), T.StructField("rating", INT), T.StructField("dept", INT),
    T.StructField("years", INT), T.StructField("user_name", STR), T.StructField("client_ip", STR),
    T.StructField("client_host", STR),
])

STAFF_AUDIT_SCHEMA = T.StructType([
    T.StructField("id", LONG), T.StructField("action", STR), T.StructField("incjob", STR),
    T.StructField("oldcomm", MONEY), T.StructField("newcomm", MONEY),
])

APP_AUDIT_COLUMNS = ("seq", "table_name", "transaction_name", "a_current_user", "a_session_user",
                     "transaction_date_time", "client_ip_address", "client_host_name",
                     "exception_msg", "current_values", "supplied_values")
