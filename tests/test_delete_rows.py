import pytest

from ledgerline.operators.tables import delete_rows, table_after_delete
from ledgerline.plans.integrity import ORDER_TABLES
from ledgerline.schema import LONG, SPECS, ForeignKey, TableSpec
from ledgerline.sources.tables import read_table


def test_nothing_refers_to_a_deleted_row_and_deleting_again_changes_nothing(spark, tiny_dir, tmp_path):
    tables = {name: read_table(spark, tiny_dir, name) for name in ORDER_TABLES}
    boss = tables["employees"].where("manager_id IS NULL").select("employee_id").limit(1)
    keys = {"employees": boss, "products": tables["products"].where("product_id % 3 = 0")}
    assert delete_rows(tables, keys, f"{tmp_path}/first").count() > 0
    changed = ("products", "inventories", "employees", "customer_orders", "order_items")
    left = {**tables, **{name: table_after_delete(spark, f"{tmp_path}/first", name) for name in changed}}
    for name, table in left.items():
        assert table.columns == tables[name].columns
        for fk in SPECS[name].foreign_keys:
            gone = tables[fk.parent].select(fk.parent_column).subtract(left[fk.parent].select(fk.parent_column))
            assert table.join(gone, table[fk.column] == gone[fk.parent_column], "left_semi").isEmpty()
    assert delete_rows(left, keys, f"{tmp_path}/second").count() == 0


def test_a_loop_of_managers_goes_as_a_whole_and_a_deep_chain_too(spark, tmp_path):
    chain = [(i, i - 1) for i in range(2, 300)]
    staff = spark.createDataFrame([(1, None), *chain, (1001, 1002), (1002, 1001), (1003, 1001), (5000, 6000)], "employee_id long, manager_id long")
    spec = TableSpec("employees", (("employee_id", LONG), ("manager_id", LONG)), ("employee_id",),
                     foreign_keys=(ForeignKey("manager_id", "employees", "employee_id"),))
    keys = spark.createDataFrame([(5,), (1002,), (None,), (77777,)], "employee_id long")
    delete_rows({"employees": staff}, {"employees": keys}, str(tmp_path), {"employees": spec})
    left = {r.employee_id for r in table_after_delete(spark, str(tmp_path), "employees").collect()}
    assert left == {1, 2, 3, 4, 5000}


def test_tables_in_a_ring_are_refused(spark, tmp_path):
    a = TableSpec("a", (("id", LONG), ("b", LONG)), ("id",), foreign_keys=(ForeignKey("b", "b", "id"),))
    b = TableSpec("b", (("id", LONG), ("a", LONG)), ("id",), foreign_keys=(ForeignKey("a", "a", "id"),))
    rows = spark.createDataFrame([], "id long, a long, b long")
    with pytest.raises(ValueError):
        delete_rows({"a": rows, "b": rows}, {"a": rows}, str(tmp_path), {"a": a, "b": b})
