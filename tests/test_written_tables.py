"""The tables that jobs write, read back and compared with the stored tables and the jobs' outcomes."""

import pytest

from ledgerline.operators import changes as ch
from ledgerline.plans import changes, integrity
from ledgerline.sources.tables import read_table
from tests.helpers import duck_rows, normalize

PAY = ("salary", "bonus", "comm")


@pytest.fixture
def written(spark, tiny_dir, tmp_path, monkeypatch):
    """Runs a job and gives its outcomes and a reader of what it wrote."""
    for module in (changes, integrity):
        monkeypatch.setattr(module, "run_dir", lambda spark, job: f"{tmp_path}/{job}")

    def run(job):
        outcomes = job(spark, tiny_dir).collect()
        return outcomes, lambda name: [r.asDict() for r in spark.read.parquet(f"{tmp_path}/{job.__name__}/{name}").collect()]

    return run


@pytest.fixture
def stored(spark, tiny_dir):
    return lambda name: [r.asDict() for r in read_table(spark, tiny_dir, name).collect()]


def rows(dicts, columns=None):
    return normalize([tuple(r[c] for c in columns or r) for r in dicts])


def by_key(dicts, key):
    return {r[key]: r for r in dicts}


def test_new_orders_join_the_old_ones(written, stored):
    outcomes, table = written(changes.add_orders_batch)
    new = [(r.new_order_id, r.customer_id, ch.ORDER_STATUS, ch.ORDER_SALESMAN, r.order_date) for r in outcomes if r.status == "applied"]
    assert new and rows(table("customer_orders")) == rows(stored("customer_orders")) + normalize(new)


def test_hired_staff_join_the_old_ones(written, stored):
    outcomes, table = written(changes.staff_hiring)
    staff, old = table("staff"), stored("staff")
    hired = by_key([r for r in staff if r["dept"] == 90], "id")
    ids = {r.new_id: r.stored_job for r in outcomes if r.status == "applied"}
    assert ids and ids.keys() <= hired.keys() and len(staff) == len(old) + len(ids)
    assert all((hired[i]["years"], hired[i]["job"]) == (1, job) for i, job in ids.items())
    assert rows([r for r in staff if r["id"] not in ids]) == rows(old)


def test_guarded_inserts_write_staff_and_refusals(written, stored):
    outcomes, table = written(changes.staff_insert_guard)
    status = [r.status for r in outcomes]
    assert len(table("staff")) == len(stored("staff")) + status.count("applied")
    assert len(table("staff_audit")) == status.count("invalid_job") > 0


def test_commissions_end_at_the_last_call(written, stored):
    outcomes, table = written(changes.comm_change_audit)
    staff = by_key(stored("staff"), "id")
    for r in sorted(outcomes, key=lambda r: r.seq):
        if r.status == "applied":
            staff[r.staff_id]["comm"] = r.newcomm
    assert rows(table("staff")) == rows(staff.values())
    logged = [(r.staff_id, r.oldcomm, r.newcomm) for r in outcomes if r.logged]
    assert logged and rows(table("staff_audit"), ("id", "oldcomm", "newcomm")) == normalize(logged)


def test_a_session_writes_the_staff_it_totals(written):
    totals, table = written(changes.staff_package_session)
    staff = by_key(table("staff"), "id")
    assert totals and all((r.salary, r.comm, r.job) == tuple(staff[r.id][c] for c in ("salary", "comm", "job")) for r in totals)
    assert len(table("staff_audit")) > 0


def test_education_levels_and_raises_reach_payroll_and_audit(written, stored):
    for job, change in ((changes.education_level_updates, lambda row, r: row.update(edlevel=r.new_level)),
                        (changes.rating_raises, lambda row, r: row.update({c: r[f"new_{c}"] for c in PAY}))):
        outcomes, table = written(job)
        payroll, applied = by_key(stored("payroll"), "empno"), [r for r in sorted(outcomes, key=lambda r: r.seq) if r.status == "applied"]
        for r in applied:
            change(payroll[r.empno], r)
        assert rows(table("payroll")) == rows(payroll.values())
        assert applied and {r["seq"] for r in table("app_audit")} == {r.seq for r in applied}


def test_removed_customers_leave_nothing_behind(written, stored, tiny_dir):
    _, table = written(integrity.customer_removal_cascade)
    gone = {r[0] for r in duck_rows("SELECT customer_id FROM call_log WHERE routine = 'remove_customer'", tiny_dir)[1]}
    orders = [r for r in stored("customer_orders") if r["customer_id"] not in gone]
    lost = {r["order_id"] for r in stored("customer_orders")} - {r["order_id"] for r in orders}
    assert rows(table("customers")) == rows([r for r in stored("customers") if r["customer_id"] not in gone])
    assert rows(table("customer_orders")) == rows(orders)
    assert rows(table("order_items")) == rows([r for r in stored("order_items") if r["order_id"] not in lost])


def test_orders_of_removed_salesmen_stay_without_one(written, stored):
    cleared, table = written(integrity.salesman_unassign)
    ids = {r.order_id for r in cleared}
    expected = [{**r, "salesman_id": None} if r["order_id"] in ids else r for r in stored("customer_orders")]
    assert rows(table("customer_orders")) == rows(expected)
