"""Text outputs checked against plain Python renderings of the same rows."""

from decimal import ROUND_HALF_UP, Decimal

from ledgerline.plans import orders as order_plans
from ledgerline.plans import workforce as staff_plans
from tests.helpers import duck_rows


def _plain(v: Decimal) -> str:
    t = format(v, "f")
    if "." in t:
        t = t.rstrip("0").rstrip(".")
    return t[1:] if t.startswith("0.") else ("-" + t[2:] if t.startswith("-0.") else t)


def _report(order_id, customer_id, items):
    lines = [f"Order ID: {order_id}", f"Customer ID: {customer_id}", "Item ID | Product ID | Quantity | Unit Price"]
    total = Decimal(0)
    for item_id, product_id, q, p in sorted(set(items)):
        lines.append(f"{item_id} | {product_id} | {_plain(q)} | {p.quantize(Decimal('0.01'), ROUND_HALF_UP):.2f}")
        total += q * p
    lines.append(f"Total Order Price: {total.quantize(Decimal('0.01'), ROUND_HALF_UP):.2f}")
    return "\n".join(lines)


def _check_reports(spark, d):
    got = {r["order_id"]: r["report"] for r in order_plans.order_reports(spark, d).collect()}
    _, ids = duck_rows("SELECT DISTINCT order_id FROM call_log WHERE routine = 'display_order' "
                       "AND order_id IS NOT NULL", d)
    _, heads = duck_rows("SELECT order_id, customer_id FROM customer_orders", d)
    _, items = duck_rows("SELECT order_id, item_id, product_id, quantity, unit_price FROM order_items", d)
    head = dict(heads)
    by_order = {}
    for o, *rest in items:
        by_order.setdefault(o, []).append(tuple(rest))
    assert set(got) == {i for (i,) in ids}
    for (oid,) in ids:
        if oid not in head:
            assert got[oid] == f"Error: Order ID {oid} does not exist."
        else:
            assert got[oid] == _report(oid, head[oid], by_order.get(oid, [])), oid


def test_order_reports_small(spark, small_dir):
    _check_reports(spark, small_dir)


def test_order_reports_odd(spark, odd_dir):
    _check_reports(spark, odd_dir)


def _alternate(name: str) -> str:
    out = []
    for i, c in enumerate(name):
        m = c.upper() if i % 2 == 0 else c.lower()
        out.append(m if len(m) == 1 else c)
    return "".join(out)


def test_alternating_case_names(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r["seq"]: tuple(r) for r in staff_plans.alternating_case_names(spark, d).collect()}
        _, calls = duck_rows("SELECT DISTINCT seq, staff_id FROM call_log WHERE routine = 'fun_name'", d)
        _, staff = duck_rows("SELECT id, name FROM staff", d)
        names = dict(staff)
        assert len(got) == len(calls)
        for seq, sid in calls:
            if sid in names:
                n = names[sid]
                assert got[seq] == (seq, sid, None if n is None else _alternate(n), "found", None)
            else:
                assert got[seq] == (seq, sid, None, "not_found", -20005)
