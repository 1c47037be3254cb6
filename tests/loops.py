"""Request-by-request loops: the routines' semantics, one call at a time.

The Spark jobs apply calls in bulk; these loops apply them one by one in seq
order, as the original single-row routines would, and serve as the expected
results.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb

TWO = Decimal("0.2")
QUARTER = Decimal("0.25")
FORTY = Decimal("0.4")


def rows(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("payroll", "staff", "call_log", "customers", "customer_orders", "employees"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def calls(data_dir: str, routines: list[str], where: str = "") -> list[dict]:
    names = ", ".join(f"'{r}'" for r in routines)
    return rows(data_dir, f"SELECT DISTINCT * FROM call_log WHERE routine IN ({names}) {where} ORDER BY seq")


def rule_ok(s, b, c) -> bool:
    if s is None or b is None or c is None:
        return False
    return b < s * TWO and c < s * QUARTER and b + c < s * FORTY


def plain(v) -> str:
    if v is None:
        return "NULL"
    t = format(v, "f")
    if "." in t:
        t = t.rstrip("0").rstrip(".")
    if t.startswith("0."):
        t = t[1:]
    elif t.startswith("-0."):
        t = "-" + t[2:]
    return t


def image(e, s, b, c) -> str:
    return f"EmpNO: {plain(e)}, Salary: {plain(s)}, Bonus: {plain(b)}, Comm: {plain(c)}"


def pay_changes(data_dir: str, where: str = ""):
    payroll = {r["empno"]: r for r in rows(data_dir, "SELECT * FROM payroll")}
    outcomes, audit = [], []
    for c in calls(data_dir, ["pay_insert", "pay_update", "pay_delete"], where):
        e, r = c["empno"], c["routine"]
        ok = rule_ok(c["salary"], c["bonus"], c["comm"])
        before = None
        if r == "pay_insert":
            st = "pay_rule" if not ok else "missing_key" if e is None else "duplicate_key" if e in payroll \
                else "applied"
            if st == "applied":
                payroll[e] = {"empno": e, "edlevel": None, "salary": c["salary"], "bonus": c["bonus"],
                              "comm": c["comm"]}
        elif r == "pay_update":
            st = "not_found" if e is None or e not in payroll else "pay_rule" if not ok else "applied"
            if st == "applied":
                p = payroll[e]
                before = image(e, p["salary"], p["bonus"], p["comm"])
                p.update(salary=c["salary"], bonus=c["bonus"], comm=c["comm"])
        else:
            st = "not_found" if e is None or e not in payroll else "applied"
            if st == "applied":
                del payroll[e]
        outcomes.append((c["seq"], r, e, st, -20001 if st == "pay_rule" else None))
        if st == "applied" and r != "pay_delete":
            audit.append((c["seq"], "A1_EMPLOYEE", "INSERT" if r == "pay_insert" else "UPDATE", c["user_name"],
                          c["user_name"], c["received_at"], c["client_ip"], c["client_host"], "Valid data supplied",
                          before if before is not None else "NULL", image(e, c["salary"], c["bonus"], c["comm"])))
    final = [(p["empno"], p["edlevel"], p["salary"], p["bonus"], p["comm"]) for p in payroll.values()]
    return outcomes, audit, final


LEVELS = {"H": 16, "C": 19, "U": 20, "M": 23, "P": 25}


def education(data_dir: str):
    payroll = {r["empno"]: r for r in rows(data_dir, "SELECT * FROM payroll")}
    out = []
    for c in calls(data_dir, ["update_education_level"]):
        e = c["empno"]
        if e is None or e not in payroll:
            out.append((c["seq"], e, "not_found", None, None))
            continue
        p = payroll[e]
        cur, lvl = p["edlevel"], LEVELS.get(c["edu_code"])
        if lvl is None:
            st = "invalid_code"
        elif cur is not None and lvl < cur:
            st = "cannot_reduce"
        elif not rule_ok(p["salary"], p["bonus"], p["comm"]):
            st = "pay_rule"
        else:
            st = "applied"
            p["edlevel"] = lvl
        out.append((c["seq"], e, st, cur, lvl if st == "applied" else None))
    return out


RATINGS = {1: (Decimal(10000), Decimal(300), Decimal("1.05")), 2: (Decimal(5000), Decimal(200), Decimal("1.02")),
           3: (Decimal(2000), Decimal(0), Decimal(1))}


def raises(data_dir: str):
    payroll = {r["empno"]: r for r in rows(data_dir, "SELECT * FROM payroll")}
    out = []
    for c in calls(data_dir, ["salary"]):
        e = c["empno"]
        if e is None or e not in payroll:
            out.append((c["seq"], e, "not_found") + (None,) * 6)
            continue
        p = payroll[e]
        s, b, m = p["salary"], p["bonus"], p["comm"]
        new = (None, None, None)
        if s is not None and s == 0:
            st = "zero_salary"
        elif c["rating"] not in RATINGS:
            st = "invalid_rating"
        else:
            ds, db, f = RATINGS[c["rating"]]
            ns = None if s is None else s + ds
            nb = None if b is None else b + db
            nm = None if (m is None or s is None) else (m * f * ns / s).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if not rule_ok(ns, nb, nm):
                st = "pay_rule"
            elif any(abs(v) >= 10 ** 7 for v in (ns, nb, nm)):
                st = "overflow"
            else:
                st = "applied"
                new = (ns, nb, nm)
                p.update(salary=ns, bonus=nb, comm=nm)
        out.append((c["seq"], e, st, s, b, m) + new)
    return out


def payroll_feed(data_dir: str, where: str = "", history: list | None = None):
    """All payroll-changing calls in seq order against one payroll table, each change checked by the pay rule.

    ``history`` takes each applied call with the employee's row after it.
    """
    payroll = {r["empno"]: dict(r) for r in rows(data_dir, "SELECT * FROM payroll")}
    outcomes, audit = [], []
    routines = ["pay_insert", "pay_update", "pay_delete", "update_education_level", "salary"]
    for c in calls(data_dir, routines, where):
        e, r = c["empno"], c["routine"]
        p = payroll.get(e) if e is not None else None
        st, before, after_vals, kind = None, None, None, None
        if r == "pay_insert":
            ok = rule_ok(c["salary"], c["bonus"], c["comm"])
            st = "pay_rule" if not ok else "missing_key" if e is None else "duplicate_key" if p else "applied"
            if st == "applied":
                payroll[e] = {"empno": e, "edlevel": None, "salary": c["salary"], "bonus": c["bonus"], "comm": c["comm"]}
                kind, before = "INSERT", "NULL"
        elif p is None:
            st = "not_found"
        elif r == "pay_update":
            if not rule_ok(c["salary"], c["bonus"], c["comm"]):
                st = "pay_rule"
            else:
                st, kind, before = "applied", "UPDATE", image(e, p["salary"], p["bonus"], p["comm"])
                p.update(salary=c["salary"], bonus=c["bonus"], comm=c["comm"])
        elif r == "pay_delete":
            st = "applied"
            del payroll[e]
        elif r == "update_education_level":
            lvl = LEVELS.get(c["edu_code"])
            if lvl is None:
                st = "invalid_code"
            elif p["edlevel"] is not None and lvl < p["edlevel"]:
                st = "cannot_reduce"
            elif not rule_ok(p["salary"], p["bonus"], p["comm"]):
                st = "pay_rule"
            else:
                st, kind, before = "applied", "UPDATE", image(e, p["salary"], p["bonus"], p["comm"])
                p["edlevel"] = lvl
        else:
            s, b, m = p["salary"], p["bonus"], p["comm"]
            if s is not None and s == 0:
                st = "zero_salary"
            elif c["rating"] not in RATINGS:
                st = "invalid_rating"
            else:
                ds, db, f = RATINGS[c["rating"]]
                ns = None if s is None else s + ds
                nb = None if b is None else b + db
                nm = None if (m is None or s is None) else (m * f * ns / s).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if not rule_ok(ns, nb, nm):
                    st = "pay_rule"
                elif any(abs(v) >= 10 ** 7 for v in (ns, nb, nm)):
                    st = "overflow"
                else:
                    st, kind, before = "applied", "UPDATE", image(e, s, b, m)
                    p.update(salary=ns, bonus=nb, comm=nm)
        outcomes.append((c["seq"], r, e, st, -20001 if st == "pay_rule" else None))
        if st == "applied" and history is not None:
            history.append((c["received_at"], c["seq"], e, dict(payroll[e]) if e in payroll else None))
        if kind:
            q = payroll[e]
            audit.append((c["seq"], kind, before, image(e, q["salary"], q["bonus"], q["comm"])))
    return outcomes, audit
