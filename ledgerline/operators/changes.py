"""Rule-driven changes to orders, staff and payroll, applied in bulk.

Every routine call is one row of a request table with a unique ``seq`` that
fixes its order. A job returns one outcome per request and the rows to write;
tables are never changed in place.

Calls of the same key that depend on each other are resolved with ordered
scans (``ordered_scan``) whenever the dependency is associative: an insert or
delete fixes whether a row exists afterwards whatever its outcome, an
education level only ever rises, a commission update always applies to a
known member. Those scans split hot keys by ``seq`` range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.pay import PAY_RULE_ERROR, pay_rule_ok
from ledgerline.functions.text import plain_number, title_case_word
from ledgerline.operators.scan import Scan, ordered_scan, seq_bucket
from ledgerline.operators.tables import assign_identity
from ledgerline.operators.staff import HIRE_BAD_JOB, INSERT_BAD_JOB, commission_rate, commissioned, job_is_valid

SEQ_BUCKET = 1 << 16

# Fixed values the routines write.
ORDER_SALESMAN = 56
ORDER_STATUS = "Shipped"
HIRE_DEPT = 90
HIRE_YEARS = 1
HIRE_ID_STEP = 10
AUDIT_TABLE = "A1_EMPLOYEE"
AUDIT_MESSAGE = "Valid data supplied"
# Education codes (case and blanks matter) and the levels they stand for.
EDUCATION_LEVELS = {"H": 16, "C": 19, "U": 20, "M": 23, "P": 25}


def _key_flags(table: DataFrame, key: str, as_name: str) -> DataFrame:
    return table.select(F.col(key).alias(as_name), F.lit(True).alias("_known")).dropDuplicates([as_name])


# ---------------------------------------------------------------- orders


def add_orders(calls: DataFrame, orders: DataFrame, customers: DataFrame, employees: DataFrame,
               salesman: int = ORDER_SALESMAN, order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """add_order calls -> (outcomes, new order rows).

    Accepted calls get ids max(order_id) + 1, + 2, ... in the order of the
    column ``order`` (``assign_identity``); a call for a NULL or unknown customer is 'unknown_customer', and every call is
    'unknown_salesman' when the fixed salesman does not exist.
    """
    has_salesman = not employees.filter(F.col("employee_id") == salesman).isEmpty()
    by = [] if order == "seq" else [order]
    j = calls.select("seq", *by, "customer_id", "requested_at").join(
        _key_flags(customers, "customer_id", "customer_id"), "customer_id", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
              .when(F.lit(not has_salesman), F.lit("unknown_salesman"))
              .otherwise(F.lit("applied")))
    judged = j.select("seq", *by, "customer_id", status.alias("status"),
                      F.col("requested_at").cast("timestamp_ntz").alias("order_date"))
    accepted = judged.filter(F.col("status") == "applied").select(
        "seq", *by, F.lit(None).cast("long").alias("new_order_id"))
    ids = assign_identity(accepted, "new_order_id", orders.select(F.col("order_id").alias("new_order_id")), order=order)
    outcomes = judged.join(ids.select("seq", "new_order_id"), "seq", "left").select("seq", "customer_id", "status", "new_order_id", "order_date")
    new_rows = outcomes.filter(F.col("status") == "applied").select(
        F.col("new_order_id").alias("order_id"), "customer_id", F.lit(ORDER_STATUS).alias("status"),
        F.lit(salesman).cast("long").alias("salesman_id"), "order_date")
    return outcomes, new_rows


# ---------------------------------------------------------------- staff


def hire_staff(calls: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """staff_add calls -> (outcomes, new staff rows).

    A job outside the four titles (upper-cased, blanks kept) is refused with
    -20001; a NULL job is accepted. Accepted calls get ids max(id) + 10, + 20,
    ... in seq order and a title-cased job, department 90 and one year.
    """
    ok = job_is_valid(F.col("job"))
    judged = calls.select("seq", "name", "job", "salary", "comm",
                          F.when(ok, "applied").otherwise("invalid_job").alias("status"))
    accepted = judged.filter(F.col("status") == "applied").select("seq", F.lit(None).cast("long").alias("new_id"))
    ids = assign_identity(accepted, "new_id", staff.select(F.col("id").alias("new_id")), step=HIRE_ID_STEP)
    out = judged.join(ids, "seq", "left")
    applied_col = F.col("status") == "applied"
    outcomes = out.select("seq", "status",
                          F.when(applied_col, F.lit(None)).otherwise(F.lit(HIRE_BAD_JOB)).cast("int").alias("error_code"),
                          "new_id", F.when(applied_col, title_case_word(F.col("job"))).alias("stored_job"),
                          "name", "salary", "comm")
    new_rows = outcomes.filter(applied_col).select(
        F.col("new_id").alias("id"), "name", F.col("stored_job").alias("job"), "salary", "comm",
        F.lit(HIRE_DEPT).cast("int").alias("dept"), F.lit(HIRE_YEARS).cast("int").alias("years"))
    return outcomes.drop("name", "salary", "comm"), new_rows


def guard_staff_inserts(calls: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """staff_insert calls -> (outcomes, inserted rows, staff_audit rows).

    Checks in order: job (-20002, audited), missing id, id already stored or
    inserted by an earlier call. Among the calls that pass the first two checks
    for an id not yet stored, the one with the smallest seq inserts it.
    """
    base = calls.select("seq", "staff_id", "name", "job", "salary", "comm", "dept", "years")
    known = _key_flags(staff, "id", "staff_id")
    j = base.join(known, "staff_id", "left")
    candidate = job_is_valid(F.col("job")) & F.col("staff_id").isNotNull() & F.col("_known").isNull()
    first = (j.filter(candidate).groupBy("staff_id").agg(F.min("seq").alias("_first")))
    j = j.join(first, "staff_id", "left")
    status = (F.when(~job_is_valid(F.col("job")), F.lit("invalid_job"))
              .when(F.col("staff_id").isNull(), F.lit("missing_id"))
              .when(F.col("_known").isNotNull() | (F.col("seq") != F.col("_first")), F.lit("duplicate_id"))
              .otherwise(F.lit("applied")))
    judged = j.withColumn("status", status)
    outcomes = judged.select("seq", "staff_id", "status",
                             F.when(F.col("status") == "invalid_job", F.lit(INSERT_BAD_JOB))
                             .cast("int").alias("error_code"))
    inserted = inserted_staff_rows(judged.filter(F.col("status") == "applied"))
    audit = refused_insert_audit_rows(judged.filter(F.col("status") == "invalid_job"))
    return outcomes, inserted, audit


def inserted_staff_rows(applied: DataFrame, *keep: str) -> DataFrame:
    """Staff rows of applied staff_insert calls, after the columns ``keep`` of the calls."""
    return applied.select(*keep, F.col("staff_id").alias("id"), "name", "job", "salary", "comm", "dept", "years")


def refused_insert_audit_rows(refused: DataFrame, *keep: str) -> DataFrame:
    """staff_audit rows of staff_insert calls with an invalid job, after the columns ``keep`` of the calls."""
    return refused.select(
        *keep, F.col("staff_id").alias("id"), F.lit("I").alias("action"), F.col("job").alias("incjob"),
        F.lit(None).cast("decimal(9,2)").alias("oldcomm"), F.lit(None).cast("decimal(9,2)").alias("newcomm"))


def comm_change_audit_rows(changed: DataFrame, id_col: str = "id", *keep: str) -> DataFrame:
    """staff_audit rows for real commission changes: both sides non-NULL and different."""
    real = F.col("oldcomm").isNotNull() & F.col("newcomm").isNotNull() & (F.col("oldcomm") != F.col("newcomm"))
    return changed.filter(real).select(*keep, F.col(id_col).alias("id"), F.lit("U").alias("action"),
                                       F.lit(None).cast("string").alias("incjob"),
                                       F.col("oldcomm").cast("decimal(9,2)"), F.col("newcomm").cast("decimal(9,2)"))


def apply_commission_rule(staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set comm = salary x job rate on matched rows -> (new staff, audit rows, matched count).

    One projection covers all four jobs. Running it again changes nothing and
    logs nothing.
    """
    rate = commission_rate(F.col("job"))
    matched = rate.isNotNull()
    new_comm = F.when(matched, commissioned(F.col("salary"), F.col("job"))).otherwise(F.col("comm"))
    marked = staff.withColumn("_matched", matched).withColumn("_newcomm", new_comm.cast("decimal(9,2)"))
    audit = comm_change_audit_rows(marked.filter("_matched").select(
        "id", F.col("comm").alias("oldcomm"), F.col("_newcomm").alias("newcomm")))
    new_staff = marked.select(*[F.col("_newcomm").alias("comm") if c == "comm" else F.col(c)
                                for c in staff.columns])
    count = marked.agg(F.count_if("_matched").alias("matched"))
    return new_staff, audit, count


def apply_comm_updates(calls: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """comm_update calls -> (outcomes, new staff, audit rows).

    A call for a known member always applies, so the value just before a call
    is the previous applied call's value for that member, or the stored comm.
    """
    base = calls.select("seq", "staff_id", F.col("comm").cast("decimal(9,2)").alias("newcomm"))
    stored = staff.select(F.col("id").alias("staff_id"), F.col("comm").alias("_stored"),
                          F.lit(True).alias("_known")).dropDuplicates(["staff_id"])
    j = base.join(stored, "staff_id", "left")
    known = j.filter(F.col("_known").isNotNull())
    scanned = ordered_scan(known, ["staff_id"], ["seq"], seq_bucket("seq", SEQ_BUCKET),
                           [Scan("_prev", "prev", F.col("newcomm"))])
    applied = scanned.select(
        "seq", "staff_id", F.lit("applied").alias("status"),
        F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_stored")).alias("oldcomm"),
        "newcomm")
    missing = j.filter(F.col("_known").isNull()).select(
        "seq", "staff_id", F.lit("not_found").alias("status"), F.lit(None).cast("decimal(9,2)").alias("oldcomm"),
        "newcomm")
    real = F.col("oldcomm").isNotNull() & F.col("newcomm").isNotNull() & (F.col("oldcomm") != F.col("newcomm"))
    outcomes = applied.unionByName(missing).withColumn(
        "logged", (F.col("status") == "applied") & F.coalesce(real, F.lit(False)))
    last = (known.groupBy("staff_id").agg(F.max_by(F.struct("newcomm"), "seq").alias("_last")))
    new_staff = (staff.join(last.withColumnRenamed("staff_id", "id"), "id", "left")
                 .select(*[F.when(F.col("_last").isNotNull(), F.col("_last.newcomm")).otherwise(F.col("comm"))
                           .alias("comm") if c == "comm" else F.col(c) for c in staff.columns]))
    audit = comm_change_audit_rows(outcomes.filter("logged"), "staff_id")
    return outcomes, new_staff, audit


# ---------------------------------------------------------------- payroll


def pay_image(empno: Column, salary: Column, bonus: Column, comm: Column) -> Column:
    """'EmpNO: 10, Salary: 50000, Bonus: NULL, Comm: 12.5'."""
    def txt(c):
        return F.coalesce(plain_number(c), F.lit("NULL"))
    return F.concat(F.lit("EmpNO: "), txt(empno), F.lit(", Salary: "), txt(salary),
                    F.lit(", Bonus: "), txt(bonus), F.lit(", Comm: "), txt(comm))


def app_audit_rows(applied: DataFrame, transaction: Column, before: Column | None) -> DataFrame:
    """app_audit rows for applied payroll changes.

    ``applied`` carries seq, empno, the new salary/bonus/comm, the call
    context (user_name, received_at, client_ip, client_host) and, for
    updates, ``before`` as the image just before the change; an insert's
    before-image is the text 'NULL'.
    """
    supplied = pay_image(F.col("empno"), F.col("salary"), F.col("bonus"), F.col("comm"))
    return applied.select(
        "seq", F.lit(AUDIT_TABLE).alias("table_name"), transaction.alias("transaction_name"),
        F.col("user_name").alias("a_current_user"), F.col("user_name").alias("a_session_user"),
        F.col("received_at").alias("transaction_date_time"), F.col("client_ip").alias("client_ip_address"),
        F.col("client_host").alias("client_host_name"), F.lit(AUDIT_MESSAGE).alias("exception_msg"),
        (F.coalesce(before, F.lit("NULL")) if before is not None else F.lit("NULL")).alias("current_values"),
        supplied.alias("supplied_values"))


PAY_CALL_COLUMNS = ["seq", "routine", "empno", "salary", "bonus", "comm", "received_at", "user_name",
                    "client_ip", "client_host"]


def apply_pay_changes(calls: DataFrame, payroll: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """pay_insert / pay_update / pay_delete calls -> (outcomes, final payroll, audit rows).

    Whether a row exists after a call never depends on that call's outcome:
    after a rule-passing insert it exists (inserted or already there), after a
    delete it does not. So existence before each call is the last such
    setter before it (a scan), and the values before an update are those of the
    last applied insert or update (a second scan).
    """
    c = calls.select(*PAY_CALL_COLUMNS)
    ok = pay_rule_ok("salary", "bonus", "comm")
    ins, upd, dele = (F.col("routine") == "pay_insert"), (F.col("routine") == "pay_update"), \
        (F.col("routine") == "pay_delete")
    stored = payroll.select("empno", F.lit(True).alias("_stored"),
                            F.struct("salary", "bonus", "comm").alias("_initial"), "edlevel")
    c = c.withColumn("_ok", ok).withColumn(
        "_sets", F.when(ins & F.col("_ok"), F.lit(True)).when(dele, F.lit(False)))
    keyed = c.filter(F.col("empno").isNotNull()).join(stored, "empno", "left")
    s1 = ordered_scan(keyed, ["empno"], ["seq"], seq_bucket("seq", SEQ_BUCKET),
                      [Scan("_last_set", "last", F.col("_sets"))])
    exists = F.coalesce(F.col("_last_set"), F.col("_stored").isNotNull())
    status = (F.when(ins, F.when(~F.col("_ok"), "pay_rule").when(exists, "duplicate_key").otherwise("applied"))
              .when(upd, F.when(~exists, "not_found").when(~F.col("_ok"), "pay_rule").otherwise("applied"))
              .when(dele, F.when(~exists, "not_found").otherwise("applied")))
    s1 = s1.withColumn("status", status)
    writes = F.when((F.col("status") == "applied") & (ins | upd), F.struct("salary", "bonus", "comm"))
    s2 = ordered_scan(s1, ["empno"], ["seq"], seq_bucket("seq", SEQ_BUCKET), [Scan("_before", "last", writes)])
    # Outcomes, audit rows and the final table all derive from this scan: cut lineage once.
    s2 = s2.withColumn("_before", F.coalesce("_before", "_initial")).checkpoint()
    unkeyed = c.filter(F.col("empno").isNull()).withColumn(
        "status", F.when(ins & ~F.col("_ok"), "pay_rule").when(ins, "missing_key").otherwise("not_found"))
    err = F.when(F.col("status") == "pay_rule", F.lit(PAY_RULE_ERROR)).cast("int")
    outcomes = (s2.select("seq", "routine", "empno", "status", err.alias("error_code"))
                .unionByName(unkeyed.select("seq", "routine", "empno", "status", err.alias("error_code"))))

    applied = s2.filter((F.col("status") == "applied") & (ins | upd))
    before = pay_image(F.col("empno"), F.col("_before.salary"), F.col("_before.bonus"), F.col("_before.comm"))
    audit = app_audit_rows(applied, F.when(ins, "INSERT").otherwise("UPDATE"), F.when(upd, before))

    final = (s2.groupBy("empno").agg(
        F.max_by("_sets", F.when(F.col("_sets").isNotNull(), F.col("seq"))).alias("_last_set"),
        F.max_by(writes, F.when(writes.isNotNull(), F.col("seq"))).alias("_last_write"),
        F.max((F.col("status") == "applied") & ins).alias("_reinserted")))
    merged = payroll.withColumn("_was", F.lit(True)).join(final, "empno", "full_outer")
    alive = F.coalesce(F.col("_last_set"), F.col("_was").isNotNull())
    lw = F.col("_last_write")
    new_payroll = merged.filter(alive).select(
        "empno", F.when(F.coalesce(F.col("_reinserted"), F.lit(False)), F.lit(None)).otherwise(F.col("edlevel"))
        .cast("int").alias("edlevel"),
        *[F.when(lw.isNotNull(), lw[c]).otherwise(F.col(c)).cast("decimal(9,2)").alias(c)
          for c in ("salary", "bonus", "comm")])
    return outcomes, new_payroll, audit


def keyed_pay_update(calls: DataFrame, payroll: DataFrame) -> tuple[DataFrame, DataFrame]:
    """pay_update calls by key, no rule checks, the highest seq winning -> (changes, new payroll)."""
    from ledgerline.operators.tables import keyed_update

    new_payroll, changes = keyed_update(payroll, calls.select("seq", "empno", "salary", "bonus", "comm"),
                                        ["empno"], ["salary", "bonus", "comm"])
    return changes, new_payroll


def education_code_level(code: Column) -> Column:
    level = F.lit(None).cast("int")
    for k, v in EDUCATION_LEVELS.items():
        level = F.when(code == F.lit(k), F.lit(v)).otherwise(level)
    return level


def apply_education_updates(calls: DataFrame, payroll: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """update_education_level calls -> (outcomes, new payroll, audit rows).

    Pay is not changed by these calls, so the pay-rule check is fixed per
    employee, and the level before a call is the larger of the stored level
    and every earlier valid level of a rule-passing employee: a refused lower
    level never exceeds it. That is a running maximum.
    """
    stored = payroll.select("empno", F.lit(True).alias("_known"), F.col("edlevel").alias("_initial"),
                            "salary", "bonus", "comm",
                            pay_rule_ok("salary", "bonus", "comm").alias("_pay_ok"))
    base = calls.select("seq", "empno", "edu_code", "received_at", "user_name", "client_ip", "client_host") \
        .withColumn("_level", education_code_level(F.col("edu_code")))
    j = base.join(stored, "empno", "left")
    known = j.filter(F.col("_known").isNotNull())
    candidate = F.when(F.col("_pay_ok"), F.col("_level"))
    scanned = ordered_scan(known, ["empno"], ["seq"], seq_bucket("seq", SEQ_BUCKET),
                           [Scan("_max_before", "max", candidate)])
    current = F.greatest(F.col("_initial"), F.col("_max_before"))
    status = (F.when(F.col("_level").isNull(), "invalid_code")
              .when(current.isNotNull() & (F.col("_level") < current), "cannot_reduce")
              .when(~F.col("_pay_ok"), "pay_rule")
              .otherwise("applied"))
    judged = scanned.withColumn("old_level", current.cast("int")).withColumn("status", status).checkpoint()
    found = judged.select("seq", "empno", "status", "old_level",
                          F.when(F.col("status") == "applied", F.col("_level")).cast("int").alias("new_level"))
    missing = j.filter(F.col("_known").isNull()).select(
        "seq", "empno", F.lit("not_found").alias("status"), F.lit(None).cast("int").alias("old_level"),
        F.lit(None).cast("int").alias("new_level"))
    outcomes = found.unionByName(missing)
    applied = judged.filter(F.col("status") == "applied")
    image = pay_image(F.col("empno"), F.col("salary"), F.col("bonus"), F.col("comm"))
    audit = app_audit_rows(applied, F.lit("UPDATE"), image)
    top = applied.groupBy("empno").agg(F.max("_level").alias("_top"))
    new_payroll = payroll.join(top, "empno", "left").select(
        "empno", F.greatest(F.col("edlevel"), F.col("_top")).cast("int").alias("edlevel"),
        "salary", "bonus", "comm")
    return outcomes, new_payroll, audit
