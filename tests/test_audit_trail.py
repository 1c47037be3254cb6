from decimal import Decimal

from ledgerline.operators.audit_trail import audit_gaps

PAY = "empno long, edlevel int, salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2)"


def image(empno, salary):
    return f"EmpNO: {empno}, Salary: {salary}, Bonus: NULL, Comm: NULL"


def payroll(spark, rows):
    return spark.createDataFrame([(e, 1, Decimal(s), None, None) for e, s in rows], PAY)


def test_gaps_are_found_at_the_start_inside_and_at_the_end(spark):
    before = payroll(spark, [(10, 100), (20, 100), (30, 100), (40, 100), (50, 100)])
    after = payroll(spark, [(10, 300), (20, 300), (30, 150), (50, 100), (-60, 5)])
    trail = spark.createDataFrame([
        (1, image(10, 100), image(10, 200)), (70000, image(10, 200), image(10, 300)),
        (2, image(20, 150), image(20, 200)), (90000, image(20, 250), image(20, 300)),
        (3, "NULL", image(-60, 5))], "seq long, current_values string, supplied_values string")
    assert {tuple(r) for r in audit_gaps(trail, before, after).collect()} == {
        (20, 2, image(20, 100), image(20, 150)), (20, 90000, image(20, 200), image(20, 250)),
        (30, None, image(30, 100), image(30, 150)), (40, None, image(40, 100), "NULL")}
