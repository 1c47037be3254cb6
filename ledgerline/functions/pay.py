"""The pay rule, as column expressions and for values inside a fold.

A pay row is valid when bonus < 0.2 x salary, comm < 0.25 x salary and
bonus + comm < 0.4 x salary, all strict; any NULL among the three fails.
Rates are decimal literals so the comparison is exact to the cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay rule limits: bonus share, commission share, combined share of salary.
BONUS_SHARE = Decimal("0.2")
COMM_SHARE = Decimal("0.25")
COMBINED_SHARE = Decimal("0.4")

PAY_RULE_ERROR = -20001


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pay_rule_ok(salary: Column | str, bonus: Column | str, comm: Column | str) -> Column:
    """True when the three values pass the rule; never NULL."""
    s, b, c = _c(salary), _c(bonus), _c(comm)
    ok = ((b < s * F.lit(BONUS_SHARE)) & (c < s * F.lit(COMM_SHARE))
          & ((b + c) < s * F.lit(COMBINED_SHARE)))
    return F.coalesce(ok, F.lit(False))


def pay_values_ok(salary: Decimal | None, bonus: Decimal | None, comm: Decimal | None) -> bool:
    """``pay_rule_ok`` for single values, for folds that decide call by call."""
    if salary is None or bonus is None or comm is None:
        return False
    return bonus < salary * BONUS_SHARE and comm < salary * COMM_SHARE and bonus + comm < salary * COMBINED_SHARE


def pay_rule_reason(salary: Column | str, bonus: Column | str, comm: Column | str) -> Column:
    """The first failing check: null_value, bonus, comm or combined; NULL if valid."""
    s, b, c = _c(salary), _c(bonus), _c(comm)
    return (F.when(s.isNull() | b.isNull() | c.isNull(), F.lit("null_value"))
            .when(~(b < s * F.lit(BONUS_SHARE)), F.lit("bonus"))
            .when(~(c < s * F.lit(COMM_SHARE)), F.lit("comm"))
            .when(~((b + c) < s * F.lit(COMBINED_SHARE)), F.lit("combined")))
