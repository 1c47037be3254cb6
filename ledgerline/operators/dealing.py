"""Dealing rows out to as many tasks as their number calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task aggregates, in some hundred bytes each.
ROWS_PER_TASK = 1 << 19


def tasks_for(stored: DataFrame) -> int:
    """How many tasks the rows of a stored table make; counting them reads only its files' footers."""
    return stored.count() // ROWS_PER_TASK + 1
