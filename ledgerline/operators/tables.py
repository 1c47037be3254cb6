"""Generic table changes: append, keyed update, identity numbering, widening, cascades.

Parquet tables are immutable here: every change returns new DataFrames that a
job writes to a new path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.hierarchy import subtree_removal
from ledgerline.operators.integrity import long_names, row_key
from ledgerline.operators.scan import Scan, ordered_scan, seq_bucket
from ledgerline.schema import SPECS, TableSpec


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT by column name: columns the rows omit are NULL."""
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True).select(*table.columns)


def keyed_update(table: DataFrame, updates: DataFrame, key: list[str], columns: list[str],
                 order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """UPDATE ... SET columns WHERE key matches -> (new table, changes).

    Per key the update with the highest ``order`` wins, and a NULL in it is a
    value like any other. ``changes`` has the key, the winning ``order`` and
    old_/new_ images of the columns for every updated row. The winner per key
    is a partial aggregate, so a key with many updates costs no hot task.
    """
    win = (updates.filter(F.col(key[0]).isNotNull())
           .groupBy(*key).agg(F.max_by(F.struct(order, *columns), order).alias("_w")))
    hit = F.col("_w").isNotNull()
    joined = table.join(win, key, "left")
    new_table = joined.select(*[F.when(hit, F.col(f"_w.{c}")).otherwise(F.col(c)).alias(c) if c in columns
                                else F.col(c) for c in table.columns])
    changes = joined.filter(hit).select(*key, F.col(f"_w.{order}").alias(order),
                                        *[F.col(c).alias(f"old_{c}") for c in columns],
                                        *[F.col(f"_w.{c}").alias(f"new_{c}") for c in columns])
    return new_table, changes


def number_in_seq_order(df: DataFrame, name: str = "ordinal", order: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without gaps.

    A running count split by ``order`` range: each range is numbered by its own
    window task and offset by the counts of all earlier ranges, so the
    numbering never funnels the table through one task.
    """
    return ordered_scan(df, [], [order], seq_bucket(order), [Scan(name, "count")])


def assign_identity(rows: DataFrame, id_col: str, existing: DataFrame, step: int = 1,
                    order: str = "seq") -> DataFrame:
    """Keep supplied ids; number the rest above every stored or supplied id.

    Rows with a NULL ``id_col`` get top + step, top + 2 x step, ... in
    ``order``, where top is the largest id in ``existing`` or ``rows`` (0 if
    none). Numbering is a gap-free running count split by ``order`` range.
    """
    top = existing.select(F.col(id_col).alias("_id")).unionByName(rows.select(F.col(id_col).alias("_id"))) \
        .agg(F.max("_id")).first()[0] or 0
    missing = rows.filter(F.col(id_col).isNull())
    numbered = number_in_seq_order(missing, "_n", order)
    numbered = numbered.withColumn(id_col, (F.lit(top) + F.col("_n") * step).cast("long")).drop("_n")
    return rows.filter(F.col(id_col).isNotNull()).unionByName(numbered.select(*rows.columns))


def widen_column(table: DataFrame, spec: TableSpec, column: str, width: int) -> tuple[TableSpec | None, DataFrame]:
    """Declare a new character width for ``column`` if every stored value fits.

    Returns (new spec or None, rows that would not fit). The data is kept as
    it is; only the declared width changes.
    """
    too_long = long_names(table.select(F.col(column).alias("name"), *spec.key), width) \
        if column == "name" and spec.key == ("id",) else \
        table.filter(F.char_length(column) > width).select(*spec.key, F.char_length(column).alias("length"))
    if not too_long.isEmpty():
        return None, too_long
    widths = dict(spec.widths)
    widths[column] = width
    new_spec = TableSpec(spec.name, spec.columns, spec.key, spec.required, widths, spec.digits, spec.foreign_keys)
    return new_spec, too_long


def cascade_delete(tables: dict[str, DataFrame], root: str, keys: DataFrame,
                   specs: dict[str, TableSpec] = SPECS) -> dict[str, tuple[DataFrame, DataFrame]]:
    """DELETE with ON DELETE CASCADE along the declared foreign keys.

    ``keys`` holds the root table's key values to delete (a value that names
    no row still deletes its children). Walking parents before children, a
    child row goes when any parent it references goes. Each step is a semi
    join (removed rows) and an anti join (kept rows) on the referencing
    column. Returns {table: (removed, kept)} for every table reached.
    Self-references (the manager hierarchy) are handled by the hierarchy
    operators, not here.
    """
    children: dict[str, list[str]] = {}
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            if fk.parent != name and name in tables:
                children.setdefault(fk.parent, []).append(name)
    reach, todo = {root}, [root]
    while todo:
        for child in children.get(todo.pop(), []):
            if child not in reach:
                reach.add(child)
                todo.append(child)
    # Parents before children: a table is split once every reachable parent is.
    order, placed = [], {root}
    while len(placed) < len(reach):
        for name in sorted(reach - placed):
            parents = {fk.parent for fk in specs[name].foreign_keys if fk.parent in reach and fk.parent != name}
            if parents <= placed:
                order.append(name)
                placed.add(name)

    root_key = specs[root].key[0]
    gone = {root: keys.select(F.col(keys.columns[0]).alias(root_key)).filter(F.col(root_key).isNotNull()).distinct()}
    out = {root: (tables[root].join(gone[root], root_key, "left_semi"),
                  tables[root].join(gone[root], root_key, "left_anti"))}
    for name in order:
        spec, df = specs[name], tables[name]
        edges = [fk for fk in spec.foreign_keys if fk.parent in gone and fk.parent != name]
        flagged, hit = df, None
        for i, fk in enumerate(edges):
            ids = gone[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"_g{i}"))
            flagged = flagged.join(ids, fk.column, "left")
            mark = F.col(f"_g{i}").isNotNull()
            hit = mark if hit is None else hit | mark
        out[name] = (flagged.filter(hit).select(*df.columns), flagged.filter(~hit).select(*df.columns))
        gone[name] = out[name][0].select(spec.key[0]).distinct()
    return out


def _parents_first(names: list[str], specs: dict[str, TableSpec]) -> list[str]:
    order: list[str] = []
    while len(order) < len(names):
        free = [n for n in names if n not in order
                and all(fk.parent in (*order, n) or fk.parent not in names for fk in specs[n].foreign_keys)]
        if not free:
            raise ValueError("tables that refer to each other in a ring cannot be ordered")
        order += free
    return order


def delete_rows(tables: dict[str, DataFrame], keys: dict[str, DataFrame], path: str,
                specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Delete rows of any tables and follow every foreign key until nothing changes.

    ``keys`` holds the key values to delete for each table named. Rows that
    refer to a deleted row go too, at any depth, also within one table; where a
    reference is declared 'set_null', the row stays and loses its reference.
    Parents are settled before their children and hierarchies by pointer
    jumping, so no table is judged twice. Each table that a deletion can reach
    is written once to ``path``, with its deleted rows apart; read it with
    ``table_after_delete``.

    Returns ``table_name``, ``row_key``, ``action`` ('deleted' or 'cleared') and
    ``n``, the number of rows.
    """
    gone: dict[str, DataFrame] = {}
    report = []
    for name in _parents_first(list(tables), specs):
        spec, rows = specs[name], tables[name]
        deleted, cleared, own = F.lit(False), {}, None
        if name in keys:
            asked = keys[name].select(*spec.key).dropna().distinct().withColumn("_asked", F.lit(True))
            rows, deleted = rows.join(asked, list(spec.key), "left"), F.col("_asked").isNotNull()
        for i, fk in enumerate(spec.foreign_keys):
            if fk.parent == name:
                own = fk
            elif fk.parent in gone:
                parents = gone[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
                rows = rows.join(parents.withColumn(f"_gone{i}", F.lit(True)), fk.column, "left")
                hit = F.col(f"_gone{i}").isNotNull()
                if fk.on_delete == "set_null":
                    cleared[fk.column] = hit
                else:
                    deleted = deleted | hit
        if rows is tables[name]:
            continue
        if own:
            chain = tables[name].select(F.col(own.parent_column).alias("employee_id"), F.col(own.column).alias("manager_id"))
            below = subtree_removal(chain, rows.where(deleted).select(F.col(own.parent_column).alias("employee_id")))
            rows = rows.join(below.select(F.col("employee_id").alias(own.parent_column), F.lit(True).alias("_below")), own.parent_column, "left")
            deleted = deleted | F.col("_below").isNotNull()
        action = F.when(deleted, "deleted").when(reduce(lambda a, b: a | b, cleared.values(), F.lit(False)), "cleared").otherwise("kept")
        judged = rows.select(*[F.when(~cleared[c] | deleted, F.col(c)).alias(c) if c in cleared else F.col(c) for c in tables[name].columns],
                             action.alias("action"))
        judged.write.partitionBy("action").parquet(f"{path}/{name}")
        stored = judged.sparkSession.read.schema(judged.schema).parquet(f"{path}/{name}")
        report.append(stored.where("action != 'kept'").groupBy(row_key(spec).alias("row_key"), "action").agg(F.count("*").alias("n"))
                      .select(F.lit(name).alias("table_name"), "row_key", "action", "n"))
        removed = stored.where("action = 'deleted'")
        if not removed.isEmpty():
            gone[name] = removed
    return reduce(DataFrame.unionByName, report)


def table_after_delete(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table as ``delete_rows`` left it."""
    return spark.read.parquet(f"{path}/{name}").where("action != 'deleted'").drop("action")
