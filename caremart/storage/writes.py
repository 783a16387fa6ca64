"""Idempotent table writes that rewrite as few partitions as possible."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.times import DayRange, date_to_key
from caremart.operators.incremental import filter_above_watermark, get_high_water_mark
from caremart.operators.keys import assign_consecutive_keys
from caremart.operators.lookup import Lookup
from caremart.operators.merge import (
    ACTION,
    INSERT,
    KEEP,
    MergeRule,
    diff_rows,
    merge,
    find_rows_to_insert,
)
from caremart.operators.relational import union_all
from caremart.scratch import materialize, materialize_with_metrics
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse

_IS_CHANGED = f"{ACTION} != '{KEEP}'"


def load_once(
    warehouse: Warehouse,
    table: Table,
    batch_no: int,
    write_fn: Callable[[Load], object],
) -> None:
    """Apply a batch only if its number is above the table's high-water mark."""
    last_batch_no = warehouse.state(table).mark
    if last_batch_no is None or last_batch_no < batch_no:
        with warehouse.load(table, "BATCH") as load:
            write_fn(load)
            load.mark = batch_no


def append_once(
    warehouse: Warehouse, table: Table, batch_no: int, rows: DataFrame
) -> None:
    """Append a batch unless it has already been committed to the table."""
    load_once(warehouse, table, batch_no, lambda load: load.append(rows))


def take_new_ids(
    load: Load, rows: DataFrame, id_column: str, initial_watermark: int
) -> DataFrame:
    """Return the rows above the table's high-water mark, which advances on commit."""
    watermark = initial_watermark if load.mark is None else load.mark
    new_rows = filter_above_watermark(rows, id_column, watermark)
    load.mark = get_high_water_mark(new_rows, id_column, watermark)
    return new_rows


def insert_missing(load: Load, source: DataFrame) -> None:
    """Append the source rows whose key is not yet in the table."""
    load.append(find_rows_to_insert(load.read(), source, load.table.key))


def upsert(load: Load, source: DataFrame, rule: MergeRule | None = None) -> None:
    """Insert new keys and update changed rows, and count those as the load's affected rows.

    For a partitioned table, only partitions containing a source key are rewritten. Without a
    rule, a source row overwrites all non-key columns of the matching row.
    """
    table, partitions = load.table, None
    rule = rule or MergeRule(table.key, updated=table.columns_except(*table.key))
    if load.is_empty:
        load.append(source)
        return
    if load.is_split:
        partition_rows = source = materialize(source)
        if table.split_by not in rule.keys:
            partition_rows = load.read().join(source, list(rule.keys), "left_semi")
        partitions = load.warehouse.parts_of(table, partition_rows)
    load.replace(
        merge(load.read(partitions), source, rule), partitions, affected=_IS_CHANGED
    )


def upsert_once(
    warehouse: Warehouse, table: Table, batch_no: int, rows: DataFrame
) -> None:
    """Upsert a batch unless it has already been committed to the table."""
    load_once(warehouse, table, batch_no, lambda load: upsert(load, rows))


def sync_rows_in_scope(
    load: Load, rows: DataFrame, scope: Lookup | None = None, stamps: Sequence[str] = ()
) -> None:
    """Insert, update and delete so that the stored rows within `scope` match `rows`.

    Surrogate keys are preserved, and only partitions with an update or a delete are rewritten.

    Args:
        scope: Lookup of the values to sync, named after the table column it filters.
            Defaults to all rows.
        stamps: Audit columns that record when a row was written, excluded from the comparison.
    """
    table, existing = load.table, load.read()
    if load.is_empty:
        load.append(rows)
        return
    if scope:
        existing = scope.matching(existing, scope.table.columns[0], spread_by=table.key)
    compare_cols = table.columns_except(table.surrogate_key, *stamps)
    changes, metrics = materialize_with_metrics(
        diff_rows(existing, table.conform(rows), table.key, compare_cols),
        n_stale="count(old)",
    )
    new_row = F.col("new")
    if table.surrogate_key:
        new_row = new_row.withField(
            table.surrogate_key, F.col("old")[table.surrogate_key]
        )
    upserts = (
        changes.filter("new IS NOT NULL").select(new_row.alias("new")).select("new.*")
    )
    if metrics["n_stale"]:
        stale = changes.filter("old IS NOT NULL").select("old.*")
        partitions = load.warehouse.parts_of(table, stale)
        unchanged = Lookup(stale.select(*table.key), metrics["n_stale"]).join(
            load.read(partitions), *table.key, how="left_anti", spread_by=table.key
        )
        merged = union_all(
            [unchanged, upserts.withColumn(ACTION, F.lit(INSERT))], fill_missing=True
        )
        load.replace(merged, partitions, affected=f"{ACTION} IS NOT NULL")
    elif metrics["row_count"]:
        load.append(upserts)


def apply_changes(load: Load, changes: DataFrame) -> None:
    """Apply the INSERT and UPDATE rows of a merge.

    Inserts get consecutive surrogate keys in key order. Only partitions with an update are
    rewritten, and a run without changes writes nothing.
    """
    table = load.table
    is_insert = f"{ACTION} = '{INSERT}'"
    changes, metrics = materialize_with_metrics(
        table.conform(changes, ACTION), inserts=f"count_if({is_insert})"
    )
    inserts = changes.filter(is_insert)
    if table.surrogate_key:
        inserts = assign_consecutive_keys(
            inserts,
            table.surrogate_key,
            table.key,
            load.last_key,
            row_count=metrics["inserts"],
        )
    if metrics["row_count"] > metrics["inserts"]:
        updates = changes.filter(f"NOT {is_insert}")
        partitions = load.warehouse.parts_of(table, updates)
        unchanged = load.read(partitions).join(updates, list(table.key), "left_anti")
        rows = union_all([unchanged.withColumn(ACTION, F.lit(KEEP)), updates, inserts])
        load.replace(rows, partitions, affected=_IS_CHANGED)
    elif metrics["inserts"]:
        load.append(inserts)


def overwrite_days(load: Load, rows: DataFrame, date_range: DayRange) -> int | None:
    """Overwrite a date range and return the latest date key in it that has rows.

    Dates with no incoming rows are cleared. Incoming rows outside the range are ignored.
    """
    table = load.table
    if not date_range:
        return None
    in_range = table.day().between(
        date_to_key(date_range.first), date_to_key(date_range.last)
    )
    months = date_range.months()
    metrics = load.replace(
        load.read(months)
        .filter(~in_range)
        .unionByName(table.conform(rows).filter(in_range)),
        months,
        affected=in_range,
        last_day=F.max(F.when(in_range, table.day())),
    )
    return metrics["last_day"]


def compact(warehouse: Warehouse, table: Table, most_folders: int = 8) -> None:
    """Compact partitions fragmented by small appends, preserving rows and the high-water mark."""
    with warehouse.load(table, "COMPACT") as load:
        if partitions := load.scattered_parts(most_folders):
            load.replace(load.read(partitions), partitions, affected="false")
