"""The definition of a warehouse table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.functions.times import date_key

_NUM_BUCKETS = 64


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, keys and partitioning.

    Attributes:
        columns: Column names and their Spark types, in storage order.
        key: The columns that uniquely identify a row.
        other_keys: Additional unique keys.
        surrogate_key: A generated key column. Nulls are assigned a new key on write.
        dated_by: A date, timestamp or yyyyMMdd column. Large warehouses partition the table by
            this column's month.
        bucketed_by: An ID column used to hash-partition a table that has no date column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()
    surrogate_key: str | None = None
    dated_by: str | None = None
    bucketed_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def split_by(self) -> str | None:
        """The column from which the partition value is derived."""
        return self.dated_by or self.bucketed_by

    @property
    def part_column(self) -> str:
        """The partition column name used in directory paths."""
        return "yyyymm" if self.dated_by else "bucket"

    def columns_except(self, *excluded: str) -> list[str]:
        return [name for name in self.columns if name not in excluded]

    def day(self) -> Column:
        """Return the row's date key as yyyyMMdd."""
        is_date_key = self.columns[self.dated_by] == "int"
        return F.col(self.dated_by) if is_date_key else date_key(self.dated_by)

    def part(self) -> Column:
        """Return the partition value: a hash bucket, or a yyyyMM month (0 for a null date)."""
        if self.bucketed_by:
            return F.expr(
                f"int(pmod(xxhash64(bigint({self.bucketed_by})), {_NUM_BUCKETS}))"
            )
        return F.coalesce((self.day() / 100).cast("int"), F.lit(0))

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast columns to match the schema. Only the surrogate key may be missing."""
        missing_columns = {self.surrogate_key} - set(rows.columns)
        cast_exprs = (
            f"CAST({'NULL' if name in missing_columns else name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)
