"""Tracking of input rows added since a table's last successful load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse


class Backlog:
    """Input rows that `consumer` has not yet processed, used for incremental recomputation.

    Each input is either a table whose rows record the run that added them, or a dimension with
    increasing surrogate keys. Unlike a high-water mark on source IDs or timestamps, these offsets
    never miss rows that arrive out of order.

    Attributes:
        warehouse: The view to use when loading the consumer. It commits the input offsets
            atomically with the loaded rows.
        is_everything: Whether a full refresh is required, because there is no previous load or
            `scope` has changed. `scope` is any value that determines which existing input rows
            the consumer selects.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        consumer: Table,
        *inputs: Table,
        scope: int | str | None = None,
    ) -> None:
        self._consumer = consumer
        self._seen = warehouse.state(consumer).progress
        self._reached = {"scope": scope} | {
            t.name: _get_current_offset(warehouse, t) for t in inputs
        }
        self.warehouse = warehouse.before_commit(self._clear)
        self.is_everything = self._seen is None or self._seen["scope"] != scope

    def seen(self, table: Table) -> int:
        """Return the last processed offset: a run number, or a surrogate key for a dimension."""
        return 0 if self.is_everything else self._seen.get(table.name, 0)

    def has_grown(self, dimension: Table) -> bool:
        """Return whether a dimension has members that the consumer has not processed."""
        return self._reached[dimension.name] > self.seen(dimension)

    def added(self, table: Table) -> DataFrame:
        """Return the input's unprocessed rows without scanning older staged files."""
        offset = self.seen(table)
        if table.surrogate_key:
            return self.warehouse.read(table).filter(
                f"{table.surrogate_key} > {offset}"
            )
        return self.warehouse.read_since(table, offset).filter(f"run_no > {offset}")

    def _clear(self, load: Load) -> None:
        if load.table is self._consumer:
            load.progress = self._reached


def _get_current_offset(warehouse: Warehouse, table: Table) -> int:
    state = warehouse.state(table)
    return state.last_key if table.surrogate_key else state.run_no
