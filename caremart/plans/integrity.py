"""Uniqueness and foreign key checks that a refresh runs before each load commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caremart.operators.checks import find_duplicate_keys, find_orphan_keys
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all
from caremart.plans.clinical import FACT_DAILY_ICU, FACT_ICU_JOURNEY, FACT_LAB_EVENT
from caremart.plans.dimensions import DIM_DATE, DIM_LAB_ITEMS, DIM_PATIENT
from caremart.storage.warehouse import Load

# The clinical facts' foreign keys and the dimensions they reference. The operational facts are
# intentionally excluded because they retain rows with dates outside the calendar.
DIMENSION_KEYS = {
    FACT_LAB_EVENT: {
        "date_sk": DIM_DATE,
        "patient_sk": DIM_PATIENT,
        "lab_test_sk": DIM_LAB_ITEMS,
    },
    FACT_DAILY_ICU: {"date_sk": DIM_DATE, "patient_sk": DIM_PATIENT},
    FACT_ICU_JOURNEY: {"admit_date_sk": DIM_DATE, "patient_sk": DIM_PATIENT},
}


class IntegrityError(ValueError):
    """Raised when a load would violate a uniqueness or foreign key constraint."""


def check_integrity(load: Load) -> None:
    """Raise `IntegrityError` if the load wrote a duplicate key or an orphaned foreign key."""
    table = load.table
    if not load.new_folders or not table.key:
        return
    violations = [
        _find_uniqueness_violations(load, key) for key in (table.key, *table.other_keys)
    ]
    if table in DIMENSION_KEYS:
        violations.append(_find_foreign_key_violations(load, DIMENSION_KEYS[table]))
    example = union_all(violations).selectExpr("min(violation)").first()[0]
    if example:
        raise IntegrityError(f"{table.name}: {example}")


def _find_uniqueness_violations(load: Load, key: Sequence[str]) -> DataFrame:
    """Find written keys that occur more than once in the table.

    A duplicate can be in any partition, unless the key includes the partition column.
    """
    candidates = load.read_written()
    if load.folders != load.new_folders:
        partitions = load.written_parts() if load.table.split_by in key else None
        written_keys = Lookup(candidates.select(*key), load.written_rows)
        candidates = written_keys.matching(load.read(partitions), *key, spread_by=key)
    duplicates = find_duplicate_keys(candidates, key)
    return duplicates.selectExpr("'repeated key ' || to_json(struct(*)) AS violation")


def _find_foreign_key_violations(
    load: Load, dimensions: Mapping[str, Table]
) -> DataFrame:
    """Find orphaned foreign keys for all dimensions in a single pass over the written rows."""
    stack_args = ", ".join(
        f"'{table.name}', bigint({column})" for column, table in dimensions.items()
    )
    foreign_keys = load.read_written().selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, key)"
    )
    dimension_keys = union_all(
        load.warehouse.read(table).selectExpr(
            f"'{table.name}' AS dimension",
            f"bigint({table.surrogate_key or table.key[0]}) AS key",
        )
        for table in dimensions.values()
    )
    orphans = find_orphan_keys(foreign_keys, dimension_keys, ["dimension", "key"])
    return orphans.selectExpr("'key not in ' || dimension || ': ' || key AS violation")
