"""Checks for duplicate keys in the sources and orphan date keys in the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremart.operators.checks import find_duplicate_keys
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all
from caremart.plans.dimensions import DIM_DATE
from caremart.plans.operational import FACT_ADMISSIONS, FACT_BED_COORDINATION
from caremart.reports.marts import LiveMarts, Marts
from caremart.sources.layouts import TABLES
from caremart.sources.tables import Sources

# Date key columns, by fact table, that are derived without a date dimension lookup.
_UNCHECKED_DATE_KEYS = {
    FACT_ADMISSIONS: ["admit_date_sk", "disch_date_sk"],
    FACT_BED_COORDINATION: ["create_date_sk"],
}


def find_orphan_date_keys(marts: Marts) -> DataFrame:
    """Return one row per operational fact row and date key missing from the date dimension."""
    date_keys = union_all(
        marts.read(fact)
        .selectExpr(
            f"'{fact.name}' AS table_name", f"{fact.key[0]} AS fact_id", *columns
        )
        .unpivot(["table_name", "fact_id"], columns, "column_name", "date_sk")
        for fact, columns in _UNCHECKED_DATE_KEYS.items()
    )
    date_lookup = Lookup.counted(marts.read(DIM_DATE))
    orphans = date_lookup.join(
        date_keys, "date_sk", how="left_anti", spread_by=["fact_id"]
    )
    return orphans.select(*date_keys.columns)


def check_mart_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find admissions and bed requests whose date keys are missing from the date dimension."""
    return find_orphan_date_keys(LiveMarts(Sources(spark, source_dir)))


def check_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate key values and affected rows per source table and unique key."""
    sources = Sources(spark, source_dir)
    return union_all(
        find_duplicate_keys(sources.read(name), key).selectExpr(
            f"'{name}' AS source",
            f"'{','.join(key)}' AS key_columns",
            "count(*) AS repeated_keys",
            "coalesce(sum(row_count), 0) AS repeated_rows",
        )
        for name, layout in TABLES.items()
        for key in layout.unique
    )
