"""Foreign key definitions and referential integrity checks for the source tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.domain.diagnoses import with_normalized_codes
from caremart.functions import alias_columns
from caremart.operators.lookup import Lookup
from caremart.operators.relational import create_literal_df, union_all
from caremart.scratch import materialize_with_metrics
from caremart.sources.deliveries import validate_records, filter_valid
from caremart.sources.layouts import FULL_DELIVERY_LAYOUTS, FEEDS
from caremart.sources.tables import Sources, get_latest_extract
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A child table column that references the parent table's column of the same name."""

    child: str
    column_name: str
    parent: str

    @property
    def source(self) -> str:
        """The source table to scan for child rows. The four feeds share `icu_events`."""
        return "icu_events" if self.child in FEEDS else self.child


_ADMISSION_CHILD_TABLES = (
    "callout",
    "diagnoses_icd",
    "icu_stays",
    "transfers",
    "services",
    *FEEDS,
)

FOREIGN_KEYS = (
    *(
        ForeignKey(child, "subject_id", "patients")
        for child in ("admissions", *_ADMISSION_CHILD_TABLES)
    ),
    *(ForeignKey(child, "hadm_id", "admissions") for child in _ADMISSION_CHILD_TABLES),
    *(ForeignKey(child, "icu_stay_id", "icu_stays") for child in ("transfers", *FEEDS)),
    *(ForeignKey(child, "cg_id", "caregivers") for child in FEEDS),
    *(
        ForeignKey(child, "item_id", "d_items")
        for child in ("input_mv", "output", "procedure")
    ),
    ForeignKey("lab_events", "item_id", "d_lab_items"),
    ForeignKey("diagnoses_icd", "icd9_code", "d_icd_diagnoses"),
)

ORPHAN_ROWS = Table(
    "orphan_rows",
    {
        **dict.fromkeys(ForeignKey._fields, "string"),
        "key_value": "string",
        "row_id": "bigint",
    },
)

_CHILD_TABLES = tuple(dict.fromkeys(key.source for key in FOREIGN_KEYS))
_PARENT_COLUMNS = {key.parent: key.column_name for key in FOREIGN_KEYS}

# Common join key for all foreign keys: the parent table's index, then an id or a string code.
_JOIN_KEY_COLUMNS = ("parent_no", "id", "code")


def audit_foreign_keys(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Count orphans for each foreign key and store the orphan row ids. Null keys are ignored.

    All keys are checked in one job, and each child table is aggregated to distinct values before
    the join to its parents. Only orphan values are joined back to the children to find their rows.
    """
    tables = {
        name: _read_rows_to_check(sources, name)
        for name in {*_CHILD_TABLES, *_PARENT_COLUMNS}
    }
    child_values = union_all(
        _unpivot_foreign_keys(child, tables[child]) for child in _CHILD_TABLES
    )
    parent_values = union_all(
        tables[parent]
        .selectExpr(*_build_join_key_exprs(parent))
        .toDF(*_JOIN_KEY_COLUMNS)
        for parent in _PARENT_COLUMNS
    )
    # Per foreign key: one row per orphan value, plus one (null id and code) for all matched values.
    value_counts, metrics = materialize_with_metrics(
        child_values.groupBy("key_no", *_JOIN_KEY_COLUMNS)
        .count()
        .join(
            parent_values.distinct().selectExpr("*", "true AS is_found"),
            list(_JOIN_KEY_COLUMNS),
            "left",
        )
        .groupBy(
            "key_no",
            *alias_columns(
                id="if(is_found, NULL, id)", code="if(is_found, NULL, code)"
            ),
        )
        .agg(*alias_columns(row_count="sum(count)"))
    )

    key_definitions = create_literal_df(
        sources.spark,
        [
            {"key_no": key_no, **key._asdict()}
            for key_no, key in enumerate(FOREIGN_KEYS)
        ],
    )
    orphans = Lookup(value_counts, metrics["row_count"]).matching(
        child_values, "key_no", "id", "code"
    )
    with warehouse.load(ORPHAN_ROWS, "FULL LOAD") as load:
        key_value_expr = "if(column_name = 'icd9_code', code, string(id)) AS key_value"
        load.replace(
            orphans.join(F.broadcast(key_definitions), "key_no").selectExpr(
                "*", key_value_expr
            )
        )

    aggregations = alias_columns(
        checked_rows="sum(row_count)",
        orphan_rows="sum(if(id IS NULL, 0, row_count))",
        orphan_keys="count(id)",
    )
    counts_by_key = value_counts.groupBy("key_no").agg(*aggregations)
    return (
        key_definitions.join(counts_by_key, "key_no", "left").drop("key_no").fillna(0)
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the checked rows, orphan rows and orphan values for each source foreign key."""
    return audit_foreign_keys(Sources(spark, source_dir), Warehouse.in_scratch(spark))


def _read_rows_to_check(sources: Sources, name: str) -> DataFrame:
    """Read a source. For a delivered file, return the valid records of its latest delivery."""
    if layout := FULL_DELIVERY_LAYOUTS.get(name):
        return filter_valid(
            validate_records(get_latest_extract(sources.copies(name)).rows, layout)
        )
    rows = sources.read(name)
    return with_normalized_codes(rows) if "icd9_code" in rows.columns else rows


def _unpivot_foreign_keys(source: str, rows: DataFrame) -> DataFrame:
    """Return one row per source row and non-null foreign key."""

    def build_stack_args(key_no: int, key: ForeignKey) -> str:
        feed_condition = f"feed = '{key.child}'" if key.child in FEEDS else "true"
        return ", ".join(
            [
                f"if({feed_condition}, {key_no}, NULL)",
                *_build_join_key_exprs(key.parent),
            ]
        )

    stack_args = [
        build_stack_args(key_no, key)
        for key_no, key in enumerate(FOREIGN_KEYS)
        if key.source == source
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_no, {', '.join(_JOIN_KEY_COLUMNS)})"
    return rows.selectExpr("row_id", stack_expr).dropna(subset=["key_no", "id", "code"])


def _build_join_key_exprs(parent: str) -> tuple[str, str, str]:
    parent_no = str(list(_PARENT_COLUMNS).index(parent))
    column = _PARENT_COLUMNS[parent]
    return (
        (parent_no, "0L", column)
        if column == "icd9_code"
        else (parent_no, column, "''")
    )
