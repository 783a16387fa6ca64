"""Load the source systems' native dump: sixteen CSV files, with a separate layout per ICU feed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.relational import union_all
from caremart.sources.csv_files import (
    PLAIN_CSV,
    CsvFormat,
    load_csv_folder,
    define_source_table,
)
from caremart.sources.layouts import (
    CSV_LINES,
    FULL_DELIVERY_LAYOUTS,
    DOUBLE,
    ICU_EVENTS,
    INT,
    TABLES,
    TEXT,
    TIME,
    Field,
    Layout,
)
from caremart.sources.tables import Sources
from caremart.storage.warehouse import Warehouse

# Data types of the non-string feed columns that are not in `icu_events`.
_FEED_ONLY_TYPES = {
    "chart_time": TIME,
    "start_time": TIME,
    "new_bottle": INT,
    "original_amount": DOUBLE,
    "original_rate": DOUBLE,
    "is_open_bag": INT,
    "continue_in_next_dept": INT,
    "comments_date": TIME,
}
_EVENT_TIME_RENAMES = {"chart_time": "event_time", "start_time": "event_time"}


def _define_feed_layout(name: str, columns: str, **type_overrides: str) -> Layout:
    fields = {field.name: field for field in ICU_EVENTS.fields}
    fields |= {
        column: Field(column, dtype)
        for column, dtype in (_FEED_ONLY_TYPES | type_overrides).items()
    }
    ordered_fields = (
        fields.get(column, Field(column, TEXT)) for column in columns.split()
    )
    return Layout(name, tuple(ordered_fields))


def _drop_extract_date(layout: Layout) -> Layout:
    fields = tuple(
        f for f in layout.fields if f.name not in ("store_time", "extract_date")
    )
    return replace(layout, fields=fields)


# File name and columns (in file order) for each feed.
FEED_FILES = {
    "input_cv": _define_feed_layout(
        "input_events_cv",
        """row_id subject_id hadm_id icu_stay_id chart_time item_id amount amount_uom rate rate_uom
        store_time cg_id order_id link_order_id stopped new_bottle original_amount
        original_amount_uom original_route original_rate original_rate_uom original_site""",
    ),
    "input_mv": _define_feed_layout(
        "input_events_mv",
        """row_id subject_id hadm_id icu_stay_id start_time end_time item_id amount amount_uom rate
        rate_uom store_time cg_id order_id link_order_id order_category_name
        secondary_ordercategory_name order_component_type_description order_category_description
        patient_weight total_amount total_amount_uom is_open_bag continue_in_next_dept cancel_reason
        status_description comments_edited_by comments_canceled_by comments_date original_amount
        original_rate""",
    ),
    "output": _define_feed_layout(
        "output_events",
        """row_id subject_id hadm_id icu_stay_id chart_time item_id value value_uom store_time cg_id
        stopped new_bottle is_error""",
        new_bottle=TEXT,
    ),
    "procedure": _define_feed_layout(
        "procedure_events_mv",
        """row_id subject_id hadm_id icu_stay_id start_time end_time item_id value value_uom
        location location_category store_time cg_id order_id link_order_id order_category_name
        secondary_order_category_name order_category_description is_open_bag continue_in_next_dept
        cancel_reason status_description comments_edited_by comments_canceled_by comments_date""",
    ),
}

# File layout for each source in the dump.
DUMP_FILES = (
    {
        name: _drop_extract_date(t)
        for name, t in TABLES.items()
        if t not in (ICU_EVENTS, CSV_LINES)
    }
    | FULL_DELIVERY_LAYOUTS
    | FEED_FILES
)


def load_dump(
    warehouse: Warehouse,
    source_dir: str,
    extract_date: date,
    csv_format: CsvFormat = PLAIN_CSV,
) -> Sources:
    """Load the sixteen files into typed tables and return them as `Sources` for a refresh.

    The load fails if a record is malformed, lacks a required value or exceeds a length limit.

    Args:
        extract_date: Date of the dump, used as the effective date of new dimension versions.
    """
    strict_format = replace(csv_format, constrained=True)
    load_csv_folder(warehouse, source_dir, list(DUMP_FILES.values()), strict_format)
    return _LoadedDump(
        warehouse.spark, source_dir, warehouse=warehouse, taken_on=extract_date
    )


@dataclass(frozen=True, kw_only=True)
class _LoadedDump(Sources):
    warehouse: Warehouse
    taken_on: date

    def copies(self, name: str) -> DataFrame:
        return self._loaded(name) if name in FULL_DELIVERY_LAYOUTS else self.read(name)

    def _scan(self, name: str) -> DataFrame:
        if name == ICU_EVENTS.name:
            feed_dfs = (
                self._loaded(feed)
                .withColumnsRenamed(_EVENT_TIME_RENAMES)
                .withColumn("feed", F.lit(feed))
                for feed in FEED_FILES
            )
            return union_all(_conform_to_layout(df, ICU_EVENTS) for df in feed_dfs)
        return _conform_to_layout(self._loaded(name), TABLES[name])

    def _loaded(self, name: str) -> DataFrame:
        df = self.warehouse.read(define_source_table(DUMP_FILES[name]))
        return df.withColumn("extract_date", F.lit(self.taken_on))


def _conform_to_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns, filling missing ones with typed nulls."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            name if name in existing_cols else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in layout.columns.items()
        )
    )
