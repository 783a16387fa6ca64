"""The sixteen staging tables: seven fully overwritten and nine loaded incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.text import strip_cr
from caremart.operators.incremental import filter_above_watermark, filter_new_rows
from caremart.operators.relational import union_all
from caremart.plans.ingest import overwrite_with_valid_records
from caremart.settings import CLASSIC, Settings
from caremart.sources import layouts
from caremart.sources.layouts import FULL_DELIVERY_LAYOUTS, FEEDS, REVISIONS, Layout
from caremart.sources.tables import Extract, Sources, get_latest_extract
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Parts, Warehouse
from caremart.storage.writes import sync_rows_in_scope

FULL_LOAD = "FULL LOAD"
INCREMENTAL_LOAD = "INCREMENTAL LOAD"


def _define_full_table(layout: Layout, key: str, drop: Sequence[str] = ()) -> Table:
    columns = _exclude_columns(layout, "extract_date", *drop)
    return Table(f"stage_{layout.name}", columns, key=(key,))


def _define_incremental_table(layout: Layout, drop: Sequence[str] = ()) -> Table:
    columns = {**_exclude_columns(layout, "store_time", *drop), "run_no": "int"}
    return Table(
        f"stage_{layout.name}", columns, layout.unique[0], other_keys=layout.unique[1:]
    )


def _define_feed_table(feed: str, *measures: str) -> Table:
    id_columns = ("row_id", "subject_id", "hadm_id", "icu_stay_id", "item_id", "cg_id")
    columns = {
        name: layouts.ICU_EVENTS.columns[name]
        for name in (*id_columns, "event_time", *measures)
    }
    columns["run_no"] = "int"
    return Table(f"stage_{feed}", columns, key=("row_id",), dated_by="event_time")


def _exclude_columns(layout: Layout, *excluded: str) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in layout.columns.items()
        if name not in excluded
    }


_DOSE_COLUMNS = ("amount", "amount_uom", "rate", "rate_uom")

FULL_TABLES = {
    "patients": _define_full_table(
        layouts.PATIENTS, "subject_id", drop=("dod_hosp", "dod_ssn")
    ),
    "d_icd_diagnoses": _define_full_table(layouts.D_ICD_DIAGNOSES, "icd9_code"),
    "services": _define_full_table(layouts.SERVICES, "row_id"),
    "d_items": _define_full_table(
        layouts.D_ITEMS, "item_id", drop=("link_sto", "concept_id")
    ),
    "caregivers": _define_full_table(layouts.CAREGIVERS, "cg_id"),
    "icu_stays": _define_full_table(layouts.ICU_STAYS, "icu_stay_id"),
    "d_lab_items": _define_full_table(layouts.D_LAB_ITEMS, "item_id"),
}

INCREMENTAL_TABLES = {
    "lab_events": _define_incremental_table(layouts.LAB_EVENTS),
    "admissions": _define_incremental_table(
        layouts.ADMISSIONS,
        drop=(
            "death_time",
            "language",
            "religion",
            "marital_status",
            "ed_reg_time",
            "ed_out_time",
        ),
    ),
    "diagnoses_icd": _define_incremental_table(layouts.DIAGNOSES_ICD),
    "transfers": _define_incremental_table(layouts.TRANSFERS),
    "callout": _define_incremental_table(
        layouts.CALLOUT,
        drop=(
            "request_tele",
            "request_resp",
            "request_cdiff",
            "request_mrsa",
            "request_vre",
        ),
    ),
    "input_cv": _define_feed_table("input_cv", *_DOSE_COLUMNS),
    "input_mv": _define_feed_table(
        "input_mv",
        "end_time",
        *_DOSE_COLUMNS,
        "patient_weight",
        "total_amount",
        "total_amount_uom",
    ),
    "output": _define_feed_table("output", "value", "value_uom"),
    "procedure": _define_feed_table(
        "procedure", "end_time", "value", "value_uom", "location", "location_category"
    ),
}

STAGING_TABLES = FULL_TABLES | INCREMENTAL_TABLES

# The watermark column that each incremental load uses to detect new rows.
WATERMARK_COLUMNS = {
    "lab_events": "chart_time",
    "admissions": "admit_time",
    "diagnoses_icd": "row_id",
    "transfers": "row_id",
    "callout": "create_time",
    **dict.fromkeys(FEEDS, "event_time"),
}


def clean_source_rows(source: str, rows: DataFrame) -> DataFrame:
    """Strip CRs from ICD-9 codes and fill null LOINC codes. Staging changes no other values."""
    if source == "diagnoses_icd":
        return rows.withColumn("icd9_code", strip_cr("icd9_code"))
    if source == "d_lab_items":
        return rows.fillna({"loinc_code": "Unknown"})
    return rows


def stage_full(
    warehouse: Warehouse, sources: Sources, source: str, settings: Settings = CLASSIC
) -> None:
    """Overwrite a staging table with its source, or with the source's latest dated extract."""
    with warehouse.load(FULL_TABLES[source], FULL_LOAD) as load:
        rows = sources.copies(source)
        if "extract_date" in rows.columns:
            overwrite_with_extract(load, source, get_latest_extract(rows))
        else:
            load.replace(sources.read_amended(source) if settings.corrected else rows)


def overwrite_with_extract(load: Load, source: str, extract: Extract) -> None:
    """Stage one extract and save its date as the watermark. Raw lines are parsed or quarantined."""
    if "line" in extract.rows.columns:
        overwrite_with_valid_records(load, extract.rows, FULL_DELIVERY_LAYOUTS[source])
    else:
        load.replace(clean_source_rows(source, extract.rows))
    load.mark = extract.day.isoformat() if extract.day else None


def stage_increment(
    warehouse: Warehouse, sources: Sources, source: str, settings: Settings = CLASSIC
) -> None:
    """Load a source into its staging table incrementally.

    The corrected rules load every row not yet staged, regardless of timestamp or id, and every
    revision. The classic rules load only rows strictly above the high watermark. They skip rows
    with a null watermark column, rows equal to the watermark and late-arriving rows below it;
    `reconcile_lab_load` and `late_arrival_profile` report how many are skipped.
    """
    with warehouse.load(INCREMENTAL_TABLES[source], INCREMENTAL_LOAD) as load:
        if load.mark is not None:
            raise ValueError(
                f"{load.table.name} is loaded by a stream, which would repeat rows"
            )
        if not settings.corrected:
            _append_above_watermark(load, source, sources.read(source), settings)
        elif source in REVISIONS:
            rows = _prepare_staging_rows(load, source, sources.read_amended(source))
            sync_rows_in_scope(
                load, rows, scope=sources.lookup(source, "row_id"), stamps=["run_no"]
            )
        else:
            append_staged(
                load,
                source,
                filter_new_rows(sources.read(source), load.read(), "row_id"),
            )


def append_staged(load: Load, source: str, rows: DataFrame) -> None:
    """Clean new source rows, tag them with the load's `run_no` and append them."""
    load.append(_prepare_staging_rows(load, source, rows))


def read_staged_extract(warehouse: Warehouse, source: str) -> Extract:
    """Return the staged extract of a reference table or delivery, with its extract date."""
    table = FULL_TABLES[source]
    watermark = warehouse.state(table).mark
    return Extract(
        date.fromisoformat(watermark) if watermark else None, warehouse.read(table)
    )


def read_staged_icu_events(warehouse: Warehouse, months: Parts = None) -> DataFrame:
    """Union the four staged feeds, filling missing columns with nulls."""
    feeds = (
        warehouse.read(STAGING_TABLES[feed], months).withColumn("feed", F.lit(feed))
        for feed in FEEDS
    )
    return union_all(feeds, fill_missing=True)


def _prepare_staging_rows(load: Load, source: str, rows: DataFrame) -> DataFrame:
    return clean_source_rows(source, rows).withColumn("run_no", F.lit(load.run_no))


def _append_above_watermark(
    load: Load, source: str, rows: DataFrame, settings: Settings
) -> None:
    """Append rows above the watermark.

    The new watermark is observed during the write and committed with the data.
    """
    column = WATERMARK_COLUMNS[source]
    is_id = load.table.columns[column] == layouts.ID
    watermark = settings.id_floor if is_id else settings.time_floor
    if load.progress:
        watermark = (int if is_id else datetime.fromisoformat)(load.progress[column])
    new_rows = _prepare_staging_rows(
        load, source, filter_above_watermark(rows, column, watermark)
    )
    if new_watermark := load.append(new_rows, greatest=f"string(max({column}))")[
        "greatest"
    ]:
        load.progress = {column: new_watermark}
