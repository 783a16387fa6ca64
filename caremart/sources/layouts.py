"""Source table schemas: columns, NOT NULL constraints, maximum string lengths and unique keys."""

from __future__ import annotations

from dataclasses import dataclass

ID = "bigint"
INT = "int"
DOUBLE = "double"
TEXT = "string"
TIME = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class Field:
    """A source column definition. `width` is the maximum string length in characters."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class Layout:
    """A source table definition, with its fields in file order.

    Attributes:
        unique: The unique keys, each a tuple of column names.
        visible_from: Optional column recording when a row became available.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = (("row_id",),)
    visible_from: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        """The file name used for CSV deliveries of this table."""
        return f"{self.name.upper()}.csv"


_ROW_ID = Field("row_id", ID, required=True)
_SUBJECT_ID = Field("subject_id", ID, required=True)
_HADM_ID = Field("hadm_id", ID, required=True)
_STORE_TIME = Field("store_time", TIME)
_EXTRACT_DATE = Field("extract_date", DATE, required=True)

PATIENTS = Layout(
    "patients",
    (
        _ROW_ID,
        _SUBJECT_ID,
        Field("gender", TEXT, required=True, width=5),
        Field("dob", TIME),
        Field("dod", TIME),
        Field("dod_hosp", TIME),
        Field("dod_ssn", TIME),
        Field("expire_flag", INT, required=True),
    ),
    unique=(("row_id",), ("subject_id",)),
)

ADMISSIONS = Layout(
    "admissions",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("admit_time", TIME, required=True),
        Field("disch_time", TIME, required=True),
        Field("death_time", TIME),
        Field("admission_type", TEXT, required=True, width=50),
        Field("admission_location", TEXT, required=True, width=50),
        Field("discharge_location", TEXT, required=True, width=50),
        Field("insurance", TEXT, required=True, width=255),
        Field("language", TEXT, width=10),
        Field("religion", TEXT, width=50),
        Field("marital_status", TEXT, width=50),
        Field("ethnicity", TEXT, required=True, width=200),
        Field("ed_reg_time", TIME),
        Field("ed_out_time", TIME),
        Field("diagnosis", TEXT, width=255),
        Field("hospital_expire_flag", INT),
        _STORE_TIME,
    ),
    unique=(("row_id",), ("hadm_id",)),
    visible_from="store_time",
)

ICU_STAYS = Layout(
    "icu_stays",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("icu_stay_id", ID, required=True),
        Field("db_source", TEXT, required=True, width=20),
        Field("first_care_unit", TEXT, required=True, width=20),
        Field("last_care_unit", TEXT, required=True, width=20),
        Field("first_ward_id", ID, required=True),
        Field("last_ward_id", ID, required=True),
        Field("in_time", TIME, required=True),
        Field("out_time", TIME),
        Field("los", DOUBLE),
    ),
    unique=(("row_id",), ("icu_stay_id",)),
    visible_from="in_time",
)

TRANSFERS = Layout(
    "transfers",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("icu_stay_id", ID),
        Field("db_source", TEXT, width=20),
        Field("event_type", TEXT, width=20),
        Field("prev_careunit", TEXT, width=20),
        Field("curr_careunit", TEXT, width=20),
        Field("prev_ward_id", ID),
        Field("curr_ward_id", ID),
        Field("in_time", TIME),
        Field("out_time", TIME),
        Field("los", DOUBLE),
        _STORE_TIME,
    ),
    visible_from="store_time",
)

CALLOUT = Layout(
    "callout",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("submit_ward_id", ID),
        Field("submit_care_unit", TEXT, width=15),
        Field("curr_ward_id", ID),
        Field("curr_care_unit", TEXT, width=15),
        Field("callout_ward_id", ID),
        Field("callout_service", TEXT, required=True, width=10),
        Field("request_tele", INT, required=True),
        Field("request_resp", INT, required=True),
        Field("request_cdiff", INT, required=True),
        Field("request_mrsa", INT, required=True),
        Field("request_vre", INT, required=True),
        Field("callout_status", TEXT, required=True, width=20),
        Field("callout_outcome", TEXT, required=True, width=20),
        Field("discharge_ward_id", ID),
        Field("acknowledge_status", TEXT, required=True, width=20),
        Field("create_time", TIME, required=True),
        Field("update_time", TIME, required=True),
        Field("acknowledge_time", TIME),
        Field("outcome_time", TIME, required=True),
        Field("first_reservation_time", TIME),
        Field("current_reservation_time", TIME),
        _STORE_TIME,
    ),
    visible_from="store_time",
)

DIAGNOSES_ICD = Layout(
    "diagnoses_icd",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("seq_num", INT),
        Field("icd9_code", TEXT, width=10),
        _STORE_TIME,
    ),
    visible_from="store_time",
)

ICU_EVENTS = Layout(
    "icu_events",
    (
        _ROW_ID,
        Field("feed", TEXT, required=True),
        _SUBJECT_ID,
        Field("hadm_id", ID),
        Field("icu_stay_id", ID),
        Field("event_time", TIME),
        Field("end_time", TIME),
        Field("item_id", ID),
        Field("amount", DOUBLE),
        Field("amount_uom", TEXT, width=30),
        Field("rate", DOUBLE),
        Field("rate_uom", TEXT, width=30),
        Field("total_amount", DOUBLE),
        Field("total_amount_uom", TEXT, width=50),
        Field("patient_weight", DOUBLE),
        Field("value", DOUBLE),
        Field("value_uom", TEXT, width=30),
        Field("location", TEXT, width=30),
        Field("location_category", TEXT, width=30),
        Field("cg_id", ID),
        Field("order_id", ID),
        Field("link_order_id", ID),
        Field("status_description", TEXT, width=30),
        Field("cancel_reason", INT),
        Field("is_error", INT),
        _STORE_TIME,
    ),
    unique=(("feed", "row_id"),),
    visible_from="store_time",
)

LAB_RESULTS = Layout(
    "lab_events",
    (
        _ROW_ID,
        Field("patient_id", ID, required=True),
        Field("admission_id", ID),
        Field("item_id", ID, required=True),
        Field("chart_time", TIME),
        Field("value", TEXT, width=200),
        Field("value_num", DOUBLE),
        Field("value_uom", TEXT, width=20),
        Field("flag", TEXT, width=20),
    ),
)

LAB_EVENTS = Layout(
    "lab_events", (*LAB_RESULTS.fields, _STORE_TIME), visible_from="store_time"
)

D_ITEMS = Layout(
    "d_items",
    (
        _ROW_ID,
        Field("item_id", ID, required=True),
        Field("label", TEXT, width=200),
        Field("abbreviation", TEXT, width=100),
        Field("db_source", TEXT, width=20),
        Field("link_sto", TEXT, width=50),
        Field("category", TEXT, width=100),
        Field("unit_name", TEXT, width=100),
        Field("param_type", TEXT, width=30),
        Field("concept_id", ID),
    ),
    unique=(("row_id",), ("item_id",)),
)

D_LAB_ITEMS = Layout(
    "d_lab_items",
    (
        _ROW_ID,
        Field("item_id", ID, required=True),
        Field("label", TEXT, required=True, width=100),
        Field("fluid", TEXT, required=True, width=100),
        Field("category", TEXT, required=True, width=100),
        Field("loinc_code", TEXT, width=100),
        _EXTRACT_DATE,
    ),
    unique=(("extract_date", "row_id"), ("extract_date", "item_id")),
    visible_from="extract_date",
)

D_ICD_DIAGNOSES = Layout(
    "d_icd_diagnoses",
    (
        _ROW_ID,
        Field("icd9_code", TEXT, required=True, width=10),
        Field("short_title", TEXT, required=True, width=50),
        Field("long_title", TEXT, required=True, width=255),
        _EXTRACT_DATE,
    ),
    unique=(("extract_date", "row_id"), ("extract_date", "icd9_code")),
    visible_from="extract_date",
)

CSV_LINES = Layout(
    "csv_lines",
    (
        Field("line_id", ID, required=True),
        Field("file_id", ID, required=True),
        Field("file_name", TEXT, required=True),
        _EXTRACT_DATE,
        Field("line_no", INT, required=True),
        Field("line", TEXT, required=True),
    ),
    unique=(("line_id",), ("file_id", "line_no")),
    visible_from="extract_date",
)

CAREGIVERS = Layout(
    "caregivers",
    (
        _ROW_ID,
        Field("cg_id", ID, required=True),
        Field("label", TEXT, width=15),
        Field("description", TEXT, width=30),
    ),
    unique=(("row_id",), ("cg_id",)),
)

SERVICES = Layout(
    "services",
    (
        _ROW_ID,
        _SUBJECT_ID,
        _HADM_ID,
        Field("transfer_time", TIME, required=True),
        Field("prev_service", TEXT, width=20),
        Field("curr_service", TEXT, width=20),
    ),
)

# Parquet tables expected in a source directory.
TABLES = {
    layout.name: layout
    for layout in (
        PATIENTS,
        ADMISSIONS,
        ICU_STAYS,
        TRANSFERS,
        CALLOUT,
        DIAGNOSES_ICD,
        ICU_EVENTS,
        LAB_EVENTS,
        D_ITEMS,
        D_LAB_ITEMS,
        D_ICD_DIAGNOSES,
        CSV_LINES,
    )
}


def _define_revision_layout(name: str, base_layout: Layout) -> Layout:
    fields = (Field("revision_id", ID, required=True), *base_layout.fields)
    return Layout(name, fields, unique=(("revision_id",),), visible_from="store_time")


# Revision tables, holding source rows that were resent with their original IDs.
REVISIONS = {
    "admissions": _define_revision_layout("admission_revisions", ADMISSIONS),
    "callout": _define_revision_layout("callout_revisions", CALLOUT),
}

PATIENT_REGISTRATIONS = Layout(
    "patient_registrations",
    (_SUBJECT_ID, _STORE_TIME),
    unique=(("subject_id",),),
    visible_from="store_time",
)

# Optional Parquet tables in a source directory.
AMENDMENTS = {
    layout.name: layout for layout in (PATIENT_REGISTRATIONS, *REVISIONS.values())
}

# Sources unioned into `icu_events`, identified by its `feed` column.
FEEDS = ("input_cv", "input_mv", "output", "procedure")

# Sources delivered as raw lines in `csv_lines`.
DELIVERY_LAYOUTS = (CAREGIVERS, SERVICES, LAB_RESULTS)

# CSV sources for which every delivery is a full snapshot.
FULL_DELIVERY_LAYOUTS = {layout.name: layout for layout in (CAREGIVERS, SERVICES)}
