"""Change tracking tables that let a refresh find what to recompute without a full scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.functions.times import timestamp_ntz_lit
from caremart.operators.incremental import get_affected_keys
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all
from caremart.plans.dimensions import DIM_PATIENT
from caremart.plans.staging import STAGING_TABLES, read_staged_icu_events
from caremart.scratch import materialize
from caremart.sources.layouts import FEEDS
from caremart.storage.backlog import Backlog
from caremart.storage.table import Table
from caremart.storage.warehouse import Load, Warehouse


def _define_change_log(source: str, *id_columns: str) -> Table:
    return Table(
        f"changed_{source}", {**dict.fromkeys(id_columns, "bigint"), "run_no": "int"}
    )


# The old and new ids of the staged rows that a load inserted, updated or deleted.
CHANGE_LOGS = {
    "patients": _define_change_log("patients", "subject_id"),
    "admissions": _define_change_log("admissions", "subject_id", "hadm_id"),
    "icu_stays": _define_change_log("icu_stays", "icu_stay_id"),
    "d_items": _define_change_log("d_items", "item_id"),
}

# Index of the monthly partitions that contain staged events for each stay and patient.
STAY_MONTHS = Table(
    "icu_stay_months",
    {
        "icu_stay_id": "bigint",
        "subject_id": "bigint",
        "month": "int",
        "last_time": "timestamp_ntz",
        "run_no": "int",
    },
)

# Upstream dependencies of the two ICU fact tables.
ICU_INPUTS = (
    STAY_MONTHS,
    CHANGE_LOGS["icu_stays"],
    CHANGE_LOGS["admissions"],
    CHANGE_LOGS["d_items"],
    DIM_PATIENT,
)

_CHANGE_LOG_BY_TABLE = {
    STAGING_TABLES[source]: log for source, log in CHANGE_LOGS.items()
}


def note_changes(load: Load) -> None:
    """Append a staging load's changed rows to the change log before the load commits.

    If the load then fails, the log lists unchanged rows, which only causes extra recomputation.
    """
    if load.table not in _CHANGE_LOG_BY_TABLE:
        return
    before = load.read_replaced()
    after = load.read_written()
    signed_rows = (before.withColumn("n", F.lit(-1)), after.withColumn("n", F.lit(1)))
    changes = (
        union_all(signed_rows)
        .groupBy(*load.table.columns)
        .agg(*alias_columns(n="sum(n)"))
        .filter("n != 0")
    )
    with load.warehouse.load(_CHANGE_LOG_BY_TABLE[load.table], "INSERT") as log_load:
        log_load.append(changes.withColumn("run_no", F.lit(log_load.run_no)))


def index_new_events(warehouse: Warehouse) -> None:
    """Index the newly staged ICU events in `STAY_MONTHS`."""
    feeds = [STAGING_TABLES[feed] for feed in FEEDS]
    backlog = Backlog(warehouse, STAY_MONTHS, *feeds)
    with backlog.warehouse.load(STAY_MONTHS, "INSERT") as load:
        load.append(
            union_all(map(backlog.added, feeds), fill_missing=True)
            .filter("icu_stay_id IS NOT NULL")
            .groupBy("icu_stay_id", "subject_id", feeds[0].part().alias("month"))
            .agg(*alias_columns(last_time="max(event_time)", run_no=str(load.run_no)))
        )


@dataclass(frozen=True)
class AffectedStays:
    """The ICU stays whose facts may be stale, with all their staged rows and events."""

    keys: Lookup
    stays: DataFrame
    events: DataFrame

    @classmethod
    def of(cls, backlog: Backlog, active_since: date) -> AffectedStays:
        """Find stays affected by an `ICU_INPUTS` backlog or with events on or after `active_since`.

        Only the monthly partitions containing their events are read. A changed item can affect
        any stay, so it requires a full scan.
        """
        warehouse = backlog.warehouse
        index = warehouse.read(STAY_MONTHS)
        stays = warehouse.read(STAGING_TABLES["icu_stays"])
        new_index_rows, changed_stays, admissions, items, patients = map(
            backlog.added, ICU_INPUTS
        )
        affected = [
            new_index_rows,
            changed_stays,
            index.filter(F.col("last_time") >= timestamp_ntz_lit(active_since)),
        ]
        for key, changes, tables in (
            ("hadm_id", admissions, [stays]),
            (
                "subject_id",
                patients.withColumnRenamed("patient_id", "subject_id"),
                [stays, index],
            ),
            ("item_id", items, [read_staged_icu_events(warehouse)]),
        ):
            if (ids := get_affected_keys(key, changes)).row_count:
                affected += [
                    ids.matching(rows, key, spread_by=rows.columns) for rows in tables
                ]

        keys = get_affected_keys("icu_stay_id", *affected)
        stay_months = keys.matching(index, "icu_stay_id", spread_by=index.columns)
        months = {
            month for (month,) in stay_months.select("month").distinct().collect()
        }
        events = keys.matching(read_staged_icu_events(warehouse, months), "icu_stay_id")
        return cls(keys, keys.matching(stays, "icu_stay_id"), materialize(events))
