"""Small source tables that cover the data quality issues allowed in source data.

All data, including the corrupted text, is synthetic. Values are drawn from small pools so that
ties, duplicates, overlaps and orphan records are common. Keys are skewed: one key of each type
accounts for about a third of the rows. Timestamps cluster around the calendar boundaries, the
first run and a daylight saving time transition.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.support import build_csv_lines

_BASE_TIMESTAMPS = (
    datetime(2001, 1, 1),
    datetime(2005, 4, 3, 2, 30),
    datetime(2008, 12, 20),
    *[datetime(2009, 1, 1)] * 3,
    datetime(2009, 1, 31),
    datetime(2009, 3, 11),
    datetime(2014, 1, 1),
)
_DURATIONS = (
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=59.5),
    timedelta(minutes=61),
    timedelta(hours=3),
    timedelta(hours=6),
    timedelta(minutes=361),
    timedelta(minutes=828),
    timedelta(days=1),
    timedelta(days=2),
    timedelta(days=4, hours=7),
)
_EXTRACT_DATES = (date(2001, 1, 1), date(2008, 12, 31), date(2009, 1, 1))
_UNITS = ("MICU", " micu ", "SICU", "Ward", "Étage", "", "  ")
_CODES = ("4019", "04019", "V30", "v30 ", "E87", "250", " 250", "25\r0")
_CATEGORIES = (
    "Fluid Intake",
    "FLUID INTAKE ",
    "Blood Intake",
    "Urine Drainage",
    "urine",
    "Respiratory",
    "RESPIRATORY care",
    "",
    None,
)
_VALID_FIELDS = {
    "id": ("1", "2", "3", "4", "5", "6", "007", '"8"', "-9"),
    "time": ("2005-04-03 02:30:00", '"2008-12-31 23:59:59"', "2009-01-01 00:00:00"),
    "number": ("1.5", "1.50", "-2", "0", "-0.0", ""),
    "text": (
        "Nurse",
        "NURSE ",
        " Nurse",
        "Doctor",
        "",
        '""',
        '"a, ""b"""',
        "c\\",
        "é" * 15,
    ),
}
_INVALID_FIELDS = {
    "id": ("", "1.0", " 1", "+1", "9223372036854775808", "ROW_ID", "١"),
    "time": (
        "",
        "2005-02-30 00:00:00",
        "2005-01-01",
        "2005-01-01 24:00:00",
        "2005-1-1 0:00:00",
    ),
    "number": ("NaN", "Infinity", "1e999", "1d", "1,5", " 1"),
    "text": (
        '"open',
        'mis"placed',
        '"a"b',
        "w" * 16,
        "w" * 31,
        "w" * 201,
        "in\rside",
        "\r",
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate partially populated rows for every source table."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "patients": [generator.patient(key) for key in range(1, 25)],
        "admissions": generator.numbered(
            [generator.admission(key) for key in range(1, 71)]
        ),
        "icu_stays": [generator.stay(key) for key in range(1, 121)],
        "transfers": generator.numbered([generator.transfer() for _ in range(300)]),
        "callout": generator.numbered([generator.callout() for _ in range(60)]),
        "diagnoses_icd": generator.numbered(
            [generator.diagnosis() for _ in range(500)]
        ),
        "icu_events": [
            event
            for feed in ("input_cv", "input_mv", "output", "procedure", "note")
            for event in generator.numbered(
                [generator.icu_event(feed) for _ in range(150)]
            )
        ],
        "lab_events": generator.numbered([generator.lab_result() for _ in range(900)]),
        "d_items": [generator.item(key) for key in range(1, 19)],
        "d_lab_items": generator.extracts(generator.lab_test, range(1, 8)),
        "d_icd_diagnoses": generator.extracts(generator.code, _CODES[:6]),
        "csv_lines": generator.deliveries(),
        "patient_registrations": [
            generator.registration(key) for key in (*range(1, 23), 99)
        ],
    }
    tables["admission_revisions"] = generator.revisions(
        tables["admissions"], lambda: generator.admission(0)
    )
    tables["callout_revisions"] = generator.revisions(
        tables["callout"], generator.callout
    )
    return {
        name: [{"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
        for name, rows in tables.items()
    }


class _RandomDataGenerator(Random):
    def key(self, n_keys: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, n_keys + 2)

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def time(self) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + self.choice(_DURATIONS) * self.choice(
            (-1, 1)
        )

    def after(self, start: datetime) -> datetime:
        return start + self.choice(_DURATIONS) * self.choice((-1, 1, 1, 1, 1, 1))

    def stored(self, event_time: datetime) -> datetime | None:
        return self.maybe(
            self.choice(
                (self.after(event_time), self.after(event_time), datetime(2013, 1, 1))
            )
        )

    def amount(self) -> float | None:
        return self.maybe(
            self.choice((0.0, -0.0, 0.1, 0.2, 0.4, 1.1, 1.2, 1.3, 250.0, -5.0))
        )

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Duplicate some rows and assign row IDs, starting below 1, in approximate arrival order."""

        def get_arrival_time(row: dict) -> datetime:
            store_time = row["store_time"] or datetime.max
            return min(store_time, self.time()) if self.random() < 0.2 else store_time

        rows = sorted(rows + self.sample(rows, len(rows) // 10), key=get_arrival_time)
        if "admit_time" in rows[0]:
            hadm_ids = self.sample(range(1, len(rows) + 1), len(rows))
            rows = [{**row, "hadm_id": hadm_id} for row, hadm_id in zip(rows, hadm_ids)]
        return [{**row, "row_id": row_id} for row_id, row in enumerate(rows, start=-2)]

    def extracts(self, row_factory, keys) -> list[dict]:
        return [
            {**row_factory(key), "extract_date": extract_date}
            for extract_date in _EXTRACT_DATES
            for key in keys
            if self.random() < 0.7
        ]

    def revisions(self, rows: list[dict], row_factory) -> list[dict]:
        """Generate row revisions that change a few values, occasionally including the admission ID."""

        def revise_row(row: dict) -> dict:
            changes = dict(
                self.sample(sorted(row_factory().items()), self.randint(0, 3))
            )
            return {**row, **changes, "store_time": self.stored(self.time())}

        return [revise_row(row) for row in self.choices(rows, k=len(rows))]

    def registration(self, subject_id: int) -> dict:
        store_times = (
            _BASE_TIMESTAMPS[0],
            _BASE_TIMESTAMPS[0],
            self.stored(self.time()),
        )
        return {"subject_id": subject_id, "store_time": self.choice(store_times)}

    def patient(self, subject_id: int) -> dict:
        return {
            "subject_id": subject_id,
            "gender": self.choice(("M", "F", "m ", "f", " M", "U", "")),
            "dob": self.choice((None, datetime(1900, 1, 1), datetime(1950, 6, 1))),
            "dod": self.choice((None, self.time())),
        }

    def admission(self, hadm_id: int) -> dict:
        start = self.time()
        return {
            "subject_id": self.key(24),
            "hadm_id": hadm_id,
            "admit_time": start,
            "disch_time": self.after(start),
            "admission_type": self.choice(("Urgent", "URGENT ", "Planned")),
            "insurance": self.choice(("Private", "PRIVATE ", "Public", "all", "")),
            "ethnicity": self.choice(("One", "one  ", 'Two, "b"\\', " ")),
            "hospital_expire_flag": self.choice((0, 0, 0, 1, 2, None)),
            "store_time": self.stored(start),
        }

    def stay(self, icu_stay_id: int) -> dict:
        start = self.time()
        return {
            "subject_id": self.key(24),
            "hadm_id": self.key(77),
            "icu_stay_id": icu_stay_id,
            "first_care_unit": self.choice(_UNITS[:3]),
            "last_care_unit": self.choice(_UNITS),
            "first_ward_id": self.key(10),
            "last_ward_id": self.key(40),
            "in_time": start,
            "out_time": self.maybe(self.after(start)),
        }

    def transfer(self) -> dict:
        start = self.time()
        return {
            "subject_id": self.key(24),
            "hadm_id": self.key(150),
            "icu_stay_id": self.maybe(self.key(120)),
            "prev_careunit": self.maybe(self.choice(_UNITS)),
            "curr_careunit": self.maybe(self.choice(_UNITS)),
            "prev_ward_id": self.maybe(self.key(3)),
            "curr_ward_id": self.maybe(self.key(6)),
            "in_time": self.maybe(start),
            "out_time": self.maybe(self.after(start)),
            "store_time": self.stored(start),
        }

    def callout(self) -> dict:
        start = self.time()
        return {
            "subject_id": self.key(24),
            "hadm_id": self.randint(2, 160),
            "submit_ward_id": self.maybe(self.key(3)),
            "callout_ward_id": self.maybe(self.key(50)),
            "request_mrsa": self.choice((0, 0, 0, 0, 1, 2)),
            "acknowledge_status": self.choice(
                ("Unacknowledged", "UNACKNOWLEDGED ", "Seen")
            ),
            "create_time": start,
            "acknowledge_time": self.maybe(self.after(start)),
            "outcome_time": self.after(start),
            "store_time": self.stored(start),
        }

    def diagnosis(self) -> dict:
        code = self.choice((*_CODES, "Unk", "")) + self.choice(("", "", "\r"))
        return {
            "subject_id": self.key(24),
            "hadm_id": self.key(77),
            "seq_num": self.maybe(self.randint(1, 3)),
            "icd9_code": self.maybe(code),
            "store_time": self.stored(self.time()),
        }

    def icu_event(self, feed: str) -> dict:
        start = self.time()
        return {
            "feed": feed,
            "subject_id": self.key(24),
            "hadm_id": self.maybe(self.key(77)),
            "icu_stay_id": self.maybe(
                self.choice((self.key(8), self.key(8), self.key(130)))
            ),
            "event_time": self.maybe(start),
            "end_time": self.maybe(self.after(start)),
            "item_id": self.maybe(self.randint(1, 20)),
            "amount": self.amount(),
            "total_amount": self.amount(),
            "value": self.amount(),
            "value_uom": self.choice(("ml", " L ", "", None)),
            "cg_id": self.maybe(self.key(8)),
            "cancel_reason": self.choice((None, 0, 0, 2, -1)),
            "is_error": self.choice((None, 0, 0, 1, 2)),
            "store_time": self.stored(start),
        }

    def lab_result(self) -> dict:
        chart_time = self.time()
        return {
            "patient_id": self.choice((self.key(24), self.key(24), self.key(3), -1)),
            "admission_id": self.choice((None, self.key(77), self.key(77))),
            "item_id": self.choice((self.key(8), self.key(8), self.key(8), -1)),
            "chart_time": self.maybe(chart_time),
            "value": self.choice(("1", "1 ", "", '"', "see\nnote", None)),
            "value_num": self.amount(),
            "flag": self.choice(
                ("abnormal", "ABNORMAL \r", "Abnormal\r ", " abnormal", None)
            ),
            "store_time": self.stored(chart_time),
        }

    def item(self, item_id: int) -> dict:
        labels = ("IV Antibiotic", "antibiotic in DIALYSIS", "Dialysis", "Saline", None)
        return {
            "item_id": item_id,
            "label": labels[item_id % len(labels)],
            "category": _CATEGORIES[item_id % len(_CATEGORIES)],
        }

    def lab_test(self, item_id: int) -> dict:
        return {
            "item_id": item_id,
            "label": self.choice(("Sodium", "SODIUM ", "Sodium", "Urée")),
            "category": self.choice(("Chemistry", "chemistry ", "Chemistry", "Gas")),
            "loinc_code": self.choice((None, "Unknown", "UNKNOWN", "1-2")),
        }

    def code(self, code: str) -> dict:
        titles = ("Fever", "FEVER ", "Fièvre")
        return {
            "icd9_code": code,
            "short_title": self.choice(titles),
            "long_title": self.choice(titles),
        }

    def deliveries(self) -> list[dict]:
        file_schemas = {
            "CAREGIVERS.csv": "id id text text",
            "SERVICES.csv": "id id id time text text",
            "LAB_EVENTS.csv": "id id id id time text number text text",
            "NOTES.csv": "id text",
        }
        lines = []
        for file_name, field_types in file_schemas.items():
            for extract_date in _EXTRACT_DATES:
                for n_records in (0, 4, 14):
                    records = [
                        self.record(field_types.split()) for _ in range(n_records)
                    ]
                    lines += build_csv_lines(
                        file_name,
                        extract_date,
                        *records,
                        *records[:1],
                        first_id=len(lines),
                    )
        return lines

    def record(self, field_types: list[str]) -> str:
        fields = [
            self.choice(
                (_INVALID_FIELDS if self.random() < 0.07 else _VALID_FIELDS)[field_type]
            )
            for field_type in field_types
        ]
        fields = self.choices((fields, fields[:-1], [*fields, ""], []), (20, 1, 1, 1))[
            0
        ]
        return ",".join(fields) + self.choice(("", "\r"))
