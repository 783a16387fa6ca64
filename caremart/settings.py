"""Business settings shared by loads and reports."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime

from caremart.functions.times import DayRange

CALENDAR = DayRange(date(2001, 1, 1), date(2013, 12, 31))
READMISSION_DAYS = 30
SEVERE_BED_WAIT_MINUTES = 360


@dataclass(frozen=True)
class Settings:
    """Warehouse load configuration.

    Attributes:
        calendar: Range of the date dimension. Clinical facts are filtered to this range.
        time_floor: Exclusive lower bound for timestamp-based staging.
        id_floor: Exclusive lower bound for ID-based staging.
        lookback_days: Days before its watermark for which the daily ICU snapshot is recomputed.
        corrected: Whether to use the corrected fact rules instead of the classic ones. The classic
            rules keep historical figures reproducible, but they omit each patient's last
            admission, duplicate a lab result for every version of its test, and overcount fluid
            totals on days with multiple categories.
    """

    calendar: DayRange = CALENDAR
    time_floor: datetime = datetime(2001, 1, 1)
    id_floor: int = 0
    lookback_days: int = 2
    corrected: bool = False

    @property
    def rules(self) -> str:
        """The name of the active fact rule set."""
        return "corrected" if self.corrected else "classic"

    def to_json(self) -> str:
        return json.dumps(vars(self), default=lambda value: value.isoformat())

    @classmethod
    def from_json(cls, text: str) -> Settings:
        values = json.loads(text)
        values["calendar"] = DayRange.fromisoformat(values["calendar"])
        values["time_floor"] = datetime.fromisoformat(values["time_floor"])
        return cls(**values)


CLASSIC = Settings()
CORRECTED = Settings(corrected=True)
