"""Select the rows, keys and dates that an incremental run needs to process."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.times import DayRange, lit_ntz, timestamp_ntz_lit
from caremart.operators.lookup import Lookup
from caremart.operators.relational import union_all


def get_high_water_mark[T](rows: DataFrame, column: str, default: T) -> T:
    """Return the column's maximum, or `default` if it has no non-null values."""
    max_value = rows.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value


def filter_above_watermark(
    rows: DataFrame, column: str, watermark: int | datetime
) -> DataFrame:
    """Return rows strictly above the watermark, excluding nulls and equal values."""
    return rows.filter(F.col(column) > lit_ntz(watermark))


def filter_new_rows(rows: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Return rows whose unique id is not in `existing`.

    Ids above the high-water mark need no join. The rest are anti-joined using only the id
    column, and full rows are then fetched for the few late-arriving ids.
    """
    watermark = get_high_water_mark(existing, column, None)
    if watermark is None:
        return rows
    late_candidates = rows.filter(f"{column} <= {watermark}")
    late_ids = Lookup.materialized(
        late_candidates.select(column).join(existing, column, "left_anti")
    )
    return filter_above_watermark(rows, column, watermark).unionByName(
        late_ids.matching(late_candidates, column, spread_by=[column])
    )


def get_affected_keys(key: str, *incoming_dfs: DataFrame) -> Lookup:
    """Return the distinct incoming keys, used to read their full history from stored tables."""
    return Lookup.materialized(
        union_all(df.select(key) for df in incoming_dfs).distinct()
    )


def filter_active_since(
    episodes: DataFrame, start: str, end: str, last_run: datetime
) -> DataFrame:
    """Return episodes that started or ended at or after the last run."""
    return episodes.filter(
        (F.col(start) >= timestamp_ntz_lit(last_run))
        | (F.col(end) >= timestamp_ntz_lit(last_run))
    )


def lookback_days(
    watermark: date | None, run_time: datetime, lookback: int
) -> DayRange:
    """Return the dates to recompute: `lookback` days before the watermark through yesterday."""
    start_date = watermark - timedelta(days=lookback) if watermark else date.min
    return DayRange(start_date, run_time.date() - timedelta(days=1))
