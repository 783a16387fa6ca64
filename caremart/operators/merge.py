"""Join-based merge operations: change detection, upserts and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.text import normalize_text_sql

ACTION = "action"
INSERT = "INSERT"
UPDATE = "UPDATE"
KEEP = "KEEP"
START_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)

# Values substituted for null in comparisons, by data type. Numeric types use -1.
_NULL_SENTINELS = {
    "string": "",
    "boolean": False,
    "date": START_OF_TIME,
    "timestamp_ntz": START_OF_TIME,
}


@dataclass(frozen=True)
class MergeRule:
    """Defines when and how a source row updates the target row with the same key.

    String comparisons, including those on keys, ignore case and trailing spaces.

    Attributes:
        keys: The merge key columns. The key must be unique in both source and target.
        updated: The columns copied from the source on update, even if the source value is null.
        compared: Update only if one of these columns differs. If empty, update every match.
    """

    keys: Sequence[str]
    updated: Sequence[str]
    compared: Sequence[str] = ()


def merge(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert `source` into `target` and return all resulting rows. No rows are deleted.

    Each row also includes its `action` and its previous values as `old_<name>`. Columns missing
    from the source are null in inserted rows.
    """
    return _apply_merge_rule(target, source, rule, "full")


def merge_changes(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return only the rows that `merge` inserts or updates."""
    return _apply_merge_rule(target, source, rule, "left").filter(
        f"{ACTION} != '{KEEP}'"
    )


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes for an insert-only merge: source rows whose key is not in the target."""
    return source.join(target, list(keys), "left_anti").withColumn(
        ACTION, F.lit(INSERT)
    )


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return keys whose rows differ under exact, null-safe comparison.

    The `old` and `new` structs hold the full rows, or null where the key is missing on that side.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct("*").alias(name))

    is_equal = " AND ".join(
        f"old.{name} <=> new.{name}" for name in (*keys, *compare_cols)
    )
    joined = pack_as_struct(before, "old").join(
        pack_as_struct(after, "new"), list(keys), "full"
    )
    return joined.filter(f"NOT ({is_equal})")


def compute_scd2_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Return the inserts and updates that apply a snapshot to an SCD Type 2 table.

    A new key opens a version. A changed key closes its current version and opens another on
    `snapshot_date`, so `valid_to` is exclusive. A version opened on or after that date is updated
    in place instead, which avoids empty validity periods. Keys missing from the snapshot stay
    current.
    """
    rule = MergeRule(keys, updated=tracked_cols, compared=tracked_cols)
    changes = merge_changes(
        target.filter("is_current"), source.select(*keys, *tracked_cols), rule
    )
    dtypes = dict(target.dtypes)
    effective_date = f"DATE '{snapshot_date}'"
    max_date = f"DATE '{END_OF_TIME}'"

    def row_sql(action: str, values: Mapping[str, str], **overrides: str) -> str:
        values = {**values, **overrides}
        fields = (
            f"CAST({values.get(name, 'NULL')} AS {dtypes[name]}) AS {name}"
            for name in dtypes
        )
        return f"struct({', '.join(fields)}, '{action}' AS {ACTION})"

    new_values = {name: name for name in (*keys, *tracked_cols)}
    old_values = {name: f"old_{name}" for name in dtypes}
    new_version = row_sql(
        INSERT,
        new_values,
        valid_from=effective_date,
        valid_to=max_date,
        is_current="true",
    )
    expired_version = row_sql(
        UPDATE, old_values, valid_to=effective_date, is_current="false"
    )
    corrected_version = row_sql(UPDATE, old_values | new_values)
    return changes.selectExpr(f"""inline(CASE
            WHEN {ACTION} = '{INSERT}' THEN array({new_version})
            WHEN valid_from >= {effective_date} THEN array({corrected_version})
            ELSE array({expired_version}, {new_version})
        END)""")


def _apply_merge_rule(
    target: DataFrame, source: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    dtypes = dict(target.dtypes)
    source_cols = set(source.columns)

    def is_equal(name: str, template: str = "{}") -> str:
        template = (
            normalize_text_sql(template) if dtypes[name] == "string" else template
        )
        return " = ".join(template.format(f"{side}.{name}") for side in ("old", "new"))

    def is_unchanged(name: str) -> str:
        null_sentinel = (
            f"CAST('{_NULL_SENTINELS.get(dtypes[name], -1)}' AS {dtypes[name]})"
        )
        return is_equal(name, f"coalesce({{}}, {null_sentinel})")

    def merged_value_sql(name: str) -> str:
        if name not in source_cols:
            return f"old.{name}"
        use_source = (
            f"_action != '{KEEP}'" if name in rule.updated else f"_action = '{INSERT}'"
        )
        return f"if({use_source}, new.{name}, old.{name})"

    action_sql = f"""CASE
        WHEN _is_old IS NULL THEN '{INSERT}'
        WHEN _is_new IS NULL THEN '{KEEP}'
        WHEN {" AND ".join(map(is_unchanged, rule.compared)) or "false"} THEN '{KEEP}'
        ELSE '{UPDATE}'
    END"""
    new_df = source.selectExpr("*", "true AS _is_new").alias("new")
    old_df = target.selectExpr("*", "true AS _is_old").alias("old")
    return (
        new_df.join(old_df, F.expr(" AND ".join(map(is_equal, rule.keys))), how)
        .withColumn("_action", F.expr(action_sql))
        .selectExpr(
            *(f"{merged_value_sql(name)} AS {name}" for name in dtypes),
            f"_action AS {ACTION}",
            *(f"old.{name} AS old_{name}" for name in dtypes),
        )
    )
