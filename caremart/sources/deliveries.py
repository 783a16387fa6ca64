"""Parse and validate delivered CSV lines.

The format is strict, and Spark's CSV parser accepts input that must be rejected (a stray quote,
"NaN", a date without a time), so lines are parsed with string functions instead:

- The first line of a file is a header. A single trailing carriage return on a line is stripped.
- Fields are comma-separated and mapped by position. A field may be enclosed in double quotes, with
  inner quotes doubled. Nothing is trimmed, and an empty field is null whether quoted or not.
- A record is *well-formed* if it has the right shape and types. It is *valid* if it also has every
  required value and no string exceeds its maximum length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.operators.relational import get_latest_rows
from caremart.sources.layouts import (
    CSV_LINES,
    DATE,
    DOUBLE,
    ID,
    INT,
    TEXT,
    TIME,
    Field,
    Layout,
)

SHAPE = "shape"
TYPE = "type"
REQUIRED = "required"
WIDTH = "width"

# Matches one field and its comma, anchored to the previous match. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_TYPE_PATTERNS = {
    ID: r"\A-?[0-9]++\z",
    INT: r"\A-?[0-9]++\z",
    DOUBLE: r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z",
    TIME: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
_FRACTIONAL_TIME_PATTERN = _TYPE_PATTERNS[TIME].replace(r"\z", r"(?:\.[0-9]{1,9})?\z")

_BODY_EXPR = "if(endswith(line, '\r'), left(line, length(line) - 1), line)"
_IS_UNQUOTED = """NOT contains(_body, '"')"""
# Split into raw fields, stopping at the first misplaced quote. Most lines contain no quotes.
_SPLIT_FIELDS_EXPR = f"if({_IS_UNQUOTED}, split(_body, ','), regexp_extract_all(_body || ',', r'{_FIELD_PATTERN}'))"
_IS_FULLY_SPLIT = f"({_IS_UNQUOTED} OR array_join(_parts, ',') = _body)"


def filter_source_lines(csv_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines from one source's files, including headers."""
    return csv_lines.filter(f"file_name = '{layout.file_name}'")


def validate_records(csv_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one source's records with their line columns, typed fields and validation results."""
    records = filter_source_lines(csv_lines, layout).filter("line_no > 1")
    return validate_lines(records.select(*CSV_LINES.columns), layout)


def validate_lines(
    lines: DataFrame,
    layout: Layout,
    fractions: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Parse each `line` and append its typed fields and validation result.

    `reason` is null for a valid record. Otherwise it is the first failed check, in the order shape,
    type, required, width, and `column_name` is the leftmost field that fails it.

    Args:
        fractions: Whether timestamps may have fractional seconds.
        time_format: Spark datetime pattern that overrides the default timestamp format.
    """
    fields = layout.fields
    parsed_df = (
        lines.selectExpr("*", f"{_BODY_EXPR} AS _body")
        .selectExpr("*", f"{_SPLIT_FIELDS_EXPR} AS _parts")
        .selectExpr(
            "*",
            *(
                f"{_build_unquote_expr(i)} AS {_text_column_name(field)}"
                for i, field in enumerate(fields)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_build_cast_expr(f, fractions, time_format)} AS {f.name}"
                for f in fields
            ),
        )
    )
    # The generator blocks predicate pushdown. Without it, Spark would inline the parsing into
    # each validation condition and split every line dozens of times.
    validation_expr = (
        f"inline(array({_build_validation_expr(layout)})) AS (reason, column_name)"
    )
    return parsed_df.selectExpr(*lines.columns, *layout.columns, validation_expr)


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter("reason IS NULL")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the failure reason and column."""
    return validated_df.filter("reason IS NOT NULL").select(
        *CSV_LINES.columns, "reason", "column_name"
    )


def filter_well_formed(validated_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully, even if they violate a constraint."""
    return validated_df.filter(f"reason IS NULL OR reason IN ('{REQUIRED}', '{WIDTH}')")


def get_latest_valid_records(
    validated_df: DataFrame, layout: Layout, *key_cols: str
) -> DataFrame:
    """Return the most recently delivered valid record for each key, with its `extract_date`."""
    records = filter_valid(validated_df).select(
        *layout.columns, "extract_date", "line_id"
    )
    return get_latest_rows(records, key_cols, ["extract_date", "line_id"]).drop(
        "line_id"
    )


def _build_unquote_expr(field_index: int) -> str:
    part = f"get(_parts, {field_index})"
    return f"""CASE
        WHEN {part} IN ('', '""') THEN NULL
        WHEN startswith({part}, '"') THEN replace(substr({part}, 2, length({part}) - 2), '""', '"')
        ELSE {part}
    END"""


def _text_column_name(field: Field) -> str:
    return f"_text_{field.name}"


def _build_cast_expr(field: Field, fractions: bool, time_format: str | None) -> str:
    """Build a SQL expression that casts a field to its type, yielding null for invalid input."""
    text_col = _text_column_name(field)
    if field.type == TEXT:
        return text_col
    if field.type == TIME and time_format:
        return f"to_timestamp_ntz({text_col}, {time_format!r})"
    cast_expr = f"try_cast({text_col} AS {field.type})"
    pattern = (
        _FRACTIONAL_TIME_PATTERN
        if field.type == TIME and fractions
        else _TYPE_PATTERNS[field.type]
    )
    matches_type = f"{text_col} RLIKE r'{pattern}'"
    if field.type == DOUBLE:
        matches_type += f" AND abs({cast_expr}) < double('inf')"
    return f"if({matches_type}, {cast_expr}, NULL)"


def _build_validation_expr(layout: Layout) -> str:
    fields = layout.fields
    checks = [
        *(
            (TYPE, f, f"{_text_column_name(f)} IS NOT NULL AND {f.name} IS NULL")
            for f in fields
        ),
        *((REQUIRED, f, f"{f.name} IS NULL") for f in fields if f.required),
        *((WIDTH, f, f"length({f.name}) > {f.width}") for f in fields if f.width),
    ]
    when_clauses = (
        f"WHEN {condition} THEN ('{reason}', '{field.name}')"
        for reason, field, condition in checks
    )
    return f"""CASE
        WHEN size(_parts) != {len(fields)} OR NOT {_IS_FULLY_SPLIT} THEN ('{SHAPE}', NULL)
        {" ".join(when_clauses)}
        ELSE (NULL, NULL)
    END"""
