"""Text normalization. Comparisons ignore case and trailing spaces, as the hospital's systems do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: str) -> Column:
    """Normalize text for comparison by uppercasing it and trimming trailing spaces."""
    return F.expr(normalize_text_sql(text))


def normalize_text_sql(text: str) -> str:
    """Return the SQL for `folded`, for use inside a larger expression."""
    return f"upper(rtrim({text}))"


def contains_ignore_case(text: str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case. Null if `text` is null."""
    return F.contains(F.lower(text), F.lit(substring.lower()))


def strip_cr(text: str) -> Column:
    """Remove all carriage returns if the text ends in one, an artifact of CRLF files."""
    return F.expr(_strip_cr_sql(text))


def diagnosis_code(code: str) -> Column:
    """Normalize an ICD-9 code, preserving leading zeros and leading spaces."""
    return folded(_strip_cr_sql(code))


def care_unit(unit: str) -> Column:
    """Normalize a care unit name, which may be padded on either side."""
    return folded(f"ltrim({unit})")


def is_abnormal(flag: str) -> Column:
    """Check whether a lab flag is abnormal, ignoring case and trailing spaces/CRs. Never null."""
    return F.expr(f"lower(trim(TRAILING ' \r' FROM {flag})) <=> 'abnormal'")


def _strip_cr_sql(text: str) -> str:
    return f"if(endswith({text}, '\r'), replace({text}, '\r'), {text})"
