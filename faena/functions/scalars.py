"""Scalar functions of the issue table.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamp functions assume a UTC session (see ``faena.session``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from faena.config import STATUS_DEFAULT, STATUS_GROUPS

# ISO-8601 calendar date, optionally followed by a time of day and a zone offset
# (Z, +hh, +hhmm or +hh:mm). Validity of the calendar date is left to the parser.
ISO_8601 = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# Work code at the very start of a description: three letter/digit groups, then
# digits with an optional decimal part, immediately followed by '#'. The digit
# runs accept any Unicode decimal digit.
WORK_CODE = r"^([A-Za-z0-9]+-[A-Za-z0-9]+-[A-Za-z0-9]+-\p{Nd}+(?:\.\p{Nd}+)?)#"

MICROS_PER_DAY = 86_400_000_000


def parse_utc(text: Column) -> Column:
    """ISO-8601 date or date-time text -> UTC wall clock as TIMESTAMP_NTZ.

    The offset of the text is applied and then dropped; a plain date is midnight.
    Anything else, impossible calendar dates included, is null.
    """
    parsed = F.try_to_timestamp(text)
    return F.when(text.rlike(ISO_8601), parsed).cast("timestamp_ntz")


def project_of(key: Column) -> Column:
    """Project key of an issue key: the text before its first '-'."""
    return F.substring_index(key, "-", 1)


def phase_of(description: Column) -> Column:
    """Second '-'-separated token of a description, as is; null without a '-'."""
    return F.get(F.split(description, "-"), 1)


def work_code(description: Column) -> Column:
    """Upper-cased work code leading a description, or null."""
    return F.upper(F.nullif(F.regexp_extract(description, WORK_CODE, 1), F.lit("")))


def site_code(centre: Column, code: Column) -> Column:
    """Centre and work code joined by '_'; null when either is null."""
    return F.concat(centre, F.lit("_"), code)


def duration_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, floored (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def seconds_to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / F.lit(3600.0)


def status_group(
    status: Column,
    groups: Mapping[str, str] = STATUS_GROUPS,
    default: str = STATUS_DEFAULT,
) -> Column:
    """Status -> status group by exact match; any other value, or null, is the default."""
    expr = None
    for name, group in groups.items():
        expr = F.when(status == name, group) if expr is None else expr.when(status == name, group)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def age_days(created: Column, today: Column) -> Column:
    """Days from the UTC date of ``created`` to ``today``."""
    return F.datediff(today, F.to_date(created)).cast("long")
