"""Column -> Column functions made of built-in Spark expressions."""

from faena.functions.scalars import (
    age_days,
    duration_days,
    parse_utc,
    phase_of,
    project_of,
    seconds_to_hours,
    site_code,
    status_group,
    work_code,
)
from faena.functions.json_values import normalise_value, value_at

__all__ = [
    "age_days", "duration_days", "normalise_value", "parse_utc", "phase_of",
    "project_of", "seconds_to_hours", "site_code", "status_group", "value_at",
    "work_code",
]
