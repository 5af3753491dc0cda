"""Column functions (``Column -> Column``) shared by the operators."""

from ranklake.functions.arrays import array_pluck, first_match
from ranklake.functions.json import (
    field,
    field_absent,
    field_missing,
    field_null,
    field_number,
    items_array,
    json_encode,
    parse_body,
    score_or_default,
)
from ranklake.functions.text import blank_anomaly
from ranklake.functions.time import day_key, day_to_date, load_timestamp, week_start

__all__ = [
    "array_pluck",
    "blank_anomaly",
    "day_key",
    "day_to_date",
    "field",
    "field_absent",
    "field_missing",
    "field_null",
    "field_number",
    "first_match",
    "items_array",
    "json_encode",
    "load_timestamp",
    "parse_body",
    "score_or_default",
    "week_start",
]
