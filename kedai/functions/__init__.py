"""Column expressions shared by the jobs; all run inside Spark's code generation."""

from kedai.functions.json import json_field, json_field_text, json_type, json_keys
from kedai.functions.keys import changed, surrogate_key
from kedai.functions.time import (
    JAKARTA,
    local_date,
    parse_offset_timestamp,
    parse_plain_date,
    utc_date,
    utc_wall_clock,
    year_month,
    zoned_clock,
)
from kedai.functions.tiers import spend_tier

__all__ = [
    "JAKARTA", "changed", "json_field", "json_field_text", "json_keys", "json_type", "local_date",
    "parse_offset_timestamp", "parse_plain_date", "spend_tier", "surrogate_key", "utc_date", "utc_wall_clock",
    "year_month", "zoned_clock",
]
