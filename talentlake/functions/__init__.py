"""Column-level functions: CSV fields from text, strict hire times, name keys."""

from talentlake.functions.csv_text import (
    csv_fields,
    field_count,
    is_bad_int,
    strict_int,
    strip_carriage_return,
    text_value,
    typed_value,
)
from talentlake.functions.hire_time import (
    hire_quarter,
    hire_text_bound,
    hire_year,
    in_hire_range,
    is_valid_hire_time,
    parse_hire_time,
)
from talentlake.functions.names import NAME_COLLATION, name_key

__all__ = [
    "NAME_COLLATION",
    "csv_fields",
    "field_count",
    "hire_quarter",
    "hire_text_bound",
    "hire_year",
    "in_hire_range",
    "is_bad_int",
    "is_valid_hire_time",
    "name_key",
    "parse_hire_time",
    "strict_int",
    "strip_carriage_return",
    "text_value",
    "typed_value",
]
