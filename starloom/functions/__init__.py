"""Column expressions built only from Spark's own functions, so they stay in codegen."""

from starloom.functions.dates import DAY_FIRST_PATTERN, date_parts, parse_day_first
from starloom.functions.keys import date_key, key_bytes, literal_key, surrogate_key, unknown_key
from starloom.functions.numbers import (
    MEASURE_TYPE,
    MONEY_TYPE,
    as_double,
    is_unparseable,
    parse_decimal,
    percent,
    round_money,
)
from starloom.functions.text import col_of, fill_missing, is_missing, is_present

__all__ = [
    "DAY_FIRST_PATTERN",
    "MEASURE_TYPE",
    "MONEY_TYPE",
    "as_double",
    "col_of",
    "date_key",
    "date_parts",
    "fill_missing",
    "is_missing",
    "is_present",
    "is_unparseable",
    "key_bytes",
    "literal_key",
    "parse_day_first",
    "parse_decimal",
    "percent",
    "round_money",
    "surrogate_key",
    "unknown_key",
]
