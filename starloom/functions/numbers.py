"""Reading text measures and rounding money.

Extracts write money with a decimal comma (``12,5``) and quantities as plain
integers.  The accepted grammar after trimming spaces is an optional ``-``,
digits, and at most one ``.`` followed by digits; anything else (a thousands
dot such as ``1.234,56``, letters, a bare ``.``) reads as NULL.  Everything stays
in exact decimals: no value ever passes through a double before summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of, is_missing

MEASURE_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(18,2)"
NUMBER_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
COMMA_NUMBER_PATTERN = r"^ *-?[0-9]+([.,][0-9]+)? *\z"


def parse_decimal(
    c: str | Column,
    *,
    decimal_comma: bool = True,
    missing_as_zero: bool = False,
    dtype: str = MEASURE_TYPE,
) -> Column:
    """Read a text measure as an exact decimal.

    ``decimal_comma`` turns every ``,`` into ``.`` first.  Missing text (NULL,
    empty, spaces) gives 0 when ``missing_as_zero`` is set and NULL otherwise;
    text outside the grammar gives NULL either way.
    """
    raw = col_of(c)
    # One match of the text as it is: trimming and rewriting it first would take longer than reading it.
    if decimal_comma:
        parsed = F.when(raw.rlike(COMMA_NUMBER_PATTERN), F.replace(raw, F.lit(","), F.lit(".")).try_cast(dtype))
    else:
        parsed = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(dtype))
    if missing_as_zero:
        return F.coalesce(parsed, F.when(is_missing(raw), F.lit(0).cast(dtype)))
    return parsed


def is_unparseable(c: str | Column, *, decimal_comma: bool = True) -> Column:
    """True for present text that ``parse_decimal`` cannot read."""
    raw = col_of(c)
    return ~is_missing(raw) & parse_decimal(raw, decimal_comma=decimal_comma).isNull()


def round_money(c: str | Column) -> Column:
    """Round half-up (ties away from zero) to two places."""
    return col_of(c).cast(MONEY_TYPE)


def as_double(c: str | Column) -> Column:
    return col_of(c).cast("double")


def percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half-up to two places; NULL when whole is 0 or NULL.

    The numerator is widened to 20 decimal places before dividing so that
    Spark's decimal division keeps 14 places, and the only rounding that
    matters is the final one to cents.
    """
    num = (col_of(part).cast("decimal(38,6)") * F.lit(100)).cast("decimal(38,20)")
    return F.try_divide(num, col_of(whole)).cast(MONEY_TYPE)
