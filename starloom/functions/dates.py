"""Day-first date text.

Dates arrive as ``d/M/yyyy``: day and month with one or two digits and a
four-digit year.  Text in another shape, or naming a day that does not exist
(``31/02/2018``), reads as NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import col_of

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_day_first(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def date_parts(d: str | Column) -> dict[str, Column]:
    """Calendar parts of a date column; every part is NULL when the date is."""
    d = col_of(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "month_label": F.date_format(d, "MM"),
        "year_label": F.date_format(d, "yyyy"),
    }
