"""Sums over the fact by any of its columns and any attribute of its dimensions.

Sums are taken before anything is joined, and again afterwards.  Both stars
give the same result:

* A published star sums up per surrogate key, then joins the dimensions.  For
  many reports at once, ``with_shared_sums`` reads the fact for all of them.
* A star not yet published has no surrogate keys on its sales lines.  It sums up
  per customer key and joins the customers, which repeats a key's sums as often
  as a repeated division or region code repeats its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions import date_parts, key_bytes, parse_day_first
from starloom.operators.lineage import stored
from starloom.plans.sales_model import CUSTOMER_ATTRIBUTES, LOCATION_ATTRIBUTES, Star, unjoined_lines

PERIODS = ("year", "month")
#: Attributes of both dimensions are read from the location.
_FROM_CUSTOMER = [a for a in CUSTOMER_ATTRIBUTES if a not in LOCATION_ATTRIBUTES]


#: Fact columns by which many reports' sums are stored, the fewest rows first.
SHARED_KEYS = [("invoice_date",), ("item",), ("customer_sk", "location_sk")]


def _key(name: str) -> Column:
    return key_bytes(name).alias(name) if name.endswith("_sk") else F.col(name)


def with_shared_sums(star: Star, measures: tuple[str, ...] = ("quantity", "amount")) -> Star:
    """A published ``star`` with sums of ``measures`` stored by each of ``SHARED_KEYS``, where reports find them."""
    sums = [F.count(F.lit(1)).alias("lines"), *[F.sum(m).alias(m) for m in measures]]
    tables = {keys: stored(star.fact.groupBy(*map(_key, keys)).agg(*sums)) for keys in SHARED_KEYS}
    return Star(*star.tables().values(), sums=tables)


def sums_by(star: Star, by: list[str], measures: list[str] = []) -> DataFrame:
    """One row per combination of ``by``, with ``lines`` (their number) and the exact sums of ``measures``.

    ``by`` may name fact columns, dimension attributes, ``year`` and ``month``.
    """
    customer = [a for a in by if a in _FROM_CUSTOMER]
    location = [a for a in by if a in LOCATION_ATTRIBUTES]
    periods = [p for p in by if p in PERIODS]
    own = [c for c in by if c not in (*customer, *location, *periods)]
    again = [F.sum("lines").alias("lines"), *[F.sum(m).alias(m) for m in measures]]
    once = [F.count(F.lit(1)).alias("lines"), *again[1:]]

    def with_periods(df: DataFrame, date: Column) -> DataFrame:
        parts = date_parts(date)
        return df.withColumns({p: parts[p] for p in periods}) if periods else df

    if star.unjoined is None:
        keys = (["customer_sk"] if customer else []) + (["location_sk"] if location else []) + (["invoice_date"] if periods else [])
        shared = next((t for by_keys, t in star.sums.items() if {*keys, *own} <= {*by_keys} and {*measures} <= {*t.columns}), None)
        if shared is None:
            reduced = star.fact.groupBy(*map(_key, keys), *own).agg(*once)
        else:
            reduced = shared.groupBy(*keys, *own).agg(*again)
        if customer:
            reduced = reduced.join(star.dim_customer.select(key_bytes("customer_sk").alias("customer_sk"), *customer), "customer_sk")
        if location:
            reduced = reduced.join(star.dim_location.select(key_bytes("location_sk").alias("location_sk"), *location), "location_sk")
        return with_periods(reduced, F.col("invoice_date")).groupBy(*by).agg(*again) if keys else reduced

    # Dates stay text until the lines of each are summed up: then each text is read once.
    keys = ["customer_key_text"] + (["invoice_date_text"] if periods else [])
    reduced = unjoined_lines(star.unjoined.sales, [*own, *measures]).groupBy(*keys, *own).agg(*once)
    customers = star.unjoined.profile if customer or location else star.unjoined.matches
    attribute = lambda struct, a: F.coalesce(F.col(f"{struct}.{a}"), F.lit(SENTINEL)).alias(a)
    attributes = [attribute("cust", a) for a in customer] + [attribute("loc", a) for a in location]
    joined = reduced.join(customers.withColumnRenamed("customer_key", "customer_key_text"), "customer_key_text", "left")
    return with_periods(joined.select(*reduced.columns, *attributes), parse_day_first("invoice_date_text")).groupBy(*by).agg(*again)
