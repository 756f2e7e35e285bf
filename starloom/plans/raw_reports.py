"""Control reports computed straight from the raw extracts, before any modelling.

They apply no deduplication and no missing-value filling: money reads a
decimal comma, quantities are plain numbers, missing or unreadable values are
ignored by the sums.  They exist to be compared with the star reports.
Joins between raw tables run after the sales have been reduced to one row per
customer key, which keeps them exact (a key's sum is repeated once per matching
row, as a line-level join would) while shuffling only distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import as_double, date_parts, parse_day_first, parse_decimal, percent, round_money
from starloom.operators import top_k
from starloom.sources.extracts import RawTables


def raw_amount(c: str = "sales_amount") -> Column:
    return parse_decimal(c, decimal_comma=True)


def raw_quantity(c: str = "sales_quantity") -> Column:
    return parse_decimal(c, decimal_comma=False)


def raw_total_revenue(raw: RawTables) -> DataFrame:
    return raw.sales.agg(round_money(F.sum(raw_amount())).alias("total_amount"))


def raw_total_units(raw: RawTables) -> DataFrame:
    return raw.sales.agg(as_double(F.sum(raw_quantity())).alias("total_quantity"))


def raw_top_items_by_units(raw: RawTables, k: int = 5) -> DataFrame:
    sums = raw.sales.groupBy("item").agg(F.sum(raw_quantity()).alias("exact"))
    ranked = top_k(sums, k, [F.desc_nulls_last("exact"), F.asc_nulls_first("item")])
    return ranked.select("item", as_double("exact").alias("total_quantity"))


def raw_best_seller(raw: RawTables) -> DataFrame:
    return raw_top_items_by_units(raw, 1)


def raw_top_items_by_revenue(raw: RawTables, k: int = 5) -> DataFrame:
    sums = raw.sales.groupBy("item").agg(F.sum(raw_amount()).alias("exact"))
    ranked = top_k(sums, k, [F.desc_nulls_last("exact"), F.asc_nulls_first("item")])
    return ranked.select("item", round_money("exact").alias("total_amount"))


def _label_sums(raw: RawTables, label: str) -> DataFrame:
    # Distinct date texts are few; parse each once and join the labels back by text.
    texts = raw.sales.groupBy("invoice_date").agg(
        F.sum(raw_quantity()).alias("q"), F.sum(raw_amount()).alias("a")
    )
    labelled = texts.withColumn(label, date_parts(parse_day_first("invoice_date"))[f"{label}_label"])
    return labelled.groupBy(label).agg(F.sum("q").alias("q"), F.sum("a").alias("a"))


def raw_sales_by_month(raw: RawTables) -> DataFrame:
    """Units and revenue per two-digit month label, years pooled, NULL label first."""
    sums = _label_sums(raw, "month")
    return sums.select(
        "month", as_double("q").alias("total_quantity"), round_money("a").alias("total_amount")
    ).orderBy(F.asc_nulls_first("month"))


def raw_revenue_by_year(raw: RawTables) -> DataFrame:
    """Revenue per four-digit year label, NULL label first."""
    sums = _label_sums(raw, "year")
    return sums.select("year", round_money("a").alias("total_amount")).orderBy(F.asc_nulls_first("year"))


def _amount_by_customer_key(raw: RawTables) -> DataFrame:
    return raw.sales.groupBy("customer_key").agg(F.sum(raw_amount()).alias("a"))


def raw_country_revenue_share(raw: RawTables) -> DataFrame:
    """Revenue per raw country, joining sales keys straight to address numbers, smallest share first.

    The share's base is all sales revenue before the join, so unmatched sales
    lower every share and repeated address rows can push the sum past 100.
    """
    per_key = _amount_by_customer_key(raw)
    total = per_key.agg(F.sum("a")).scalar()
    addresses = raw.addresses.select(F.col("address_number").alias("customer_key"), "country")
    joined = per_key.join(addresses, "customer_key", "inner")
    by_country = joined.groupBy("country").agg(F.sum("a").alias("exact"))
    return by_country.select(
        "country", round_money("exact").alias("total_amount"), percent(F.col("exact"), total).alias("pct")
    ).orderBy(F.asc_nulls_first("pct"), F.asc_nulls_first("country"))


def raw_top_customers(raw: RawTables, k: int = 10) -> DataFrame:
    """The ``k`` best raw (customer, country) groups, with the raw joins' duplication left in."""
    per_key = _amount_by_customer_key(raw)
    customers = raw.customers.select("customer_key", "customer")
    addresses = raw.addresses.select(F.col("address_number").alias("customer_key"), "country")
    joined = customers.join(per_key, "customer_key", "inner").join(addresses, "customer_key", "left")
    sums = joined.groupBy("customer", "country").agg(F.sum("a").alias("exact"))
    ranked = top_k(
        sums, k, [F.desc_nulls_last("exact"), F.asc_nulls_first("customer"), F.asc_nulls_first("country")]
    )
    return ranked.select("customer", "country", round_money("exact").alias("total_amount"))
