"""Reports over the sales star.

Most reports sum up the sales lines before anything is joined (see
``star_sums``).  Sums and counts are exact under that rewrite, so the result
equals joining line by line, but the joins only ever see distinct keys: no
line-level shuffle, no hot key.

Money is summed as exact decimals and rounded half-up to cents once, after
summing; rankings use the exact sums and break ties by the group's text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions import as_double, key_bytes, percent, round_money
from starloom.operators import running_sum, skew_safe_join, top_k, top_k_per_group
from starloom.operators.lineage import stored
from starloom.plans.sales_model import Star
from starloom.plans.star_sums import sums_by


def _sum(c: str, alias: str | None = None) -> Column:
    return F.sum(c).alias(alias or c)


def _lines(alias: str = "lines") -> Column:
    return F.count(F.lit(1)).alias(alias)


def total_revenue(star: Star) -> DataFrame:
    """One row: the sum of every fact amount, rounded to cents."""
    return sums_by(star, [], ["amount"]).select(round_money("amount").alias("total_amount"))


def total_units(star: Star) -> DataFrame:
    """One row: the sum of every fact quantity, as a double."""
    return sums_by(star, [], ["quantity"]).select(as_double("quantity").alias("total_quantity"))


def top_items_by_units(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` items with the most units; NULL sums last, ties by item text."""
    ranked = top_k(sums_by(star, ["item"], ["quantity"]), k, [F.desc_nulls_last("quantity"), F.asc("item")])
    return ranked.select("item", as_double("quantity").alias("total_quantity"))


def best_seller(star: Star) -> DataFrame:
    """The single item with the most units."""
    return top_items_by_units(star, 1)


def top_items_by_revenue(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest revenue, ranked on exact sums and rounded afterwards."""
    ranked = top_k(sums_by(star, ["item"], ["amount"]), k, [F.desc_nulls_last("amount"), F.asc("item")])
    return ranked.select("item", round_money("amount").alias("total_amount"))


def _units_and_revenue(star: Star, by: list[str]) -> DataFrame:
    sums = sums_by(star, by, ["quantity", "amount"])
    return sums.select(*by, "lines", as_double("quantity").alias("total_quantity"), round_money("amount").alias("total_amount"))


def sales_by_month(star: Star) -> DataFrame:
    """Units and revenue per month number, all years pooled; NULL month for undated lines."""
    return _units_and_revenue(star, ["month"]).drop("lines").orderBy(F.asc_nulls_first("month"))


def revenue_by_year(star: Star) -> DataFrame:
    """Revenue per invoice year; NULL year for undated lines."""
    return _units_and_revenue(star, ["year"]).select("year", "total_amount").orderBy(F.asc_nulls_first("year"))


def revenue_by_year_month(star: Star) -> DataFrame:
    """Units and revenue per (year, month), years kept apart."""
    sums = _units_and_revenue(star, ["year", "month"]).drop("lines")
    return sums.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def country_revenue_share(star: Star) -> DataFrame:
    """Revenue per cleaned country and its share of all fact revenue, largest share first."""
    by_country = sums_by(star, ["country"], ["amount"])
    total = by_country.agg(F.sum("amount")).scalar()
    return by_country.select(
        "country", round_money("amount").alias("total_amount"), percent(F.col("amount"), total).alias("pct")
    ).orderBy(F.desc_nulls_last("pct"), F.asc("country"))


def revenue_by_country_year(star: Star) -> DataFrame:
    """Lines and revenue per (cleaned country, invoice year)."""
    sums = _units_and_revenue(star, ["country", "year"]).drop("total_quantity")
    return sums.orderBy("country", F.asc_nulls_first("year"))


def revenue_by_division_region(star: Star) -> DataFrame:
    """Lines, units and revenue per (division name, region name)."""
    return _units_and_revenue(star, ["division_name", "region_name"]).orderBy("division_name", "region_name")


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best (customer name, country) groups by exact revenue."""
    sums = sums_by(star, ["customer", "country"], ["amount"])
    ranked = top_k(sums, k, [F.desc_nulls_last("amount"), F.asc("customer"), F.asc("country")])
    return ranked.select("customer", "country", round_money("amount").alias("total_amount"))


def top_customers_total(star: Star, k: int = 10) -> DataFrame:
    """One row: the sum of ``top_customers``' rounded amounts."""
    return top_customers(star, k).agg(F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"))


def top_items_per_year(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue items within each invoice year, undated lines dropped."""
    sums = sums_by(star, ["year", "item"], ["amount"]).where(F.col("year").isNotNull())
    ranked = top_k_per_group(sums, ["year"], k, [F.desc_nulls_last("amount"), F.asc("item")])
    return ranked.select(
        "year", F.col("rank").cast("int").alias("rank"), "item", round_money("amount").alias("total_amount")
    ).orderBy("year", "rank")


def country_revenue_growth(star: Star) -> DataFrame:
    """Year-over-year revenue growth per country, from rounded yearly totals."""
    yearly = revenue_by_country_year(star).where(F.col("year").isNotNull()).select("country", "year", "total_amount")
    prev = yearly.select(
        "country", (F.col("year") + 1).alias("year"), F.col("total_amount").alias("prev_amount")
    )
    joined = yearly.join(prev, ["country", "year"], "left")
    growth = percent(F.col("total_amount") - F.col("prev_amount"), F.col("prev_amount"))
    return joined.select(
        "country", "year", "total_amount", "prev_amount", growth.alias("growth_pct")
    ).orderBy("country", "year")


def cumulative_monthly_revenue(star: Star) -> DataFrame:
    """Revenue per (year, month) with the running year-to-date total."""
    monthly = sums_by(star, ["year", "month"], ["amount"]).where(F.col("year").isNotNull())
    running = running_sum(monthly, "amount", ["year"], ["month"], "ytd")
    return running.select(
        "year", "month", round_money("amount").alias("month_amount"), round_money("ytd").alias("ytd_amount")
    ).orderBy("year", "month")


def margin_by_item_class(star: Star) -> DataFrame:
    """Revenue, cost and margin per item class, with margin as a share of revenue."""
    sums = sums_by(star, ["item_class"], ["amount", "sales_cost_amount", "sales_margin_amount"])
    return sums.select(
        "item_class",
        round_money("amount").alias("total_amount"),
        round_money("sales_cost_amount").alias("total_cost"),
        round_money("sales_margin_amount").alias("total_margin"),
        percent(F.col("sales_margin_amount"), F.col("amount")).alias("margin_pct"),
    ).orderBy("item_class")


def discount_by_sales_rep(star: Star) -> DataFrame:
    """List-price revenue, discounts and discount rate per sales representative."""
    sums = sums_by(star, ["sales_rep"], ["sales_amount_based_on_list_price", "discount_amount"])
    return sums.select(
        "sales_rep",
        "lines",
        round_money("sales_amount_based_on_list_price").alias("list_amount"),
        round_money("discount_amount").alias("discount_total"),
        percent(F.col("discount_amount"), F.col("sales_amount_based_on_list_price")).alias("discount_pct"),
    ).orderBy("sales_rep")


def returns_by_item(star: Star) -> DataFrame:
    """Returned lines, units and value per item, from fact rows with negative quantity."""
    returns = star.fact.where(F.col("quantity") < 0)
    return (
        returns.groupBy("item")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            as_double(F.sum(F.abs("quantity"))).alias("units_returned"),
            round_money(F.sum(F.abs("amount"))).alias("amount_returned"),
        )
        .orderBy("item")
    )


def basket_size_by_month(star: Star) -> DataFrame:
    """Distinct invoices, lines and lines per invoice for each (year, month) of dated lines."""
    per_invoice = (
        star.fact.where(F.col("invoice_number") != F.lit(SENTINEL))
        .groupBy(key_bytes("time_sk").alias("time_sk"), "invoice_number")
        .agg(_lines())
    )
    # One row per invoice and date: a hot date is handled by the size-checked join.
    joined = skew_safe_join(per_invoice, star.dim_time.select(key_bytes("time_sk").alias("time_sk"), "year", "month"), "time_sk", "inner").where(
        F.col("year").isNotNull()
    )
    # One invoice can span several days of a month; count it once per month.
    per_month_invoice = joined.groupBy("year", "month", "invoice_number").agg(F.sum("lines").alias("lines"))
    monthly = per_month_invoice.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("lines").alias("lines")
    )
    return monthly.select(
        "year", "month", "invoices", "lines", (F.col("lines") / F.col("invoices")).cast("double").alias("lines_per_invoice")
    ).orderBy("year", "month")


def customer_value(star: Star) -> DataFrame:
    """``customer_rfm`` plus ``exact``, the unrounded revenue, for further ranking."""
    dated = star.fact.where(F.col("invoice_date").isNotNull())
    per_invoice = dated.groupBy(key_bytes("customer_sk").alias("customer_sk"), "invoice_number").agg(
        F.max("invoice_date").alias("last_invoice"), _sum("amount")
    )
    # One row per customer and invoice: a customer with many invoices is salted or the dimension broadcast.
    joined = skew_safe_join(per_invoice, star.dim_customer.select(key_bytes("customer_sk").alias("customer_sk"), "customer_key"), "customer_sk", "inner")
    per_key_invoice = joined.groupBy("customer_key", "invoice_number").agg(
        F.max("last_invoice").alias("last_invoice"), F.sum("amount").alias("amount")
    )
    per_key = per_key_invoice.groupBy("customer_key").agg(
        F.max("last_invoice").alias("last_invoice"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").alias("exact"),
    )
    # Taken from the per-invoice table, so the fact is read once.
    latest = per_invoice.agg(F.max("last_invoice")).scalar()
    return per_key.select(
        "customer_key",
        "last_invoice",
        F.datediff(latest, F.col("last_invoice")).cast("int").alias("recency_days"),
        "invoices",
        round_money("exact").alias("total_amount"),
        "exact",
    )


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per cleaned customer key, dated lines only."""
    return customer_value(star).drop("exact")


def customer_first_purchase_cohorts(star: Star) -> DataFrame:
    """Customers grouped by the month of their first dated invoice, with activity in each later month.

    One row per (cohort year and month, months since the first purchase):
    ``customers`` counts the cohort's customers who bought in that month and
    ``total_amount`` is their revenue then, rounded to cents after summing.
    Customers are the cleaned ``customer_key`` values; undated lines are left
    out.  Everything is grouped aggregates: the fact is reduced per customer key
    and month before the join that finds each customer's first month.
    """
    dated = star.fact.where(F.col("invoice_date").isNotNull())
    per_sk_month = dated.groupBy(
        "customer_sk", (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("t")
    ).agg(_sum("amount"))
    per_key_month = (
        per_sk_month.join(star.dim_customer.select("customer_sk", "customer_key"), "customer_sk")
        .groupBy("customer_key", "t")
        .agg(F.sum("amount").alias("amount"))
    )
    first = per_key_month.groupBy("customer_key").agg(F.min("t").alias("first_t"))
    active = per_key_month.join(first, "customer_key")
    cohorts = active.groupBy("first_t", (F.col("t") - F.col("first_t")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("exact")
    )
    return cohorts.select(
        F.floor(F.col("first_t") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("first_t"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        "customers",
        round_money("exact").alias("total_amount"),
    ).orderBy("cohort_year", "cohort_month", "months_since_first")


def revenue_by_item_class_month(star: Star) -> DataFrame:
    """Lines, units and revenue per (item class, invoice year, month); NULL year and month for undated lines."""
    sums = _units_and_revenue(star, ["item_class", "year", "month"])
    return sums.orderBy("item_class", F.asc_nulls_first("year"), F.asc_nulls_first("month"))


CUBE_KEYS = ["year", "country", "item_class"]


def _levels(cell: Column) -> Column:
    """A cell of the cube at all eight levels of detail."""
    kept = [[k for k in CUBE_KEYS if k in some] for n in range(4) for some in combinations(CUBE_KEYS, n)]
    level = lambda keys: F.struct(F.lit("+".join(keys) or "total").alias("level"), *[F.when(F.lit(k in keys), cell[k]).alias(k) for k in CUBE_KEYS])
    return F.array(*map(level, kept))


def _members(cells: DataFrame, member: str, name: str) -> DataFrame:
    """How many known ``member`` values each cell of every level has."""
    own = cells.where(F.col(member) != SENTINEL).groupBy(member).agg(F.collect_set(F.struct(*CUBE_KEYS)).alias("cells"))
    once = F.array_distinct(F.flatten(F.transform("cells", _levels)))
    return own.select(F.explode(once).alias("x")).groupBy("x").agg(_lines(name))


def sales_cube(star: Star) -> DataFrame:
    """Sales by year, country and item class at every level of detail, down to the grand total.

    ``level`` names the attributes a row keeps; the others are NULL.  Invoices
    and customers are distinct counts within the row.  Each invoice and customer
    is brought together once, with the few cells it occurs in, and not once for
    every line and level.
    """
    cells = stored(sums_by(star, [*CUBE_KEYS, "invoice_number", "customer_key"], ["quantity", "amount"]))
    finest = cells.groupBy(*CUBE_KEYS).agg(_sum("lines"), _sum("quantity"), _sum("amount"))
    sums = finest.select(F.explode(_levels(F.struct(*CUBE_KEYS))).alias("x"), "lines", "quantity", "amount")
    every = sums.unionByName(_members(cells, "invoice_number", "invoices"), True).unionByName(_members(cells, "customer_key", "customers"), True)
    counted = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c)
    return (
        every.groupBy("x")
        .agg(counted("lines"), counted("invoices"), counted("customers"), as_double(F.sum("quantity")).alias("total_quantity"), round_money(F.sum("amount")).alias("total_amount"))
        .select("x.*", "lines", "invoices", "customers", "total_quantity", "total_amount")
    )
