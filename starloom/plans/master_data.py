"""Master data drawn from the extracts: businesses behind customer keys, and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import is_present, parse_day_first
from starloom.operators import connected_components
from starloom.plans.sales_model import dedupe_addresses, dedupe_customers
from starloom.sources.extracts import RawTables


def customer_account_groups(raw: RawTables) -> DataFrame:
    """Customer keys that belong to one business.

    Customers are linked if they share their name and country (compared in
    lower case without outer spaces) or their address number; missing values
    link nobody.  A group holds all customers connected by links and is named
    by its first key.  Each customer is linked only to the first of those that
    share a value, so a value shared by very many costs one link each.
    """
    customers = dedupe_customers(raw.customers).where("customer_key IS NOT NULL").select("customer_key", "customer", "address_number")
    located = customers.join(dedupe_addresses(raw.addresses).select("address_number", "country"), "address_number", "left")
    plain = lambda c: F.lower(F.trim(c))
    by_name = F.when(is_present("customer") & is_present("country"), F.struct(plain("customer").alias("a"), plain("country").alias("b")))
    by_address = F.when(is_present("address_number"), F.struct(F.col("address_number").alias("a"), F.lit(None).cast("string").alias("b")))
    shared = located.select("customer_key", F.explode(F.array(by_name, by_address)).alias("value")).where("value IS NOT NULL")
    first = shared.groupBy("value").agg(F.min("customer_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = shared.join(first, shared["value"].eqNullSafe(first["value"])).select(F.col("customer_key").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = groups.join(sizes, "component").withColumnRenamed("id", "customer_key")
    return customers.join(grouped, "customer_key", "left").select(
        "customer_key", F.coalesce("component", "customer_key").alias("group_key"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size")
    )


def item_master(raw: RawTables) -> DataFrame:
    """One row per item number: its prevailing name and class, its spellings, lines and sale dates.

    The name on most lines wins, and so does the class, each on its own; ties
    go to the first text.  Lines are counted per spelling before anything else,
    so a best-selling item costs no more than another.
    """
    sold = parse_day_first("invoice_date")
    spelled = (
        raw.sales.where(is_present("item_number"))
        .groupBy("item_number", "item", "item_class")
        .agg(F.count(F.lit(1)).alias("n"), F.min(sold).alias("first"), F.max(sold).alias("last"))
    )
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in ("item", "item_class")]))
    counted = (
        spelled.select("item_number", "n", "first", "last", texts.alias("x"))
        .groupBy("item_number", "x.column", "x.text")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def prevailing(column: str):
        competes = (F.col("column") == column) & is_present("text")
        return F.min_by("text", F.when(competes, F.struct(-F.col("n"), F.col("text")))).alias(column)

    of_item = F.col("column") == "item"
    return counted.groupBy("item_number").agg(
        prevailing("item"),
        prevailing("item_class"),
        F.count_if(of_item & is_present("text")).alias("item_spellings"),
        F.sum(F.when(of_item, F.col("n"))).alias("lines"),
        F.min("first").alias("first_sale"),
        F.max("last").alias("last_sale"),
    )
