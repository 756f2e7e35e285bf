"""Data checks on the extracts and the star; each returns its findings as rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import is_missing, is_present, is_unparseable, parse_day_first
from starloom.operators import duplicate_keys, reconcile, repeated_codes, unresolved_count
from starloom.operators.lineage import stored
from starloom.plans import raw_reports, star_reports
from starloom.plans.sales_model import MONEY_COLUMNS, QUANTITY_COLUMN, Star, dedupe_customers
from starloom.sources.extracts import SALES_COLUMNS, RawTables

REQUIRED_COLUMNS = {("invoice_lines", "sales_amount")}


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: row count, missing count, unparseable count (measures only)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count_if(is_missing(c)).alias(f"m__{c}"))
        if name == "invoice_lines" and c in MONEY_COLUMNS + [QUANTITY_COLUMN]:
            aggs.append(F.count_if(is_unparseable(c, decimal_comma=c != QUANTITY_COLUMN)).alias(f"u__{c}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            F.col(f"m__{c}").alias("missing"),
            (F.col(f"u__{c}") if f"u__{c}" in counts.columns else F.lit(None).cast("bigint")).alias("unparseable"),
            F.lit((name, c) in REQUIRED_COLUMNS).alias("required"),
        )
        for c in df.columns
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_filled(raw: RawTables) -> DataFrame:
    """Missing and unparseable values per column of the five extracts, one scan per table."""
    tables = [_profile_table(name, df) for name, df in raw.by_source().items()]
    return reduce(DataFrame.unionByName, tables)


def check_dimension_unique(star: Star) -> DataFrame:
    """Surrogate keys that occur on more than one row of their dimension."""
    found = [
        duplicate_keys(dim, [sk], "members").select(F.lit(name).alias("dimension"), F.col(sk).alias("sk"), "members")
        for name, dim, sk in [
            ("dim_time", star.dim_time, "time_sk"),
            ("dim_customer", star.dim_customer, "customer_sk"),
            ("dim_location", star.dim_location, "location_sk"),
        ]
    ]
    return reduce(DataFrame.unionByName, found)


def check_star_integrity(raw: RawTables, star: Star) -> DataFrame:
    """Row counts of sales and fact, and fact rows whose keys resolve to no dimension member.

    The fact is reduced once to a row count per key combination; every figure
    comes from that one aggregate, so the fact is computed a single time.
    """
    sales_rows = raw.sales.agg(F.count(F.lit(1)).alias("sales_rows"))
    combos = star.fact.groupBy("customer_sk", "time_sk", "location_sk").agg(F.count(F.lit(1)).alias("n"))
    fact_rows = combos.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"))
    parts = [
        unresolved_count(combos, star.dim_customer, "customer_sk", "n").withColumnRenamed("unresolved", "unresolved_customer"),
        unresolved_count(combos, star.dim_time, "time_sk", "n").withColumnRenamed("unresolved", "unresolved_time"),
        unresolved_count(combos, star.dim_location, "location_sk", "n").withColumnRenamed("unresolved", "unresolved_location"),
    ]
    # Every part is a single global aggregate row; stitch them as scalar subqueries.
    one = sales_rows.select(
        "sales_rows",
        fact_rows.scalar().alias("fact_rows"),
        *[p.scalar().alias(p.columns[0]) for p in parts],
    )
    ok = (
        (F.col("fact_rows") == F.col("sales_rows"))
        & (F.col("unresolved_customer") == 0)
        & (F.col("unresolved_time") == 0)
        & (F.col("unresolved_location") == 0)
    )
    return one.withColumn("ok", ok)


def star_violations(raw: RawTables, star: Star) -> DataFrame:
    """``(rule, violations)`` for the four rules that a star must keep.

    ``lines_kept``: the fact has a row for each sales line.  ``keys_resolve``:
    fact keys have their member.  ``members_unique``: no surrogate key has two.
    ``texts_filled``: no text is NULL, empty or only spaces.
    """
    whole = check_star_integrity(raw, star)
    unresolved = F.col("unresolved_customer") + F.col("unresolved_time") + F.col("unresolved_location")
    found = {"lines_kept": F.abs(F.col("fact_rows") - F.col("sales_rows")), "keys_resolve": unresolved}
    rules = whole.select(F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), n.alias("violations")) for rule, n in found.items()])).alias("x"))
    missing = []
    for df in star.tables().values():
        texts = [F.count_if(is_missing(f.name)) for f in df.schema if f.dataType.typeName() == "string"]
        missing.append(df.agg(reduce(Column.__add__, texts).alias("n")))
    return (
        rules.select("x.*")
        .unionByName(check_dimension_unique(star).agg(F.count(F.lit(1)).alias("violations")).withColumn("rule", F.lit("members_unique")))
        .unionByName(reduce(DataFrame.unionByName, missing).agg(F.sum("n").alias("violations")).withColumn("rule", F.lit("texts_filled")))
    )


LOOKUP_CODES = [
    ("customer_master", "customer_key"),
    ("customer_addresses", "address_number"),
    ("divisions", "division"),
    ("sales_regions", "region_code"),
]


def check_lookup_keys(raw: RawTables) -> DataFrame:
    """Codes repeated within the customer, address, division and region extracts."""
    tables = raw.by_source()
    found = [
        repeated_codes(tables[name], code).select(
            F.lit(name).alias("table_name"), F.col(code).alias("code"), "rows", "distinct_rows", "conflicting"
        )
        for name, code in LOOKUP_CODES
    ]
    return reduce(DataFrame.unionByName, found)


def orphan_sales_customers(raw: RawTables) -> DataFrame:
    """Present customer keys on sales with no customer record, with their lines and revenue."""
    per_key = (
        raw.sales.where(is_present("customer_key"))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(raw_reports.raw_amount()).alias("a"))
    )
    known = raw.customers.select("customer_key").distinct()
    return per_key.join(known, "customer_key", "left_anti").select(
        "customer_key", "lines", F.col("a").cast("decimal(18,2)").alias("total_amount")
    )


def customers_without_address(raw: RawTables) -> DataFrame:
    """Deduplicated customers whose address number matches no address record."""
    survivors = dedupe_customers(raw.customers).select("customer_key", "address_number")
    known = raw.addresses.select("address_number").distinct()
    return survivors.join(known, "address_number", "left_anti").select("customer_key", "address_number")


def duplicate_sales_lines(raw: RawTables) -> DataFrame:
    """Whole sales rows (NULL equal to NULL) that occur more than once.

    Rows are first counted by a hash, which takes a fraction of their memory.
    Only those that share one are then compared in full.
    """
    hashed = raw.sales.withColumn("__hash", F.xxhash64(*SALES_COLUMNS))
    repeated = stored(duplicate_keys(hashed, ["__hash"], "rows").select("__hash"))
    return duplicate_keys(hashed.join(repeated, "__hash", "left_semi"), SALES_COLUMNS, "copies").select(
        "invoice_number", "line_number", "item_number", "copies"
    )


def invalid_invoice_dates(raw: RawTables) -> DataFrame:
    """Lines whose invoice date is present but not a real day-first date."""
    return raw.sales.where(is_present("invoice_date") & parse_day_first("invoice_date").isNull()).select(
        "invoice_number", "line_number", "invoice_date"
    )


def reconcile_revenue_by_year(raw: RawTables, star: Star) -> DataFrame:
    """Yearly star revenue against yearly raw revenue, with the gap per year."""
    star_years = star_reports.revenue_by_year(star).select("year", F.col("total_amount").alias("star_amount"))
    raw_years = raw_reports.raw_revenue_by_year(raw).select(
        F.col("year").cast("int").alias("year"), F.col("total_amount").alias("raw_amount")
    )
    out = reconcile(star_years, raw_years, ["year"], "star_amount", "raw_amount")
    return out.select(
        F.col("year").cast("int").alias("year"),
        "star_amount",
        "raw_amount",
        F.col("diff").cast("decimal(18,2)").alias("diff"),
        "matched",
    ).orderBy(F.asc_nulls_first("year"))


def stale_customer_records(raw: RawTables, days: int = 365) -> DataFrame:
    """Customers whose latest dated sale lies more than ``days`` days before the latest sale of all.

    Customers without any dated sale are listed too, with NULL dates.  Sales
    are reduced to one date per customer key before the join.
    """
    dated = raw.sales.select("customer_key", parse_day_first("invoice_date").alias("sold"))
    latest = dated.groupBy("customer_key").agg(F.max("sold").alias("last_sale"))
    reference = latest.agg(F.max("last_sale")).scalar()
    customers = dedupe_customers(raw.customers).select("customer_key", "customer")
    since = F.date_diff(reference, F.col("last_sale")).alias("days_since")
    rows = customers.join(latest, "customer_key", "left").select("customer_key", "customer", "last_sale", since)
    return rows.where(F.col("last_sale").isNull() | (F.col("days_since") > days))
