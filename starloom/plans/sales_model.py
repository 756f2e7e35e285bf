"""The sales star: one fact and three dimensions built from the five raw extracts.

Plan shape, chosen so that the only line-level shuffle is one join:

1. *Customer profile* (customer-sized): deduplicated customers, left-joined to
   their deduplicated address, then to the division and region lookups.  The
   cleaned dimension attributes and both hashed keys are computed here, once
   per customer rather than once per sales line, and the result is
   checkpointed because the fact and two dimensions read it.
2. *Fact*: every sales line left-joined to the profile's keys on
   ``customer_key`` (``skew_safe_join``, with the hot keys spread in the batch
   job); lines with no customer get the unknown members' keys.  Dates and
   measures are parsed in the projection.
3. *Dimensions*: the profile rows whose key occurs on sales (a semi join with
   the distinct sales keys) plus the all-sentinel member when some line has no
   customer; the time dimension comes from the distinct invoice-date texts.

Lookups are not deduplicated: a division or region code listed twice yields two
profile rows and so two fact rows per line, exactly as the joins state.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions import (
    date_key,
    date_parts,
    fill_missing,
    parse_day_first,
    parse_decimal,
    surrogate_key,
    unknown_key,
)
from starloom.operators import keep_first_by_key, skew_safe_join
from starloom.operators.lineage import checkpoint
from starloom.sources.extracts import SALES_COLUMNS, LazyTables, RawTables
from starloom.sources.snapshots import current_version

MONEY_COLUMNS = [
    "discount_amount",
    "list_price",
    "sales_amount",
    "sales_amount_based_on_list_price",
    "sales_cost_amount",
    "sales_margin_amount",
    "sales_price",
]
QUANTITY_COLUMN = "sales_quantity"
MEASURE_COLUMNS = MONEY_COLUMNS + [QUANTITY_COLUMN]
# Identifiers whose missing values become "0" rather than the sentinel.
ZERO_FILLED_IDS = ["item_number", "line_number"]

# Attribute order of each dimension; the hashed key follows this order exactly.
CUSTOMER_ATTRIBUTES = [
    "customer_key",
    "customer",
    "business_family_name",
    "business_unit",
    "customer_type",
    "division",
    "line_of_business",
    "phone",
    "region_code",
    "regional_sales_mgr",
    "search_type",
]
LOCATION_ATTRIBUTES = [
    "address_number",
    "city",
    "country",
    "state",
    "zip_code",
    "division",
    "division_name",
    "region_code",
    "region_name",
    "customer_address_1",
    "customer_address_2",
    "customer_address_3",
    "customer_address_4",
]
STAR_TABLES = ("fact_sales", "dim_time", "dim_customer", "dim_location")
TIME_ATTRIBUTES = ["invoice_date", "year", "month", "day", "quarter"]

# The sales model hashes attributes with no separator, keeping published keys stable.
KEY_SEPARATOR = ""
UNKNOWN_CUSTOMER_SK = unknown_key(len(CUSTOMER_ATTRIBUTES), SENTINEL, KEY_SEPARATOR)
UNKNOWN_LOCATION_SK = unknown_key(len(LOCATION_ATTRIBUTES), SENTINEL, KEY_SEPARATOR)
UNKNOWN_TIME_SK = unknown_key(len(TIME_ATTRIBUTES), SENTINEL, KEY_SEPARATOR)

FACT_COLUMNS = [
    "customer_sk",
    "time_sk",
    "location_sk",
    "actual_delivery_date",
    "date_key",
    "discount_amount",
    "invoice_date",
    "invoice_number",
    "item_class",
    "item_number",
    "item",
    "line_number",
    "list_price",
    "order_number",
    "promised_delivery_date",
    "amount",
    "sales_amount_based_on_list_price",
    "sales_cost_amount",
    "sales_margin_amount",
    "sales_price",
    "quantity",
    "sales_rep",
    "u_m",
]


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One customer row per ``customer_key``: the first by the other columns in table order."""
    return keep_first_by_key(customers, ["customer_key"])


def dedupe_addresses(addresses: DataFrame) -> DataFrame:
    """One address row per ``address_number``: the first by the other columns in table order."""
    return keep_first_by_key(addresses, ["address_number"])


def enriched_customers(raw: RawTables) -> DataFrame:
    """Deduplicated customers with their address, division and region, values raw.

    Matching is exact text equality on uncleaned values; unmatched attributes
    are NULL.  ``address_number`` is the customer's own.
    """
    customers = dedupe_customers(raw.customers)
    addresses = dedupe_addresses(raw.addresses)
    return with_lookups(customers.join(addresses, "address_number", "left"), raw)


def with_lookups(customers: DataFrame, raw: RawTables) -> DataFrame:
    """``customers`` with their division and region names, once for each match."""
    return customers.join(raw.divisions, "division", "left").join(raw.regions, "region_code", "left")


def customer_profile(enriched: DataFrame) -> DataFrame:
    """Per enriched customer row: raw ``customer_key``, both hashed keys and the cleaned attributes.

    ``cust`` and ``loc`` are structs holding the cleaned dimension attributes in
    key order, so a dimension is ``select(sk, "cust.*")``.
    """
    cust = [fill_missing(a).alias(a) for a in CUSTOMER_ATTRIBUTES]
    loc = [fill_missing(a).alias(a) for a in LOCATION_ATTRIBUTES]
    staged = enriched.select(
        F.col("customer_key"),
        F.struct(*cust).alias("cust"),
        F.struct(*loc).alias("loc"),
    )
    return staged.select(
        "customer_key",
        surrogate_key([F.col(f"cust.{a}") for a in CUSTOMER_ATTRIBUTES], KEY_SEPARATOR).alias("customer_sk"),
        surrogate_key([F.col(f"loc.{a}") for a in LOCATION_ATTRIBUTES], KEY_SEPARATOR).alias("location_sk"),
        "cust",
        "loc",
    )


def _fact_column(name: str) -> Column:
    """The cleaned or parsed fact column ``name`` from raw sales columns."""
    match name:
        case "time_sk":
            return date_key("__invoice_day")
        case "invoice_date":
            return F.col("__invoice_day")
        case "amount":
            return parse_decimal("sales_amount", missing_as_zero=True)
        case "quantity":
            return parse_decimal(QUANTITY_COLUMN, decimal_comma=False, missing_as_zero=True)
    if name in MONEY_COLUMNS:
        return parse_decimal(name, missing_as_zero=True)
    return fill_missing(name, "0") if name in ZERO_FILLED_IDS else fill_missing(name)


def fact_projection(lines: DataFrame, keep: list[str | Column], columns: list[str]) -> DataFrame:
    """Cleaned and parsed fact ``columns`` of raw sales lines, after those in ``keep``; not the customer's keys."""
    # A column of its own: its key names the date many times, and each would read the text again.
    dated = lines.withColumn("__invoice_day", parse_day_first("invoice_date"))
    return dated.select(*keep, *[_fact_column(c).alias(c) for c in columns])


def fact_sales(sales: DataFrame, profile: DataFrame, hot: DataFrame | None = None, keep: list[str] = [], times: DataFrame | None = None) -> DataFrame:
    """One fact row per enriched sales line (fan-out from repeated lookup codes included).

    Other columns of ``sales`` named in ``keep`` come first, unchanged.

    ``hot`` names customer keys with very many lines (``operators.hot_keys``);
    ``sales`` must then come straight from files.  Lines look up their time keys
    in ``times``, the stored time dimension; without it, each line's is hashed.
    """
    keys = profile.select("customer_key", "customer_sk", "location_sk")
    spread = F.monotonically_increasing_id() if hot is not None else None
    added = {
        "customer_sk": F.coalesce("customer_sk", F.lit(UNKNOWN_CUSTOMER_SK)),
        "time_sk": date_key("invoice_date"),
        "location_sk": F.coalesce("location_sk", F.lit(UNKNOWN_LOCATION_SK)),
    }
    # Parsed lines take less room in the join's shuffle than their texts, and time keys are left for after it.
    lines = fact_projection(sales, [*keep, "customer_key"], [c for c in FACT_COLUMNS if c not in added])
    joined = skew_safe_join(lines, keys, "customer_key", "left", hot=hot, spread=spread)
    if times is not None:
        # It has one row per calendar day at most, so a copy goes to every executor.
        days = times.select(F.col("invoice_date").alias("__day"), "time_sk")
        joined = joined.join(F.broadcast(days), F.col("invoice_date").eqNullSafe(F.col("__day")), "left")
        added["time_sk"] = F.col("time_sk")
    return joined.select(*keep, *[added.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS])


def sales_customer_keys(sales: DataFrame) -> DataFrame:
    """Distinct ``customer_key`` values on sales, NULL included (a map-side-combined aggregate)."""
    return sales.select("customer_key").distinct()


def _with_unknown(known: DataFrame, unknown_sk: str, sk: str, attributes: list[str], any_unmatched: DataFrame):
    unknown = any_unmatched.limit(1).select(
        F.lit(unknown_sk).alias(sk), *[F.lit(SENTINEL).alias(a) for a in attributes]
    )
    return known.unionByName(unknown).distinct()


def dim_customer(profile: DataFrame, sales_keys: DataFrame) -> DataFrame:
    """Customers that occur on sales, plus the shared unknown member when a line matches none."""
    on_sales = profile.join(sales_keys, "customer_key", "left_semi")
    known = on_sales.select("customer_sk", "cust.*")
    unmatched = sales_keys.join(profile.select("customer_key"), "customer_key", "left_anti")
    return _with_unknown(known, UNKNOWN_CUSTOMER_SK, "customer_sk", CUSTOMER_ATTRIBUTES, unmatched)


def dim_location(profile: DataFrame, sales_keys: DataFrame) -> DataFrame:
    """Address/division/region combinations that occur on sales, plus the unknown member if needed."""
    on_sales = profile.join(sales_keys, "customer_key", "left_semi")
    known = on_sales.select("location_sk", "loc.*")
    unmatched = sales_keys.join(profile.select("customer_key"), "customer_key", "left_anti")
    return _with_unknown(known, UNKNOWN_LOCATION_SK, "location_sk", LOCATION_ATTRIBUTES, unmatched)


def members_of(profile: DataFrame, used: DataFrame) -> DataFrame:
    """The customer or location members whose key is in ``used``, a table of that one key."""
    (sk,) = used.columns
    struct, attributes, unknown_sk = {
        "customer_sk": ("cust", CUSTOMER_ATTRIBUTES, UNKNOWN_CUSTOMER_SK),
        "location_sk": ("loc", LOCATION_ATTRIBUTES, UNKNOWN_LOCATION_SK),
    }[sk]
    unknown = profile.sparkSession.range(1).select(F.lit(unknown_sk).alias(sk), *[F.lit(SENTINEL).alias(a) for a in attributes])
    return profile.select(sk, f"{struct}.*").unionByName(unknown).join(used, sk, "left_semi").dropDuplicates([sk])


def parsed_invoice_dates(sales: DataFrame) -> DataFrame:
    """Distinct parsed invoice dates (NULL for any missing or invalid one).

    Distinct raw texts are found first, so the date parser runs once per text,
    not once per line.
    """
    # The filter drops nothing: without it, Spark merges both steps into one that parses every line.
    texts = sales.groupBy("invoice_date").count().where("count > 0")
    return texts.select(parse_day_first("invoice_date").alias("invoice_date")).distinct()


def dim_time(sales: DataFrame) -> DataFrame:
    """One member per invoice date on sales, the unknown member for lines without a valid date."""
    return time_members(parsed_invoice_dates(sales))


def time_members(dates: DataFrame) -> DataFrame:
    """The time dimension's members for distinct ``invoice_date`` values."""
    parts = date_parts("invoice_date")
    return dates.select(
        date_key("invoice_date").alias("time_sk"),
        "invoice_date",
        *[parts[p].alias(p) for p in ("year", "month", "day", "quarter")],
    )


def unjoined_lines(sales: DataFrame, columns: list[str]) -> DataFrame:
    """Fact ``columns`` of the sales lines that need no customer, after the raw customer key and invoice date."""
    raw = [F.col(c).alias(f"{c}_text") for c in ("customer_key", "invoice_date")]
    return fact_projection(sales, raw, columns)


class Unjoined(LazyTables):
    """What the fact of a star that isn't published is joined from.

    ``sales`` are the raw lines and ``profile`` has the customers.  ``matches``
    has the raw customer keys alone, as often as each is in ``profile``.
    """

    def __init__(self, sales, profile, matches):
        super().__init__(sales=sales, profile=profile, matches=matches)

    @property
    def sales(self) -> DataFrame:
        return self._get("sales")

    @property
    def profile(self) -> DataFrame:
        return self._get("profile")

    @property
    def matches(self) -> DataFrame:
        return self._get("matches")


class Star(LazyTables):
    """The gold tables: ``fact`` and the time, customer and location dimensions.

    ``unjoined`` spares reports the line-level join of a star that isn't published,
    ``sums`` (see ``star_sums.with_shared_sums``) the scan of a published fact.
    """

    def __init__(self, fact, dim_time, dim_customer, dim_location, unjoined: Unjoined | None = None, sums: dict[tuple[str, ...], DataFrame] = {}):
        super().__init__(fact_sales=fact, dim_time=dim_time, dim_customer=dim_customer, dim_location=dim_location)
        self.unjoined = unjoined
        self.sums = sums

    @property
    def fact(self) -> DataFrame:
        return self._get("fact_sales")

    @property
    def dim_time(self) -> DataFrame:
        return self._get("dim_time")

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer")

    @property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in STAR_TABLES}


def build_star(
    raw: RawTables,
    profile: DataFrame | None = None,
    sales_keys: DataFrame | None = None,
    hot: DataFrame | None = None,
    keep: list[str] = [],
    times: DataFrame | None = None,
) -> Star:
    """The star over the raw tables, without starting a job.

    A report over it computes only the columns and tables it uses.  A job that
    needs all of it may pass a stored ``profile``, stored distinct sales
    customer keys and the ``hot`` ones among them, and in ``times`` the stored
    time dimension.  Further columns of the sales lines named in ``keep`` come
    first in the fact.
    """
    unjoined = Unjoined(
        sales=lambda: raw.sales,
        profile=profile or (lambda: customer_profile(enriched_customers(raw))),
        matches=lambda: with_lookups(dedupe_customers(raw.customers), raw).select("customer_key"),
    )
    keys = cache(lambda: sales_customer_keys(raw.sales) if sales_keys is None else sales_keys)
    return Star(
        fact=lambda: fact_sales(raw.sales, unjoined.profile, hot, keep, times),
        dim_time=times or (lambda: dim_time(raw.sales)),
        dim_customer=lambda: dim_customer(unjoined.profile, keys()),
        dim_location=lambda: dim_location(unjoined.profile, keys()),
        unjoined=unjoined,
    )


def parse_sales_measures(sales: DataFrame) -> DataFrame:
    """Identifiers plus the eight measures as decimals; missing gives 0, unreadable NULL."""
    measures = [parse_decimal(c, missing_as_zero=True).alias(c) for c in MONEY_COLUMNS]
    quantity = parse_decimal(QUANTITY_COLUMN, decimal_comma=False, missing_as_zero=True).alias(QUANTITY_COLUMN)
    return sales.select("invoice_number", "line_number", "item_number", *measures, quantity)


def parse_invoice_dates(sales: DataFrame) -> DataFrame:
    """The raw invoice date, its parsed value and its calendar parts and labels."""
    parsed = sales.select(
        "invoice_number", "line_number", "invoice_date", parse_day_first("invoice_date").alias("invoice_date_parsed")
    )
    parts = date_parts("invoice_date_parsed")
    return parsed.select(
        "*", *[parts[p].alias(p) for p in ("year", "month", "day", "quarter", "month_label", "year_label")]
    )


def enrich_sales_lines(raw: RawTables) -> DataFrame:
    """Every sales line with its matched customer, address country, division and region names, raw."""
    enriched = enriched_customers(raw).select(
        "customer_key",
        F.col("customer_key").alias("__matched_key"),
        "customer",
        "address_number",
        "country",
        "division_name",
        "region_name",
    )
    lines = raw.sales.select("invoice_number", "line_number", "customer_key")
    joined = skew_safe_join(lines, enriched, "customer_key", "left")
    return joined.select(
        "invoice_number",
        "line_number",
        F.col("customer_key").alias("sales_customer_key"),
        F.col("__matched_key").alias("customer_key"),
        "customer",
        "address_number",
        "country",
        "division_name",
        "region_name",
    )


def materialize_profile(raw: RawTables) -> DataFrame:
    """The customer profile computed once and checkpointed to the shared checkpoint folder."""
    return checkpoint(customer_profile(enriched_customers(raw)))


def load_star(spark, gold_dir: str) -> Star:
    """The star published to ``gold_dir``, all tables from one run: reports then scan only the columns they use.

    A folder without published versions is read as one set of tables.
    """
    folder = current_version(spark, gold_dir) or gold_dir
    reader = lambda name: lambda: spark.read.parquet(f"{folder}/{name}")
    return Star(*map(reader, STAR_TABLES))


def register_star_views(star: Star, prefix: str = "") -> list[str]:
    """Name the star's tables as temporary views so they can be queried with ``spark.sql``."""
    names = []
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
