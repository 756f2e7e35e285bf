"""The five raw extracts: their column order, all-text schemas and readers.

Extract columns bind by position, never by header name: one source spells its
header ``CustomerKey`` while the table says ``customer_key``.  Readers therefore
select a file's columns in order and rename them, casting every value to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALES_COLUMNS = [
    "actual_delivery_date",
    "customer_key",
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
    "sales_amount",
    "sales_amount_based_on_list_price",
    "sales_cost_amount",
    "sales_margin_amount",
    "sales_price",
    "sales_quantity",
    "sales_rep",
    "u_m",
]
CUSTOMER_COLUMNS = [
    "address_number",
    "business_family_name",
    "business_unit",
    "customer",
    "customer_key",
    "customer_type",
    "division",
    "line_of_business",
    "phone",
    "region_code",
    "regional_sales_mgr",
    "search_type",
]
ADDRESS_COLUMNS = [
    "address_number",
    "city",
    "country",
    "customer_address_1",
    "customer_address_2",
    "customer_address_3",
    "customer_address_4",
    "state",
    "zip_code",
]
DIVISION_COLUMNS = ["division", "division_name"]
REGION_COLUMNS = ["region_code", "region_name"]

# Source table name -> (raw-zone entity, columns in extract order).
EXTRACTS = {
    "invoice_lines": ("sales", SALES_COLUMNS),
    "customer_master": ("customers", CUSTOMER_COLUMNS),
    "customer_addresses": ("addresses", ADDRESS_COLUMNS),
    "divisions": ("divisions", DIVISION_COLUMNS),
    "sales_regions": ("regions", REGION_COLUMNS),
}

# Short descriptions used as catalog comments.
EXTRACT_COMMENTS = {
    "sales": "Sales lines as extracted, one row per invoice line, all text",
    "customers": "Customer master as extracted, all text",
    "addresses": "Customer addresses as extracted, all text",
    "divisions": "Sales division lookup, all text",
    "regions": "Sales region lookup, all text",
}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def bind_by_position(df: DataFrame, columns: list[str]) -> DataFrame:
    """Take the first ``len(columns)`` columns of ``df`` in order, as text, under ``columns``' names."""
    if len(df.columns) < len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(df.columns, columns)])


def read_extract(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read one Parquet extract by column position, every column as text."""
    return bind_by_position(spark.read.parquet(path), columns)


class LazyTables:
    """Named tables, each a DataFrame or a zero-argument function returning one.

    A function is called the first time its table is used, so a job never
    opens or plans the tables it does without.
    """

    def __init__(self, **tables):
        self._tables = tables

    def _get(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table


class RawTables(LazyTables):
    """The five raw extracts, bound by position and typed as text."""

    NAMES = ("sales", "customers", "addresses", "divisions", "regions")

    def __init__(self, sales, customers, addresses, divisions, regions):
        super().__init__(**dict(zip(self.NAMES, (sales, customers, addresses, divisions, regions))))

    @property
    def sales(self) -> DataFrame:
        return self._get("sales")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def addresses(self) -> DataFrame:
        return self._get("addresses")

    @property
    def divisions(self) -> DataFrame:
        return self._get("divisions")

    @property
    def regions(self) -> DataFrame:
        return self._get("regions")

    def by_source(self) -> dict[str, DataFrame]:
        return {source: self._get(name) for source, name in zip(EXTRACTS, self.NAMES)}


def read_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Read ``<root>/<table>.parquet`` for the five extracts."""
    def reader(name: str, cols: list[str]):
        return lambda: read_extract(spark, f"{root}/{name}.parquet", cols)

    return RawTables(*[reader(name, cols) for name, (_, cols) in EXTRACTS.items()])


def raw_tables_from_catalog(spark: SparkSession, database: str) -> RawTables:
    """The five extracts read through the catalog tables ``database.sales`` … ``database.regions``.

    Tables are opened by qualified name when first used; columns bind by
    position as the tables declare them.
    """

    def reader(entity: str, cols: list[str]):
        return lambda: bind_by_position(spark.table(f"`{database}`.`{entity}`"), cols)

    return RawTables(*[reader(entity, cols) for entity, cols in EXTRACTS.values()])
