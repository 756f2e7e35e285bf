"""Raw and gold zones on shared storage.

* Raw zone: one directory per entity, all-text Parquet, replaced on every run.
  Every value reads back exactly as landed, whatever characters it holds, and
  NULL, empty and all-space values stay apart.
* Catalog: a database and one commented table per entity over the raw
  directories, created only when absent.  Columns were bound by position when
  the extract landed.
* Gold zone: the star tables, written as Parquet (or text for export), each
  replacing its previous version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.sources.delimited import write_delimited
from starloom.sources.extracts import EXTRACT_COMMENTS, EXTRACTS, bind_by_position
from starloom.sources.single_file import write_single_file


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
    return "/".join([root.rstrip("/"), *parts])


def concurrently(tasks: list, parallel: bool = True) -> list:
    """Run independent Spark jobs (zero-argument functions) from driver threads; results in order."""
    if not parallel or len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def land_raw_zone(spark: SparkSession, extracts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each extract to ``<root>/<entity>``, every column as text, and report rows and columns landed.

    Row counts are read back from the written files, so the report states what
    the raw zone now holds.  The extracts land as concurrent jobs.
    """

    def land(source: str, df: DataFrame):
        def run():
            entity, columns = EXTRACTS[source]
            path = f"{root}/{entity}"
            bind_by_position(df, columns).write.mode("overwrite").parquet(path)
            return (entity, spark.read.parquet(path).count(), len(columns))

        return run

    report = concurrently([land(source, df) for source, df in extracts.items()])
    return spark.createDataFrame(report, "entity string, row_count bigint, column_count int")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_raw_tables(spark: SparkSession, root: str, database: str = "sales_raw") -> DataFrame:
    """Create ``database`` and one commented text table per entity over ``root`` when absent.

    Existing tables are left untouched.  Reports each table's column count and
    the rows read back through it.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT 'Raw sales extracts, all text' "
        f"LOCATION {_quote(root + '/_catalog')}"
    )
    report = []
    for entity, columns in EXTRACTS.values():
        cols = ", ".join(f"`{c}` STRING COMMENT {_quote(c.replace('_', ' '))}" for c in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{entity}` ({cols}) USING parquet "
            f"LOCATION {_quote(root + '/' + entity)} COMMENT {_quote(EXTRACT_COMMENTS[entity])}"
        )
        # The directory may have been re-landed since the table was first read.
        spark.catalog.refreshTable(f"`{database}`.`{entity}`")
        table = spark.table(f"`{database}`.`{entity}`")
        report.append((entity, len(table.columns), table.count()))
    return spark.createDataFrame(report, "table_name string, column_count int, row_count bigint")


def write_gold(tables: dict[str, DataFrame], root: str, parallel: bool = True) -> dict[str, str]:
    """Write each table to ``<root>/<name>`` as Parquet, replacing the previous run.

    The writes are independent Spark jobs; with ``parallel`` they are submitted
    together from driver threads, so the small dimension jobs run alongside the
    fact instead of after it.
    """
    paths = {name: f"{root}/{name}" for name in tables}

    def write(name: str):
        return lambda: tables[name].write.mode("overwrite").parquet(paths[name])

    concurrently([write(name) for name in tables], parallel)
    return paths


def as_export_text(df: DataFrame, decimal_comma: bool = False, sentinel: str = SENTINEL) -> DataFrame:
    """Render columns for text export: dates and integers as text with NULL as the sentinel,
    decimals with ``.`` (or ``,`` on request), text unchanged."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("date", "integer", "long"):
            c = F.coalesce(c.cast("string"), F.lit(sentinel))
        elif kind == "decimal" and decimal_comma:
            c = F.translate(c.cast("string"), ".", ",")
        out.append(c.alias(field.name))
    return df.select(*out)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported table, every column as text; an empty field is NULL."""
    reader = spark.read.option("header", True).option("sep", ";").option("quote", '"').option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return reader.option("multiLine", True).csv(path)


def export_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, *, decimal_comma: bool = False, single_file: bool = False
) -> dict[str, DataFrame]:
    """Publish each table to ``<root>/<name>`` as ``;`` text with a header and return the tables as they read back.

    With ``single_file`` a table is one file, which many tasks write where the
    storage allows it (see ``sources.single_file``).  The tables are exported as
    concurrent jobs.
    """

    def export(name: str, df: DataFrame):
        def run() -> DataFrame:
            path, text = f"{root}/{name}", as_export_text(df, decimal_comma)
            back = write_single_file(text, path) if single_file else None
            if back is None:
                write_delimited(text, path, single_file=single_file, null_value="")
                back = read_export(spark, path)
            return back

        return run

    return dict(zip(tables, concurrently([export(name, df) for name, df in tables.items()])))


def export_delimited(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, *, decimal_comma: bool = False, single_file: bool = False
) -> DataFrame:
    """Publish each table as ``export_tables`` does and report rows read back."""
    exported = export_tables(spark, tables, root, decimal_comma=decimal_comma, single_file=single_file)
    report = zip(exported, concurrently([back.count for back in exported.values()]))
    return spark.createDataFrame(list(report), "table_name string, row_count bigint")
