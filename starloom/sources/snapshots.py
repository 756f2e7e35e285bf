"""Sets of tables that readers switch to all at once.

Every run writes its tables to a new folder, ``versions/<id>``, and only then
adds one row to the small table ``published``.  Readers take the version of its
latest row.  That row is a single file, which appears whole or not at all, so
wherever a run stops, readers find the tables of one complete run.  Older
versions stay; whoever looks after the storage may delete them once nobody reads
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "number bigint, version string"


def new_version(root: str) -> str:
    """A folder for the tables of one run, not yet visible to readers."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def _published(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _PUBLISHED)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version``, a folder given by ``new_version``, the one that readers see.  One publisher at a time."""
    number = _published(spark, root).agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    row = spark.createDataFrame([(number, version.removeprefix(f"{root}/"))], _PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the published version, or None before the first."""
    latest = _published(spark, root).agg(F.max(F.struct("number", "version")).alias("x")).first().x
    return f"{root}/{latest.version}" if latest else None
