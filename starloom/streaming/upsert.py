"""Merge landings into a raw table keyed by file, so a re-delivered file replaces its lines.

The target is a pair of tables (see ``streaming.versions``): ``lines`` and a
small registry of landings.  A merge reads the registry and appends the lines
of landings that are not older than what the target holds; readers see only the
latest landing of each file.  Every landing is noted, so even one without data
lines replaces the old ones.  Applying the same landings again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.landing import is_data_line
from starloom.streaming import versions


def merge_landings(spark: SparkSession, landed: DataFrame, target: str) -> None:
    """Apply ``landed``, the lines of one or more landings or parts of them, to ``target``; one merge at a time."""
    lines_path, registry_path = f"{target}/lines", f"{target}/landings"
    versions.ensure_table(spark, versions.LANDED_SCHEMA, lines_path)
    versions.ensure_table(spark, versions.LANDING_SCHEMA, registry_path)
    known = versions.registry(spark, registry_path)
    # A merge that stopped before it noted its landings is repeated under the same number.
    batch_id = known.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    known = known.where(F.col("batch_id") < batch_id)
    landings, lines = versions.still_to_store(landed.select(*versions.LANDED_SCHEMA.names), known, lines_path, latest=True)
    versions.write_batch(lines, lines_path, batch_id)
    versions.write_batch(landings, registry_path, batch_id)


def merged_lines(spark: SparkSession, target: str) -> DataFrame:
    """Data lines currently held: one row per line of each file's latest landing."""
    held = versions.current_lines(spark, f"{target}/lines", f"{target}/landings", latest=True)
    return held.where(is_data_line()).select("file_name", "line_no", "landed_at", "line")
