"""starloom: turn raw ``;``-delimited sales extracts into a star schema and report on it.

Every operator takes and returns Spark DataFrames and is built from Spark's own
expressions, so Catalyst plans it and Tungsten runs it.  The caller owns the
``SparkSession``; nothing here changes session settings.

Subpackages:

* ``functions`` - column expressions: missing-value tests, decimal-comma and
  day-first parsing, hashed surrogate keys, exact percentages.
* ``operators`` - reusable DataFrame operators: deduplication, size-checked
  lookup joins with hot-key salting, grouped sums, top-k, data checks.
* ``sources`` - extract schemas, raw-zone landing, catalog tables, delimited
  text export, parsing of landed text lines.
* ``plans`` - the sales model (stage, fact and dimensions) and the reports
  over it and over the raw extracts.
* ``streaming`` - incremental ingestion of landed files and running totals.
"""

SENTINEL = "Nao Informado"
