"""Turns raw documents into shards of training text.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before it kept.  ``run`` writes each stage's result as Parquet and reads
it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import benchmark_overlap, language_id, near_duplicates, sharding, source_mixing
from starloom.operators.lineage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without any letter and sets ``lang`` to the language found.

    If no text has a language to learn from, ``lang`` stays as it is.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Repeated rows count as one document.  Documents without an id stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept AND doc_id IS NOT NULL")
    kept = stored(kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")))
    out = docs.where("doc_id IS NULL").unionByName(docs.join(kept.where("rows = 1"), "doc_id", "left_semi").select(docs.columns))
    repeated = kept.where("rows > 1")
    if not repeated.isEmpty():  # spares unique documents a shuffle of their texts
        out = out.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))
    return out


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_overlap.benchmark_overlap(docs, benchmark).where("n_hit = 0").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their shares."""
    mixed = source_mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into eight equal shards."""
    return sharding.assign_shards(docs, shards=8)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
