"""The operators with production parameters, each over its whole table in a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import benchmark_overlap as overlap
from . import nearest_neighbours as neighbours
from . import collocations, guess_cost, host_trust, language_id, licence_scan, near_duplicates, secret_spans, sharding, source_mixing, word_model


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Hosts and paths that are blocked or allowed whatever links to them.
URL_RULES = [
    host_trust.Rule("net", "/", "block"),
    host_trust.Rule("example.net", "/en/", "allow"),
    host_trust.Rule("example.com", "/de/", "block"),
    host_trust.Rule("org", "/fr/", "allow"),
]


def _joined(values: Column) -> Column:
    return F.concat_ws(",", values)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = source_mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents whose row counts differ by one at most."""
    text = F.col("text")
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode(text, "utf-8"), F.lit(b""))).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = overlap.benchmark_overlap(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined("items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in documents, and where."""
    found = licence_scan.licence_notices(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda x: x["template"] < licence_scan.BASE_TEMPLATES)
    labels = lambda notices: _joined(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))))
    starts = F.transform(base, lambda x: x["start"].cast("long"))
    score = F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        score.alias("score"),
    )


def _fold(folds: int) -> Column:
    """A fixed part of the documents by id, for keeping some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each text, learned from documents outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    model = language_id.fit_languages(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents, by kind and position."""
    words = guess_cost.words_by_rank(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = secret_spans.secret_spans(table(spark, folder, "documents").select("doc_id", "text"), words)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    spans = lambda secrets: _joined(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans(F.filter("secrets", lambda x: x["kind"] != "guess")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
        F.array_max(F.transform("secrets", lambda x: x["log10_guesses"])).alias("log10_guesses"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by rules and by the links between hosts."""
    judged = host_trust.judge_pages(table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    found = collocations.collocations(table(spark, folder, "documents"))
    return found.withColumnRenamed("group", "lang")
