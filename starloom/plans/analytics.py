"""Further sales analytics: delivery, concentration, co-purchase and approximate summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import is_present, parse_day_first, percent, round_money
from starloom.operators import frequent_keys, global_rank, skew_safe_join, top_k
from starloom.operators.lineage import checkpoint
from starloom.plans import star_reports
from starloom.plans.raw_reports import raw_quantity
from starloom.plans.sales_model import Star
from starloom.sources.extracts import RawTables


def late_delivery_by_month(raw: RawTables) -> DataFrame:
    """Per invoice (year, month): lines, lines with both delivery dates valid, and those delivered late."""
    invoice = parse_day_first("invoice_date")
    promised = parse_day_first("promised_delivery_date")
    actual = parse_day_first("actual_delivery_date")
    lines = raw.sales.select(
        F.year(invoice).alias("year"),
        F.month(invoice).alias("month"),
        (promised.isNotNull() & actual.isNotNull()).alias("delivered"),
        (actual > promised).alias("late"),
    ).where(F.col("year").isNotNull())
    monthly = lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("delivered").alias("delivered"),
        F.count_if(F.col("delivered") & F.col("late")).alias("late"),
    )
    return monthly.withColumn("late_pct", percent(F.col("late"), F.col("delivered"))).orderBy("year", "month")


def approx_distinct_customers_by_month(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per (year, month), with exact line counts."""
    invoice = parse_day_first("invoice_date")
    kept = raw.sales.where(is_present("customer_key")).select(
        F.year(invoice).alias("year"), F.month(invoice).alias("month"), "customer_key"
    ).where(F.col("year").isNotNull())
    return (
        kept.groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_key", rsd).alias("customers_est"), F.count(F.lit(1)).alias("lines"))
        .orderBy("year", "month")
    )


def approx_amount_quantiles_by_country(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per cleaned country.

    Each line needs its country, so the fact joins the location dimension with
    hot locations salted; ``percentile_approx`` keeps a bounded digest per
    country and merges partial digests across tasks.
    """
    lines = star.fact.where(F.col("amount").isNotNull()).select("location_sk", "amount")
    located = skew_safe_join(lines, star.dim_location.select("location_sk", "country"), "location_sk", "inner")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        located.groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("country", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("country")
    )


def approx_heavy_hitter_items(raw: RawTables, share: float = 0.01) -> DataFrame:
    """Items whose positive units reach ``share`` of all positive units, by a frequent-items sketch.

    The sales are read once, and no task keeps more than a fixed number of
    items, however many there are.  Estimates are off by a few hundredths of a
    percent of all units at most, so items just below ``share`` may be among them.
    """
    found = frequent_keys(raw.sales, "item", raw_quantity(), share)
    return found.withColumnRenamed("estimate", "units_est").orderBy(F.desc("units_est"), F.asc_nulls_first("item"))


def customer_revenue_deciles(star: Star) -> DataFrame:
    """Customers in ten equal-rank revenue bands with each band's share and cumulative share."""
    # Read three times below (ranking, count, total): stored once, customer-sized.
    value = checkpoint(
        star_reports.customer_value(star).select(
            "customer_key", F.coalesce(F.col("exact"), F.lit(0)).alias("revenue")
        )
    )
    ranked = global_rank(value, [F.desc("revenue"), F.asc("customer_key")], "r")
    n = value.agg(F.count(F.lit(1))).scalar()
    banded = ranked.withColumn("decile", F.ceil(F.col("r") * 10 / n).cast("int"))
    bands = banded.groupBy("decile").agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("exact"))
    total = value.agg(F.sum("revenue")).scalar()
    # Cumulative revenue of deciles 1..d for every d, as ten conditional sums in one
    # aggregate, unpivoted to one row per decile.
    cum_sums = banded.agg(
        *[F.sum(F.when(F.col("decile") <= d, F.col("revenue"))).alias(str(d)) for d in range(1, 11)]
    )
    cum = cum_sums.unpivot([], [str(d) for d in range(1, 11)], "decile", "cum").select(
        F.col("decile").cast("int").alias("decile"), "cum"
    )
    out = bands.join(cum, "decile")
    return out.select(
        "decile",
        "customers",
        round_money("exact").alias("total_amount"),
        percent(F.col("exact"), total).alias("pct"),
        percent(F.col("cum"), total).alias("cumulative_pct"),
    ).orderBy("decile")


PAIR_SCHEMA = "item_a string, item_b string, invoices bigint"


def item_pairs_same_invoice(raw: RawTables, k: int = 20, item_block: int = 2048, chunk_rows: int = 20_000) -> DataFrame:
    """The ``k`` item pairs found together on the most invoices.

    Invoice-item incidences are deduplicated (map-side), hashed by invoice so
    each invoice sits in one partition, and sorted.  A task reads its invoices
    in chunks and emits partial counts for each chunk, from a product of 0/1
    matrices of at most ``item_block`` items a side.  Its memory depends neither
    on the partition's size nor on the catalogue.  Partial counts are then
    summed.  Items sort by code point, so ``item_a`` is the smaller of the two.
    """

    # Defined inside the job so that they ship to Python workers by value.
    def chunks(batches):
        """Whole invoices, about ``chunk_rows`` incidences at a time."""
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < chunk_rows:
                continue
            pdf = pd.concat(held, ignore_index=True)
            last = int(pdf["invoice_number"].searchsorted(pdf["invoice_number"].iloc[-1]))
            if last:
                yield pdf.iloc[:last]
            held = [pdf.iloc[last:]]
            rows = len(held[0])
        if rows:
            yield pd.concat(held, ignore_index=True)

    def cooccurrence(batches):
        for pdf in chunks(batches):
            invoices, numbers = pd.factorize(pdf["invoice_number"])
            codes, items = pd.factorize(pdf["item_number"], sort=True)
            for i in range(0, len(items), item_block):
                for j in range(i, len(items), item_block):
                    left, right = (np.zeros((len(numbers), min(item_block, len(items) - k)), np.float32) for k in (i, j))
                    for k, side in ((i, left), (j, right)):
                        inside = (codes >= k) & (codes < k + item_block)
                        side[invoices[inside], codes[inside] - k] = 1
                    counts = left.T @ right
                    a, b = np.nonzero(np.triu(counts, k=1) if i == j else counts)
                    yield pd.DataFrame({"item_a": items[a + i], "item_b": items[b + j], "invoices": counts[a, b].astype(np.int64)})

    present = raw.sales.where(is_present("invoice_number") & is_present("item_number"))
    incidences = present.select("invoice_number", "item_number").distinct().repartition("invoice_number").sortWithinPartitions("invoice_number")
    partial = incidences.mapInPandas(cooccurrence, PAIR_SCHEMA)
    pairs = partial.groupBy("item_a", "item_b").agg(F.sum("invoices").alias("invoices"))
    return top_k(pairs, k, [F.desc("invoices"), F.asc("item_a"), F.asc("item_b")]).select(
        "item_a", "item_b", F.col("invoices").cast("bigint")
    )
