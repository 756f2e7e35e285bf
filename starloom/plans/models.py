"""Learned views of the sales star, trained with Spark ML on the cluster.

* ``customer_segments`` clusters customers on recency, frequency and monetary
  value with k-means (assignment and centre updates repeated until the centres
  move less than a tolerance).
* ``late_delivery_classifier`` fits a logistic regression that predicts late
  delivery from item class, unit, customer, region and invoice month, and
  reports accuracy and AUC on invoices held out by hash.  Categorical features
  are hashed into a fixed-width vector, so high-cardinality customers need no
  dictionary and no per-customer coefficient.
* ``monthly_revenue_forecast`` fits a least-squares trend per country to the
  monthly revenue history with plain aggregates and extends it three months.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import SENTINEL
from starloom.functions import parse_day_first, round_money
from starloom.operators import skew_safe_join
from starloom.operators.lineage import checkpoint
from starloom.plans import star_reports
from starloom.plans.sales_model import Star
from starloom.plans.star_sums import sums_by


def customer_segments(star: Star, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Segment per customer key from standardized log-scaled RFM figures, plus the figures themselves.

    Lines without a known customer form no segment member.
    """
    rfm = star_reports.customer_value(star).where(F.col("customer_key") != SENTINEL).select(
        "customer_key",
        "recency_days",
        "invoices",
        "total_amount",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("invoices").cast("double")).alias("f"),
        (
            F.signum(F.coalesce(F.col("exact"), F.lit(0)).cast("double"))
            * F.log1p(F.abs(F.coalesce(F.col("exact"), F.lit(0)).cast("double")))
        ).alias("m"),
    )
    # Iterative fitting reads its input many times: store it once, lineage cut.
    # The first centres depend on the order of rows, so that is fixed too.
    rfm = checkpoint(rfm.repartition("customer_key").sortWithinPartitions("customer_key"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(rfm)
    return model.transform(rfm).select(
        "customer_key", F.col("segment").cast("int").alias("segment"), "recency_days", "invoices", "total_amount"
    )


def delivery_examples(star: Star) -> DataFrame:
    """One labelled row per fact line with both delivery dates valid: features and ``late``."""
    promised = parse_day_first("promised_delivery_date")
    actual = parse_day_first("actual_delivery_date")
    lines = star.fact.where(promised.isNotNull() & actual.isNotNull() & F.col("invoice_date").isNotNull()).select(
        "customer_sk",
        "location_sk",
        "invoice_number",
        "item_class",
        "u_m",
        F.month("invoice_date").cast("string").alias("invoice_month"),
        (actual > promised).cast("double").alias("late"),
    )
    with_customer = skew_safe_join(lines, star.dim_customer.select("customer_sk", "customer_key"), "customer_sk", "inner")
    with_region = skew_safe_join(
        with_customer, star.dim_location.select("location_sk", "region_name"), "location_sk", "inner"
    )
    return with_region.drop("customer_sk", "location_sk")


FEATURES = ["item_class", "u_m", "customer_key", "region_name", "invoice_month"]


def late_delivery_classifier(star: Star, test_share: float = 0.2, hashed_features: int = 1 << 18) -> DataFrame:
    """Train on most invoices, evaluate on the rest; one row per split with rows, accuracy and AUC."""
    examples = checkpoint(
        delivery_examples(star)
        .withColumn(
            "split",
            F.when(F.pmod(F.xxhash64("invoice_number"), F.lit(1000)) < int(test_share * 1000), "test").otherwise(
                "train"
            ),
        )
    )
    # Hashing keeps the feature vector a fixed width however many customers there
    # are, and needs no label dictionary on the driver.
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=hashed_features, categoricalCols=FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01)
    train = examples.where(F.col("split") == "train")
    model = Pipeline(stages=[hasher, lr]).fit(train)
    scored = model.transform(examples)
    evaluator = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    aucs = {s: evaluator.evaluate(scored.where(F.col("split") == s)) for s in ("train", "test")}
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late").alias("late_rate"),
        F.avg((F.col("prediction") == F.col("late")).cast("double")).alias("accuracy"),
    )
    auc = F.when(F.col("split") == "train", F.lit(aucs["train"])).otherwise(F.lit(aucs["test"]))
    return metrics.withColumn("auc", auc).orderBy("split")


def monthly_revenue_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Per country, a least-squares linear trend of monthly revenue extended ``horizon`` months.

    A country's history runs from its first month with sales to the last month
    of all, and months without sales in between count as 0.  Months are
    numbered from the country's first, so the fit is a single aggregate.
    """
    sums = sums_by(star, ["country", "year", "month"], ["amount"]).where("year IS NOT NULL")
    monthly = sums.select("country", (F.col("year") * 12 + F.col("month") - 1).alias("t"), F.col("amount").cast("double").alias("y"))
    last_t = monthly.agg(F.max("t")).scalar()
    first = F.min("t").over(Window.partitionBy("country"))
    fit = (
        monthly.withColumn("first", first)
        .groupBy("country", "first")
        .agg(F.sum("y").alias("sy"), F.sum((F.col("t") - F.col("first")) * F.col("y")).alias("sty"))
        .withColumn("n", (last_t - F.col("first") + 1).cast("bigint"))
    )
    n = F.col("n")
    st, stt = n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st)).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * st) / n)
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("t", last_t + F.col("step"))
    return ahead.select(
        "country",
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("month"),
        "step",
        round_money(F.col("intercept") + F.col("slope") * (F.col("t") - F.col("first"))).alias("forecast_amount"),
        F.col("n").alias("history_months"),
    ).orderBy("country", "step")
