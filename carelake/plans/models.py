"""Models over the outcome base: driver regression, excess classifier, county peer groups.

All fitting is distributed: the least-squares fit aggregates the normal equations in
one pass (a 4x4 system solved on the driver, whose size does not depend on the data);
the classifier and the clustering use Spark ML estimators on DataFrames.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.keys import latest_per_key
from carelake.plans.gold import _outcomes, excess_ratio_inputs
from carelake.plans.silver import silver_frames

TERMS = ("intercept", "dual_eligible_pct", "rural", "log_beds")


def least_squares(rows: DataFrame, y: str, xs: list[str]) -> tuple[list[float] | None, int]:
    """Ordinary least squares with an intercept, from sums aggregated in one pass.

    Returns (coefficients or None when n < k or the design is singular, n).
    """
    cols = ["__one", *xs]
    data = rows.withColumn("__one", F.lit(1.0))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        aggs.append(F.sum(F.col(a) * F.col(y)).alias(f"xy{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"xx{i}_{j}"))
    r = data.agg(*aggs).first()
    n = int(r["n"])
    k = len(cols)
    if n < k:
        return None, n
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"]
    xty = np.array([r[f"xy{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k or np.linalg.cond(xtx) > 1e12:
        return None, n
    return [float(v) for v in np.linalg.solve(xtx, xty)], n


def excess_ratio_drivers_regression(outcomes: DataFrame) -> DataFrame:
    """ratio = b0 + b1 * dual share + b2 * rural + b3 * ln(beds), fitted by least squares."""
    coef, n = least_squares(excess_ratio_inputs(outcomes), "y", ["dual_eligible_pct", "rural", "log_beds"])
    values = coef or [None] * len(TERMS)
    return outcomes.sparkSession.createDataFrame(
        [(t, v, n) for t, v in zip(TERMS, values)], "term string, coefficient double, n bigint")


def excess_classifier_frame(outcomes: DataFrame) -> DataFrame:
    """Labelled rows: flagged excess or not, with hospital, county and condition attributes."""
    return outcomes.filter(F.col("is_excess_readmission").isNotNull()).select(
        "readmission_bk_hash",
        F.col("is_excess_readmission").cast("double").alias("label"),
        F.when(F.col("condition_code") != "", F.col("condition_code")).otherwise(F.lit("unknown")).alias("condition"),
        F.coalesce("urban_rural", F.lit("unknown")).alias("urban_rural"),
        F.log1p(F.coalesce(F.col("bed_count").cast("double"), F.lit(0.0))).alias("log_beds"),
        F.col("bed_count").isNull().cast("double").alias("beds_missing"),
        F.coalesce("dual_eligible_pct", F.lit(0.0)).alias("dual"),
        F.col("dual_eligible_pct").isNull().cast("double").alias("dual_missing"),
        F.coalesce("acute_readmission_pct", F.lit(0.0)).alias("acute"),
        F.coalesce(F.col("std_payment_per_capita") / 10000.0, F.lit(0.0)).alias("payment"),
    )


def excess_readmission_classifier(outcomes: DataFrame, seed: int = 11) -> DataFrame:
    """Logistic regression predicting the excess flag; reports held-out quality.

    Rows are split 80/20 by a hash of the business key, so the split is stable and
    independent of partitioning. Output: one row per metric.
    """
    frame = excess_classifier_frame(outcomes).cache()  # fitting and scoring read it many times
    bucket = F.abs(F.xxhash64("readmission_bk_hash", F.lit(seed))) % 10
    train, test = frame.filter(bucket < 8), frame.filter(bucket >= 8)
    stages = [
        StringIndexer(inputCols=["condition", "urban_rural"], outputCols=["condition_ix", "class_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["condition_ix", "class_ix"], outputCols=["condition_vec", "class_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["condition_vec", "class_vec", "log_beds", "beds_missing", "dual",
                                   "dual_missing", "acute", "payment"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.avg("label").alias("base_rate")).first()
    n_train = train.count()
    frame.unpersist()
    metrics = [("train_rows", float(n_train)), ("test_rows", float(stats["n"])),
               ("test_auc", float(auc)), ("test_accuracy", stats["accuracy"]),
               ("test_base_rate", stats["base_rate"])]
    return outcomes.sparkSession.createDataFrame(metrics, "metric string, value double")


PEER_FEATURES = ("dual_eligible_pct", "standardized_medicare_payment_per_capita",
                 "acute_readmission_pct", "er_visits_per_1000_beneficiaries")


def county_peer_clusters(medicare: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """k-means peer groups of counties on standardised profile features (latest year each)."""
    counties = medicare.filter(
        (F.lower("geography_level") == "county") & (F.col("beneficiary_age_level") == "All")
        & F.col("geography_code").isNotNull() & F.col("performance_year").isNotNull())
    latest = latest_per_key(counties, "geography_code", ["performance_year", "geography_name"])
    complete = latest.dropna(subset=list(PEER_FEATURES)).select(
        "geography_code", "performance_year", "geography_name", *PEER_FEATURES)
    assembled = VectorAssembler(inputCols=list(PEER_FEATURES), outputCol="raw").transform(complete)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    n = complete.count()
    if n == 0:
        return complete.withColumn("cluster", F.lit(None).cast("int"))
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("geography_code", "performance_year", "geography_name",
                                          *PEER_FEATURES, F.col("cluster").cast("int"))


# --------------------------------------------------------------------------- jobs
def excess_ratio_drivers_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return excess_ratio_drivers_regression(_outcomes(spark, data_dir))


def excess_readmission_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return excess_readmission_classifier(_outcomes(spark, data_dir))


def county_peer_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_peer_clusters(silver_frames(spark, data_dir, ("medicare",))["medicare"])



