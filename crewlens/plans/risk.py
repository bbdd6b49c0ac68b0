"""Fraud rings and a malicious-account risk score from logins and IP reputation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.graph import connected_components
from crewlens.plans.common import MALICIOUS
from crewlens.plans.fraud import current_ip_quality
from crewlens.sources.tables import Tables

# IPs used by more contributors than this link nobody (offices, public proxies).
MAX_USERS_PER_IP = 50

FEATURES = ["activity_rows", "login_failure_share", "distinct_ips",
            "scored_logins", "mean_fraud_score", "max_fraud_score",
            "vpn_share", "proxy_share", "tor_share", "bot_share", "ip_countries"]


def user_ip_pairs(activity: DataFrame) -> DataFrame:
    """Distinct (user, IP) pairs with their activity counts, pre-aggregated so
    that one very busy user or IP becomes one row per pair before any join."""
    return (activity.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
            .groupBy("user_id", "ip_address").agg(F.count(F.lit(1)).alias("rows")))


def fraud_ring_components(spark: SparkSession, activity: DataFrame,
                          max_users_per_ip: int = MAX_USERS_PER_IP) -> DataFrame:
    """Contributors grouped into components linked by shared login IPs.

    IPs with more than ``max_users_per_ip`` distinct users link nobody; users
    without links form singleton components.
    """
    pairs = user_ip_pairs(activity).select("user_id", "ip_address")
    busy = pairs.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n"))
    linking = pairs.join(busy.where(F.col("n") <= max_users_per_ip).select("ip_address"),
                         on="ip_address", how="left_semi")
    nodes = pairs.select("user_id").distinct()
    comp = connected_components(spark, linking, "user_id", "ip_address")
    labelled = nodes.join(comp, on="user_id", how="left").withColumn(
        "component_id", F.coalesce(F.col("component_id"), F.col("user_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, on="component_id").select("user_id", "component_id",
                                                          "component_size")


def risk_features(contributors: DataFrame, activity: DataFrame, ip_current: DataFrame) -> DataFrame:
    """One feature row per contributor from activity and current IP reputation.

    Account status and termination reason are never used as features.
    """
    pairs = user_ip_pairs(activity)
    ip_side = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_ips"))
    acts = activity.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.avg(F.when((F.col("type") == "LOGIN") & (F.col("login_result") != "SUCCESS"), 1.0)
              .otherwise(0.0)).alias("login_failure_share"))

    def share(c: str):
        return F.avg(F.col(c).cast("double"))

    scores = ip_current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("scored_logins"),
        F.avg("fraud_score").alias("mean_fraud_score"),
        F.max("fraud_score").alias("max_fraud_score"),
        share("vpn").alias("vpn_share"), share("proxy").alias("proxy_share"),
        share("tor").alias("tor_share"), share("bot_status").alias("bot_share"),
        F.count_distinct("country_code").alias("ip_countries"))
    base = contributors.select(F.col("id").alias("user_id"), "termination_reason")
    joined = (base.join(acts, on="user_id", how="left").join(ip_side, on="user_id", how="left")
              .join(scores, on="user_id", how="left"))
    return joined.select("user_id", "termination_reason",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                           for c in FEATURES])


def in_training_half(user_id) -> "F.Column":
    """Deterministic half of contributors, by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(2)) == 0


def malicious_risk_model(contributors: DataFrame, activity: DataFrame,
                         ip_current: DataFrame) -> DataFrame:
    """Risk in [0, 1] of being terminated for maliciousness, for every contributor.

    A scaled logistic regression is trained on a deterministic half of the
    contributors (label: termination reason is maliciousness) and scores all.
    """
    feats = risk_features(contributors, activity, ip_current).withColumn(
        "label", F.when(F.col("termination_reason") == MALICIOUS, 1.0).otherwise(0.0)
    ).withColumn("in_training", in_training_half("user_id"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(feats.where(F.col("in_training")))
    scored = model.transform(feats)
    return scored.select("user_id",
                         vector_to_array("probability")[1].cast("double").alias("risk"),
                         "in_training")


def holdout_auc(scored: DataFrame, contributors: DataFrame) -> float:
    """Area under the ROC curve of risk against the label on non-training rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labels = contributors.select(
        F.col("id").alias("user_id"),
        F.when(F.col("termination_reason") == MALICIOUS, 1.0).otherwise(0.0).alias("label"))
    held = scored.where(~F.col("in_training")).join(labels, on="user_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(held))


# --- entry points --------------------------------------------------------------------


def fraud_ring_components_job(spark: SparkSession, tables_dir: str,
                              max_users_per_ip: int = MAX_USERS_PER_IP) -> DataFrame:
    return fraud_ring_components(spark, Tables(spark, tables_dir).activity_log, max_users_per_ip)


def malicious_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return malicious_risk_model(t.contributors, t.activity_log, current_ip_quality(spark, tables_dir))
