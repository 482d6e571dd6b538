"""How likely a visit is to end in an order, judged as it lands."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.measures import campaign, traffic_source

# Width of the hashed features. It bounds the model, however many landing pages there are.
FEATURES = 1 << 12
FOLDS = 2
# Visits without any feature that every fold also learns from, so that none lacks buyers or visits.
PRIOR = [(1, 0.5), (0, 9.5)]


def landing_features(fact_sessions: DataFrame) -> DataFrame:
    """What is known of a visit as it lands, with its id, its fold and whether it was converted.

    Landing pages are compared without their query strings. ``years`` is the visit's month on a
    scale of years, so that a lasting rise or fall of conversion is carried on.
    """
    months = (F.year("created_at") - 2020) * 12 + F.month("created_at")
    return fact_sessions.select(
        "website_session_id", F.pmod(F.xxhash64("website_session_id"), F.lit(FOLDS)).alias("fold"), "is_converted",
        F.coalesce(F.split_part("landing_page", F.lit("?"), F.lit(1)), F.lit("no page")).alias("page"),
        F.col("device_type").alias("device"), traffic_source().alias("source"), campaign().alias("campaign"),
        F.coalesce("utm_content", F.lit("none")).alias("content"),
        F.col("is_repeat_session").cast("string").alias("visitor"), (months / 12).alias("years"))


KNOWN = ["page", "device", "source", "campaign", "content", "visitor", "years"]


def order_likelihood(fact_sessions: DataFrame) -> DataFrame:
    """Per session, the learned chance that it ends in an order.

    A logistic regression over the landing features. Each half of the sessions is scored by the
    model of the other half, so a session's own orders never reach its score. The models learn from
    counts per combination of features, not from single sessions.
    """
    spark = fact_sessions.sparkSession
    visits = landing_features(fact_sessions)
    counts = (visits.groupBy("fold", "is_converted", *KNOWN).agg(F.count("*").cast("double").alias("visits"))
              .checkpoint())
    prior = spark.createDataFrame(PRIOR, "is_converted int, visits double")
    hasher = FeatureHasher(inputCols=KNOWN, outputCol="features", numFeatures=FEATURES)
    scored = hasher.transform(visits)
    for fold in range(FOLDS):
        others = counts.where(F.col("fold") != fold).unionByName(prior, allowMissingColumns=True).fillna(0.0, "years")
        model = LogisticRegression(labelCol="is_converted", weightCol="visits", regParam=1e-5,
                                   probabilityCol=f"chance_{fold}", rawPredictionCol=f"raw_{fold}",
                                   predictionCol=f"class_{fold}").fit(hasher.transform(others))
        scored = model.transform(scored)
    chance = F.coalesce(*[F.when(F.col("fold") == k, vector_to_array(f"chance_{k}")[1]) for k in range(FOLDS)])
    # Sums over partitions differ in their last digits from run to run.
    return scored.select("website_session_id", F.round(chance, 6).alias("order_probability"))
