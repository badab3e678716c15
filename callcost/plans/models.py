"""Cancellation propensity: a logistic regression over booking features, trained with Spark ML.

Features come only from the booking's own fields: channel, UTM source and medium, invitee
time zone, lead time, and the meeting's weekday and hour in UTC. Bookings created before the
cutoff train the model; the others are scored. Categorical values are hashed into a fixed
feature space (``FeatureHasher``), so no vocabulary of free-text values such as UTM sources is
ever collected to the driver. Training and scoring are distributed (MLlib), with no per-row
Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcost.functions import hours_between, iso_weekday, lower_stripped, parse_instant, utc_date, utc_hour

# Bookings created before this instant train the model; later ones are scored.
TRAIN_CUTOFF = "2024-05-01T00:00:00Z"
CATEGORICAL = ["marketing_campaign", "utm_source_n", "utm_medium_n", "invitee_timezone", "weekday", "hour"]
NUMERIC = ["log_lead_hours", "lead_missing"]
# Size of the hashed feature space; collisions are rare for the few thousand values expected.
HASHED_FEATURES = 1 << 16


def booking_features(bookings: DataFrame, canceled_uris: DataFrame) -> DataFrame:
    """One row per booking with its label and model features.

    ``bookings`` are redelivery-free booking rows (full booking columns); ``canceled_uris``
    holds ``invitee_uri`` values seen in cancellation files. Missing values become their own
    category (or 0 with a missing flag for lead time).
    """
    created = parse_instant("webhook_received_at")
    start = parse_instant("event_start_time")
    lead = hours_between(created, start)
    canceled = canceled_uris.select(F.col("invitee_uri").alias("_c")).distinct()
    b = bookings.where(F.col("invitee_uri").isNotNull())
    labelled = b.join(canceled, b["invitee_uri"] == canceled["_c"], "left")
    return labelled.select(
        "invitee_uri",
        F.col("marketing_campaign"),
        F.when(F.col("_c").isNotNull(), 1).otherwise(0).cast("int").alias("label"),
        created.alias("_created"),
        F.coalesce(lower_stripped("utm_source"), F.lit("(none)")).alias("utm_source_n"),
        F.coalesce(lower_stripped("utm_medium"), F.lit("(none)")).alias("utm_medium_n"),
        F.coalesce("invitee_timezone", F.lit("(none)")).alias("_tz"),
        F.coalesce(iso_weekday(utc_date(start)).cast("string"), F.lit("(none)")).alias("weekday"),
        F.coalesce(utc_hour(start).cast("string"), F.lit("(none)")).alias("hour"),
        F.coalesce(F.log1p(F.greatest(lead, F.lit(0.0))), F.lit(0.0)).alias("log_lead_hours"),
        F.when(lead.isNull(), 1.0).otherwise(0.0).alias("lead_missing"),
    ).withColumnRenamed("_tz", "invitee_timezone")


def cancellation_propensity(bookings: DataFrame, canceled_uris: DataFrame, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Score bookings created on or after ``cutoff`` with a model trained on earlier ones.

    Bookings whose creation time cannot be read are scored, not trained on. Returns
    ``invitee_uri, marketing_campaign, label, score`` with the score in [0, 1].
    """
    # Checkpointed once: training iterates over it many times and scoring reads it again.
    features = booking_features(bookings, canceled_uris).checkpoint(eager=True)
    is_train = F.col("_created") < parse_instant(F.lit(cutoff))
    train = features.where(is_train)
    score = features.where(~F.coalesce(is_train, F.lit(False)))

    hasher = FeatureHasher(
        inputCols=CATEGORICAL + NUMERIC,
        categoricalCols=CATEGORICAL,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    model = Pipeline(stages=[hasher, lr]).fit(train)
    scored = model.transform(score)
    return scored.select(
        "invitee_uri",
        "marketing_campaign",
        "label",
        vector_to_array("probability")[1].cast("double").alias("score"),
    )
