"""Trip-level prediction models trained on Silver with Spark ML.

Features are built with built-in column expressions into one numeric array
(one-hot codes, pickup hour and weekday, airport flags and distance
interactions) and turned into an ML vector without any fitting pass. The
models are linear regressions solved by the normal equations: one distributed
aggregation of the feature cross-products (a ``treeAggregate``), so training
cost grows linearly with the rows and the driver only ever holds a matrix of
size features x features.

Each model only uses what is known when the trip starts (plus the fare, for
tips); the evaluation month is held out from training entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.trips import surrogate_key

RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
VENDOR_CODES = (1, 2, 6)
AIRPORTS = (1, 132, 138)
DISTANCE_CAP = 100.0
FARE_CAP = 500.0


@dataclass(frozen=True)
class Split:
    """Training months [train_start, test_start) and the test month."""

    train_start: str = "2023-01-01"
    test_start: str = "2023-12-01"
    test_end: str = "2024-01-01"


def _one_hot(col: Column, values) -> list[Column]:
    return [F.when(col == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]


def pickup_features(df: DataFrame) -> list[Column]:
    """Numeric features known at pickup."""
    distance = F.least(F.greatest(F.coalesce(F.col("trip_distance"), F.lit(0.0)), F.lit(0.0)), F.lit(DISTANCE_CAP))
    rate = F.coalesce(F.col("rate_code_id"), F.lit(0))
    hour = F.hour("pickup_datetime")
    weekday = F.weekday("pickup_datetime")
    pu_airport = F.col("pickup_location_id").isin(*AIRPORTS)
    do_airport = F.col("dropoff_location_id").isin(*AIRPORTS)
    rate_hot = _one_hot(rate, RATE_CODES)
    hour_hot = _one_hot(hour, range(24))
    feats = [
        distance,
        F.sqrt(distance),
        distance * distance / F.lit(DISTANCE_CAP),
        F.when(F.col("trip_distance") > DISTANCE_CAP, 1.0).otherwise(0.0),  # A broken meter says nothing of the fare.
        F.coalesce(F.col("passenger_count"), F.lit(1)).cast("double"),
        F.when(pu_airport, 1.0).otherwise(0.0),
        F.when(do_airport, 1.0).otherwise(0.0),
        F.when(F.col("pickup_location_id") == F.col("dropoff_location_id"), 1.0).otherwise(0.0),
        *rate_hot,
        *[h * distance for h in rate_hot],
        *_one_hot(F.coalesce(F.col("vendor_id"), F.lit(0)), VENDOR_CODES),
        *hour_hot[1:],
        *[h * distance for h in hour_hot],
        *_one_hot(weekday, range(1, 7)),
    ]
    return feats


def fare_features(df: DataFrame) -> list[Column]:
    """Pickup features plus the fare and its fixed add-ons (for tips)."""
    fare = F.coalesce(F.col("fare_amount"), F.lit(0.0))
    extra = F.coalesce(F.col("extra"), F.lit(0.0)) if "extra" in df.columns else F.lit(0.0)
    tolls = F.coalesce(F.col("tolls_amount"), F.lit(0.0))
    return [fare, extra, tolls, F.sqrt(F.abs(fare)), *pickup_features(df)]


def with_vector(df: DataFrame, features: list[Column]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*[f.cast("double") for f in features])))


def months(df: DataFrame, start: str, end: str) -> DataFrame:
    ts = F.col("pickup_datetime")
    return df.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))


def fit_linear(train: DataFrame, label: str, features, reg: float = 1e-3, loss: str = "squaredError"):
    """Linear model on the feature vector (normal equations for squared error)."""
    vec = with_vector(train, features(train)).select("features", F.col(label).cast("double").alias("label"))
    solver = "normal" if loss == "squaredError" else "l-bfgs"
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg,
        elasticNetParam=0.0,
        solver=solver,
        loss=loss,
        maxIter=100,
    )
    return model.fit(vec)


def scored(test: DataFrame, model, features, prediction: str, keep: list[str]) -> DataFrame:
    """Test rows with the trip key, kept columns and a finite prediction."""
    vec = with_vector(test, features(test))
    out = model.transform(vec)
    pred = F.col("prediction")
    finite = F.when(F.isnan(pred) | (F.abs(pred) == F.lit(float("inf"))), F.lit(0.0)).otherwise(pred)
    key = surrogate_key(
        F.col("vendor_id").cast("int"),
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("pickup_location_id").cast("int"),
    )
    return out.select(
        key.alias("trip_id"),
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        *keep,
        finite.alias(prediction),
    )


def fare_prediction(silver: DataFrame, split: Split = Split()) -> DataFrame:
    """Fare predicted from pickup-time facts; scored on the held-out month.

    All earlier trips train. An absurd fare or distance would bend a least-squares line for
    everyone, so both count up to a limit: distances in the features, fares here.
    """
    train = months(silver, split.train_start, split.test_start)
    train = train.withColumn("fare_amount", F.least(F.nanvl("fare_amount", F.lit(FARE_CAP)), F.lit(FARE_CAP)))
    model = fit_linear(train, "fare_amount", pickup_features)
    test = months(silver, split.test_start, split.test_end)
    return scored(test, model, pickup_features, "predicted_fare", ["fare_amount"])


def tip_amount_prediction(silver: DataFrame, split: Split = Split()) -> DataFrame:
    """Tip on card trips predicted from the trip and its fare."""
    card = silver.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    train = months(card, split.train_start, split.test_start).where(F.col("tip_amount").isNotNull())
    model = fit_linear(train, "tip_amount", fare_features)
    test = months(card, split.test_start, split.test_end)
    return scored(test, model, fare_features, "predicted_tip", ["tip_amount"])


def trip_duration_prediction(silver: DataFrame, split: Split = Split()) -> DataFrame:
    """Trip minutes predicted from pickup-time facts."""
    usable = silver.where(
        (F.col("trip_duration_seconds") <= 10800)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= DISTANCE_CAP)
    )
    train = months(usable, split.train_start, split.test_start)
    model = fit_linear(train, "trip_duration_minutes", pickup_features)
    test = months(usable, split.test_start, split.test_end)
    return scored(test, model, pickup_features, "predicted_minutes", ["trip_duration_minutes"])
