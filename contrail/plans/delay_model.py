"""A classifier for late arrivals (15+ minutes) from schedule fields, with Spark ML.

Features are known before departure: month, weekday, scheduled departure and
arrival hour, scheduled block time, distance, carrier, origin and
destination (one-hot), and the airports' coordinates. The model is a
logistic regression fitted by distributed L-BFGS; the feature pipeline and
the fit run on the executors, and only the coefficients reach the driver.

Training uses flights before a day and scores the later ones, the way the model
would be used on flights not yet flown. Carriers missing from the airlines table
count as one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight_date, hhmm_to_minutes
from contrail.operators.keys import bounded_broadcast
from contrail.plans.flights import current_records
from contrail.session import materialize

LATE_MINUTES = 15
CATEGORICAL = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DAY_OF_WEEK"]
NUMERIC = ["MONTH", "DEP_HOUR", "ARR_HOUR", "SCHEDULED_TIME", "DISTANCE",
           "ORIGIN_LAT", "ORIGIN_LON", "DEST_LAT", "DEST_LON"]


def training_rows(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Current flight records with an arrival delay, schedule features and the label."""
    coords = airports.groupBy("IATA_CODE").agg(
        F.avg("LATITUDE").alias("lat"), F.avg("LONGITUDE").alias("lon"))
    coords = bounded_broadcast(coords)
    carriers = bounded_broadcast(airlines.select(F.col("IATA_CODE").alias("_carrier")).dropna().distinct())
    current = current_records(flights, ["ARRIVAL_DELAY", "DESTINATION_AIRPORT", "DAY_OF_WEEK", "SCHEDULED_ARRIVAL",
                                        "SCHEDULED_TIME", "DISTANCE"])
    current = current.where(F.col("ARRIVAL_DELAY").isNotNull()).join(
        carriers, F.col("AIRLINE") == F.col("_carrier"), "left")
    rows = current.select(
        "FLIGHT_ID", flight_date().alias("FLIGHT_DATE"), F.coalesce("_carrier", F.lit("?")).alias("AIRLINE"),
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        F.coalesce(F.col("DAY_OF_WEEK").cast("string"), F.lit("?")).alias("DAY_OF_WEEK"),
        F.col("MONTH").cast("double").alias("MONTH"),
        F.floor(hhmm_to_minutes("SCHEDULED_DEPARTURE") / 60).cast("double").alias("DEP_HOUR"),
        F.floor(hhmm_to_minutes("SCHEDULED_ARRIVAL") / 60).cast("double").alias("ARR_HOUR"),
        F.col("SCHEDULED_TIME").cast("double").alias("SCHEDULED_TIME"),
        F.col("DISTANCE").cast("double").alias("DISTANCE"),
        (F.col("ARRIVAL_DELAY") >= LATE_MINUTES).cast("double").alias("label"),
    )
    o = coords.select(F.col("IATA_CODE").alias("_o"), F.col("lat").alias("ORIGIN_LAT"),
                      F.col("lon").alias("ORIGIN_LON"))
    d = coords.select(F.col("IATA_CODE").alias("_d"), F.col("lat").alias("DEST_LAT"),
                      F.col("lon").alias("DEST_LON"))
    joined = (rows.join(o, F.col("ORIGIN_AIRPORT") == F.col("_o"), "left")
              .join(d, F.col("DESTINATION_AIRPORT") == F.col("_d"), "left").drop("_o", "_d"))
    # Missing numbers become 0 with an indicator, so the model can tell them apart.
    return joined.withColumns({
        **{f"{c}_f": F.coalesce(F.col(c), F.lit(0.0)) for c in NUMERIC},
        **{f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC},
    })


def pipeline() -> Pipeline:
    numeric = [f"{c}_f" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                      outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + [f"{c}_v" for c in CATEGORICAL],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0, standardization=True),
    ]
    return Pipeline(stages=stages)


def train_and_score(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                    holdout_from: dt.date | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on earlier flights, score those from the day ``holdout_from`` on.

    Without a day, the last three calendar months of the flights are held out.
    Returns the fitted model and the scored rows (FLIGHT_ID, ACTUAL,
    PROBABILITY, PREDICTED).
    """
    rows = materialize(training_rows(flights, airlines, airports))
    if holdout_from is None:
        holdout_from = rows.agg(F.add_months(F.trunc(F.max("FLIGHT_DATE"), "month"), -2)).first()[0]
    held = F.coalesce(F.col("FLIGHT_DATE") >= F.lit(holdout_from), F.lit(False))
    model = pipeline().fit(rows.where(~held))
    scored = model.transform(rows.where(held)).select(
        "FLIGHT_ID", F.col("label").cast("int").alias("ACTUAL"),
        vector_to_array("probability")[1].alias("PROBABILITY"),
        F.col("prediction").cast("int").alias("PREDICTED"),
    )
    return model, scored


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="PROBABILITY", labelCol="ACTUAL",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("ACTUAL", F.col("ACTUAL").cast("double")))
