import datetime as dt
import random

from pyspark.sql import functions as F

from contrail.plans.delay_model import area_under_roc, train_and_score
from contrail.schema import FLIGHTS_SCHEMA_DDL


def _made_up_flights(spark, n=4000):
    """Made-up flights in which evening departures from one airport run late."""
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        month = rnd.randint(1, 12)
        dep = rnd.choice([600, 800, 1000, 1200, 1400, 1700, 1900, 2100])
        origin = rnd.choice(["AAA", "BBB", "CCC"])
        late = dep >= 1700 and origin == "AAA"
        delay = rnd.randint(20, 90) if late else rnd.randint(-10, 10)
        rows.append((i, 2025, month, 1 + i % 28, 1 + i % 7, rnd.choice(["X1", "Y2"]), i,
                     "T1", origin, "DDD", dep, dep, 0, 10, dep, 120, 120, 100, 500,
                     dep + 200, 5, dep + 200, dep + 200, delay, 0, 0, None, None, None,
                     None, None, None, "f.csv", dt.datetime(2025, month, 28)))
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA_DDL)


def test_model_learns_planted_signal(spark):
    flights = _made_up_flights(spark)
    airports = spark.createDataFrame(
        [("AAA", "a", "c", "s", "US", 1.0, 2.0), ("BBB", "b", "c", "s", "US", 3.0, 4.0)],
        "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, "
        "LATITUDE double, LONGITUDE double")
    _, scored = train_and_score(
        flights, spark.createDataFrame([("X1", "x"), ("Y2", "y")], "IATA_CODE string, AIRLINE string"), airports)
    scored = scored.cache()
    held_out = flights.where(F.col("MONTH") >= 10).count()
    assert scored.count() == held_out
    assert area_under_roc(scored) > 0.9
    acc = scored.agg(F.avg((F.col("ACTUAL") == F.col("PREDICTED")).cast("double"))).first()[0]
    assert acc > 0.9
    assert scored.columns == ["FLIGHT_ID", "ACTUAL", "PROBABILITY", "PREDICTED"]
