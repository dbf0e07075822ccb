"""Months that reach the gold fact, and months that are held back."""

from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import flights as fl
from contrail.plans.pipeline import Warehouse
from contrail.plans.publishing import PUBLISHED_FACT_SQL, publish_months
from contrail.sources.tables import read_input
from tests.compare import assert_frames_match


def test_months_pass_as_stated(spark, mid_dir):
    assert_frames_match(jobs.fact_publish_gate(spark, mid_dir), PUBLISHED_FACT_SQL, mid_dir)


def test_months_come_again_and_after_stops(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    flights = read_input(spark, small_dir, "flights").where("DEPARTURE_TIME IS NOT NULL AND ARRIVAL_TIME IS NOT NULL")
    airlines, airports = (read_input(spark, small_dir, t) for t in ("airlines", "airports"))
    wh.table("airlines_dim").create(fl.dim_airlines(airlines))
    wh.table("airports_dim").create(fl.dim_airports(airports))
    known = flights.join(airports.select(F.col("IATA_CODE").alias("ORIGIN_AIRPORT")).distinct(), "ORIGIN_AIRPORT", "left_semi").join(
        airports.select(F.col("IATA_CODE").alias("DESTINATION_AIRPORT")).distinct(), "DESTINATION_AIRPORT", "left_semi").join(
        airlines.select(F.col("IATA_CODE").alias("AIRLINE")).distinct(), "AIRLINE", "left_semi")
    one = known.limit(1).drop("YEAR", "MONTH").crossJoin(spark.range(20))

    def month(number, unknown):
        """Twenty equal flights of a month, of which some start at an airport that does not exist."""
        return one.withColumns({"YEAR": F.lit(2024), "MONTH": F.lit(number), "ORIGIN_AIRPORT": F.when(
            F.col("id") < unknown, "none").otherwise(F.col("ORIGIN_AIRPORT"))}).select(*flights.columns)

    def published():
        fact = wh.table("published_fact")
        return {r.MONTH: r["count"] for r in fact.read().groupBy("MONTH").count().collect()} if fact.exists() else {}

    def held():
        return sorted(map(tuple, wh.table("months_held_back").read().collect()))

    publish_months(wh, month(1, 2), stop_after_checks=True)
    assert published() == {} and held() == [(2024, 1, 20, 2)]
    publish_months(wh, month(1, 2))
    assert published() == {} and held() == [(2024, 1, 20, 2)]
    copies = publish_months(wh, month(2, 1)).read().count()
    assert copies >= 19 and held() == [(2024, 1, 20, 2)]
    publish_months(wh, month(1, 0).unionByName(month(3, 20)))
    assert published().keys() == {1, 2} and published()[2] == copies and held() == [(2024, 3, 20, 20)]
    publish_months(wh, month(2, 20), stop_after_checks=True)
    publish_months(wh, month(2, 20))
    assert published().keys() == {1} and held() == [(2024, 2, 20, 20), (2024, 3, 20, 20)]
