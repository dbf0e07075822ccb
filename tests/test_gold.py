from contrail import jobs
from contrail.plans import flights as fl
from tests.compare import assert_frames_match


def test_dim_airlines(spark, mid_dir):
    assert_frames_match(jobs.dim_airlines(spark, mid_dir), fl.DIM_AIRLINES_SQL, mid_dir)


def test_dim_airports(spark, mid_dir):
    assert_frames_match(jobs.dim_airports(spark, mid_dir), fl.DIM_AIRPORTS_SQL, mid_dir)


def test_fact_flights(spark, mid_dir):
    assert_frames_match(jobs.fact_flights(spark, mid_dir), fl.FACT_FLIGHTS_SQL, mid_dir)


def test_latest_records(spark, mid_dir):
    assert_frames_match(
        jobs.latest_flight_records(spark, mid_dir), fl.LATEST_FLIGHT_RECORDS_SQL, mid_dir
    )


def test_dedup(spark, mid_dir):
    assert_frames_match(jobs.flight_dedup(spark, mid_dir), fl.FLIGHT_DEDUP_SQL, mid_dir)


def test_preview_shows_rows_of_the_fact(spark, mid_dir):
    fact = jobs.fact_flights(spark, mid_dir)
    preview = jobs.fact_preview(spark, mid_dir).select(*fact.columns)
    assert preview.count() == min(100, fact.count())
    assert preview.exceptAll(fact).count() == 0
