from pyspark.sql import functions as F

from contrail.functions import clock_label, hhmm_to_minutes, register_functions, weekday_name

MINUTES = {-5: -5, 0: 0, 59: 59, 60: None, 99: None, 100: 60, 1275: 795, 2359: 1439,
           2399: 1479, 2400: None, 2500: None, None: None}
LABELS = {0: "12:00:00 AM", 720: "12:00:00 PM", 785: "01:05:00 PM", 1440: "12:00:00 AM",
          -5: "11:55:00 PM", 1479: "12:39:00 AM", 5: "12:05:00 AM", None: None}
WEEKDAYS = {1: "Sunday", 7: "Saturday", 4: "Wednesday", 0: None, 8: None, -1: None, None: None}


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_minutes(spark):
    rows = _one_column(spark, list(MINUTES)).select("v", hhmm_to_minutes("v").alias("m")).collect()
    assert {r.v: r.m for r in rows} == MINUTES


def test_minutes_every_value(spark):
    df = spark.range(-100, 2600).select(F.col("id").cast("int").alias("v"))
    got = {r.v: r.m for r in df.select("v", hhmm_to_minutes("v").alias("m")).collect()}
    for v, m in got.items():
        want = v if v < 60 else (v // 100 * 60 + v % 100 if 100 <= v < 2400 else None)
        assert m == want, v


def test_labels_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = _one_column(spark, list(LABELS)).select("v", clock_label("v").alias("l")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert {r.v: r.l for r in rows} == LABELS


def test_weekday_names(spark):
    rows = _one_column(spark, list(WEEKDAYS)).select("v", weekday_name("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == WEEKDAYS


def test_sql_functions_agree(spark):
    register_functions(spark)
    _one_column(spark, list(MINUTES) + list(LABELS) + list(WEEKDAYS)).createOrReplaceTempView("vals")
    rows = spark.sql("SELECT v, hhmm_to_minutes(v) AS m, clock_label(v) AS l, weekday_name(v) AS n "
                     "FROM vals").collect()
    for r in rows:
        if r.v in MINUTES:
            assert r.m == MINUTES[r.v]
        if r.v in LABELS:
            assert r.l == LABELS[r.v]
        if r.v in WEEKDAYS:
            assert r.n == WEEKDAYS[r.v]


def test_fact_plan_joins_without_python_or_shuffle(spark, small_dir):
    from contrail.plans.flights import fact_flights
    from contrail.sources.tables import read_input

    tables = (read_input(spark, small_dir, name) for name in ("flights", "airlines", "airports"))
    plan = fact_flights(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan  # the flights are never shuffled


def test_validity_dates_ignore_session_zone(spark, small_dir):
    import datetime as dt

    from contrail import jobs

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        starts = {r.START_DATE for r in jobs.dim_airlines(spark, small_dir).collect()}
        scd2 = jobs.dim_airports_scd2(spark, small_dir)
        first = scd2.agg(F.min("START_DATE")).first()[0]
        as_of = jobs.airport_dimension_as_of(spark, small_dir).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert starts == {dt.datetime(1900, 1, 1)}
    assert first == dt.datetime(1900, 1, 1)
    assert as_of == jobs.airport_dimension_as_of(spark, small_dir).count()


def test_reports_read_only_needed_columns(spark, small_dir):
    import re

    from contrail import jobs

    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = jobs.airline_monthly_performance(spark, small_dir)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    read = {f.split(":")[0] for f in schema.split(",")}
    assert {"ARRIVAL_DELAY", "CANCELLED", "DIVERTED", "RECEIVED_AT"} <= read
    assert not read & {"TAIL_NUMBER", "WHEELS_OFF", "SOURCE_FILE", "WEATHER_DELAY"}
