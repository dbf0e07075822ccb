import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators.dedup import latest_per_key
from contrail.operators.keys import lookup_key, with_surrogate_key
from contrail.operators.merge import MergeConflictError, classify_changes, merge, split_by_keys
from contrail.sources.versioned import VersionedTable

TARGET = "id bigint, x string, y double, z string"


def test_merge_updates_listed_columns_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", 1.0, "keep"), (2, "b", 2.0, "keep"),
                                    (None, "n", 0.0, "nullkey")], TARGET)
    source = spark.createDataFrame([(2, None, 9.0), (3, "c", 3.0), (None, "s", 5.0)],
                                   "id bigint, x string, y double")
    got = sorted(merge(target, source, "id", ["x", "y"]).collect(),
                 key=lambda r: (r.id is None, r.id or 0, r.x or ""))
    assert [tuple(r) for r in got] == [
        (1, "a", 1.0, "keep"),
        (2, None, 9.0, "keep"),          # NULL in the source overwrites; z survives
        (3, "c", 3.0, None),             # inserted: other columns NULL
        (None, "n", 0.0, "nullkey"),     # NULL keys never match
        (None, "s", 5.0, None),
    ]
    classes = sorted((r.id or -1, r.CHANGE_CLASS)
                     for r in classify_changes(target, source, "id").collect())
    assert classes == [(-1, "insert"), (-1, "untouched"), (1, "untouched"), (2, "update"),
                       (3, "insert")]


def test_merge_with_a_large_source_joins_only_rows_that_may_match(spark):
    target = spark.range(5000).selectExpr("id", "'old' AS x", "0D AS y", "'keep' AS z").unionByName(
        spark.createDataFrame([(None, "n", 0.0, "nullkey"), (40, "twice", 0.0, "keep")], TARGET))
    source = spark.range(0, 8000, 40).selectExpr("id", "'new' AS x", "1D AS y")
    may, untouched = split_by_keys(target, source, "id", max_rows=10)
    assert may.join(source, "id").count() == 126 and may.count() < 800
    assert may.count() + untouched.count() == target.count()
    assert split_by_keys(target, source, "id")[1] is None
    got, want = merge(target, source, "id", ["x", "y"], max_rows=10), merge(target, source, "id", ["x", "y"])
    assert got.count() == want.count() == 5077 and got.exceptAll(want).isEmpty()


def test_merge_conflict_is_an_error_and_writes_nothing(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.createDataFrame([(1, "a", 1.0, "z")], TARGET))
    source = spark.createDataFrame([(1, "u", 2.0), (1, "v", 3.0)], "id bigint, x string, y double")
    with pytest.raises(MergeConflictError):
        t.write_version(merge(t.read(), source, "id", ["x", "y"]), "MERGE")
    assert t.latest_version() == 0


def test_surrogate_keys_dense_with_duplicates_and_nulls(spark):
    codes = ["B", None, "A", "B", "a", "A ", None, "C"] * 7
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(5)
    got = with_surrogate_key(df, ["code"], "k", num_partitions=3).collect()
    keys = sorted(r.k for r in got)
    assert keys == list(range(1, len(codes) + 1))
    ordered = [r.code for r in sorted(got, key=lambda r: r.k)]
    assert ordered == sorted(codes, key=lambda c: (c is not None, (c or "").encode()))


def test_lookup_drops_unknown_and_doubles_repeated_codes(spark):
    fact = spark.createDataFrame([("A",), ("B",), ("X",), (None,)], "code string")
    dim = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3)], "c string, k int")
    got = sorted(tuple(r) for r in lookup_key(fact, dim, "code", "c", "k").collect())
    assert got == [("A", 1), ("B", 2), ("B", 3)]


def test_latest_per_key_picks_greatest_ordering(spark):
    df = spark.createDataFrame([(1, 5, 10, "old"), (1, 5, 11, "new"), (1, 4, 99, "older"),
                                (2, 1, 1, "only")], "k int, t int, i int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "i"]).collect())
    assert got == [(1, 5, 11, "new"), (2, 1, 1, "only")]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=25), st.integers(-3, 3))
def test_delete_keeps_false_and_null_rows(spark, tmp_path_factory, values, cut):
    t = VersionedTable(spark, str(tmp_path_factory.mktemp("prop") / "t"))
    df = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(values)],
                               "i int, v int, MONTH int")
    t.create(df, ["MONTH"])
    t.delete_where(F.col("v") > cut)
    kept = sorted(r.i for r in t.read().collect())
    assert kept == [i for i, v in enumerate(values) if v is None or v <= cut]
    assert t.read(0).count() == len(values)
    assert t.entry()["num_rows"] == len(kept)
