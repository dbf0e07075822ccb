from pyspark.sql import functions as F

from contrail.llm.sharding import shuffled_shards
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def places(rows):
    return [tuple(r) for r in rows.orderBy("shard", "slot").collect()]


def test_every_row_gets_one_place(spark):
    docs = documents(spark, [prose(i, 20) for i in range(1000)])
    rows = shuffled_shards(docs, 7, bucket_bytes=20_000)
    got = places(rows)
    assert sorted(r[:5] for r in got) == sorted(map(tuple, docs.collect()))
    sizes = [r.n for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert [r[-1] for r in got] == [i for _, n in sorted((r.shard, r.n) for r in rows.groupBy("shard").agg(
        F.count("*").alias("n")).collect()) for i in range(n)]


def test_order_is_random_and_repeats_with_the_seed(spark):
    docs = documents(spark, [f"text {i}" for i in range(2000)]).coalesce(1)
    order = [r[0] for r in places(shuffled_shards(docs, 4, bucket_bytes=10_000))]
    assert order == [r[0] for r in places(shuffled_shards(docs, 4, bucket_bytes=10_000))]
    assert order != [r[0] for r in places(shuffled_shards(docs, 4, seed=1, bucket_bytes=10_000))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 900 < rising < 1100
    quarter = sum(i < 500 for i in order[:500])
    assert 90 < quarter < 160


def test_equal_rows_spread_over_the_buckets(spark):
    docs = documents(spark, ["the same"] * 900 + [f"text {i}" for i in range(900)], [1] * 900 + list(range(900)))
    rows = shuffled_shards(docs, 9, bucket_bytes=10_000)
    same = [r.n for r in rows.where("text = 'the same'").groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert len(same) == 9 and max(same) < 150


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumns({"shard": F.lit(5), "number": F.lit(6)})
    rows = shuffled_shards(docs, 16)
    assert rows.columns == [*docs.columns, "_shard", "slot"]
    assert rows.count() == len(ODD_TEXTS) and rows.select("_shard").distinct().count() == len(ODD_TEXTS)
    assert shuffled_shards(docs.limit(0), 16).count() == 0
