import numpy as np

from contrail.llm.resampling import GRAM, PASSAGE, buckets, importance_sample, kth_largest, worst_passages
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose

LABELS = "doc_id long, quality int, toxic int"


def test_worst_passage_equals_a_plain_search():
    ratio = np.random.default_rng(1).normal(size=1 << 16)
    texts = [(t or "").encode() for t in [*ODD_TEXTS[:6], prose(1, 40), "abc", "abcd", "x" * 67, "y" * 68]]
    offsets = np.cumsum([0, *map(len, texts)])
    got = worst_passages(np.frombuffer(b"".join(texts), np.uint8), offsets, ratio)
    for text, found in zip(texts, got):
        logs = [ratio[buckets(np.frombuffer(text[i:i + GRAM], np.uint8))[0]] for i in range(len(text) - GRAM + 1)]
        want = min(sum(logs[i:i + PASSAGE]) for i in range(max(1, len(logs) - PASSAGE + 1)))
        assert abs(found - want) < 1e-6


def test_kth_largest_with_ties(spark):
    values = [1.0] * 50 + [2.0] * 3 + [float(i) / 7 for i in range(200)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 60, 140, 253):
        assert kth_largest(table, k, bins=4) == sorted(values, reverse=True)[k - 1]


def test_held_out_junk_goes_and_clean_text_stays(spark):
    clean = [prose(i, 150) for i in range(300)]
    junk = [" ".join(w + "%%$#" for w in prose(900 + i, 150).split()) for i in range(60)]
    # Made-up insults in otherwise clean text.
    toxic = [prose(500 + i, 80) + " zzqx vvkw zzqx " + prose(700 + i, 80) for i in range(40)]
    docs = documents(spark, clean + junk + toxic)
    labels = spark.createDataFrame([(i, int(i < 300 or i >= 360), int(i >= 360)) for i in range(0, 400, 2)], LABELS)
    kept = {r.doc_id for r in importance_sample(docs, labels).collect()}
    held_out = [i for i in range(400) if i % 2]
    assert sum(i in kept for i in held_out if i < 300) >= 0.97 * 150
    assert sum(i in kept for i in held_out if i >= 300) <= 1


def test_one_good_example_rejects_nothing(spark):
    docs = documents(spark, [prose(i, 100) for i in range(30)])
    for example in range(4):
        assert importance_sample(docs, spark.createDataFrame([(example, 1, 0)], LABELS)).count() == 30


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(7, 1, None), (8, 1, 0), (None, 1, 0), (6, None, 0), (8, 1, 0)], LABELS)
    kept = importance_sample(docs, labels)
    assert kept.columns == docs.columns and {8} <= {r.doc_id for r in kept.collect()}
    assert importance_sample(docs, labels, name="weight").columns == [*docs.columns, "_weight"]
    assert importance_sample(docs, labels.limit(0)).count() == docs.count()
    assert importance_sample(docs.limit(0), labels).count() == 0
