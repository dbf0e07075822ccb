"""Quality classifier by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import free_name, slices, text_blocks
from contrail.session import materialize

#: n-grams are of GRAM bytes, hashed to BUCKETS buckets.
GRAM = 4
BUCKETS = 1 << 16
PASSAGE = 64
MAX_EXAMPLES = 20_000
#: The share of good examples that the sample may leave out.
LOSS = 0.005


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint32)
    grams = np.ndarray((len(data) - GRAM + 1,), "<u4", np.ascontiguousarray(data), strides=(1,))
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def starts_inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` n-grams ends in the text where it begins."""
    inside = np.ones(n, bool)
    for back in range(1, GRAM):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < n)]] = False
    return inside


def worst_passages(data: np.ndarray, offsets: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Each text's log importance: the smallest sum of ``ratio`` over PASSAGE n-grams in a row.

    A shorter text is one passage; one without any n-gram has log importance 0.
    """
    own = buckets(data)
    logs = np.where(starts_inside(offsets, len(own)), ratio[own], 0.0)
    sums = np.concatenate([[0.0], np.cumsum(logs), np.zeros(GRAM - 1 + PASSAGE)])
    sums[len(own) + 1:] = sums[len(own)]
    first, size = offsets[:-1], np.maximum(np.diff(offsets) - GRAM + 1, 0)
    out = np.where(size > 0, sums[first + size] - sums[first], 0.0)
    long = np.flatnonzero(size > PASSAGE)
    if len(long):
        passages = sums[PASSAGE:len(data) + PASSAGE] - sums[:len(data)]
        bounds = np.column_stack([first[long], first[long] + size[long] - PASSAGE + 1]).ravel()
        out[long] = np.minimum.reduceat(np.append(passages, np.inf), bounds)[::2]
    return out


def count_grams(docs: DataFrame, text: str, good: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts, and in those marked good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            marked = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, data, offsets in text_blocks(batch.column(0)):
                own = buckets(data)
                inside = starts_inside(offsets, len(own))
                raw += np.bincount(own[inside], minlength=BUCKETS)
                chosen = np.repeat(marked[a:b], np.diff(offsets))[:len(own)] & inside
                target += np.bincount(own[chosen], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         names=["bucket", "raw", "target"])

    counts = docs.select(text, good).mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    both = np.zeros((2, BUCKETS), np.int64)
    both[:, counts["bucket"]] = counts[["raw", "target"]].to_numpy().T
    return both[0], both[1]


def with_importance(docs: DataFrame, text: str, name: str, ratio: np.ndarray) -> DataFrame:
    """``docs`` with each text's log importance as column ``name``."""
    where = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [worst_passages(data, offsets, ratio) for _, _, data, offsets in text_blocks(batch.column(where))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(found) if found else np.zeros(0))],
                names=[*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest number in a one-column table, by counting ever finer ranges."""
    values = values.toDF("v")
    low, high = values.agg(F.min("v"), F.max("v")).first()
    while low < high:
        bin_of = F.least(F.floor((F.col("v") - low) / (high - low) * bins), F.lit(bins - 1))
        rows = values.where(F.col("v").between(low, high)).groupBy(bin_of.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r.bin):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def gumbel(doc_id: str, seed: int) -> Column:
    """Gumbel noise that is always the same for a doc_id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def importance_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      seed: int = 1, loss: float = LOSS, max_examples: int = MAX_EXAMPLES,
                      name: str | None = None) -> DataFrame:
    """The rows of ``docs`` that look like good text, drawn by Gumbel top-k.

    Two models of hashed byte n-grams are counted: the raw one over all of
    ``docs``, the target one over the documents that ``labels`` (doc_id,
    quality, toxic) calls good and not toxic, at most ``max_examples`` of them.
    The ratio of their likelihoods over a text's worst passage is its
    importance, so that one bad passage weighs alike in texts of any length.
    Adding Gumbel noise to the logarithm and taking the k largest draws k
    texts without replacement in proportion to importance. k is the number of
    texts that reach what all but ``loss`` of the good examples reach; half of
    the examples make the target model, the other half set this mark.

    Returns the drawn rows with all their columns, and with the log importance
    if ``name`` is given. Ties at the last place all stay. A null or empty
    text has log importance 0, like text that both models find equally likely.
    Without good examples for both the model and the mark, every row stays.
    """
    weight, mark, key = (free_name(docs, n) for n in (name or "log_importance", "good_example", "example_id"))
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(
        F.col("doc_id").alias(key)).dropna().distinct()
    good = good.orderBy(F.xxhash64(key), key).limit(max_examples)
    marked = docs.select(doc_id, text).join(F.broadcast(good), F.col(doc_id) == F.col(key), "left")
    marked = marked.withColumn(mark, F.col(key).isNotNull() & (F.xxhash64(key, F.lit(seed)) % 2 == 0))
    raw, target = count_grams(marked, text, mark)
    everything = docs.withColumn(weight, F.lit(0.0)) if name else docs
    if not target.sum():
        return everything
    ratio = np.log((target + 0.5) / (target + 0.5).sum()) - np.log((raw + 0.5) / (raw + 0.5).sum())
    held_out = F.col(key).isNotNull() & ~F.col(mark)
    scored = materialize(with_importance(marked.select(text, doc_id, held_out.alias(mark)), text, weight, ratio).select(
        weight, mark, (F.col(weight) + gumbel(doc_id, seed)).alias(key)))
    cut = scored.where(mark).agg(F.percentile(weight, F.lit(loss))).first()[0]
    if cut is None:
        return everything
    last = kth_largest(scored.select(key), scored.where(F.col(weight) >= cut).count())
    drawn = with_importance(docs, text, weight, ratio).where(F.col(weight) + gumbel(doc_id, seed) >= last)
    return drawn if name else drawn.drop(weight)
