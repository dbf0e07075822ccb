"""How far the sources of a language differ in their use of words.

Words are counted by fixed-width digests, which are all that the counts shuffle.
Their text is joined back late, and only for words that are kept. There the
smallest and the largest text of a digest tell whether two words share it;
such digests are counted again by text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.texts import small_side
from contrail.session import materialize

LEAST_DOCS = 30
PRIOR = 5
SCALE = 1_000_000_000
TOP = 50
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Cells of the table of words by sources that one task compares at a time.
BLOCK_CELLS = 500_000


def digests(words: list[str], bits: int) -> np.ndarray:
    """The first ``bits`` bits of each word's XXH64, as signed numbers."""
    return (np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - bits)).view(np.int64)


def _words(docs: DataFrame, schema: str, found) -> DataFrame:
    """What ``found`` yields for the (lang, source, words) of a task's rows: lists for the columns of ``schema``."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[str]]]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    yield lang, source, WORD.findall(text.encode().lower().decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in found(texts(batches)):
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k)
                                              for c, k in zip(columns, kinds)], names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64() if c.endswith(" long") else pa.string() for c in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def _counted(docs: DataFrame, bits: int, by_text: bool = False) -> DataFrame:
    """(lang, source, digest, n, docs): occurrences and documents, added up within a task.

    With ``by_text`` words that share a digest stay apart, and a column ``word`` follows.
    """

    def found(texts) -> Iterator[tuple]:
        n, docs_with = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[tuple]:
            for (lang, source), own in n.items():
                words = list(own)
                yield (pa.repeat(lang, len(own)), pa.repeat(source, len(own)), digests(words, bits), list(own.values()),
                       list(map(docs_with[lang, source].__getitem__, words)), words)
            n.clear(), docs_with.clear()

        for i, (lang, source, words) in enumerate(texts, 1):
            n[lang, source].update(words)
            docs_with[lang, source].update(set(words))
            if i % 200 == 0 and sum(map(len, n.values())) > HELD_WORDS:
                yield from counted()
        yield from counted()

    return _words(docs, "lang string, source string, digest long, n long, docs long" + ", word string" * by_text, found)


def _spelled(docs: DataFrame, kept: DataFrame, bits: int) -> DataFrame:
    """(digest, low, high): the smallest and the largest word of the digests in ``kept``."""

    def found(texts) -> Iterator[tuple]:
        seen = set()
        for _, _, words in texts:
            seen.update(words)
            if len(seen) > HELD_WORDS:
                yield digests(list(seen), bits), list(seen)
                seen.clear()
        yield digests(list(seen), bits), list(seen)

    return (_words(docs, "digest long, word string", found).join(small_side(kept), "digest", "left_semi")
            .groupBy("digest").agg(F.min("word").alias("low"), F.max("word").alias("high")))


def _told_apart(docs: DataFrame, counts: DataFrame, spelled: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts and texts by (digest, twin); ``twin`` numbers the words that share a digest, and is 0 for others."""
    shared = spelled.where("low <> high").select("digest")
    counts, words = counts.withColumn("twin", F.lit(0)), spelled.select("digest", F.lit(0).alias("twin"), F.col("low").alias("word"))
    if shared.isEmpty():
        return counts, words
    again = materialize(_counted(docs, bits, by_text=True).join(small_side(shared), "digest", "left_semi")
                        .groupBy("lang", "source", "digest", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    twins = materialize(again.select("digest", "word").distinct().withColumn(
        "twin", F.row_number().over(Window.partitionBy("digest").orderBy("word"))))
    return (counts.join(shared, "digest", "left_anti").unionByName(again.join(twins, ["digest", "word"]).drop("word")),
            words.join(shared, "digest", "left_anti").unionByName(twins))


def _share(n: str, total: str, terms: str, prior: int) -> F.Column:
    """1 + the smoothed share of ``n`` in billionths, rounded down; decimals keep it exact."""
    return F.expr(f"1 + ({SCALE}BD * cast({n} + {prior} AS decimal(20, 0))) div "
                  f"cast(greatest({total} + {prior} * {terms}, 1) AS decimal(20, 0))")


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """The summed distance of each two sources over a block's words.

    Rows without a digest list the sources, with the share of a word they lack.
    """
    listed = block[block["digest"].isna()]
    sources, absent = listed["source"].to_numpy(), listed["p"].to_numpy(np.int64)
    found = block[block["digest"].notna()]
    term = found.groupby(["digest", "twin"], sort=False).ngroup().to_numpy(np.int64)
    row = pd.Index(sources).get_indexer(found["source"])
    shares = np.repeat(absent[:, None], term.max(initial=-1) + 1, axis=1)
    shares[row, term] = found["p"].to_numpy(np.int64)
    sums = [np.abs(shares - own).sum(axis=1) for own in shares]
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": sources[a], "item": sources[b],
                         "value": np.array(sums, np.int64).reshape(len(sources), -1)[a, b]})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = LEAST_DOCS, prior: int = PRIOR, top: int = TOP, bits: int = 64) -> DataFrame:
    """Per source of each language: its distance to the others, and the words it favours most.

    (lang, source, part, item, value, rank). A language keeps the words in at
    least ``least_docs`` of its documents. A word's share in a group of documents
    is its count plus ``prior``, in billionths of all kept words. Part ``pair``
    ranks the other sources by the summed differences of shares, part ``term``
    the ``top`` words whose share exceeds that in the whole language. Equal
    values rank by item.

    Words are runs of letters, with A-Z in lower case; every character beyond
    ASCII is a letter. Null texts, languages and sources count as empty strings.
    A source without kept words has its distances too. Repeated rows count
    each, and other columns are ignored. ``bits`` is the width of the digests;
    results do not depend on it.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = materialize(_counted(docs, bits).groupBy("lang", "source", "digest")
                         .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    often = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    often = materialize(often.select("lang", "digest"))
    spelled = materialize(_spelled(docs, often.select("digest").distinct(), bits))
    counts, words = _told_apart(docs, counts.join(small_side(often), ["lang", "digest"], "left_semi"), spelled, bits)

    term = ["lang", "digest", "twin"]
    kept = materialize(counts.groupBy(term).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= least_docs).drop("docs"))
    counts = materialize(counts.drop("docs").join(small_side(kept), term))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct()
    groups = materialize(
        groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0)
        .join(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")), "lang")
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("v") * F.col("n_sources") / BLOCK_CELLS)).cast("int")))
    shares = counts.join(small_side(groups), ["lang", "source"]).withColumn("p", _share("n", "total", "v", prior))

    listed = groups.select("lang", "source", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
                           F.lit(None).cast("long").alias("digest"), F.lit(0).alias("twin"),
                           _share("0", "total", "v", prior).alias("p"))
    dealt = shares.select("lang", "source", F.pmod(F.xxhash64("digest", "twin"), "blocks").cast("int").alias("block"),
                          "digest", "twin", "p")
    pairs = dealt.unionByName(listed).groupBy("lang", "block").applyInPandas(
        _distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    more = shares.withColumn("value", F.col("p") - _share("lang_n", "lang_total", "v", prior)).where("value > 0")
    first = materialize(more.withColumn("rank", F.rank().over(own)).where(F.col("rank") <= top)
                        .select("lang", "source", "digest", "twin", "value"))
    terms = first.join(words, ["digest", "twin"]).select("lang", "source", F.col("word").alias("item"), "value")

    rank = F.row_number().over(own.orderBy(F.desc("value"), "item"))
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank})
            .unionByName(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
