"""Main text of web pages: boosted trees judge each element, a consistent choice follows."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.llm.dom import Page
from contrail.llm.layouts import page
from contrail.llm.texts import free_name
from contrail.session import work_dir

TRAINING_PAGES = 1000
OUTSIDE, MAIN, CUT = range(3)


def labels(page: Page) -> list[int]:
    """1 for elements of the main text of an invented page, else 0."""
    out: list[int] = []
    for up, names in zip(page.parent, page.names):
        marks = names.replace('"', " ").split()
        out.append(1 if "keep" in marks else 0 if "cut" in marks or up < 0 else out[up])
    return out


class Trees:
    """Fitted trees as arrays, one row per tree, to judge elements inside a task."""

    def __init__(self, nodes: list, weights: list[float]) -> None:
        shape = (len(weights), 1 + max(n.id for _, n in nodes))
        self.feature, self.left, self.right = (np.zeros(shape, np.int64) for _ in range(3))
        self.threshold, self.value = np.zeros(shape), np.zeros(shape)
        self.weights = weights
        for tree, n in nodes:
            inner = n.leftChild >= 0
            self.left[tree, n.id], self.right[tree, n.id] = (n.leftChild, n.rightChild) if inner else (n.id, n.id)
            self.value[tree, n.id] = n.prediction
            if inner:
                self.feature[tree, n.id] = n.split.featureIndex
                self.threshold[tree, n.id] = n.split.leftCategoriesOrThreshold[0]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 for elements that look like main text, below 0 for others."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for t, weight in enumerate(self.weights):
            at = np.zeros(len(rows), np.int64)
            while True:
                low = rows[every, self.feature[t, at]] <= self.threshold[t, at]
                below = np.where(low, self.left[t, at], self.right[t, at])
                if (below == at).all():
                    break
                at = below
            total += weight * self.value[t, at]
        return total


def train(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    """Gradient-boosted trees over the elements of ``pages`` invented pages."""
    pick, rows = Random(seed), []
    for _ in range(pages):
        tree = Page(page(pick))
        rows += [(x, float(y)) for x, y in zip(tree.features().tolist(), labels(tree))]
    examples = spark.createDataFrame(rows, "x array<double>, label double").select(
        array_to_vector("x").alias("features"), "label").coalesce(1).cache()
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed).fit(examples)
    examples.unpersist()
    stored = work_dir(spark, "trees")
    model.save(stored)
    nodes = spark.read.parquet(f"{stored}/data").select("treeID", "nodeData").collect()
    return Trees([tuple(n) for n in nodes], list(model.treeWeights))


def choose(parent: list[int], scores: list[float]) -> list[int]:
    """OUTSIDE, MAIN or CUT for every element, with the best total score.

    On the way down from the root the choice can only go from OUTSIDE to MAIN
    to CUT. So main text holds all below it but for whole elements cut out of
    it, and nothing returns below those.
    """
    best = [[-s, s, -s] for s in scores]
    for i in range(len(parent) - 1, 0, -1):
        outside, main, cut = best[i]
        above = best[parent[i]]
        above[CUT] += cut
        above[MAIN] += max(main, cut)
        above[OUTSIDE] += max(outside, main, cut)
    chosen: list[int] = []
    for i, up in enumerate(parent):
        least = chosen[up] if i else OUTSIDE
        chosen.append(max(range(least, 3), key=best[i].__getitem__))
    return chosen


def main_texts(pages: list[Page], trees: Trees) -> list[str]:
    """The blocks of main text of each page, one per line."""
    if not pages:
        return []
    scores, first, out = trees.scores(np.concatenate([p.features() for p in pages])).tolist(), 0, []
    for p in pages:
        chosen = choose(p.parent, scores[first:first + len(p.parent)])
        first += len(p.parent)
        out.append("\n".join(text for at, text in p.runs if chosen[at] == MAIN))
    return out


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text", trees: Trees | None = None) -> DataFrame:
    """``pages`` with the main text of column ``html`` in its place, as column ``name``.

    The article stays; menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments go, and so do scripts, styles and markup. Each
    block is one line, in page order, with character references decoded and
    white space turned into single spaces. The text is empty for a null or
    empty page and where nothing looks like an article. All rows and other
    columns stay; a clashing name gets an underscore. Without ``trees``, they
    are trained first.
    """
    trees = trees or train(pages.sparkSession)
    where, rest = pages.columns.index(html), pages.drop(html)
    name = free_name(rest, name)
    columns = [*rest.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = batch.slice(i, 200)
                texts = main_texts([Page(t or "") for t in rows.column(where).to_pylist()], trees)
                yield pa.RecordBatch.from_arrays(
                    [*(c for n, c in enumerate(rows.columns) if n != where), pa.array(texts, pa.string())],
                    names=columns)

    return pages.mapInArrow(run, T.StructType([*rest.schema, T.StructField(name, T.StringType())]))
