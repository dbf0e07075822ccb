"""Concatenate-and-cut packing of tokenized documents into fixed windows."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import slices
from contrail.llm.vocabulary import byte_vocabulary, tokenizer_dir
from contrail.session import work_dir

WINDOW = 2048
END_OF_TEXT = 1


def _tokenize(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """(part, before, doc_id, n_tokens, ids): each text's ids and how many its partition has before."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = byte_vocabulary(vocabulary), np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            ids = [words.encode(t) + end for t in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int64)), pa.array(starts), batch.column(0),
                 pa.array(sizes), pa.array(ids, pa.binary())],
                names=["part", "before", "doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"part long, before long, doc_id {kind}, n_tokens long, ids binary")


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
         tokenizers: str | None = None, end_id: int = END_OF_TEXT) -> DataFrame:
    """All documents as one stream of tokens, cut every ``window`` tokens.

    One row per piece of a document within one window: (doc_id, start, length,
    tokens, doc_tokens, sequence_id, offset). ``start`` counts the document's
    tokens before the piece, ``offset`` the window's; ``tokens`` holds the ids
    as little-endian unsigned 32-bit numbers. Every document ends with
    ``end_id``, so a null or empty text is one token. Only the last window can
    be short. Rows with the same doc_id are packed one by one; other columns
    are ignored.

    Tokens are stored once, with the position in their partition. The totals
    of the partitions, one number each, then give every document its place in
    the whole stream.
    """
    spark = docs.sparkSession
    vocabulary = os.path.join(tokenizer_dir(tokenizers), "byte_bpe_50k.tiktoken")
    stored = work_dir(spark, "tokens")
    _tokenize(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
              vocabulary, end_id).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    totals = {r.part: r.n for r in tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    sizes = np.zeros(max(totals, default=0) + 1, np.int64)
    sizes[list(totals)] = list(totals.values())
    first = np.cumsum(sizes) - sizes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part, before, _, n, ids = batch.columns
            begin = first[part.to_numpy()] + before.to_numpy()
            n = n.to_numpy()
            pieces = (begin + n - 1) // window - begin // window + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            k = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[row] // window + k
            start = np.maximum(sequence * window - begin[row], 0)
            end = np.minimum((sequence + 1) * window - begin[row], n[row])
            texts = ids.to_pylist()
            for i in range(0, len(row), 4096):
                own = slice(i, i + 4096)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).take(pa.array(row[own])), pa.array(start[own]), pa.array((end - start)[own]),
                     pa.array([texts[r][4 * a:4 * b] for r, a, b in zip(row[own], start[own], end[own])], pa.binary()),
                     pa.array(n[row][own]), pa.array(sequence[own]), pa.array((begin[row] + start)[own] % window)],
                    names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return tokens.mapInArrow(cut, f"doc_id {kind}, start long, length long, tokens binary, "
                                  "doc_tokens long, sequence_id long, offset long")
