"""Quality rules from tokenizer fertility, with rejection bands per language."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import byte_texts, small_side
from contrail.llm.vocabulary import REMEMBERED_WORDS, byte_vocabulary, piece_vocabulary, tokenizer_dir
from contrail.session import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Bands reach this many quartile distances beyond the quartiles.
BAND_WIDTH = 3.0
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Words(dict):
    """Numbers words in the order they come, with what both vocabularies make of them."""

    def __init__(self, folder: str) -> None:
        self.bytes_bpe = byte_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken")).encoding
        self.pieces = piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.sizes: list[tuple[int, int]] = []
        self.ids: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        self.sizes.append((len(text), len(self.bytes_bpe.encode_ordinary(f" {text}"))))
        self.ids.append(np.array(self.pieces.encode(text), np.uint16).tobytes())
        self[word] = len(self)
        return len(self) - 1

    def forget(self) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.sizes, self.ids = [], []


def repeated_words(codes: np.ndarray, span: int = 3) -> int:
    """How many words stand in a window of ``span`` words that the text has twice or more."""
    if len(codes) <= span:
        return 0
    windows = codes
    for i in range(1, span):
        windows = np.unique(windows[:-1], return_inverse=True)[1] * (int(codes.max()) + 1) + codes[i:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.concatenate([(counts[which] > 1).astype(np.int64), np.zeros(span - 1, np.int64)])
    reach = np.cumsum(starts)
    return int((reach - np.concatenate([np.zeros(span, np.int64), reach[:-span]]) > 0).sum())


def measure(text: bytes, seen: Words) -> tuple:
    """The counts in COLUMNS, then MEASURES (None for a text without words)."""
    seen.forget()
    words = text.split()
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    if not words:
        return 0, 0, symbols, 0, 0, None, None, None
    codes = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
    chars, tokens = np.array([seen.sizes[c] for c in codes.tolist()]).sum(axis=0).tolist()
    ids = np.frombuffer(b"".join([seen.ids[c] for c in codes.tolist()]), np.uint16)
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    entropy = -(share * np.log2(share)).sum() / np.log2(len(ids)) if len(ids) > 1 else 0.0
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(codes),
            chars / tokens, float(seen.is_byte[ids].mean()), float(entropy))


def measured(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, lang) with COLUMNS and MEASURES for every row of (doc_id, lang, text)."""
    folder = tokenizer_dir(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Words(folder)
        for batch in batches:
            rows = [measure(t, seen) for t in byte_texts(batch.column(2))]
            kinds = [pa.int64()] * len(COLUMNS) + [pa.float64()] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 *(pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds))],
                names=["doc_id", "lang", *COLUMNS, *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, lang string, " + ", ".join(f"{c} long" for c in COLUMNS) + ", "
        + ", ".join(f"{c} double" for c in MEASURES))


def fertility_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    tokenizers: str | None = None, width: float = BAND_WIDTH) -> DataFrame:
    """One row per document: its counts, tokenizer measures, ``base_failed`` and ``kept``.

    Measures: characters of words per token of a byte-level vocabulary, and,
    in a vocabulary that falls back to bytes for unknown characters, the share
    of such bytes among the tokens and the entropy of the tokens (divided by
    its largest value for that many tokens). Each language's band for a
    measure comes from its quartiles over all documents that pass the base
    rules, and reaches ``width`` times their distance beyond them. ``kept`` is
    false below MIN_WORDS words, with over MAX_REPEATED_PERCENT % of words in
    repeated windows, or outside a band. A null text has no words and fails;
    documents of null language share a band; repeated rows stay repeated.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                      F.col(text).alias("text"))
    rows = materialize(measured(own, tokenizers).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))
    bands = materialize(rows.where(~F.col("base_failed")).groupBy("lang").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 10_000).alias(f"{m}_band") for m in MEASURES]))

    def inside(name: str) -> Column:
        low, high = F.col(f"{name}_band")[0], F.col(f"{name}_band")[1]
        # A measure that hardly varies still gets a band of a few percent.
        reach = width * F.greatest(high - low, F.lit(0.01))
        return F.col(name).between(low - reach, high + reach)

    fits = inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2])
    return rows.join(small_side(bands), "lang", "left").select(
        "doc_id", *COLUMNS, "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept"),
        "lang", *MEASURES)
