"""Token counts under a unigram model, with words that share a prefix scored together."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rolling import Stretches
from contrail.llm.vocabulary import REMEMBERED_WORDS, piece_vocabulary, tokenizer_dir

#: Costs are -log(probability), in whole thousandths, so that sums are exact.
UNIT = 1000
#: Texts are taken together up to this many characters.
BLOCK_CHARS = 2 << 20
NEVER = np.int64(1) << 60


class Pieces:
    """The pieces of a vocabulary, found by their hash, with their costs.

    The file gives ranks, not probabilities; rank r counts as 1 / (r + 1) of
    the total, as words of a language do. A character that is no piece costs
    as much as the rarest piece for each of its UTF-8 bytes.
    """

    def __init__(self, path: str) -> None:
        model = piece_vocabulary(path)
        # Far lower scores mark pieces that merging never makes.
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and model.get_score(i) > -1e8}
        total = sum(1 / (r + 1) for r in ranks.values())
        self.costs = {p: round(UNIT * np.log((r + 1) * total)) for p, r in ranks.items()}
        self.longest = max(map(len, self.costs))
        self.byte_cost = max(self.costs.values())
        end = np.cumsum([len(p) for p in self.costs])
        hashes = Stretches(codes("".join(self.costs))).hashes(np.concatenate([[0], end[:-1]]), end)
        order = np.argsort(hashes)
        self.hashes, self.cost = hashes[order], np.array(list(self.costs.values()), np.int64)[order]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The cost of each piece, or NEVER where there is none with that hash."""
        out = np.full(hashes.shape, NEVER)
        maybe = np.nonzero(self.sieve[hashes >> np.uint64(44)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == wanted, self.cost[at], NEVER)
        return out


@cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def count_tokens(words: list[str], vocabulary: Pieces) -> np.ndarray:
    """How many tokens the cheapest segmentation of each word has; ``words`` are sorted and distinct.

    Sorted words are the paths of a trie in order: neighbours with the same
    first characters pass through the same nodes. The trie is worked off one
    depth at a time. A node's forward score is the cheapest way to write its
    prefix, found once from the scores of the nodes above it; a word takes the
    count of the node where it ends. Of equally cheap ways the one with the
    shortest last piece counts.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    text = codes("".join(words))
    stretches, first = Stretches(text), np.cumsum(sizes) - sizes
    n_bytes = 1 + (text > 0x7F).astype(np.int64) + (text > 0x7FF) + (text > 0xFFFF)
    counts = np.zeros(len(words), np.int64)
    rows, node = np.flatnonzero(sizes > 0), np.zeros(int((sizes > 0).sum()), np.int64)
    # Of each node: scores and counts of itself and the nodes above it, nearest first.
    score, tokens = np.zeros((1, 1), np.int64), np.zeros((1, 1), np.int64)
    depth = 0
    while len(rows):
        letter = text[first[rows] + depth]
        new = np.concatenate([[True], (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])])
        at, above = first[rows[new]], node[new]
        depth += 1
        score, tokens = score[above], tokens[above]
        end = at + depth
        back = np.arange(1, score.shape[1] + 1)
        cost = vocabulary.find(stretches.hashes(end[:, None] - back, end[:, None]))
        width = n_bytes[end - 1]
        spelt = cost[:, 0] == NEVER
        cost[spelt, 0] = vocabulary.byte_cost * width[spelt]
        cost += score
        best = np.argmin(cost, axis=1)
        own = np.arange(len(best))
        n = tokens[own, best] + np.where(spelt & (best == 0), width, 1)
        keep = vocabulary.longest - 1
        score = np.column_stack([cost[own, best], score[:, :keep]])
        tokens = np.column_stack([n, tokens[:, :keep]])
        node = np.cumsum(new) - 1
        ends = sizes[rows] == depth
        counts[rows[ends]] = n[node[ends]]
        rows, node = rows[~ends], node[~ends]
    return counts


def with_token_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs``.

    A text is cut at its spaces, and each word carries the mark of a space in
    front, as the vocabulary writes it; two spaces in a row leave a word that
    is this mark alone. Other white space is part of a word. ``n_tokens`` adds
    up the words' tokens. Every task remembers the counts of recent words, so
    only words new to it enter a trie. A null or empty text has no words;
    repeated rows stay repeated; other columns are ignored.
    """
    path = os.path.join(tokenizer_dir(tokenizers), "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = pieces(path), {}
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                rows = batch.slice(a, b - a)
                words = [t.split(" ") if t else [] for t in rows.column(1).to_pylist()]
                new = sorted(set().union(*words) - known.keys())
                known.update(zip(new, count_tokens([f"▁{w}" for w in new], vocabulary).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(w) for w in words], pa.int64()),
                     pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"])
                if len(known) > REMEMBERED_WORDS:
                    known.clear()

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_tokens long")
