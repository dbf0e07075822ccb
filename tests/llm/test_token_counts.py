import os
import random

from contrail.llm.token_counts import count_tokens, pieces, with_token_counts
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def vocabulary():
    return pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain_count(word, known):
    """The same sums, one word at a time."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        ways = []
        for size in range(1, min(end, known.longest) + 1):
            cost, n = known.costs.get(word[end - size:end]), 1
            if cost is None and size == 1:
                n = len(word[end - 1].encode())
                cost = n * known.byte_cost
            if cost is not None:
                before, count = best[end - size]
                ways.append((before + cost, size, count + n))
        cost, _, n = min(ways)
        best.append((cost, n))
    return best[-1][1]


def test_trie_equals_word_by_word_scoring():
    known, pick = vocabulary(), random.Random(1)
    words = {"".join(pick.choice("aehinrstéß中\U0001f600\n") for _ in range(pick.randrange(30))) for _ in range(500)}
    words |= {"international", "internationally", "internal", "in", "", "x" * 3000, *prose(1, 400).split()}
    words = sorted(f"▁{w}" for w in words)
    assert count_tokens(words, known).tolist() == [plain_count(w, known) for w in words]
    assert count_tokens([], known).tolist() == []


def test_counts_of_texts(spark):
    known = vocabulary()
    texts = [*ODD_TEXTS[:6], "two  spaces", *ODD_TEXTS[8:]]
    rows = {r.doc_id: r for r in with_token_counts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split(" ") if text else []
        assert (rows[i].n_words, rows[i].n_tokens) == (len(words), sum(plain_count(f"▁{w}", known) for w in words))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert with_token_counts(docs).count() == docs.count()
    assert with_token_counts(docs.limit(0)).count() == 0
