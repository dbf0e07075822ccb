import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.packing import pack
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_pieces_restore_every_document(spark):
    texts = [t for t in ODD_TEXTS if t != "x" * 50_000] + ["a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endoftext"] + [prose(i, 40 * i) for i in range(30)]
    want = reference_ids(texts)
    rows = pack(documents(spark, texts).repartition(5), window=64).collect()
    own, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
        assert r.start == len(own.setdefault(r.doc_id, []))
        own[r.doc_id] += ids
    assert own == dict(enumerate(want))
    assert [windows[i] for i in range(len(windows) - 1)] == [64] * (len(windows) - 1)


def test_checksum_of_the_stored_ids(spark):
    row = pack(documents(spark, ["one two three"])).select("tokens", F.crc32("tokens").alias("sum")).first()
    assert row["sum"] == zlib.crc32(np.array(reference_ids(["one two three"])[0], "<u4").tobytes())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = pack(docs).collect()
    assert sum(r.length for r in rows if r.doc_id is None) == 1
    assert {r.doc_id for r in rows} == {None, 1, 2, 3, 5, 6, 7, 8}
    assert pack(docs.limit(0)).count() == 0
