"""Small document tables that the tests build, odd rows included."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba de fi go lu ma ne po ri su".split() for b in "lan ner tis rod mek vu".split()]


def prose(seed: int, n: int) -> str:
    """Made-up prose of n words, with a line break about every twelve words."""
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + ("\n" if pick.random() < 1 / 12 else " ") for _ in range(n)).strip()


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en", "web", None if t is None else len(t)) for i, t in zip(ids, texts)], SCHEMA)


#: Null, empty, blank, one word, control characters, long, and without any space.
ODD_TEXTS = [None, "", " \n\t ", "word", "a\x0bb\x1cc d e  f \n g", "ä ö  ü\n\n<|endoftext|> it's 12",
             prose(7, 30_000), "x" * 50_000, prose(8, 90), prose(8, 90)]


def odd_documents(spark):
    """ODD_TEXTS with a null id, a repeated id, a repeated row, and columns whose names may clash."""
    docs = documents(spark, ODD_TEXTS, [None, 1, 2, 3, 3, 5, 6, 7, 8, 8])
    clash = ("fingerprint", "kept", "root", "text_key", "weight", "line", "ids", "part", "score", "item_id")
    return docs.withColumns({c: F.lit("own") for c in clash})
