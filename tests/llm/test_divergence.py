import random
import re
from collections import Counter

import pytest

from contrail.llm.divergence import source_divergence
from tests.llm.rows import odd_documents

SCHEMA = "lang string, source string, text string"


def plain_divergence(rows, least, top):
    """The same result by counting strings in plain Python."""
    groups, langs, found = {}, {}, []
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall("[A-Za-z\x80-\U0010ffff]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups.setdefault((lang, source), Counter()).update(words)
        langs.setdefault(lang, (Counter(), Counter()))[0].update(words)
        langs[lang][1].update(set(words))
    for (lang, source), own in groups.items():
        kept = [w for w, n in langs[lang][1].items() if n >= least]

        def share(counts, word):
            return 1 + 10**9 * (counts[word] + 5) // (sum(counts[w] for w in kept) + 5 * len(kept))

        pairs = [(-sum(abs(share(own, w) - share(other, w)) for w in kept), s)
                 for (x, s), other in groups.items() if x == lang and s != source]
        terms = [(share(langs[lang][0], w) - share(own, w), w) for w in kept if own[w]]
        terms = [t for t in terms if t[0] < 0]
        for part, ranked, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
            ranked.sort(key=lambda t: (t[0], t[1].encode()))
            found += [(lang, source, part, item, -f, i) for i, (f, item) in enumerate(ranked[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("bits", [64, 5])
def test_equals_plain_counts(spark, bits):
    pick = random.Random(4)
    words = ["Ant", "ant", "bee", "été", "漢字", "cow", "dog", "elk", "fox", "Gnu", "hen", "Été", "ibis", "jay"]
    rows = [(pick.choice(["en", "fr", None]), s := pick.choice(["a", "b", "é", None]),
             " ".join(pick.choices(words[:8] if s == "a" else words, k=pick.randint(0, 12))) + "_x9")
            for _ in range(200)] + [("xx", "a", "rare words"), ("xx", "b", None)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=20, top=4, bits=bits)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 20, 4)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = source_divergence(docs, least_docs=2)
    assert got.count() == 0  # one source only: no pairs, and no share above the language's
    assert source_divergence(docs.limit(0)).count() == 0
