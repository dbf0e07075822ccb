from collections import Counter

from contrail.llm.fertility import fertility_rules
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose

BLANK = "\t\n\x0b\x0c\r "


def plain_counts(text):
    text = text or ""
    for c in BLANK:
        spaced = text if c == BLANK[0] else spaced
        spaced = spaced.replace(c, " ")
    words = [w for w in spaced.split(" ") if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if line.strip(BLANK):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(again)


def test_counts_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c a", "a b\na b\n\n \n \nx | y #", "a a a a", "a b c", "q " * 60, prose(3, 60) + "\n" + prose(3, 60)]
    got = {r.doc_id: r for r in fertility_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert tuple(got[i][1:6]) == want, (i, want)
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_symbol_text_falls_outside_the_band(spark):
    noisy = " ".join(w + "%$#*%$" for w in prose(5, 200).split())
    rows = fertility_rules(documents(spark, [prose(i, 200) for i in range(40)] + [noisy])).collect()
    assert {r.doc_id for r in rows if not r.kept} == {40}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert fertility_rules(docs).count() == docs.count()
    assert fertility_rules(docs.limit(0)).count() == 0
