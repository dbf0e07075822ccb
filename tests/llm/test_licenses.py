import re

from contrail.llm.licenses import NOTICES, PHRASES, license_scan
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose


def plain_scan(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


def test_phrases_equal_a_plain_search(spark):
    texts = [*ODD_TEXTS, "MIT License", "the mit-license; MIT\nlicense! mit licenses", "cc by cc by cc by", "CC BY-NC 4.0",
             "gnu general public license gnu general public", "İ mit license é apache   license", "apache apache license license",
             prose(1, 50) + " GNU General Public License " + prose(2, 30)]
    rows = {r.doc_id: r for r in license_scan(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][1:6]) == plain_scan(text), text
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(filter(None, rows[i].labels.split(",")))
        assert 0 <= rows[i].score <= 1


def test_changed_notice_is_found_by_its_diagonals(spark):
    changed = ("Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and "
               "all associated documentation files")
    scattered = " x ".join("permission is hereby granted free of charge to any person obtaining a copy".split())
    rows = {r.doc_id: r for r in license_scan(documents(spark, [f"{prose(1, 300)} {changed}", scattered])).collect()}
    assert rows[0].labels == "mit" and rows[0].n_base == 0 and 0.7 <= rows[0].score < 1
    assert rows[1].labels == ""


def test_reserved_rights_need_no_word_before_them(spark):
    texts = ["All rights reserved.", "Copyright 2024 Name. All rights reserved.", "all rights, all rights", "rights reserved"]
    rows = {r.doc_id: r for r in license_scan(documents(spark, texts)).collect()}
    assert [rows[i].labels for i in range(4)] == ["all-rights-reserved"] * 2 + [""] * 2
    assert not any(r.n_base or r.base_labels for r in rows.values())


def test_each_notice_gets_its_own_label_only(spark):
    kinds = {"": "cc-by", "-ShareAlike": "cc-by-sa", "-NonCommercial": "cc-by-nc", "-NoDerivatives": "cc-by-nd",
             "-NonCommercial-ShareAlike": "cc-by-nc-sa", "-NonCommercial-NoDerivatives": "cc-by-nc-nd"}
    texts = [f"{prose(3, 40)} This work is licensed under a Creative Commons Attribution{kind} {version} License. {prose(4, 9)}"
             for kind in kinds for version in ("4.0 International", "3.0 Unported")]
    rows = {r.doc_id: r.labels for r in license_scan(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(0, 12, 2)] == list(kinds.values())
    assert all(rows[2 * i + 1] in (label, "") for i, label in enumerate(kinds.values()))


def test_notices_equal_to_their_templates(spark):
    rows = {r.doc_id: r for r in license_scan(documents(spark, [text for _, text in NOTICES])).collect()}
    for i, (label, _) in enumerate(NOTICES):
        assert set(rows[i].labels.split(",")) - set(rows[i].base_labels.split(",")) <= {label} and label in rows[i].labels
        assert rows[i].score == 1


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert license_scan(docs).count() == docs.count()
    assert license_scan(docs.limit(0)).count() == 0
