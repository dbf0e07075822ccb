import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from contrail.llm.url_lists import lists_at_fetch

SITES = ["a.example", "b.a.example", "c.example", "example", "d.test"]
ENTRIES = "list_name string, site string, listed_at timestamp, listed boolean"


def plain_lists(host, when, entries):
    found = set()
    for name in {e[0] for e in entries}:
        for site in SITES:
            past = [e for e in entries if e[0] == name and e[1] == site and e[2] <= when]
            last = max((e[2] for e in past), default=None)
            if past and (host == site or host.endswith("." + site)) and all(e[3] for e in past if e[2] == last):
                found.add(name)
    return sorted(found)


def test_equals_a_plain_search_of_the_history(spark):
    pick, start = random.Random(1), datetime(2024, 11, 20)
    entries = [(pick.choice(["spam", "adult"]), pick.choice(SITES), start + timedelta(days=pick.randrange(200)),
                pick.random() < 0.6) for _ in range(60)]
    captures = [(i, pick.choice(["www.", ""]) + pick.choice(SITES), start + timedelta(days=pick.randrange(-20, 260)))
                for i in range(300)]
    table = spark.createDataFrame([(i, f"https://{h.upper()}:80/x?y=//z", t) for i, h, t in captures],
                                  "id int, url string, fetched_at timestamp")
    got = {r.id: r.on_lists for r in lists_at_fetch(table, spark.createDataFrame(entries, ENTRIES)).collect()}
    assert got == {i: plain_lists(h, t, entries) for i, h, t in captures}


def test_odd_rows(spark):
    now = datetime(2025, 1, 1)
    rows = [(None, now), ("no url", now), ("", now), ("http://a.example", None), ("http://u:p@a.example./", now),
            ("http://u:p@a.example./", now)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp").withColumns(
        {c: F.lit("own") for c in ("on_lists", "site", "month", "moment", "names")})
    entries = spark.createDataFrame([("spam", "a.example", now, True), (None, "a.example", now, True),
                                     ("spam", None, now, True), ("ads", "a.example", None, True)], ENTRIES)
    got = lists_at_fetch(captures, entries)
    assert got.columns == [*captures.columns, "_on_lists"]
    assert sorted(r["_on_lists"] for r in got.collect()) == [[], [], [], [], ["spam"], ["spam"]]
    assert lists_at_fetch(captures, entries.limit(0)).count() == 6
    assert lists_at_fetch(captures.limit(0), entries).count() == 0
